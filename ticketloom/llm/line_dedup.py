"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

The first occurrence of each window is found with partial aggregation before the shuffle, then joined back to the
document that contains it; every other window in that document is a duplicate. No join is keyed by window and no
window's occurrences are collected in one task, so frequent passages do not cause skew. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from ticketloom.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    indexes,
    let,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from ticketloom.llm.words import NOT_SPACE
from ticketloom.operators.relational import with_column_evaluated_once
from ticketloom.sources.tables import open_table

_PADDING = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate runs of ``window_lines`` lines from ``text``, keeping the first by ``doc_id``, then position.

    Lines are trimmed before comparison. Blank lines are excluded from windows and removed only if they fall inside a
    removed span. Adds ``n_lines`` (the original count), ``n_removed_lines`` and ``removed_spans``, which holds the
    zero-based ``first`` and ``last`` line of each span.

    Null texts, empty texts and texts with too few lines are unchanged; long texts are searched in full. Null ids sort
    first, and ties on id are broken by the text's hash. Rows with the same id and text count as one document and get
    the same result. Empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    docs, result_col = _with_dedup_result(docs, window_lines)
    return with_struct_fields(docs, col(result_col)).drop(result_col)


def strip_repeated_lines_and_drop_emptied(
    docs: DataFrame, window_lines: int = 3
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop documents that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    docs, result_col = _with_dedup_result(docs, window_lines)
    text = col(result_col)["text"]
    is_unchanged = col(result_col)["n_removed_lines"] == 0
    docs = docs.filter(is_unchanged | text.rlike(NOT_SPACE)).withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length(text))
        )
    return docs.drop(result_col)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with duplicate three-line passages removed, both within and across documents."""
    return remove_repeated_lines(
        open_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _with_dedup_result(docs: DataFrame, window_lines: int) -> tuple[DataFrame, str]:
    """Add the deduplication result as a struct column. Return the DataFrame and that column's name."""
    lines = split(sanitize_text(), "\n")
    hashes = let(lines, lambda all_lines: _window_hashes(all_lines, window_lines))
    windows = docs.select(*document_key(), hashes.alias("hashes"))
    first_occurrences = (
        windows.select(*DOCUMENT_KEY, posexplode("hashes").alias("place", "window"))
        .groupBy("window")
        .agg(F.min(struct(*DOCUMENT_KEY, "place")).alias("first"))
        .select("first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("place").alias("places"))
    )
    docs, joined_col = join_document_results(docs, first_occurrences)
    first_seen_positions = coalesce(col(joined_col)["places"], array())

    def deduplicate(all_lines: Column) -> Column:
        spans = let(
            _non_blank_line_numbers(all_lines),
            lambda line_numbers: _duplicate_spans(
                line_numbers, first_seen_positions, window_lines
            ),
        )
        return let(spans, lambda removed_spans: _remove_spans(all_lines, removed_spans))

    result_col = temp_column_name()
    return (
        with_column_evaluated_once(docs, result_col, let(lines, deduplicate)).drop(
            joined_col
        ),
        result_col,
    )


def _non_blank_line_numbers(lines: Column) -> Column:
    return F.filter(indexes(F.size(lines)), lambda i: lines[i].rlike(NOT_SPACE))


def _window_hashes(lines: Column, size: int) -> Column:
    """Hash each window to 128 bits, since 64-bit hashes would collide across billions of windows."""

    def hash_windows(non_blank_lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            return unhex(
                md5(
                    concat_ws(
                        "\n",
                        *(non_blank_lines[start + offset] for offset in range(size))
                    )
                )
            )

        return transform(indexes(F.size(non_blank_lines) - size + 1), hash_window)

    return let(
        transform(
            _non_blank_line_numbers(lines), lambda i: btrim(lines[i], lit(_PADDING))
        ),
        hash_windows,
    )


def _duplicate_spans(
    line_numbers: Column, first_seen_positions: Column, size: int
) -> Column:
    """Return the line spans covered by duplicate windows, merging overlapping or adjacent windows."""

    def make_span(first_pos: Column, last_pos: Column) -> Column:
        return struct(
            line_numbers[first_pos].alias("first"),
            line_numbers[last_pos + size - 1].alias("last"),
        )

    def merge_windows(positions: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def is_boundary(pos: Column, i: Column) -> Column:
                return coalesce(
                    F.abs(get(positions, i + offset) - pos) > size, lit(True)
                )

            return F.filter(positions, is_boundary)

        return zip_with(find_boundaries(-1), find_boundaries(1), make_span)

    return let(
        array_except(indexes(F.size(line_numbers) - size + 1), first_seen_positions),
        merge_windows,
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    removed_indices = flatten(
        transform(spans, lambda span: sequence(span["first"], span["last"]))
    )
    remaining_lines = transform(
        array_except(indexes(F.size(lines)), removed_indices), lambda i: lines[i]
    )
    return struct(
        when(F.size(spans) > 0, array_join(remaining_lines, "\n"))
        .otherwise(col("text"))
        .alias("text"),
        when(col("text") != "", F.size(lines))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        F.size(removed_indices).cast("bigint").alias("n_removed_lines"),
        spans.alias("removed_spans"),
    )
