"""Detect and remove benchmark contamination in a training corpus.

The hashes of the benchmark's word windows (n-grams) are broadcast, and each task looks up every window of its
documents. Only the few matches are emitted, and a join on the window text filters out hash collisions.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from ticketloom.llm.arrays import (
    TextFunction,
    list_array,
    map_texts,
    struct_array,
    text_slices,
)
from ticketloom.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    indexes,
    join_salted,
    let,
    sanitize_text,
)
from ticketloom.llm.words import NOT_SPACE_OR_PUNCTUATION, Words
from ticketloom.operators.relational import materialize_and_broadcast_if_small
from ticketloom.sources.scratch import materialize, materialize_with_metrics
from ticketloom.sources.tables import open_table

# Maximum number of hashes per broadcast (64 MB).
MAX_BROADCAST_HASHES = 8_000_000

_WINDOW_SCHEMA = "item_id string, words string, size int, hash bigint"
_SCAN_SCHEMA = """
    n_words bigint,
    matches array<struct<words string, first_word bigint, end_word bigint, start bigint, end bigint>>
"""


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    contaminated_percent: int = 5,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` with the items (``item_id``, ``text``) in ``benchmark``.

    Texts are tokenized on ASCII whitespace and punctuation, with A-Z lowercased. Each item yields sliding windows of
    ``window_words`` words; a shorter item is a single window. The result has ``DOCUMENT_KEY``, ``n_words``, ``n_hit``
    (words covered by a matching window), ``item_ids`` (sorted strings), ``spans`` (``start`` and ``end`` as 0-based
    UTF-8 byte offsets) and ``contaminated`` (``n_hit`` is positive and at least ``contaminated_percent`` percent of
    ``n_words``).

    A benchmark with more than ``broadcast_hashes`` windows is split into hash buckets, and the corpus is scanned once
    per bucket.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents each get a result row,
    regardless of their ids. Duplicate items count once, and an item with a null id still matches but is omitted from
    ``item_ids``. An empty benchmark matches nothing, and empty ``docs`` produce no rows. Other columns are ignored.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    windows = (
        items.mapInArrow(
            partial(_extract_item_windows, size=window_words), _WINDOW_SCHEMA
        )
        .groupBy("words", "size", "hash")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    windows, metrics = materialize_with_metrics(windows, {"windows": "count(*)"})
    num_buckets = max(1, math.ceil(metrics["windows"] / broadcast_hashes))
    scans = [
        _scan_documents(docs, windows.filter(pmod("hash", lit(num_buckets)) == i))
        for i in range(num_buckets)
    ]

    matches = (
        reduce(DataFrame.union, scans)
        .select(*DOCUMENT_KEY, inline("matches"))
        .distinct()
    )
    hits = join_salted(matches, windows.select("words", "item_ids"), "words", "doc_id")
    word_counts = scans[0].alias("sizes")
    merged_hits = _merge_hits(hits).alias("found")
    join_condition = [
        col(f"sizes.{key}").eqNullSafe(col(f"found.{key}")) for key in DOCUMENT_KEY
    ]
    overlap = word_counts.join(merged_hits, join_condition, "left").select(
        *(f"sizes.{key}" for key in DOCUMENT_KEY),
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
    )
    n_hit = col("n_hit")
    return overlap.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= contaminated_percent * col("n_words")),
    )


def drop_contaminated(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """Drop the documents flagged as contaminated in ``overlap`` and return the rest unchanged.

    Null and empty texts are kept, there is no length limit, and duplicate rows are kept or dropped together. Empty
    input produces no rows, and all other columns pass through.
    """
    contaminated = overlap.filter("contaminated").select(*DOCUMENT_KEY).distinct()
    docs, match_col = join_document_results(
        docs, materialize_and_broadcast_if_small(contaminated)
    )
    return docs.filter(col(match_col).isNull()).drop(match_col)


def remove_overlap_spans(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """Return all documents with their ``overlap`` spans removed from ``text``.

    Null and empty texts are unchanged, there is no length limit, and duplicate rows get the same result. Empty input
    produces no rows, and all other columns pass through.
    """
    spans = overlap.filter("n_hit > 0").select(*DOCUMENT_KEY, "spans").distinct()
    docs, match_col = join_document_results(
        docs, materialize_and_broadcast_if_small(spans)
    )
    cleaned = let(
        sanitize_text().cast("binary"),
        lambda text: _remove_spans(text, col(match_col)["spans"]),
    )
    return docs.withColumn(
        "text", when(col(match_col).isNull(), col("text")).otherwise(cleaned)
    ).drop(match_col)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and digest of the matching item ids."""
    overlap = find_overlap(
        open_table(spark, data_dir, "documents"),
        open_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = Words.of(batch["text"][row_slice], NOT_SPACE_OR_PUNCTUATION)
            starts, sizes, hashes = words.windows(size)
            item_ids = batch["item_id"][row_slice].take(words.text_of(starts))
            columns = [
                item_ids,
                words.spell(starts, sizes),
                sizes.astype(np.int32),
                hashes.view(np.int64),
            ]
            yield pa.record_batch(columns, ["item_id", "words", "size", "hash"])


def _scan_documents(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's word count and its windows whose hashes appear in ``windows``."""
    sizes = [size for (size,) in windows.select("size").distinct().collect()]
    hashes = np.sort(
        windows.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    )
    hashes_broadcast = docs.sparkSession.sparkContext.broadcast(hashes)
    scan = map_texts(
        sanitize_text(),
        lambda: _make_scanner(hashes_broadcast.value, sizes),
        _SCAN_SCHEMA,
    )
    scanned = materialize(
        docs.select(*document_key(), scan.alias("scan")).select(*DOCUMENT_KEY, "scan.*")
    )
    hashes_broadcast.unpersist()
    return scanned


def _make_scanner(known_hashes: np.ndarray, sizes: list[int]) -> TextFunction:
    # Prefilter on the leading hash bits so that most windows skip the binary search.
    prefix_bits = min(len(known_hashes).bit_length() + 6, 26)
    prefix_filter = np.zeros(1 << prefix_bits, bool)
    prefix_filter[known_hashes >> (64 - prefix_bits)] = True

    def match_windows(words: Words, size: int) -> np.ndarray:
        hashes = words.sliding_hashes(size)
        starts = np.flatnonzero(prefix_filter[hashes >> (64 - prefix_bits)])
        starts = starts[
            known_hashes.take(
                np.searchsorted(known_hashes, hashes[starts]), mode="clip"
            )
            == hashes[starts]
        ]
        starts = starts[starts + size <= words.firsts[words.text_of(starts) + 1]]
        return np.stack([starts, starts + size])

    def scan(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, NOT_SPACE_OR_PUNCTUATION)
        match_bounds = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(match_windows(words, size) for size in sizes),
            ]
        )
        starts, ends = match_bounds[:, np.argsort(match_bounds[0])]
        text_idx = words.text_of(starts)
        matches = struct_array(
            words=words.spell(starts, ends - starts),
            first_word=starts - words.firsts[text_idx],
            end_word=ends - words.firsts[text_idx],
            start=words.starts[starts] - words.text_starts[text_idx],
            end=words.ends[ends - 1] - words.text_starts[text_idx],
        )
        return struct_array(
            n_words=words.counts,
            matches=list_array(matches, np.bincount(text_idx, minlength=len(texts))),
        )

    return scan


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits into spans, returning one row per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_item_ids = array_distinct(flatten(collect_set("item_ids")))
    spans = (
        hits.withColumn("opens_span", col("first_word") > prev_max_end)
        .withColumn("span_no", count_if("opens_span").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(
            (F.max("end_word") - F.min("first_word")).alias("n_hit"),
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
            distinct_item_ids.alias("item_ids"),
        )
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sum("n_hit").alias("n_hit"),
        sort_array(distinct_item_ids).alias("item_ids"),
        sort_array(collect_list("span")).alias("spans"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_segment(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], length(text))
        return substring(text, start + 1, end - start).cast("string")

    return array_join(transform(indexes(F.size(spans) + 1), extract_segment), "")
