"""Split conversations into chunks that fit the model's context window, and merge the per-chunk analyses."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from ticketloom.functions.text import is_blank, or_empty
from ticketloom.operators.issues import explode_issues
from ticketloom.operators.transcripts import SPEAKER_SEPARATOR, TURN_SEPARATOR
from ticketloom.sources.scratch import materialize
from ticketloom.vocabulary import AGENT, BUSINESS_COLUMNS, ISSUE_FIELDS, MERCHANT

# Characters reserved in each part for the speaker label.
MAX_LABEL_LENGTH = max(len(MERCHANT), len(AGENT)) + len(SPEAKER_SEPARATOR)

_PART_KEY = ["ticket_id", "turn", "part_no"]


def split_into_chunks(tickets: DataFrame, turns: DataFrame, limit: int) -> DataFrame:
    """Each ticket once for each piece, with its ``piece_no`` from 1, ``cleaned_conversation`` and ``piece_length``.

    A turn that is too long is cut into parts, each under its speaker's label. A piece takes as many parts in turn as
    fit in ``limit`` code points, so no text is left out. A ticket without turns has one empty piece.

    No conversation is ever put together whole. Only the sizes of a ticket's parts stream through one task.
    """
    if limit <= MAX_LABEL_LENGTH:
        raise ValueError(
            f"a piece must have room for more than {MAX_LABEL_LENGTH} characters"
        )
    split_text = regexp_extract_all(
        "cleaned_text", lit(f"(?s).{{1,{limit - MAX_LABEL_LENGTH}}}+"), 0
    )
    parts = turns.select(
        "ticket_id", "turn", "speaker", posexplode(split_text).alias("part_no", "part")
    )
    parts = materialize(
        parts.select(
            *_PART_KEY, concat_ws(SPEAKER_SEPARATOR, "speaker", "part").alias("text")
        )
    )

    sizes = (
        parts.select(*_PART_KEY, length("text").alias("size"))
        .repartition("ticket_id")
        .sortWithinPartitions(*_PART_KEY)
    )
    assignments = sizes.mapInArrow(
        partial(_assign_chunk_numbers, limit=limit),
        sizes.withColumnRenamed("size", "piece_no").schema,
    )
    sorted_parts = expr("sort_array(collect_list(struct(turn, part_no, text))).text")
    chunks = (
        parts.join(assignments, _PART_KEY)
        .groupBy("ticket_id", "piece_no")
        .agg(sorted_parts.alias("_parts"))
    )
    text = or_empty(array_join("_parts", TURN_SEPARATOR))
    chunk_columns = {
        "piece_no": coalesce("piece_no", lit(1)),
        "cleaned_conversation": text,
        "piece_length": length(text),
    }
    # A null-safe join lets adaptive query execution split the chunks of one long ticket across tasks.
    ticket_chunks = chunks.withColumnRenamed("ticket_id", "_of").join(
        tickets, expr("_of <=> ticket_id")
    )
    empty_tickets = tickets.join(
        parts.select("ticket_id").distinct(), "ticket_id", "left_anti"
    )
    return (
        ticket_chunks.unionByName(empty_tickets, allowMissingColumns=True)
        .withColumns(chunk_columns)
        .drop("_of", "_parts")
    )


def merge_analyses(analyses: DataFrame) -> DataFrame:
    """Merge per-chunk analyses into report rows. Expects a complete analysis for every chunk of each ticket.

    Issues are deduplicated, with their source chunks in ``piece_nos``, and numbered by first chunk, then subcategory.
    The summary is the first non-blank one, preferring chunks that have an issue. Raw tags are deduplicated and
    sorted, and ``piece_lengths`` lists the length of every chunk in order.
    """
    summary_priority = struct(is_blank("summary"), col("issue_count") == 0, "piece_no")
    tickets = analyses.groupBy("ticket_id", *BUSINESS_COLUMNS).agg(
        min_by("summary", summary_priority).alias("summary"),
        expr(
            "sort_array(collect_list(struct(piece_no, piece_length))).piece_length AS piece_lengths"
        ),
        F.max("called_at").alias("analysed_at"),
    )
    raw_tags = (
        analyses.selectExpr("ticket_id", "explode_outer(raw_discovery_tags) AS tag")
        .groupBy("ticket_id")
        .agg(sort_array(collect_set("tag")).alias("raw_discovery_tags"))
    )
    issues = (
        explode_issues(
            analyses.filter("issue_count > 0").select("ticket_id", "piece_no", "issues")
        )
        .groupBy("ticket_id", struct(*ISSUE_FIELDS).alias("issue"))
        .agg(sort_array(collect_set("piece_no")).alias("piece_nos"))
        .groupBy("ticket_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(piece_nos[0], issue.subcategory, issue, piece_nos))) AS found"
            )
        )
    )
    merged = tickets.join(raw_tags, "ticket_id").join(issues, "ticket_id", "left")
    issue_rows = explode_issues(merged.withColumn("issues", col("found.issue")))
    return issue_rows.withColumn(
        "piece_nos", expr("coalesce(get(found, issue_no - 1).piece_nos, array())")
    ).drop("found")


def _assign_chunk_numbers(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Replace each part's ``size`` with its chunk number, ``piece_no``. Input must be sorted by ``_PART_KEY``."""
    current_ticket_id = None
    chunk_number = 0
    chunk_length = limit
    for batch in batches:
        chunk_numbers = []
        for ticket_id, size in zip(
            batch["ticket_id"].to_pylist(), batch["size"].to_pylist()
        ):
            if ticket_id != current_ticket_id:
                current_ticket_id = ticket_id
                chunk_number = 0
                chunk_length = limit
            chunk_length += len(TURN_SEPARATOR) + size
            if chunk_length > limit:
                chunk_number = chunk_number + 1
                chunk_length = size
            chunk_numbers.append(chunk_number)
        yield batch.drop_columns("size").append_column(
            "piece_no", pa.array(chunk_numbers, pa.int32())
        )
