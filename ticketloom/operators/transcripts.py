"""Build cleaned, speaker-labelled transcripts from ticket comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    zeroifnull,
)

from ticketloom.functions import ColumnOrName
from ticketloom.functions.labels import speaker
from ticketloom.functions.text import cleaned_message, or_empty, has_text_after_cleaning
from ticketloom.operators.ordering import number_rows
from ticketloom.operators.relational import (
    broadcast_if_small,
    join_lookup,
    with_column_evaluated_once,
)
from ticketloom.sources.buckets import BucketedCopy
from ticketloom.sources.scratch import materialize_with_metrics
from ticketloom.vocabulary import AGENT, MERCHANT

SPEAKER_SEPARATOR = ":\n"
TURN_SEPARATOR = "\n\n"


def clean_comments(comments: DataFrame) -> DataFrame:
    """Replace ``body`` with ``cleaned_text`` and drop comments that are empty after cleaning. Does not deduplicate."""
    return (
        with_column_evaluated_once(comments, "cleaned_text", cleaned_message("body"))
        .filter("cleaned_text != ''")
        .drop("body")
    )


def label_turns(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the deduplicated, non-empty comments of known tickets, with ``speaker`` and a per-ticket ``turn_no``."""
    non_empty = comments.filter(has_text_after_cleaning("body"))
    # Only ids go through the ticket join and row numbering; text is cleaned once and shuffled once, by comment id.
    texts = non_empty.select(
        "comment_id", cleaned_message("body").alias("cleaned_text")
    )
    authors = non_empty.select("comment_id", "ticket_id", "author_id").distinct()
    speakers = authors.join(
        tickets.selectExpr("id AS ticket_id", "requester_id"), "ticket_id"
    ).select(
        "comment_id", "ticket_id", speaker("author_id", "requester_id").alias("speaker")
    )
    return (
        number_rows(speakers, ["ticket_id"], ["comment_id"], "turn_no")
        .join(texts.dropDuplicates(["comment_id"]), "comment_id")
        .select("comment_id", "ticket_id", "turn_no", "speaker", "cleaned_text")
    )


def comment_turns(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``ticket_id``, ``turn`` (the comment id), ``speaker`` and ``cleaned_text`` per distinct non-empty comment."""
    deduplicated = (
        clean_comments(comments)
        .dropDuplicates(["comment_id"])
        .withColumnRenamed("comment_id", "turn")
    )
    joined = join_lookup(
        deduplicated, tickets.select("ticket_id", "requester_id"), ["ticket_id"]
    )
    return joined.select(
        "ticket_id",
        "turn",
        speaker("author_id", "requester_id").alias("speaker"),
        "cleaned_text",
    )


def transcript_turns(transcripts: DataFrame) -> DataFrame:
    """Like ``comment_turns``, from each ``cleaned_conversation``. Text before the first label has no speaker."""
    label_pattern = f"({MERCHANT}|{AGENT}){SPEAKER_SEPARATOR}"
    turns = posexplode(
        split("cleaned_conversation", f"{TURN_SEPARATOR}(?={label_pattern})")
    ).alias("turn", "said")
    return transcripts.select("ticket_id", turns).select(
        "ticket_id",
        "turn",
        nullif(regexp_extract("said", rf"\A{label_pattern}", 1), lit("")).alias(
            "speaker"
        ),
        regexp_replace("said", rf"\A{label_pattern}", "").alias("cleaned_text"),
    )


def build_transcripts(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``cleaned_conversation`` and its number of ``turns`` to rows with a ``ticket_id`` and ``requester_id``.

    A transcript is one value, so a thread has to meet in one task. Cleaning and the removal of copies come
    before the shuffle, so nothing arrives there that is not part of the result.
    """
    turn = struct("comment_id", "author_id", "cleaned_text")
    threads = (
        clean_comments(comments)
        .groupBy("ticket_id")
        .agg(sort_array(collect_set(turn)).alias("_thread"))
    )
    return (
        tickets.join(threads, "ticket_id", "left")
        .withColumn("turns", zeroifnull(array_size("_thread")))
        .withColumn(
            "cleaned_conversation", _format_conversation("_thread", "requester_id")
        )
        .drop("_thread")
    )


def select_ticket_comments(
    tickets: DataFrame, comments: DataFrame | BucketedCopy
) -> tuple[DataFrame, DataFrame]:
    """Materialize the given tickets and return them along with their comments.

    The comment scan is limited to the tickets' id range and, for a bucketed copy, pruned to the matching buckets.
    """
    metric_exprs = {
        "rows": "count(*)",
        "low": "min(ticket_id)",
        "high": "max(ticket_id)",
    }
    tickets, metrics = materialize_with_metrics(tickets, metric_exprs)
    candidates = (
        comments.lookup(tickets) if isinstance(comments, BucketedCopy) else comments
    )
    in_range = candidates.filter(
        col("ticket_id").between(metrics["low"], metrics["high"])
    )
    ticket_ids = broadcast_if_small(tickets.select("ticket_id"), metrics["rows"])
    return tickets, in_range.join(ticket_ids, "ticket_id", "left_semi")


def build_selected_transcripts(
    tickets: DataFrame, comments: DataFrame | BucketedCopy
) -> DataFrame:
    """Some tickets with ``cleaned_conversation`` in place of their ``requester_id``. No other comments are cleaned."""
    return build_transcripts(*select_ticket_comments(tickets, comments)).drop(
        "requester_id", "turns"
    )


def add_transcript_lengths(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``characters``, the length of the transcript ``build_transcripts`` would produce, without building it."""
    turns = clean_comments(comments).selectExpr(
        "ticket_id", "comment_id", "author_id", "length(cleaned_text) AS size"
    )
    turn_length = (
        col("size")
        + length(speaker("author_id", "requester_id"))
        + len(SPEAKER_SEPARATOR + TURN_SEPARATOR)
    )
    lengths = (
        join_lookup(
            turns.distinct(), tickets.select("ticket_id", "requester_id"), ["ticket_id"]
        )
        .groupBy("ticket_id")
        .agg((F.sum(turn_length) - len(TURN_SEPARATOR)).alias("characters"))
    )
    return tickets.join(lengths, "ticket_id", "left").fillna({"characters": 0})


def build_export_transcripts(exported: DataFrame, listings: DataFrame) -> DataFrame:
    """Each exported ticket that has a listing: its ``line_no``, the listing's columns and ``cleaned_conversation``."""
    cleaned = transform(
        "_comments",
        lambda comment: struct(
            comment["author_id"].alias("author_id"),
            cleaned_message(comment["body"]).alias("cleaned_text"),
        ),
    )
    conversation = _format_conversation(
        F.filter(cleaned, lambda turn: turn["cleaned_text"] != ""), "_requester_id"
    )
    threads = exported.selectExpr(
        "line_no", "ticket_id", "requester_id AS _requester_id", "comments AS _comments"
    )
    joined = join_lookup(threads, listings, ["ticket_id"])
    return joined.withColumn("cleaned_conversation", conversation).drop(
        "_requester_id", "_comments"
    )


def _format_conversation(turns: ColumnOrName, requester_id: str) -> Column:
    labelled = transform(
        turns,
        lambda turn: concat_ws(
            SPEAKER_SEPARATOR,
            speaker(turn["author_id"], requester_id),
            turn["cleaned_text"],
        ),
    )
    return or_empty(array_join(labelled, TURN_SEPARATOR))
