"""Ingest the helpdesk export and upsert it into the ticket table."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.ticket_export import (
    VERSIONED_COLUMNS,
    exported_tickets,
    newer_versions,
    rejected_lines,
)
from ticketloom.plans.transcripts import QUARANTINE_TALLY, parse_once
from ticketloom.sources.scratch import materialize
from ticketloom.sources.store import JobResult, Store, open_store
from ticketloom.sources.tables import read_table, read_tables


def ingest_export(lines: DataFrame, store: Store) -> JobResult:
    """Append exported tickets to ``tickets`` and rejected lines to ``quarantine``, and return each line's outcome."""
    parsed = parse_once(lines)
    with store.commit("export") as commit:
        commit.append("tickets", exported_tickets(parsed))
        commit.append("quarantine", rejected_lines(parsed), tally=QUARANTINE_TALLY)
    comments_expr = "IF(reason IS NULL, coalesce(comments, array()), NULL)"
    line_outcomes = parsed.selectExpr(
        "line_no",
        "CASE WHEN reason IS NULL THEN 'loaded' WHEN reason = 'no_id' THEN reason ELSE 'rejected' END AS outcome",
        "ticket_id",
        "requester_id",
        "updated_at",
        f"array_size({comments_expr}) AS comment_count",
        f"array_size(filter({comments_expr}, entry -> entry.body IS NULL)) AS bodiless_count",
    )
    return JobResult(line_outcomes, commit.figures)


def merge_export(lines: DataFrame, store: Store) -> JobResult:
    """Upsert an export's newer versions into the keyed table ``tickets`` and record them in ``change_log``.

    Returns the merged table, with each ticket's ``action`` set to 'inserted', 'updated' or 'kept'.
    """
    parsed = parse_once(lines)
    changes = materialize(
        newer_versions(store.read_keyed("tickets", ["id"]), exported_tickets(parsed))
    )
    with store.commit("merge") as commit:
        commit.append("tickets", changes.drop("action"))
        commit.append("change_log", changes.select("id", "action"))
        commit.overwrite("quarantine", rejected_lines(parsed), tally=QUARANTINE_TALLY)
    merged = store.read_keyed("tickets", ["id"]).join(
        commit.written("change_log"), "id", "left"
    )
    return JobResult(merged.fillna({"action": "kept"}), commit.figures)


def ticket_export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the raw export into a typed, nested table and return the outcome of each line."""
    lines = read_table(spark, data_dir, "ticket_lines")
    return ingest_export(lines, open_store(spark, output_dir, "ticket_export")).rows


def ticket_store_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export into the ticket table (seeded from ``support_tickets``), keeping the latest versions."""
    tickets, lines = read_tables(spark, data_dir, "support_tickets", "ticket_lines")
    store = open_store(spark, output_dir, "ticket_store")
    if not store.folders("tickets"):
        with store.commit("first-load") as commit:
            commit.overwrite("tickets", tickets)
    return merge_export(lines, store).rows.selectExpr(
        "id AS ticket_id", *VERSIONED_COLUMNS, "action"
    )
