"""Compact the append-only issue report to each ticket's latest analysis, without duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ticketloom.operators.issues import flag_redundant_rows
from ticketloom.operators.relational import join_lookup
from ticketloom.sources.scratch import materialize_with_metrics
from ticketloom.sources.store import JobResult, Store, open_store
from ticketloom.sources.tables import read_table


def compact_report(store: Store) -> JobResult:
    """Move any superseded or duplicate rows from the store's ``report`` to its ``archive`` in a single commit.

    Returns the retained rows, each with its ``times_written`` and its ticket's cumulative ``superseded_rows``.
    """
    metric_exprs = {
        "superseded": "count_if(reason = 'superseded')",
        "copies": "count_if(reason = 'copy')",
    }
    flagged, metrics = materialize_with_metrics(
        flag_redundant_rows(store.read("report")), metric_exprs
    )
    columns = store.read("report").columns
    if any(metrics.values()) or not store.folders("archive"):
        with store.commit("compaction") as commit:
            commit.overwrite(
                "report", flagged.filter("reason IS NULL").select(*columns)
            )
            commit.append("archive", flagged.filter("reason IS NOT NULL"))

    archive = store.read("archive")
    duplicates = archive.groupBy(col("copy_of").alias("row_no")).agg(
        count("*").alias("copies")
    )
    superseded = (
        archive.filter("reason = 'superseded'")
        .groupBy("ticket_id")
        .agg(count("*").alias("superseded"))
    )
    rows = join_lookup(
        join_lookup(store.read("report"), duplicates, ["row_no"], "left"),
        superseded,
        ["ticket_id"],
        "left",
    )
    count_exprs = (
        "1 + coalesce(copies, 0) AS times_written",
        "coalesce(superseded, 0) AS superseded_rows",
    )
    return JobResult(rows.selectExpr(*columns, *count_exprs), metrics)


def issue_report_compaction(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact a stored copy of the issue report to each ticket's latest analysis, archiving the redundant rows."""
    store = open_store(spark, output_dir, "compacted_report")
    if not store.folders("report"):
        with store.commit("adoption") as commit:
            commit.overwrite("report", read_table(spark, data_dir, "issue_rows"))
    return compact_report(store).rows
