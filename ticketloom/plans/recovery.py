"""Identify pending work: failed tickets, outdated analyses and per-stage progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr

from ticketloom.functions.labels import joined_tags
from ticketloom.functions.text import has_text
from ticketloom.operators.listings import deduplicate_listings
from ticketloom.operators.ordering import scan_in_order
from ticketloom.operators.relational import constant_rows, join_lookup
from ticketloom.operators.replies import filter_calls_by_stage, parse_analyses
from ticketloom.operators.report_records import parse_records, sound_records
from ticketloom.settings import DEFAULT_POLICY, CallPolicy
from ticketloom.sources.scratch import materialize
from ticketloom.sources.store import open_store
from ticketloom.sources.tables import read_table, read_tables
from ticketloom.vocabulary import EXTRACT_STAGE, SEGMENTS


def replay_until_done(
    calls: DataFrame, policy: CallPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each ticket's final status after replaying its logged extraction calls until one succeeds or none remain.

    No loop over runs is needed. A parseable reply always ends a run, so those replies split a ticket's calls into
    groups, and a group of n calls takes ``ceil(n / max_attempts)`` runs. Replay stops at the first complete reply.
    """
    outcomes = (
        parse_analyses(filter_calls_by_stage(calls, EXTRACT_STAGE))
        .selectExpr(
            "ticket_id",
            "call_id",
            "int(readable) AS readable",
            "int(verdict = 'complete') AS complete",
            "issue_count",
        )
        .distinct()
    )
    call_groups = (
        scan_in_order(
            outcomes,
            ["ticket_id"],
            ["call_id"],
            {"readables": "readable", "completes": "complete"},
        )
        .filter("completes - complete = 0")
        .groupBy("ticket_id", expr("readables - readable AS stretch"))
        .agg(
            count("*").alias("calls"),
            expr("max(call_id) FILTER (WHERE complete = 1) AS answer_call_id"),
            F.max("issue_count").alias("issue_count"),
        )
    )
    return call_groups.groupBy("ticket_id").agg(
        expr("IF(max(answer_call_id) IS NULL, 'pending', 'done') AS status"),
        expr(f"int(sum(ceil(calls / {policy.max_attempts}))) AS runs"),
        expr("int(sum(calls)) AS calls_used"),
        F.max("answer_call_id").alias("answer_call_id"),
        F.max("issue_count").alias("issue_count"),
    )


def find_outdated_analyses(report: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the tickets that received non-blank comments after their latest analysis."""
    analysed = report.groupBy("ticket_id").agg(
        F.max("analysed_at").alias("last_analysed_at"), count("*").alias("stale_rows")
    )
    non_blank_comments = (
        comments.filter(has_text("body"))
        .select("ticket_id", "comment_id", "created_at")
        .distinct()
    )
    return (
        join_lookup(non_blank_comments, analysed, ["ticket_id"])
        .filter("created_at > last_analysed_at")
        .groupBy("ticket_id", "last_analysed_at", "stale_rows")
        .agg(
            count("*").alias("new_comments"),
            F.max("created_at").alias("last_comment_at"),
        )
        .select(
            "ticket_id",
            "last_analysed_at",
            "new_comments",
            "last_comment_at",
            "stale_rows",
        )
    )


def count_progress(
    metadata: DataFrame, tickets: DataFrame, report: DataFrame, final_report: DataFrame
) -> DataFrame:
    """Count the listed tickets that reached each stage, per segment. Each stage counts a subset of the previous one."""
    has_raw_tags = joined_tags("raw_discovery_tags") != ""
    ticket_states = (
        deduplicate_listings(metadata)
        .join(
            tickets.selectExpr("id AS ticket_id", "true AS is_known"),
            "ticket_id",
            "left",
        )
        .join(
            report.groupBy("ticket_id").agg(
                bool_or(has_raw_tags).alias("has_raw_tags")
            ),
            "ticket_id",
            "left",
        )
        .join(
            final_report.select("ticket_id")
            .distinct()
            .selectExpr("*", "true AS is_tagged"),
            "ticket_id",
            "left",
        )
    )
    counts = ticket_states.groupBy("business_type").agg(
        count("*").alias("listed"),
        expr("count_if(is_known) AS in_input"),
        expr("count_if(is_known AND has_raw_tags IS NOT NULL) AS analysed"),
        expr("count_if(is_known AND has_raw_tags) AS taggable"),
        expr("count_if(is_known AND has_raw_tags AND is_tagged) AS tagged"),
    )
    return (
        constant_rows(metadata.sparkSession, "business_type", SEGMENTS)
        .join(counts, "business_type", "left")
        .fillna(0)
        .selectExpr(
            "business_type",
            "listed",
            "in_input",
            "analysed",
            "in_input - analysed AS analysis_pending",
            "taggable",
            "tagged",
            "taggable - tagged AS tagging_pending",
        )
    )


def failed_ticket_recovery(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Derive each ticket's status from the logged calls, and write completed and pending tickets to separate tables."""
    outcomes = materialize(
        replay_until_done(read_table(spark, data_dir, "model_calls"))
    )
    with open_store(spark, output_dir, "recovery").commit("recovery") as commit:
        commit.overwrite("results", outcomes.filter("status = 'done'"))
        commit.overwrite(
            "failures",
            outcomes.filter("status = 'pending'").select(
                "ticket_id", "runs", "calls_used"
            ),
        )
    return outcomes


def reanalysis_queue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Queue already analysed tickets with new comments, which a resumed run would otherwise skip."""
    outdated = find_outdated_analyses(
        *read_tables(spark, data_dir, "issue_rows", "ticket_comments")
    )
    with open_store(spark, output_dir, "reanalysis").commit("queue") as commit:
        commit.overwrite("queue", outdated)
    return commit.written("queue")


def resume_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed and pending ticket counts per segment for the two model stages."""
    metadata, tickets, report, records = read_tables(
        spark,
        data_dir,
        "ticket_metadata",
        "support_tickets",
        "issue_rows",
        "report_records",
    )
    return count_progress(
        metadata, tickets, report, sound_records(parse_records(records))
    )
