"""Helpdesk service metrics: response times, resolution times and follow-up tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, floor, min_by, when

from ticketloom.functions.dates import SECONDS_PER_HOUR, seconds_between
from ticketloom.functions.labels import speaker
from ticketloom.functions.text import folded, has_text
from ticketloom.operators.graphs import find_chain_roots
from ticketloom.operators.issues import technical_issues, join_ticket_columns
from ticketloom.operators.ordering import exact_quantiles
from ticketloom.operators.relational import join_lookup
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import read_table, read_tables
from ticketloom.vocabulary import AGENT, MERCHANT


def with_resolution_hours(tickets: DataFrame) -> DataFrame:
    """Add the ``hours`` from creation to resolution; null if a ticket is unsolved or solved before it was created."""
    hours = seconds_between("created_at", "solved_at") / SECONDS_PER_HOUR
    return tickets.withColumn("hours", when(expr("solved_at >= created_at"), hours))


def compute_first_response_times(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the turn counts, first response time and last speaker for each ticket.

    Response time is measured from the merchant's first comment to the next agent comment.
    """
    nonblank_comments = (
        comments.filter(has_text("body"))
        .select("ticket_id", "comment_id", "author_id", "created_at")
        .distinct()
    )
    turns = materialize(
        join_ticket_columns(nonblank_comments, tickets, "requester_id").select(
            "ticket_id",
            "comment_id",
            "created_at",
            speaker("author_id", "requester_id").alias("speaker"),
        )
    )
    thread_stats = turns.groupBy("ticket_id").agg(
        expr(f"count_if(speaker = '{MERCHANT}') AS merchant_turns"),
        expr(f"count_if(speaker = '{AGENT}') AS agent_turns"),
        expr(f"min(comment_id) FILTER (WHERE speaker = '{MERCHANT}') AS question_id"),
        expr(
            f"min_by(created_at, comment_id) FILTER (WHERE speaker = '{MERCHANT}') AS asked_at"
        ),
        expr(
            f"IF(max_by(speaker = '{MERCHANT}', comment_id), '{MERCHANT}', '{AGENT}') AS last_speaker"
        ),
    )
    first_responses = (
        join_lookup(
            turns.filter(f"speaker = '{AGENT}'"),
            thread_stats.select("ticket_id", "question_id"),
            ["ticket_id"],
        )
        .filter("comment_id > question_id")
        .groupBy("ticket_id")
        .agg(min_by("created_at", "comment_id").alias("answered_at"))
    )
    return (
        tickets.selectExpr("id AS ticket_id")
        .join(thread_stats, "ticket_id", "left")
        .join(first_responses, "ticket_id", "left")
        .fillna(0, ["merchant_turns", "agent_turns"])
        .select(
            "ticket_id",
            "merchant_turns",
            "agent_turns",
            "asked_at",
            "answered_at",
            floor(seconds_between("asked_at", "answered_at")).alias("response_seconds"),
            "last_speaker",
        )
    )


def summarize_outcomes(report: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute exact resolution-time quantiles and the share of good ratings per segment and normalized category."""
    group_keys = ["business_type", "category"]
    ticket_groups = technical_issues(report).select(
        "business_type", folded("category").alias("category"), "ticket_id"
    )
    outcomes = materialize(
        join_ticket_columns(
            ticket_groups.distinct(),
            with_resolution_hours(tickets),
            "hours",
            "satisfaction",
        )
    )
    return (
        outcomes.groupBy(*group_keys)
        .agg(
            count("*").alias("tickets"),
            count("hours").alias("solved_tickets"),
            expr("count_if(satisfaction IN ('good', 'bad')) AS rated_tickets"),
            expr("count_if(satisfaction = 'good') AS good"),
        )
        .join(
            exact_quantiles(
                outcomes, group_keys, "hours", {"median_hours": 0.5, "p90_hours": 0.9}
            ),
            group_keys,
            "left",
        )
        .selectExpr(
            *group_keys,
            "tickets",
            "solved_tickets",
            "median_hours",
            "p90_hours",
            "rated_tickets",
            "try_divide(good, rated_tickets) AS good_share",
        )
    )


def trace_followups(tickets: DataFrame) -> DataFrame:
    """Return each ticket's root ticket, its depth and the total number of tickets with that root.

    A parent must be an existing ticket with a lower id, which prevents cycles.
    """
    edges = tickets.filter("followup_of < id").selectExpr(
        "id AS node", "followup_of AS parent"
    )
    roots = find_chain_roots(
        edges.join(tickets.selectExpr("id AS parent"), "parent", "left_semi")
    )
    tickets_with_roots = tickets.join(
        roots.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(
        "id AS ticket_id",
        "coalesce(root, id) AS root_id",
        "coalesce(hops, 0) AS hops",
        "solved_at",
    )
    chain_stats = tickets_with_roots.groupBy("root_id").agg(
        count("*").alias("chain_size"),
        expr("count_if(solved_at IS NULL) AS chain_unsolved"),
    )
    return join_lookup(tickets_with_roots, chain_stats, ["root_id"]).drop("solved_at")


def first_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first agent response for each ticket."""
    return compute_first_response_times(
        *read_tables(spark, data_dir, "support_tickets", "ticket_comments")
    )


def resolution_and_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resolution time and merchant satisfaction by segment and issue category."""
    return summarize_outcomes(
        *read_tables(spark, data_dir, "issue_rows", "support_tickets")
    )


def followup_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each follow-up ticket back to its root ticket."""
    return trace_followups(read_table(spark, data_dir, "support_tickets"))
