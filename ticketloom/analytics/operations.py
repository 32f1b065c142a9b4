"""Operational reports for the pipeline: run cost estimates, provider performance and tickets needing manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, expr, lit, zeroifnull

from ticketloom.functions.dates import utc_day
from ticketloom.functions.emails import email_domain
from ticketloom.functions.text import folded
from ticketloom.operators.contacts import (
    attribute_tickets,
    resolve_email_owners,
    build_segments_and_contacts,
)
from ticketloom.operators.issues import flag_redundant_rows, technical_issues
from ticketloom.operators.listings import deduplicate_listings, listed_tickets
from ticketloom.operators.ordering import exact_quantiles
from ticketloom.operators.relational import broadcast_if_small, join_lookup
from ticketloom.operators.replies import mark_readable
from ticketloom.operators.segments import rank_vips
from ticketloom.operators.transcripts import add_transcript_lengths
from ticketloom.settings import DEFAULT_POLICY, DEFAULT_RULES, CallPolicy, SegmentRules
from ticketloom.sources.schemas import WAREHOUSE_TABLES
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import read_table, read_tables


def estimate_pending_work(
    listed: DataFrame,
    comments: DataFrame,
    report: DataFrame,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate requests, transcript size and rate-limit delay per segment for listed tickets not yet in the report."""
    pending = materialize(
        join_lookup(
            listed, report.select("ticket_id").distinct(), ["ticket_id"], "left_anti"
        )
    )
    return (
        add_transcript_lengths(pending, comments)
        .groupBy("business_type")
        .agg(
            count("*").alias("requests"),
            expr("count_if(characters = 0) AS empty_transcripts"),
            F.sum("characters").alias("characters"),
            F.max("characters").alias("longest_transcript"),
            expr(
                f"count(*) * {policy.pause_seconds}D / {policy.concurrency} AS pause_seconds"
            ),
        )
    )


def score_providers(calls: DataFrame) -> DataFrame:
    """Compute the parseable share, rate-limited share and latency of distinct calls per provider and stage."""
    group_keys = ["provider", "stage"]
    outcomes = mark_readable(calls).select(
        "call_id", *group_keys, "http_status", "latency_ms", "readable"
    )
    outcomes = materialize(outcomes.distinct())
    latencies = exact_quantiles(
        outcomes,
        group_keys,
        "latency_ms",
        {"median_latency_ms": 0.5, "p95_latency_ms": 0.95},
    )
    return (
        outcomes.groupBy(*group_keys)
        .agg(
            count("*").alias("calls"),
            expr("count_if(readable) / count(*) AS readable_share"),
            expr("count_if(http_status = 429) / count(*) AS rate_limited_share"),
        )
        .join(latencies, group_keys, "left")
    )


def find_unowned_domains(tickets: DataFrame, owners: DataFrame) -> DataFrame:
    """Group unmatched requesters by normalized email domain, suggesting a business if only one uses the domain."""
    unmatched_domains = (
        attribute_tickets(tickets, owners)
        .filter("business_id IS NULL")
        .select(folded("requester_email").alias("email"))
        .groupBy(email_domain("email").alias("domain"))
        .agg(count("*").alias("tickets"), count_distinct("email").alias("requesters"))
        .filter("domain != ''")
    )
    business_domains = owners.groupBy(email_domain("email").alias("domain")).agg(
        count_distinct("business_id").alias("businesses"),
        F.min("business_id").alias("business_id"),
    )
    return unmatched_domains.join(business_domains, "domain", "left").selectExpr(
        "domain",
        "tickets",
        "requesters",
        "coalesce(businesses, 0) AS businesses",
        "IF(businesses = 1, business_id, NULL) AS likely_business_id",
    )


def find_open_vip_tickets(
    vips: DataFrame,
    tickets: DataFrame,
    metadata: DataFrame,
    report: DataFrame,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Return current VIPs' unsolved tickets with their age and open issue count, regardless of the listed segment.

    Only each ticket's latest analysis is used, and duplicate issues are counted once.
    """
    vips = broadcast_if_small(vips.select("business_id", "vip_rank"), rules.vip_count)
    unsolved = tickets.filter("solved_at IS NULL").selectExpr(
        "id AS ticket_id", "priority", "created_at"
    )
    latest_rows = flag_redundant_rows(
        report.join(unsolved, "ticket_id", "left_semi")
    ).filter("reason IS NULL")
    open_issue_counts = (
        technical_issues(latest_rows).filter("unresolved").groupBy("ticket_id").count()
    )
    return (
        deduplicate_listings(metadata)
        .join(vips, "business_id")
        .join(unsolved, "ticket_id")
        .join(open_issue_counts, "ticket_id", "left")
        .select(
            "vip_rank",
            "business_id",
            "ticket_id",
            "priority",
            datediff(lit(rules.as_of), utc_day("created_at")).alias("days_open"),
            zeroifnull("count").alias("unresolved_issues"),
        )
    )


def extraction_run_estimate(
    spark: SparkSession, data_dir: str, *, policy: CallPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the workload of the next extraction run without making any billable model calls."""
    tickets, metadata, comments, report = read_tables(
        spark,
        data_dir,
        "support_tickets",
        "ticket_metadata",
        "ticket_comments",
        "issue_rows",
    )
    return estimate_pending_work(
        listed_tickets(tickets, metadata), comments, report, policy
    )


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's reliability and latency, to help choose one for each stage."""
    return score_providers(read_table(spark, data_dir, "model_calls"))


def unowned_ticket_domains(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Report the requester domains of tickets no stage processes, and the business likely missing those contacts."""
    *warehouse_tables, tickets = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES, "support_tickets"
    )
    owners = resolve_email_owners(
        *build_segments_and_contacts(*warehouse_tables, rules)
    )
    return find_unowned_domains(tickets, materialize(owners))


def vip_ticket_watchlist(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Report the unsolved tickets of VIP merchants."""
    orders, businesses, tickets, metadata, report = read_tables(
        spark,
        data_dir,
        "fct_orders",
        "dim_businesses",
        "support_tickets",
        "ticket_metadata",
        "issue_rows",
    )
    return find_open_vip_tickets(
        rank_vips(orders, businesses, rules), tickets, metadata, report, rules
    )
