"""Issue recurrence, breakdowns by segment and component, tag co-occurrence and fix prioritization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
)

from ticketloom.functions.dates import SECONDS_PER_DAY, seconds_between
from ticketloom.functions.labels import standard_category
from ticketloom.functions.text import folded, has_text
from ticketloom.operators.issues import (
    component_issues,
    component_reports,
    filter_taggable_rows,
    technical_issues,
)
from ticketloom.operators.ordering import number_rows
from ticketloom.operators.relational import join_lookup, top_n_per_group
from ticketloom.operators.taxonomy import ticket_tags
from ticketloom.sources.scratch import materialize_with_metrics
from ticketloom.sources.tables import read_table, read_tables

_GRAIN = """
    CASE WHEN category IS NULL THEN IF(business_type IS NULL, 'total', 'segment')
         ELSE IF(business_type IS NULL, 'category', 'cell') END
"""


def rows_by_tag(report: DataFrame, tagged_tickets: DataFrame) -> DataFrame:
    """Explode tickets with raw tags into one row per ticket, business, segment and ``tag_name``."""
    ticket_businesses = (
        filter_taggable_rows(report)
        .groupBy("ticket_id", "business_id", "business_type")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("analysed_at", "business_order_count")
            )
        )
    )
    return join_lookup(ticket_businesses, tagged_tickets, ["ticket_id"]).withColumn(
        "tag_name", explode("tags")
    )


def count_recurrences(tag_rows: DataFrame) -> DataFrame:
    """Count tickets, businesses and businesses with more than one ticket, per tag and segment."""
    # A ticket can belong to multiple businesses, so count distinct tickets both per business and overall.
    group_keys = ["tag_name", "business_type"]
    counts = tag_rows.groupingSets(
        [group_keys, [*group_keys, "business_id"]], *group_keys, "business_id"
    ).agg(
        count_distinct("ticket_id").alias("tickets"),
        F.max("analysed_at").alias("seen_at"),
    )
    return counts.groupBy(*group_keys).agg(
        F.max("tickets").alias("tickets"),
        count("business_id").alias("businesses"),
        expr("count_if(business_id IS NOT NULL AND tickets > 1) AS repeat_businesses"),
        F.max("seen_at").alias("last_seen_at"),
    )


def rank_tags(tag_rows: DataFrame) -> DataFrame:
    """Rank tags by affected VIP count, then by total orders of affected businesses, counting each business once."""
    # The window is unpartitioned, but its input is only one row per taxonomy tag.
    priority_window = Window.orderBy(
        desc("vip_businesses"), desc("affected_orders"), "tag_name"
    )
    return (
        tag_rows.filter("business_id IS NOT NULL")
        .groupBy("tag_name", "business_id")
        .agg(
            expr("bool_or(business_type = 'vip') AS is_vip"),
            F.max("business_order_count").alias("orders"),
        )
        .groupBy("tag_name")
        .agg(
            count_if("is_vip").alias("vip_businesses"),
            count("*").alias("businesses"),
            expr("sum(coalesce(orders, 0)) AS affected_orders"),
        )
        .select(row_number().over(priority_window).alias("priority_rank"), "*")
    )


def cube_categories_by_segment(report: DataFrame) -> DataFrame:
    """Count issues, tickets and businesses by category and segment; ``grain`` marks subtotals and the grand total."""
    return (
        technical_issues(report)
        .withColumn(
            "category", coalesce(standard_category("category"), lit("Unrecognized"))
        )
        .cube("category", "business_type")
        .agg(
            count("*").alias("issue_count"),
            count_distinct("ticket_id").alias("tickets"),
            count_distinct("business_id").alias("businesses"),
        )
        .selectExpr(f"{_GRAIN} AS grain", "*")
    )


def rank_error_codes(report: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each component's most reported error codes, with their share of its tickets that have an error code."""
    error_rows = (
        component_issues(report)
        .filter(has_text("error_code"))
        .withColumn("error_code", folded("error_code"))
    )
    code_counts = error_rows.groupBy("component", "error_code").agg(
        count_distinct("ticket_id").alias("tickets"),
        count_distinct("business_id").alias("businesses"),
    )
    totals = error_rows.groupBy("component").agg(
        count_distinct("ticket_id").alias("total")
    )
    return (
        top_n_per_group(
            code_counts,
            ["component"],
            [desc("tickets"), "error_code"],
            top_n,
            "code_rank",
        )
        .join(totals, "component")
        .selectExpr(
            "component",
            "code_rank",
            "error_code",
            "tickets",
            "businesses",
            "tickets / total AS share",
        )
    )


def compute_tag_cooccurrence(tagged_tickets: DataFrame) -> DataFrame:
    """Compute the ticket count and ``lift`` for each pair of tags that co-occur on a ticket.

    Tickets are pre-aggregated by tag set, so pairs are generated once per set and are bounded by the taxonomy.
    """
    tag_set_counts, metrics = materialize_with_metrics(
        tagged_tickets.groupBy("tags").agg(count("*").alias("tickets")),
        {"tickets": "coalesce(sum(tickets), 0)"},
    )
    exploded_tags = tag_set_counts.selectExpr("*", "posexplode(tags) AS (place, tag_a)")
    tag_counts = exploded_tags.groupBy("tag_a").agg(F.sum("tickets").alias("tickets_a"))
    return (
        exploded_tags.selectExpr(
            "tag_a", "explode(slice(tags, place + 2, size(tags))) AS tag_b", "tickets"
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("tickets").alias("tickets"))
        .join(tag_counts, "tag_a")
        .join(tag_counts.toDF("tag_b", "tickets_b"), "tag_b")
        .selectExpr(
            "tag_a",
            "tag_b",
            "tickets",
            "tickets_a",
            "tickets_b",
            f"double(tickets) * {metrics['tickets']} / (double(tickets_a) * tickets_b) AS lift",
        )
    )


def sequence_reports(
    report: DataFrame, tickets: DataFrame, repeat_days: int = 30
) -> DataFrame:
    """Number tickets chronologically per business and component, with the time since the previous ticket."""
    numbered = number_rows(
        component_reports(
            component_issues(report).filter("business_id IS NOT NULL"), tickets
        ),
        keys=["business_id", "component"],
        order=["created_at", "ticket_id"],
        name="occurrence_no",
        previous=["ticket_id", "created_at"],
    )
    return numbered.withColumn(
        "gap_seconds", floor(seconds_between("previous_created_at", "created_at"))
    ).selectExpr(
        "business_id",
        "component",
        "ticket_id",
        "occurrence_no",
        "previous_ticket_id",
        "gap_seconds",
        f"coalesce(gap_seconds <= {repeat_days * SECONDS_PER_DAY}, false) AS is_repeat",
    )


def recurring_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often standardized issues recur in each customer segment."""
    return count_recurrences(_read_rows_by_tag(spark, data_dir))


def prioritize_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank standardized issues by the business impact of fixing them."""
    return rank_tags(_read_rows_by_tag(spark, data_dir))


def category_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issue totals by category and customer segment."""
    return cube_categories_by_segment(read_table(spark, data_dir, "issue_rows"))


def error_code_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most reported error codes for each platform component."""
    return rank_error_codes(read_table(spark, data_dir, "issue_rows"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standardized issues that co-occur on a ticket, which suggests a common root cause."""
    return compute_tag_cooccurrence(
        ticket_tags(*read_tables(spark, data_dir, "model_calls", "issue_taxonomy"))
    )


def repeat_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a merchant's repeat tickets for the same component and report the time between them."""
    return sequence_reports(
        *read_tables(spark, data_dir, "issue_rows", "support_tickets")
    )


def _read_rows_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    report, calls, taxonomy = read_tables(
        spark, data_dir, "issue_rows", "model_calls", "issue_taxonomy"
    )
    return rows_by_tag(report, ticket_tags(calls, taxonomy))
