"""Business directory reports: VIP rankings, contacts and segment sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from ticketloom.operators.contacts import (
    domain_contacts,
    role_contacts,
    build_segments_and_contacts,
)
from ticketloom.operators.ordering import number_rows
from ticketloom.operators.relational import constant_rows
from ticketloom.operators.segments import (
    find_dormant_verified,
    rank_vips,
    segment_businesses,
)
from ticketloom.settings import DEFAULT_RULES, SegmentRules
from ticketloom.sources.schemas import WAREHOUSE_TABLES
from ticketloom.sources.scratch import materialize
from ticketloom.sources.store import open_store
from ticketloom.sources.tables import read_tables
from ticketloom.vocabulary import SEGMENTS


def number_role_contacts(
    segments: DataFrame, users: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Number the ``role_contacts`` rows within each business, ordered by role (nulls first) and then user ID."""
    # The extra ID breaks ties between duplicate memberships, so they can also be distributed across tasks.
    contacts = role_contacts(
        segments, users, memberships.withColumn("copy", monotonically_increasing_id())
    )
    return number_rows(
        contacts, ["business_id"], ["roles", "user_id", "copy"], "contact_no"
    ).select(
        "business_id",
        "contact_no",
        "business_type",
        "roles",
        "user_id",
        "user_email",
        "business_email",
    )


def summarize_segments(segments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count businesses, businesses without orders, orders and contact emails per segment.

    The result includes empty segments and a 'total' row.
    """
    metric_columns = ("businesses", "without_orders", "order_count", "emails")
    contributions = (
        constant_rows(segments.sparkSession, "segment", SEGMENTS)
        .selectExpr("segment", *(f"0L AS {name}" for name in metric_columns))
        .union(
            segments.selectExpr("type", "1", "int(order_count = 0)", "order_count", "0")
        )
        .union(contacts.selectExpr("business_type", "0", "0", "0", "copies"))
    )
    return (
        contributions.rollup("segment")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .selectExpr(
            "coalesce(segment, 'total') AS business_type",
            *metric_columns,
            "coalesce(try_divide(emails, businesses), 0D) AS mean_emails",
        )
    )


def vip_ranking(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top businesses ranked by recent paid volume."""
    return rank_vips(
        *read_tables(spark, data_dir, "fct_orders", "dim_businesses"), rules
    )


def business_role_contacts(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return the contacts and their roles for each VIP, verified and previously verified business."""
    orders, businesses, users, memberships = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES
    )
    return number_role_contacts(
        segment_businesses(orders, businesses, rules), users, memberships
    )


def vip_domain_contacts(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return active users on each VIP's email domain, flagging those who are already role contacts."""
    orders, businesses, users, memberships = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES
    )
    return domain_contacts(
        materialize(rank_vips(orders, businesses, rules)), users, memberships, rules
    )


def segment_statistics(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return one summary row per segment plus a total. VIPs count only as VIPs, so segments sum to the total."""
    return summarize_segments(
        *build_segments_and_contacts(
            *read_tables(spark, data_dir, *WAREHOUSE_TABLES), rules
        )
    )


def dormant_verified_businesses(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SegmentRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the verified businesses with no recent paid orders. The commit records the row count."""
    dormant = find_dormant_verified(
        *read_tables(spark, data_dir, "fct_orders", "dim_businesses"), rules
    )
    with open_store(spark, output_dir, "dormant_businesses").commit("list") as commit:
        commit.overwrite("dormant", dormant)
    return commit.written("dormant")
