"""Approximate aggregations using mergeable sketches whose size is fixed regardless of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    lit,
    percentile_approx,
    spark_partition_id,
)

from ticketloom.functions.dates import utc_day
from ticketloom.operators.issues import component_issues, explode_raw_tags
from ticketloom.operators.orders import distinct_paid_orders
from ticketloom.settings import DEFAULT_RULES, SegmentRules
from ticketloom.sources.store import open_store
from ticketloom.sources.tables import read_table

# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# With this many counters, a count is overestimated by at most 0.022% of all occurrences.
TRACKED_TAGS = 10_000
# Partial sketches are first merged into this many buckets so that no single task has to read all of them.
MERGE_BUCKETS = 64


def sketch_businesses(report: DataFrame) -> DataFrame:
    """Compute the issue count and a mergeable HLL ``sketch`` of business ids per component and month (``period``)."""
    month = left(utc_day("analysed_at").cast("string"), lit(len("yyyy-mm")))
    return (
        component_issues(report)
        .filter("business_id IS NOT NULL")
        .groupBy("component", month.alias("period"))
        .agg(
            count("*").alias("issue_count"),
            hll_sketch_agg("business_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_businesses(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct ``businesses`` per component, both monthly and overall (period 'all')."""
    return (
        sketches.withColumn("period", expr("explode(array(period, 'all'))"))
        .groupBy("component", "period")
        .agg(
            F.sum("issue_count").alias("issue_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("businesses"),
        )
    )


def estimate_order_values(
    orders: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Count recent paid orders with a non-null amount per business and estimate the p50, p90 and p99 amounts."""
    return (
        distinct_paid_orders(
            orders.filter("pay_amount_eur IS NOT NULL"), rules.recent_since
        )
        .groupBy("business_id")
        .agg(
            count("*").alias("order_count"),
            percentile_approx(
                "pay_amount_eur", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("amounts"),
        )
        .selectExpr(
            "business_id",
            "order_count",
            "amounts[0] AS p50_eur",
            "amounts[1] AS p90_eur",
            "amounts[2] AS p99_eur",
        )
    )


def estimate_frequent_tags(report: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find raw tags with at least ``min_share`` of a segment's occurrences, without shuffling all distinct tags.

    Counts are never underestimated, so there are no false negatives.
    """
    return (
        explode_raw_tags(report)
        .withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("business_type", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(raw_tag, {TRACKED_TAGS}) AS sketch"),
            count("*").alias("seen"),
        )
        .groupBy("business_type")
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_TAGS}) AS sketch"),
            F.sum("seen").alias("seen"),
        )
        .selectExpr(
            "business_type",
            f"inline(approx_top_k_estimate(sketch, {TRACKED_TAGS}))",
            "seen",
        )
        .filter(f"count >= seen * {min_share}")
        .toDF("business_type", "raw_tag", "occurrences", "total_occurrences")
    )


def approx_affected_businesses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate affected merchants per component. Monthly sketches are stored for merging over any period."""
    with open_store(spark, output_dir, "affected_businesses").commit(
        "sketches"
    ) as commit:
        commit.overwrite(
            "sketches", sketch_businesses(read_table(spark, data_dir, "issue_rows"))
        )
    return estimate_businesses(commit.written("sketches"))


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate order value quantiles per merchant to gauge the cost of a failed payment."""
    return estimate_order_values(read_table(spark, data_dir, "fct_orders"), rules)


def approx_frequent_raw_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent raw tags per segment."""
    return estimate_frequent_tags(read_table(spark, data_dir, "issue_rows"))
