"""Segment businesses into VIP, verified, previously verified and unverified."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, row_number, when

from ticketloom.functions.dates import iso_text, utc_midnight
from ticketloom.operators.orders import paid_orders, paid_volume
from ticketloom.operators.relational import broadcast_if_small
from ticketloom.settings import DEFAULT_RULES, SegmentRules
from ticketloom.sources.scratch import materialize

IS_VERIFIED = "verification_status = 'success' AND deleted_at IS NULL"

_SEGMENT_SQL = """
    CASE WHEN vip_rank IS NOT NULL THEN 'vip'
         WHEN deleted_at IS NOT NULL OR verification_status IS NULL THEN NULL
         WHEN verification_status = 'success' THEN 'verified'
         WHEN verification_first_success_at IS NOT NULL THEN 'previously_verified'
         ELSE 'unverified' END
"""
_VERIFIED_AT_SQL = """
    CASE type WHEN 'verified' THEN verification_success_at
              WHEN 'previously_verified' THEN verification_first_success_at END
"""


def rank_vips(
    orders: DataFrame, businesses: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top businesses by recent paid volume, including deleted ones, with their ``vip_rank``.

    Ties are broken by lowest id. Orders from unknown businesses are excluded before ranking.
    """
    return _top_businesses(
        paid_volume(paid_orders(orders, rules.recent_since)),
        businesses,
        rules.vip_count,
    )


def segment_businesses(
    orders: DataFrame, businesses: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per segmented business, with its ``type``, main email and recent paid order count.

    Non-VIP businesses must have a verification status and must not be deleted. ``total_amount_eur`` is populated
    only for VIPs, and ``verification_date`` only for verified and previously verified businesses.
    """
    volume = materialize(paid_volume(paid_orders(orders, rules.recent_since)))
    vips = _top_businesses(volume, businesses, rules.vip_count).select(
        "business_id", "vip_rank"
    )
    return (
        businesses.withColumnRenamed("entity_id", "business_id")
        .join(volume, "business_id", "left")
        .join(broadcast_if_small(vips, rules.vip_count), "business_id", "left")
        .withColumn("type", expr(_SEGMENT_SQL))
        .filter("type IS NOT NULL")
        .withColumn("verification_date", iso_text(expr(_VERIFIED_AT_SQL)))
        .selectExpr(
            "business_id",
            "type",
            "entity_email AS main_email",
            "coalesce(order_count, 0) AS order_count",
            "CASE type WHEN 'vip' THEN CAST(total_amount_eur AS double) END AS total_amount_eur",
            "verification_date",
        )
    )


def find_dormant_verified(
    orders: DataFrame, businesses: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return verified businesses that have no recent paid orders, with the date of their last paid order, if any."""
    last_paid = (
        paid_orders(orders)
        .groupBy("business_id")
        .agg(F.max("created_at").alias("last_paid_on"))
    )
    return (
        businesses.filter(IS_VERIFIED)
        .selectExpr(
            "entity_id AS business_id",
            "entity_email AS main_email",
            "verification_success_at AS verified_at",
        )
        .join(last_paid, "business_id", "left")
        .filter(f"last_paid_on IS NULL OR last_paid_on < DATE '{rules.recent_since}'")
    )


def warehouse_as_of(
    orders: DataFrame, businesses: DataFrame, as_of_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return a point-in-time snapshot of orders and businesses at the start of ``as_of_date`` (UTC).

    Later loads are excluded and later soft deletes are reverted. The warehouse keeps no verification history, so
    those columns retain their current values.
    """
    cutoff = utc_midnight(as_of_date)
    deleted_at = when(col("deleted_at") < cutoff, col("deleted_at"))
    return orders.filter(col("loaded_at") < cutoff), businesses.withColumn(
        "deleted_at", deleted_at
    )


def _top_businesses(volume: DataFrame, businesses: DataFrame, count: int) -> DataFrame:
    sort_order = [desc_nulls_last("total_amount_eur"), "business_id"]
    return (
        volume.join(
            businesses.selectExpr(
                "entity_id AS business_id", "entity_email AS main_email"
            ),
            "business_id",
        )
        .orderBy(*sort_order)
        .limit(count)
        .withColumn("vip_rank", row_number().over(Window.orderBy(*sort_order)))
        .selectExpr(
            "vip_rank",
            "business_id",
            "main_email",
            "order_count",
            "CAST(total_amount_eur AS double)",
        )
    )
