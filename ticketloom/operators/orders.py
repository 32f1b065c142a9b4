"""Filters and aggregations over the orders table, shared across jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ticketloom.operators.relational import (
    materialize_and_broadcast_if_small,
    join_lookup,
)

IS_PAID = "status <=> 'paid'"


def paid_orders(orders: DataFrame, since: date | None = None) -> DataFrame:
    """Return orders with status exactly 'paid', created on or after ``since`` if given.

    Rows with a null ``created_at`` or ``entity_id`` are dropped. Duplicates are kept.
    """
    date_filter = (
        "created_at IS NOT NULL" if since is None else f"created_at >= DATE '{since}'"
    )
    return orders.filter(
        f"{IS_PAID} AND {date_filter} AND entity_id IS NOT NULL"
    ).selectExpr("order_id", "entity_id AS business_id", "created_at", "pay_amount_eur")


def distinct_paid_orders(orders: DataFrame, since: date | None = None) -> DataFrame:
    """Return ``paid_orders`` deduplicated by ``order_id``."""
    return paid_orders(orders, since).dropDuplicates(["order_id"])


def filter_orders_by_business(orders: DataFrame, businesses: DataFrame) -> DataFrame:
    """Keep the orders of the given ``businesses``. A small ID set is broadcast to avoid shuffling the other orders."""
    business_ids = materialize_and_broadcast_if_small(
        businesses.selectExpr("business_id AS entity_id").distinct()
    )
    return join_lookup(orders, business_ids, ["entity_id"], "left_semi")


def paid_volume(paid_df: DataFrame) -> DataFrame:
    """Compute ``order_count`` and exact ``total_amount_eur`` per business. Null amounts are counted but not summed."""
    return paid_df.groupBy("business_id").agg(
        count("*").alias("order_count"),
        F.sum("pay_amount_eur").alias("total_amount_eur"),
    )
