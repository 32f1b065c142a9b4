"""Running totals of paid volume and model errors over streams with at-least-once delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from ticketloom.functions.dates import utc_day
from ticketloom.functions.numbers import sum_euros
from ticketloom.operators.orders import paid_orders
from ticketloom.sources.store import open_store
from ticketloom.streaming.job import DeduplicatedTotalsJob


class PaidVolumeStream(DeduplicatedTotalsJob):
    """Tracks monthly paid order count and exact volume per business. Each order counts once, in its creation month."""

    feeds = ("fct_orders",)
    dataset = "volume"
    keys = ("business_id", "month_start")
    identity = ("month_start", "order_id")

    def events(self, rows: DataFrame) -> DataFrame:
        return (
            paid_orders(rows)
            .withColumn("month_start", trunc("created_at", "month"))
            .drop("created_at")
        )

    def contributions(self, events_df: DataFrame) -> DataFrame:
        return events_df.filter("is_new").selectExpr(
            *self.keys, "1 AS paid_orders", "pay_amount_eur AS volume_eur"
        )

    def sums(self) -> list[Column]:
        return [
            F.sum("paid_orders").alias("paid_orders"),
            sum_euros(F.sum("volume_eur")).alias("volume_eur"),
        ]


class ModelErrorStream(DeduplicatedTotalsJob):
    """Tracks calls, rate limits and failures per provider over 6-hour windows that slide every 3 hours."""

    feeds = ("model_calls",)
    dataset = "windows"
    keys = ("provider", "window_start")
    identity = ("call_day", "call_id")

    def events(self, rows: DataFrame) -> DataFrame:
        calls_df = rows.select(
            "call_id", "provider", "called_at", "http_status", "latency_ms"
        )
        return calls_df.withColumn("call_day", utc_day("called_at"))

    def contributions(self, events_df: DataFrame) -> DataFrame:
        return events_df.filter("is_new").selectExpr(
            "provider",
            "window(called_at, '6 hours', '3 hours').start AS window_start",
            "1 AS calls",
            "int(http_status <=> 429) AS rate_limited",
            "int(http_status IS DISTINCT FROM 200) AS failed_calls",
            "latency_ms AS max_latency_ms",
        )

    def sums(self) -> list[Column]:
        return [
            *(
                F.sum(name).alias(name)
                for name in ("calls", "rate_limited", "failed_calls")
            ),
            (F.sum("failed_calls") / F.sum("calls")).alias("failure_rate"),
            F.max("max_latency_ms").alias("max_latency_ms"),
        ]


def stream_paid_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly paid volume per business from an order stream with duplicate and late records."""
    return PaidVolumeStream(open_store(spark, None, "paid_volume")).backfill(data_dir)


def stream_model_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate limit and failure metrics per model provider over sliding windows."""
    return ModelErrorStream(open_store(spark, None, "model_errors")).backfill(data_dir)
