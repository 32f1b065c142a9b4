"""Skew-resistant join and selection helpers."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, date_add, explode, expr

from ticketloom.functions import ColumnOrName
from ticketloom.functions.json_values import string_array
from ticketloom.sources.scratch import materialize_with_metrics

BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if the row count upper bound ``at_most`` is within the limit. Assumes narrow rows."""
    return broadcast(rows) if at_most <= BROADCAST_ROW_LIMIT else rows


def materialize_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame and add a broadcast hint if its size is within the byte limit."""
    rows, metrics = materialize_with_metrics(
        rows, {"bytes": "coalesce(sum(octet_length(to_json(struct(*)))), 0)"}
    )
    return broadcast(rows) if metrics["bytes"] <= BROADCAST_BYTE_LIMIT else rows


def in_full_tasks(
    rows: DataFrame, at_most: int, rows_per_task: int = 250_000
) -> DataFrame:
    """Coalesce to ``at_most / rows_per_task`` partitions or the default parallelism, whichever is larger.

    In iterative jobs the data shrinks with each iteration, but would otherwise keep its input's partition count.
    """
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(at_most / rows_per_task),
        )
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join to ``lookup`` so that adaptive query execution (AQE) can always split a hot key in ``rows``.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on
    their partitioning. That fails if ``lookup`` was just aggregated by the join keys, or the result is about to be.
    A null-safe comparison uses a different partitioning, so both conditions hold. Null keys never match.

    Spark measures skew in compressed bytes, and exact duplicates compress to almost nothing. Deduplicate or
    aggregate them first.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup.dropna(subset=keys).withColumnsRenamed(key_aliases), condition, how
    ).drop(*key_aliases.values())


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the column named by ``rank``.

    Spark limits each group to ``count`` rows per task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(f"{rank} <= {count}")


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With a plain ``withColumn``, Catalyst inlines the expression into every filter that references the column.
    """
    return rows.withColumn(name, explode(array(expression)))


def constant_rows(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Create one row per value, so that reports can include categories with no data."""
    return spark.range(1, numPartitions=1).select(
        explode(string_array(values)).alias(name)
    )


def fill_calendar(
    counts: DataFrame, key: str, values: Sequence[str], day: str, step_days: int = 1
) -> DataFrame:
    """Zero-fill missing dates so that each of ``values`` has a row every ``step_days`` across the date range."""
    offsets_sql = (
        f"explode(sequence(0, datediff(last_day, first_day), {step_days})) AS days"
    )
    calendar = (
        counts.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .selectExpr("first_day", offsets_sql)
        .select(
            explode(string_array(values)).alias(key),
            date_add("first_day", "days").alias(day),
        )
    )
    return calendar.join(counts, [key, day], "left").fillna(0)
