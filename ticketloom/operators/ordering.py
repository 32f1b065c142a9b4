"""Row numbers, running totals and quantiles over groups of any size.

A window function sends a whole group to one task. To avoid that skew, rows are range-partitioned by sort order and
each partition is processed independently. Groups that span partitions get carryover values from the earlier ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ticketloom.operators.relational import broadcast_if_small, join_lookup
from ticketloom.sources.scratch import materialize_with_metrics


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lag columns per group in ascending ``order``, which must be unique within a group.

    ``totals`` maps new columns to integer SQL expressions, summed up to and including each row. For each column in
    ``previous``, a ``previous_<name>`` column holds the preceding row's value.
    """
    # Range boundaries are sampled, so materialize to give both branches of the plan the same partitioning.
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned, metrics = materialize_with_metrics(
        partitioned, {"cuts": "coalesce(max(_slice), 0)"}
    )
    carryovers = broadcast_if_small(
        _partition_carryovers(partitioned, keys, order, totals, previous),
        metrics["cuts"],
    )

    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_columns = {
        name: F.expr(f"sum({expr})").over(running_window)
        + zeroifnull(f"_before.{name}")
        for name, expr in totals.items()
    }
    for name in previous:
        is_first_row = row_number().over(window) == 1
        carryover_value = when(is_first_row, col(f"_before.{name}"))
        new_columns[f"previous_{name}"] = carryover_value.otherwise(
            lag(name).over(window)
        )
    return (
        partitioned.withColumn("_run", struct(*keys, "_slice"))
        .join(carryovers, "_run", "left")
        .withColumns(new_columns)
        .drop("_run", "_slice", "_before")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1, as ``row_number`` would."""
    return scan_in_order(df, keys, order, {name: "1"}, previous).withColumn(
        name, F.expr(f"CAST({name} AS int)")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's quantiles over non-null values, with linear interpolation. Keys must not be null.

    Unlike ``percentile``, this never holds a group's values in one task's memory.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    ranked = scan_in_order(counts, keys, [value_col], {"_end": "_copies"})
    with_group_size = join_lookup(
        ranked, ranked.groupBy(*keys).agg(F.sum("_copies").alias("_size")), keys
    )

    def value_at_sql(index: str) -> str:
        return f"max({value_col}) FILTER (WHERE {index} BETWEEN _end - _copies AND _end - 1)"

    def quantile_sql(q: float) -> str:
        position = f"{q}D * (_size - 1)"
        lower = value_at_sql(f"floor({position})")
        upper = value_at_sql(f"ceil({position})")
        weight = f"max({position} - floor({position}))"
        return f"{lower} * (1 - {weight}) + {upper} * {weight}"

    return with_group_size.groupBy(*keys).agg(
        *(F.expr(f"{quantile_sql(q)} AS {name}") for name, q in quantiles.items())
    )


def _partition_carryovers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute the totals and last values that each group carries into a partition from earlier partitions.

    Only one group can span a partition boundary, so the result has at most one row per boundary.
    """
    partials = df.groupBy(*keys, "_slice").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()),
        *(max_by(name, struct(*order)).alias(name) for name in previous),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(lag(name).over(window).alias(name) for name in previous),
    )
    return (
        partials.withColumns(
            {
                "_run": struct(*keys, "_slice"),
                "_before": carryover,
                "_nth": row_number().over(window),
            }
        )
        .filter("_nth > 1")
        .select("_run", "_before")
    )
