"""Export the ticket lists as JSON, preserving the inferred types of undeclared columns."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from ticketloom.operators.column_types import (
    VALUE_TYPES,
    SegmentTypes,
    infer_types,
    quoted,
)
from ticketloom.operators.listings import deduplicate_listings
from ticketloom.plans.transcripts import load_ticket_lists
from ticketloom.sources.segment_files import read_typed_segments, write_transcripts
from ticketloom.sources.store import JobResult, Store

_VALUE_SCHEMA = (
    "ticket_id bigint, column_name string, business_type string, value_type string, "
    + ", ".join(
        f"{value_type}_value {sql_type}" for value_type, sql_type in VALUE_TYPES.items()
    )
)


def publish_typed_listings(lists_dir: str, store: Store) -> JobResult:
    """Overwrite ``listings`` with one JSON listing per ticket, partitioned by segment, and report ``column_types``.

    Returns the output read back in long format: one row per listing and extra column, with a value column per type.
    """
    ticket_lists = load_ticket_lists(store.spark, lists_dir)
    types = infer_types(ticket_lists.rows)
    with store.commit("listings") as commit:
        path = commit.overwrite(
            "listings",
            deduplicate_listings(ticket_lists.rows),
            partial(write_transcripts, types=types),
        )
        commit.figures.update(lists=ticket_lists.figures, column_types=types)
    return JobResult(_values(store.spark, path, types), commit.figures)


def _values(spark: SparkSession, path: str, types: SegmentTypes) -> DataFrame:
    def build_value_struct(segment: str, column: str, dtype: str) -> Column:
        value = col(quoted(column))
        typed = (
            value if name == dtype else lit(None).cast(sql_type)
            for name, sql_type in VALUE_TYPES.items()
        )
        fields = (
            col("Id"),
            lit(column),
            lit(segment),
            when(value.isNull(), "null").otherwise(dtype),
            *typed,
        )
        return struct(*fields).cast(f"struct<{_VALUE_SCHEMA}>")

    unpivoted_dfs = (
        df.select(
            inline(
                array(
                    *(
                        build_value_struct(segment, *entry)
                        for entry in types[segment].items()
                    )
                )
            )
        )
        for segment, df in read_typed_segments(spark, path, types).items()
    )
    return reduce(
        DataFrame.union, unpivoted_dfs, spark.createDataFrame([], _VALUE_SCHEMA)
    )
