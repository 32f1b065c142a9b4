"""Helpers for building small inputs and comparing results."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from ticketloom.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


class Interrupted(Exception):
    """Raised to simulate a job interruption."""


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Those missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    sorted_df = selected_df.repartition(1).sortWithinPartitions(
        *(f"`{name}`" for name in selected_df.columns)
    )
    return [tuple(row.values()) for row in collect_dicts(sorted_df)]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def frame(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from space-separated column names and rows, inferring types from the values."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], inputs: list
) -> list:
    """Evaluate a column expression on each input and return the results in input order."""
    df = frame(spark, "place value", enumerate(inputs))
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("place", column_fn(df["value"]).alias("result"))
        )
    ]


def fold(text: str | None) -> str:
    return (text or "").strip().lower()


def analysis(
    summary: str = "A fault.", tags: Iterable[str] = ("login loop",), issues: int = 1
) -> str:
    """Build a complete synthetic extraction reply as JSON."""
    technical_issues = [
        {"category": "Other", "error_code": f"E{index}"} for index in range(issues)
    ]
    return json.dumps(
        {
            "summary": summary,
            "raw_discovery_tags": list(tags),
            "technical_issues": technical_issues,
        }
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def sort_rows(data: pa.Table) -> list[tuple[str, dict]]:
        sort_keys = (
            json.dumps(row, default=_to_comparable_string)
            for row in data.drop_columns(float_columns).to_pylist()
        )
        return sorted(
            zip(sort_keys, data.select(float_columns).to_pylist(), strict=True),
            key=lambda pair: pair[0],
        )

    for (actual_key, actual_floats), (expected_key, expected_floats) in zip(
        sort_rows(actual), sort_rows(expected)
    ):
        assert actual_key == expected_key
        for name, value in expected_floats.items():
            assert actual_floats[name] == (
                None if value is None else pytest.approx(value, rel=1e-12)
            ), (name, actual_key)
    assert actual.num_rows == expected.num_rows


def _to_comparable_string(value) -> str:
    return str(value.astimezone(timezone.utc) if isinstance(value, datetime) else value)
