"""Input table readers with schema validation."""

import re

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.filesystem import Folder
from ticketloom.sources.schemas import TABLE_SCHEMAS

CATALOG_PREFIX = "catalog:"

# Maps an expected type to a regex matching the other types that can be cast to it losslessly.
_COMPATIBLE_TYPE_PATTERNS = {
    "bigint": "tinyint|smallint|int",
    "int": "tinyint|smallint",
    "decimal(18,2)": r"decimal\((\d|1[0-6]),[0-2]\)",
    "timestamp": "timestamp_ntz",
}


class SchemaMismatch(ValueError):
    """Raised when an input column is missing or its type is incompatible with the expected schema."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the named table's schema, or raise ``SchemaMismatch`` listing all errors."""
    expected = TABLE_SCHEMAS[name]
    actual = dict(df.dtypes)
    if list(actual.items()) == list(expected.items()):
        return df
    errors = [
        f"{column} should be {data_type} but is {actual.get(column, 'missing')}"
        for column, data_type in expected.items()
        if column not in actual or not _is_compatible_type(actual[column], data_type)
    ]
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            _cast_expr(column, actual[column], data_type)
            for column, data_type in expected.items()
        )
    )


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or the catalog table if ``data_dir`` is ``catalog:<database>``."""
    location = str(data_dir)
    if location.startswith(CATALOG_PREFIX):
        return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its schema."""
    return conform_to_schema(open_table(spark, data_dir, name), name)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    location = str(data_dir)
    if location.startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(
            f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
        )
    return Folder(spark, f"{location}/{name}.parquet").exists()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables up front so that a job fails fast on a missing table or schema mismatch."""
    return [read_table(spark, data_dir, name) for name in names]


def _is_compatible_type(actual: str, expected: str) -> bool:
    return (
        actual == expected
        or re.fullmatch(_COMPATIBLE_TYPE_PATTERNS.get(expected, ""), actual) is not None
    )


def _cast_expr(column: str, source_type: str, target_type: str) -> str:
    """Build a SQL cast, interpreting ``timestamp_ntz`` values as UTC rather than in the session time zone."""
    value = f"string({column}) || 'Z'" if source_type == "timestamp_ntz" else column
    return f"CAST({value} AS {target_type}) AS {column}"
