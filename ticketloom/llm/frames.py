"""Shared DataFrame helpers for the corpus operators."""

import uuid
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ticketloom.operators.relational import with_column_evaluated_once

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> list[Column]:
    """Return the expressions that compute a document's ``DOCUMENT_KEY`` columns."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given deterministic fold. Documents with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def indexes(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any columns with the same names."""
    tmp_col = temp_column_name()
    df = with_column_evaluated_once(df, tmp_col, struct_expr)
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results`` to ``docs`` on ``DOCUMENT_KEY`` as a struct column, which is null for unmatched documents.

    Returns the joined DataFrame and the name of the struct column.
    """
    result_col = temp_column_name()
    join_condition = [
        expr.eqNullSafe(col(result_col)[key])
        for key, expr in zip(DOCUMENT_KEY, document_key())
    ]
    return (
        docs.join(results.select(struct("*").alias(result_col)), join_condition, how),
        result_col,
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting by ``spread_by`` to spread keys across partitions.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys are not copied needlessly.
    ``df`` is read twice.
    """
    salt_col = temp_column_name()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(salt_col, pmod(xxhash64(spread_by), lit(num_partitions)))
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def sample_training_rows(
    df: DataFrame, column: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of distinct training rows, with at most ``max_bytes`` in the text ``column``.

    Rows whose text exceeds one eighth of ``max_bytes`` are never sampled.
    """
    row_hash = xxhash64(*df.columns).alias("draw")
    size = octet_length(column).alias("size")
    eligible = df.filter(size <= max_bytes // 8)
    sample = (
        eligible.select(row_hash, size)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    hashes = [
        row.draw
        for row, total in zip(sample, accumulate(row.size for row in sample))
        if total <= max_bytes
    ]
    return eligible.filter(row_hash <= hashes[-1] if hashes else lit(False)).distinct()


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
