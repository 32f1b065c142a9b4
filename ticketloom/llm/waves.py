"""Helpers for running large shuffles in waves, so that only one wave's shuffle files are on disk at a time."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_WAVES = 8

_TASKS_PER_CORE = 4
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def count_waves(spark: SparkSession, num_tasks: int) -> int:
    """Return how many waves the tasks can be split into while each wave still keeps all cores busy."""
    return max(
        1,
        min(
            MAX_WAVES,
            num_tasks // (_TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        ),
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_CLEANUP_SETTING, previous_value)
