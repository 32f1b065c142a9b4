"""Size-tiered compaction, which limits the number of folders that appends leave in a dataset.

A folder is rewritten only when merging it with newer folders makes it several times larger. Both the folder count
and the write amplification therefore grow logarithmically with the size of the dataset.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.store import MERGE, Store, read_with_commit_no

# The number of similarly sized folders to merge into one.
FAN_IN = 8


class DatasetFormat(Protocol):
    """Interface for reading and writing the folders of a dataset."""

    def read(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        """Read all rows from the given folders."""

    def write(self, rows: DataFrame, path: str, count: int) -> None:
        """Write ``rows`` to a single folder. ``count`` is the approximate row count."""


class ParquetFormat:
    """Plain Parquet. Merged rows keep their original commit number."""

    def read(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        return read_with_commit_no(spark, folders)

    def write(self, rows: DataFrame, path: str, count: int) -> None:
        rows.hint("rebalance").write.parquet(path)


def merge_small_folders(store: Store, layouts: Mapping[str, DatasetFormat]) -> None:
    """Merge the newest folders of each dataset in ``layouts`` that needs compaction, in a single commit."""
    parts_to_merge = {}
    for dataset in layouts:
        parts = store.parts(dataset)
        if merge_count := count_folders_to_merge([part.rows for part in parts]):
            parts_to_merge[dataset] = parts[-merge_count:]
    if not parts_to_merge:
        return
    with store.commit(MERGE) as commit:
        for dataset, parts in parts_to_merge.items():
            dataset_format, row_count = layouts[dataset], sum(
                part.rows for part in parts
            )
            df = dataset_format.read(store.spark, [part.folder for part in parts])
            commit.replace(
                dataset, parts[0], df, partial(dataset_format.write, count=row_count)
            )


def count_folders_to_merge(row_counts: Sequence[int]) -> int:
    """Return how many of the newest folders to merge, or 0 if no compaction is needed.

    Picks the longest run of at least ``FAN_IN`` folders that has at least ``FAN_IN`` times the rows of its oldest one.
    """
    sizes = [max(1, row_count) for row_count in reversed(row_counts)]
    runs = enumerate(zip(sizes, accumulate(sizes)), 1)
    return max(
        (
            length
            for length, (oldest, total) in runs
            if length >= FAN_IN and total >= FAN_IN * oldest
        ),
        default=0,
    )
