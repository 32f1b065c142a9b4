"""Blocks of sparse feature vectors that executors multiply with NumPy during iterative training."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

# Each task returns a full update per iteration, so it needs many rows to amortize that cost.
_MIN_ROWS_PER_TASK = 5000
_MAX_ROWS_PER_TASK = 250_000
# Number of elements gathered per batch, sized to fit in the CPU cache.
_GATHER_BATCH_SIZE = 1 << 16


class Entries(NamedTuple):
    """Sparse rows in a CSR-like layout: per-row entry counts in ``lengths``, with flat ``columns`` and ``values``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "Entries":
        """Build entries from sparse or dense ML vectors unwrapped with ``unwrap_udt``."""
        lengths = vectors.field("values").value_lengths().to_numpy().astype(np.int64)
        columns = np.arange(lengths.sum()) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        is_sparse = vectors.field("indices").is_valid().to_numpy(zero_copy_only=False)
        columns[np.repeat(is_sparse, lengths)] = (
            vectors.field("indices").flatten().to_numpy()
        )
        return cls(
            lengths, narrow(columns), vectors.field("values").flatten().to_numpy()
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(narrow(np.arange(len(self.lengths))), self.lengths)

    def transposed(self) -> "Entries":
        order = np.argsort(self.columns, kind="stable")
        return Entries(np.bincount(self.columns), self.rows[order], self.values[order])


class SparseMatrix:
    """A sparse matrix that buckets rows of similar length and zero-pads them for vectorized multiplication."""

    def __init__(self, entries: Entries):
        lengths, columns, values = entries
        offsets = np.cumsum(lengths) - lengths
        alignments = 1 << np.maximum(0, np.frexp(lengths)[1] - 3)
        padded_widths = -(-lengths // alignments) * alignments
        self._height, self._rectangles = len(lengths), []
        for width in np.unique(padded_widths[padded_widths > 0]):
            rows = np.flatnonzero(padded_widths == width)
            indices = offsets[rows, None] + np.arange(width)
            valid_mask = np.arange(width) < lengths[rows, None]
            padded = (
                columns.take(indices, mode="clip"),
                values.take(indices, mode="clip") * valid_mask,
            )
            self._rectangles.append((narrow(rows), *padded))

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self._height, dense.shape[1]), dense.dtype)
        self.add_product(dense, product)
        return product

    def add_product(self, dense: np.ndarray, out: np.ndarray) -> None:
        for rows, columns, values in self._rectangles:
            batch_size = max(
                1, _GATHER_BATCH_SIZE // (columns.shape[1] * dense.shape[1])
            )
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(rows), batch_size)
            ):
                out[rows[batch]] += (
                    values[batch, None].astype(dense.dtype)
                    @ dense.take(columns[batch], axis=0)
                )[:, 0]


def narrow(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integer values to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def in_even_tasks(rows: DataFrame, count: int) -> DataFrame:
    """Repartition ``count`` rows evenly into a multiple of the core count, or fewer partitions for small inputs."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = num_cores * math.ceil(count / (num_cores * _MAX_ROWS_PER_TASK))
    return rows.repartition(
        min(target_partitions, math.ceil(count / _MIN_ROWS_PER_TASK))
    )


@contextmanager
def cached_blocks(
    rows: DataFrame, prepare: Callable[[pa.RecordBatch], Any]
) -> Iterator[RDD]:
    """Apply ``prepare`` to each Arrow batch and yield the results as an RDD, persisted until the context exits."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [cloudpickle.dumps(prepare(batch))]})
            for batch in batches
        )

    blocks = rows.mapInArrow(serialize, "block binary").rdd.map(
        lambda row: cloudpickle.loads(row.block)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def merged_by_key(
    blocks: RDD,
    shared: Any,
    map_fn: Callable[[Iterator, Any], Iterator[tuple[int, Any]]],
    reduce_fn: Callable,
) -> dict[int, Any]:
    """Run ``map_fn`` on each partition with the broadcast ``shared`` value, reduce by key on executors and collect."""
    # Use cloudpickle: a plain broadcast pickles classes by reference, and workers may not have this package installed.
    broadcast_var = blocks.context.broadcast(cloudpickle.dumps(shared))
    mapped_rdd = blocks.mapPartitions(
        lambda partition: map_fn(partition, cloudpickle.loads(broadcast_var.value))
    )
    reduced_rdd = mapped_rdd.reduceByKey(
        reduce_fn, math.isqrt(blocks.getNumPartitions())
    )
    try:
        return reduced_rdd.collectAsMap()
    finally:
        reduced_rdd.cleanShuffleDependencies()
        broadcast_var.destroy()
