"""K-means for high-dimensional sparse vectors.

Spark's estimator collects every dense centroid to the driver on each iteration, so it is used here only for
initialization. The subsequent iterations are equivalent, but the driver collects only the deltas to each cluster's
sum from reassigned rows. These deltas are sparse and shrink as the clusters converge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from ticketloom.learning.sparse import (
    Entries,
    SparseMatrix,
    cached_blocks,
    in_even_tasks,
    merged_by_key,
    narrow,
)

# Sums within this threshold of zero are floating-point error left after all contributing rows were reassigned.
_RESIDUE = 1e-13

# (net change in cluster size, indices of the columns whose sums changed, deltas for those columns)
_ClusterDelta = tuple[int, np.ndarray, np.ndarray]


class _Centroids:
    """A matrix with one centroid per column, stored sparsely for serialization and densified on first use."""

    def __init__(self, matrix: np.ndarray):
        self.shape = matrix.shape
        self._places = narrow(np.flatnonzero(matrix != 0))
        self._values = matrix.take(self._places)
        self._squares = np.einsum("ij,ij->j", matrix, matrix)
        self._matrix: np.ndarray | None = None

    def nearest(self, rows: SparseMatrix) -> np.ndarray:
        if self._matrix is None:
            self._matrix = np.zeros(self.shape)
            self._matrix.put(self._places, self._values)
        return (self._squares - 2 * rows.times(self._matrix)).argmin(axis=1)


def fit_clusters(estimator: KMeans, rows: DataFrame, count: int) -> tuple[Column, int]:
    """Fit k-means on ``count`` rows. Return a column assigning ``features`` to a cluster, and the iteration count."""
    centroids = np.stack(
        estimator.fit(rows, {estimator.maxIter: 0}).clusterCenters(), axis=1
    )
    cluster_sums = np.zeros_like(centroids)
    cluster_sizes = np.zeros(centroids.shape[1], np.int64)
    features = unwrap_udt("features").alias("features")
    previous, current, iterations, max_shift = None, _Centroids(centroids), 0, np.inf
    with cached_blocks(
        in_even_tasks(rows.select(features), count), _build_block
    ) as blocks:
        while iterations < estimator.getMaxIter() and max_shift > estimator.getTol():
            max_shift = 0
            deltas = merged_by_key(
                blocks, (previous, current), _compute_cluster_deltas, _merge_deltas
            )
            for cluster, (size_delta, columns, sum_deltas) in deltas.items():
                cluster_sizes[cluster] += size_delta
                updated_sums = cluster_sums[columns, cluster] + sum_deltas
                cluster_sums[columns, cluster] = updated_sums * (
                    np.abs(updated_sums) > _RESIDUE
                )
                if cluster_sizes[cluster]:
                    centroid = cluster_sums[:, cluster] * (1 / cluster_sizes[cluster])
                    max_shift = max(
                        max_shift, np.linalg.norm(centroid - centroids[:, cluster])
                    )
                    centroids[:, cluster] = centroid
            previous, current, iterations = (
                current,
                _Centroids(centroids),
                iterations + 1,
            )

    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(current.nearest(SparseMatrix(Entries.of(vectors))), pa.int32())

    return arrow_udf(assign_clusters, "int")(features), iterations


def _build_block(batch: pa.RecordBatch) -> tuple[Entries, SparseMatrix]:
    entries = Entries.of(batch["features"])
    return entries, SparseMatrix(entries)


def _compute_cluster_deltas(
    blocks: Iterator[tuple[Entries, SparseMatrix]],
    shared: tuple[_Centroids | None, _Centroids],
) -> Iterator[tuple[int, _ClusterDelta]]:
    previous, current = shared
    num_features, num_clusters = current.shape
    sum_deltas = np.zeros(num_clusters * num_features)
    size_deltas = np.zeros(num_clusters, np.int64)
    for entries, matrix in blocks:
        new_labels = current.nearest(matrix)
        old_labels = previous.nearest(matrix) if previous else None
        is_reassigned = (
            new_labels != old_labels if previous else np.ones(len(new_labels), bool)
        )
        entry_indices = np.flatnonzero(np.repeat(is_reassigned, entries.lengths))
        for sign, labels in (
            [(1, new_labels), (-1, old_labels)] if previous else [(1, new_labels)]
        ):
            size_deltas += sign * np.bincount(
                labels[is_reassigned], minlength=num_clusters
            )
            flat_indices = (
                labels[entries.rows[entry_indices]] * num_features
                + entries.columns[entry_indices]
            )
            np.add.at(sum_deltas, flat_indices, sign * entries.values[entry_indices])
    for cluster, sum_delta in enumerate(sum_deltas.reshape(num_clusters, num_features)):
        columns = narrow(np.flatnonzero(sum_delta != 0))
        if len(columns) or size_deltas[cluster]:
            yield cluster, (size_deltas[cluster], columns, sum_delta[columns])


def _merge_deltas(first: _ClusterDelta, second: _ClusterDelta) -> _ClusterDelta:
    size_deltas, columns, sum_deltas = zip(first, second)
    unique_columns, inverse_indices = np.unique(
        np.concatenate(columns), return_inverse=True
    )
    return (
        sum(size_deltas),
        unique_columns,
        np.bincount(inverse_indices, np.concatenate(sum_deltas)),
    )
