"""Partition-local processing of graph edges. ``operators.graphs`` combines the results across partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of edges a task buffers in memory at a time.
CHUNK_EDGES = 2_000_000


def merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to its ``root``: the lowest-priority node connected to it within a chunk of edges."""
    for edges in _iter_chunks(batches):
        nodes, endpoint_indices = _encode_endpoints(edges)
        priority = np.empty(len(nodes), np.int64)
        priority[endpoint_indices] = _concat_endpoints(edges, "_priority").to_numpy()
        order = np.argsort(priority)
        left, right = np.split(np.argsort(order)[endpoint_indices], 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.take(order), "root": nodes.take(order[root])}
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= CHUNK_EDGES:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _concat_endpoints(edges: pa.Table, suffix: str = "") -> pa.Array:
    return pa.concat_arrays([*edges[f"a{suffix}"].chunks, *edges[f"b{suffix}"].chunks])


def _encode_endpoints(edges: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct nodes, and the node indices of all ``a`` endpoints followed by all ``b`` endpoints."""
    encoded = _concat_endpoints(edges).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
