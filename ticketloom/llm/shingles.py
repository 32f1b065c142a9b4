"""Task-level word shingle operations for the similarity join: MinHash sketching, and bucket and tile comparison."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ticketloom.llm.arrays import (
    binary_array,
    group_indices,
    mix64,
    run_starts,
    text_bytes,
    text_slices,
)
from ticketloom.llm.words import Words

# Number of MinHash values per sketch. Each is a 4-byte fingerprint of the shingle with the minimum hash.
SKETCH_SIZE = 128
TOKEN_BYTES = 4

_MATRIX_CELLS = 2_000_000


def sketch_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's MinHash sketch. The per-position match probability equals the texts' Jaccard similarity."""
    return _minhash_sketches(*_shingles(texts, shingle_words), len(texts))


def compare_sketches(
    buckets: pa.ListArray, blocks: pa.ListArray | None, min_agreement: float
) -> pa.Array:
    """Compare all pairs in each bucket. A member's first sketch is used for splitting and its last for comparison.

    Pairs that reach ``min_agreement`` are candidates. ``members`` and ``partners`` hold the indices of only the pairs
    needed: each member with the lowest index in its connected component or, if ``blocks`` is given, with one candidate
    per block. ``mean_similarity`` is computed from the first sketches.
    """
    offsets = buckets.offsets.to_numpy() - buckets.offsets[0].as_py()
    # One byte per token is enough to estimate similarity, and collisions can only raise the estimate.
    tokens = np.frombuffer(text_bytes(buckets.flatten())[0], np.uint32).astype(np.uint8)
    tokens = tokens.reshape(offsets[-1], -1, SKETCH_SIZE)
    results = []
    for bucket_id, (start, end) in enumerate(pairwise(offsets.tolist())):
        agreements = [
            _pairwise_agreement(sketches)
            for sketches in tokens[start:end].swapaxes(0, 1)
        ]
        size = end - start
        adjacency = agreements[-1] >= min_agreement
        if blocks is None:
            members = np.arange(size)
            partners = label_components(adjacency)
        else:
            members, partners = np.nonzero(adjacency & ~np.eye(size, dtype=bool))
            block_member_keys = (
                blocks[bucket_id].values.to_numpy().astype(np.int64)[partners] * size
                + members
            )
            unique_indices = np.unique(block_member_keys, return_index=True)[1]
            members = members[unique_indices]
            partners = partners[unique_indices]
        results.append(
            (
                members,
                partners,
                (agreements[0].sum() - size) / max(1, size * (size - 1)),
            )
        )
    indices_type = pa.list_(pa.int64())
    return pa.array(
        results,
        pa.struct(
            {
                "members": indices_type,
                "partners": indices_type,
                "mean_similarity": pa.float64(),
            }
        ),
    )


def jaccard_matrix(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity from incidence matrix products. Two empty sets have similarity 1."""
    text_ids, shingles = _shingle_sets(texts, shingle_words)
    sizes = np.bincount(text_ids, minlength=len(texts))

    doc_freqs = np.diff(run_starts(shingles), append=len(shingles))
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    column_ids = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )
    width = max(1, _MATRIX_CELLS // len(texts))
    intersection = np.zeros((len(texts), len(texts)))
    for _, indices in group_indices(column_ids // width):
        incidence = np.zeros(
            (len(texts), column_ids[indices[-1]] % width + 1), np.float32
        )
        incidence[text_ids[indices], column_ids[indices] % width] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, sizes)
    union = sizes[:, None] + sizes - intersection
    return np.divide(
        intersection, union, out=np.ones_like(intersection), where=union > 0
    )


def majority_shingles(texts: pa.Array, shingle_words: int) -> bytes:
    """Return the hashes of the shingles that occur in more than half of the texts."""
    shingles, doc_freqs = np.unique(
        _shingle_sets(texts, shingle_words)[1], return_counts=True
    )
    return shingles[2 * doc_freqs > len(texts)].tobytes()


def compare_to_centroids(
    texts: pa.Array, centroids: pa.Array, shingle_words: int
) -> pa.Array:
    """Compare each text to its centroid, as computed by ``majority_shingles``.

    ``closeness`` is the exact Jaccard similarity, or 0 if both shingle sets are empty. ``deviation`` is a MinHash
    sketch of their symmetric difference.
    """
    results = []
    for rows in text_slices(texts):
        text_ids, shingles = _shingle_sets(texts[rows], shingle_words)
        indices_by_text = dict(group_indices(rows.start + text_ids))
        for i in range(rows.start, rows.stop):
            shingle_set = shingles[indices_by_text.get(i, [])]
            centroid = np.frombuffer(centroids[i].as_py(), np.uint64)
            sym_diff = np.setxor1d(shingle_set, centroid, assume_unique=True)
            total_size = len(shingle_set) + len(centroid)
            sketch = _minhash_sketches(np.zeros(len(sym_diff), int), sym_diff, 1)[
                0
            ].as_py()
            results.append(
                (
                    (total_size - len(sym_diff)) / max(1, total_size + len(sym_diff)),
                    sketch,
                )
            )
    return pa.array(
        results, pa.struct({"closeness": pa.float64(), "deviation": pa.binary()})
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        min_labels = np.minimum(min_labels, labels)
        labels = min_labels[min_labels]
    return labels


def _minhash_sketches(
    text_ids: np.ndarray, shingles: np.ndarray, n_texts: int
) -> pa.Array:
    starts = run_starts(text_ids)
    sketches = np.zeros((n_texts, SKETCH_SIZE), np.uint32)
    sketches[text_ids[starts]] = np.transpose(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _permutation_multipliers()
        ]
    )
    return binary_array(
        sketches.tobytes(), np.arange(n_texts + 1) * sketches.strides[0]
    ).cast(pa.binary())


def _pairwise_agreement(tokens: np.ndarray) -> np.ndarray:
    batches = (
        (tokens[start : start + 32, None] == tokens).view(np.uint8)
        for start in range(0, len(tokens), 32)
    )
    return (
        np.vstack([matches.sum(axis=2, dtype=np.uint8) for matches in batches])
        / SKETCH_SIZE
    )


def _permutation_multipliers() -> np.ndarray:
    """Return odd multipliers, each defining a different permutation of the 64-bit hashes."""
    return mix64(np.arange(SKETCH_SIZE)) | 1


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle hash) pairs, sorted by hash."""
    text_ids, shingles = _shingles(texts, shingle_words)
    order = np.argsort(shingles, kind="stable")
    unique_indices = order[
        run_starts(shingles[order] + text_ids[order].astype(np.uint64))
    ]
    return text_ids[unique_indices], shingles[unique_indices]


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle, in input order."""
    text_ids, hashes = [], []
    for rows in text_slices(texts):
        words = Words.of(texts[rows])
        starts, _, slice_hashes = words.windows(shingle_words)
        text_ids.append(rows.start + words.text_of(starts))
        hashes.append(slice_hashes)
    return np.concatenate(text_ids), np.concatenate(hashes)
