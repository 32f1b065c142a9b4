"""NumPy and Arrow helpers for processing batches within a task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A task processes about this much text at a time, which bounds memory use and keeps its arrays in the CPU cache.
SLICE_BYTES = 1 << 20

TextFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    texts: Column,
    setup: Callable[[], TextFunction],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to slices of whole texts in an Arrow UDF. Each task calls ``setup`` once to get the function."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = setup()
        for batch in batches:
            yield pa.concat_arrays(
                [transform(batch[rows]) for rows in text_slices(batch, slice_bytes)]
            )

    return arrow_udf(apply, schema)(texts)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``slice_bytes``. An oversized text gets its own slice."""
    return bounded_slices(text_bytes(texts)[1], slice_bytes)


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of the items delimited by ``offsets``, each with total size up to ``limit`` or one larger item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offsets that delimit the texts."""
    points = np.frombuffer(
        text_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit hashes in ascending order and return them with their original indices.

    NumPy's sort is several times faster than argsort, so the indices are packed into the low bits of the sort keys.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] >= hashes[:-1]).all():
        return hashes, order
    # Some hashes differ only in the low bits. A merge sort takes linear time on nearly sorted input.
    corrected_order = np.argsort(hashes, kind="stable")
    return hashes.take(corrected_order), order.take(corrected_order)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative integers."""
    keys = downcast_unsigned(keys)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys.take(order))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += 0x9E3779B97F4A7C15
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row of the given integer columns."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes ^ column.astype(np.uint64))
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        return mix64((uint64_view[offsets] << excess_bits) ^ mix64(bytes_left))

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], num_tail_chunks) + 8 * concat_ranges(
        1, num_tail_chunks
    )
    tail_hashes = hash_chunks(
        offsets, np.repeat(ends[long_spans], num_tail_chunks) - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
    )
    return hashes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest little-endian dtype that fits them."""
    return values.astype(
        np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers for a shuffle. Byte planes are encoded separately to keep small values compact."""
    downcast = downcast_unsigned(values)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(downcast.nbytes)
    planes = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    ]
    return b"".join([bytes([downcast.itemsize]), *planes, compressor.flush()])


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_integers``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).view(f"<u{packed[0]}").ravel().astype(np.int64)
