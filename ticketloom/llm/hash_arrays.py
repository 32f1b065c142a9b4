"""Lookup tables from 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

A table is a folder of shards, each written by one task. A shard's hashes are sorted and matched exactly: the leading
bits are stored once in an offset index, the next 32 are binary-searched, and the rest are bit-packed with the entry's
row code. Rows are dictionary-encoded, and the codes of rare rows are stored separately so that the common codes need
few bits. All workers on a machine share the same memory pages.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from ticketloom.llm.arrays import group_indices, list_array, mix64, downcast_unsigned
from ticketloom.llm.shared_files import create_file

# Linux allows about 65,000 memory mappings per process, and a model has several tables.
MAPPED_SHARDS = 8192

_ENTRIES_PER_OFFSET = 16
_RARE_ENTRY_BITS = 48


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard index of each hash, matching Spark's ``pmod`` on the hashes as signed integers."""
    return hashes.view(np.int64) % shards


def write_shard(
    folder_uri: str,
    shard: int,
    sorted_hashes: np.ndarray,
    columns: list[np.ndarray],
    shards: int = 1,
) -> None:
    """Write one shard as an Arrow IPC file.

    Hashes within a shard differ by at least ``shards``, so the lowest bits are redundant and are omitted.
    """
    leading_bits = max(1, (len(sorted_hashes) // _ENTRIES_PER_OFFSET).bit_length())
    tail_bits = max(0, 32 - leading_bits - (shards.bit_length() - 1))
    prefixes, keys, tails = _split_hashes(sorted_hashes, leading_bits, tail_bits)
    multipliers = mix64(np.arange(len(columns))).view(np.int64) | 1
    codes, uniques = pd.factorize(
        sum(column * multiplier for column, multiplier in zip(columns, multipliers))
    )
    codes = np.argsort(np.argsort(-np.bincount(codes), kind="stable"))[codes]
    rows = np.zeros((len(columns), len(uniques)), np.int64)
    for dictionary_column, column in zip(rows, columns):
        dictionary_column[codes] = column
    code_counts = np.bincount(codes)
    code_bits = min(
        range(1, 17),
        key=lambda n: n * len(codes)
        + _RARE_ENTRY_BITS * code_counts[(1 << n) - 1 :].sum(),
    )
    entry_bits = tail_bits + code_bits
    rare_code = (1 << code_bits) - 1
    entries = np.minimum(codes, rare_code).view(np.uint64) << tail_bits | tails
    entries = entries.astype("<u8").view(np.uint8).reshape(-1, 8)
    packed = np.packbits(
        np.unpackbits(entries, axis=1, count=entry_bits, bitorder="little"),
        bitorder="little",
    )
    arrays = {
        "bits": np.array([leading_bits, tail_bits, entry_bits]),
        "offsets": np.searchsorted(prefixes, np.arange((1 << leading_bits) + 1)),
        "keys": keys,
        "entries": np.pad(packed, (0, 8)),
        "rare_places": np.flatnonzero(codes >= rare_code),
        "rare_codes": codes[codes >= rare_code],
        "rows": rows.ravel(),
    }
    batch = pa.record_batch(
        {
            name: list_array(downcast_unsigned(arr), np.array([len(arr)]))
            for name, arr in arrays.items()
        }
    )
    with create_file(_shard_path(folder_uri, shard)) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)


class MappedTable:
    """A memory-mapped lookup table that caches the first ``MAPPED_SHARDS`` shards it accesses.

    ``folder`` is a path or a URI. Shards on a non-local filesystem cannot be mapped and are read into memory instead.
    """

    def __init__(self, folder: str, shards: int, width: int):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._shards, self._width = shards, width
        self._mapped: dict[int, list[np.ndarray]] = {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the ``width`` columns for the given hashes, with zeros for missing hashes."""
        values = np.zeros((self._width, len(hashes)), np.int64)
        positions = np.empty(len(hashes), np.int64)
        offset = 0
        for shard, indices in group_indices(shard_of(hashes, self._shards)):
            values[:, offset : offset + len(indices)] = self._search(
                shard, hashes.take(indices)
            )
            positions[indices] = np.arange(offset, offset + len(indices))
            offset += len(indices)
        return values.take(positions, axis=1)

    def lookup_repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Like ``lookup``, but deduplicate first. Use for low-cardinality input, such as a text's word hashes."""
        codes, uniques = pd.factorize(hashes)
        return self.lookup(uniques).take(codes, axis=1)

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        bit_widths, offsets, keys, packed, rare_positions, rare_codes, rows = (
            self._parts(shard)
        )
        if not len(keys):
            return np.zeros((self._width, len(hashes)), np.int64)
        leading_bits, tail_bits, entry_bits = bit_widths.tolist()
        prefixes, query_keys, tails = _split_hashes(hashes, leading_bits, tail_bits)
        low = offsets.take(prefixes).astype(np.int64)
        high = offsets[1:].take(prefixes).astype(np.int64) - 1
        positions = low.copy()
        for power in reversed(range(int((high - low).max()).bit_length())):
            step = np.minimum(high - positions, 1 << power)
            positions += step * (keys.take(positions + step, mode="clip") <= query_keys)

        # The binary search ends on the last of any duplicate keys, so scan backwards for a matching tail.
        uint64_view = np.ndarray(len(packed) - 7, "<u8", packed, strides=1)
        codes = np.full(len(hashes), -1)
        pending = np.flatnonzero(low <= high)
        while len(
            pending := pending[keys.take(positions[pending]) == query_keys[pending]]
        ):
            bit_offsets = positions[pending] * entry_bits
            entries = (
                uint64_view[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
                & (1 << entry_bits) - 1
            )
            is_match = entries & (1 << tail_bits) - 1 == tails[pending]
            codes[pending[is_match]] = entries[is_match] >> tail_bits
            pending = pending[~is_match & (positions[pending] > low[pending])]
            positions[pending] -= 1
        is_rare = codes == (1 << entry_bits - tail_bits) - 1
        codes[is_rare] = rare_codes[
            np.searchsorted(
                rare_positions, positions[is_rare].astype(rare_positions.dtype)
            )
        ]
        return rows.reshape(self._width, -1).take(codes, axis=1) * (codes >= 0)

    def _parts(self, shard: int) -> list[np.ndarray]:
        if shard in self._mapped:
            return self._mapped[shard]
        open_file = (
            pa.memory_map
            if isinstance(self._files, fs.LocalFileSystem)
            else self._files.open_input_file
        )
        with open_file(_shard_path(self._folder, shard)) as file:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]
        if len(self._mapped) < MAPPED_SHARDS:
            self._mapped[shard] = arrays
        return arrays


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.arrow"


def _split_hashes(
    hashes: np.ndarray, leading_bits: int, tail_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefixes = hashes >> (64 - leading_bits)
    keys = hashes >> (32 - leading_bits)
    tails = hashes >> (32 - leading_bits - tail_bits) & (1 << tail_bits) - 1
    return prefixes.view(np.int64), keys.astype(np.uint32), tails
