"""Vectorized word tokenization and n-gram hashing for a batch of texts, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import (
    binary_array,
    hash_spans,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)

# Word character classes. Both match every non-ASCII character, so they also work on UTF-8 bytes.
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_SPACE_OR_PUNCTUATION = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_WINDOW_MULTIPLIER = 0xD1342543DE82EF95


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``firsts[t]`` to ``firsts[t + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_char_pattern: str = NOT_SPACE) -> "Words":
        """Lowercase ASCII letters and tokenize each text into maximal runs of ``word_char_pattern``."""
        data, offsets = text_bytes(pc.ascii_lower(texts))
        lookup_table = bytes(
            re.match(word_char_pattern, chr(byte)) is not None for byte in range(256)
        )
        in_word = np.frombuffer(
            b"\0" + data.tobytes().translate(lookup_table) + b"\0", bool
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            data,
            offsets[:-1],
            starts,
            ends,
            np.searchsorted(starts, offsets),
            hash_spans(data, starts, ends),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def sliding_hashes(self, size: int) -> np.ndarray:
        """Hash the window of ``size`` words starting at each word. Windows may cross text boundaries."""
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= _WINDOW_MULTIPLIER
            hashes[:-step] += self.hashes[step:]
        return mix64(hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and hash of each ``size``-word window. A shorter text with words is one window."""
        lengths = np.minimum(self.counts, size)
        window_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        window_starts = concat_ranges(self.firsts[:-1], window_counts)
        window_lengths = np.repeat(lengths, window_counts)
        hashes = np.empty(len(window_starts), np.uint64)
        for length in np.unique(lengths[lengths > 0]).tolist():
            mask = window_lengths == length
            hashes[mask] = self.sliding_hashes(length)[window_starts[mask]]
        return window_starts, window_lengths, hashes

    def spell(self, window_starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given windows as strings, with words joined by single spaces."""
        word_indices = concat_ranges(window_starts, lengths)
        sizes = self.ends[word_indices] - self.starts[word_indices]
        words = binary_array(
            self.data[concat_ranges(self.starts[word_indices], sizes)],
            lengths_to_offsets(sizes),
        ).cast(pa.string())
        return pc.binary_join(list_array(words, lengths), " ")
