"""A byte-pair encoding (BPE) vocabulary compiled into a deterministic finite-state transducer that counts tokens.

A state is the pending text since the last final token boundary, meaning one that no further input can change. For any
continuation, a token starts either at the end of the pending text or at a suffix that is a prefix of some vocabulary
piece. The tokens before a boundary depend only on the text before it, so boundaries shared by the segmentations up to
all of these candidate starts are final, and their tokens are emitted.

A real vocabulary has far more states than any corpus visits, so transitions are compiled lazily on first use.
"""

import math
from array import array
from collections.abc import Mapping
from itertools import accumulate, count, pairwise

import numpy as np

# The transition cache is reset when it exceeds this many entries (about 150 MB).
MAX_TRANSITIONS = 500_000

# The first code point that takes 1, 2, 3 and 4 bytes in UTF-8, and the end of the Unicode range.
_UTF8_RANGES = (0, 0x80, 0x800, 0x10000, 0x110000)
_CACHE_BITS = 21
_COUNT_BITS = 16


class CountingTransducer:
    """A token counter built from piece scores. Higher scores merge first; unknown characters use byte fallback."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._beginnings = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        vocab_chars = set("".join(scores))
        # Out-of-vocabulary characters differ only in UTF-8 length, so use one placeholder per length.
        placeholders = [
            next(char for char in map(chr, count(start)) if char not in vocab_chars)
            for start in _UTF8_RANGES[:-1]
        ]
        self._alphabet = [*placeholders, *sorted(vocab_chars)]
        self._symbol_of = np.repeat(
            np.arange(len(placeholders), dtype=np.int32), np.diff(_UTF8_RANGES)
        )
        self._symbol_of[list(map(ord, self._alphabet))] = range(len(self._alphabet))
        bigrams = np.array(
            list({pair for piece in scores for pair in pairwise(map(ord, piece))})
        )
        self._never_joined = np.ones((len(self._alphabet),) * 2, bool)
        self._never_joined[*self._symbol_of[bigrams.T]] = False
        self._forget()

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self._symbol_of[code_points]

    def sure_boundaries(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the positions before, between and after the symbols that no piece can span."""
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._never_joined[symbols[:-1], symbols[1:]]
        return is_boundary

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        flush: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all spans in lockstep from the start state, and return their pending symbol and emitted token counts.

        Where ``flush`` is set, the span ends at a token boundary, so its pending symbols are emitted too.
        """
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        longest_first = np.argsort(starts - ends)
        starts, lengths = starts[longest_first], (ends - starts)[longest_first]
        states, emitted = np.zeros((2, len(starts)), np.int64)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
        ):
            transitions = self._moves(
                states[:num_active] * len(self._alphabet)
                + symbols[step:][starts[:num_active]]
            )
            states[:num_active] = transitions >> _COUNT_BITS
            emitted[:num_active] += transitions & ((1 << _COUNT_BITS) - 1)
        original_order = np.argsort(longest_first)
        states = states[original_order]
        emitted = emitted[original_order]
        return (
            np.asarray(self._lengths)[states] * ~flush,
            emitted + np.asarray(self._final_counts)[states] * flush,
        )

    def _forget(self) -> None:
        self._states: dict[str, int] = {}
        self._pending: list[str] = []
        self._lengths, self._final_counts = array("q"), array("q")
        self._segmentations: dict[str, int] = {}
        self._transitions: dict[int, int] = {}
        self._cached_keys, self._cached_moves = np.full((2, 1 << _CACHE_BITS), -1)
        self._state("")

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions by packed (state, symbol) keys. A direct-mapped cache avoids most dict lookups."""
        slots = (keys * 0x61C8864680B583EB >> (64 - _CACHE_BITS)) & (
            (1 << _CACHE_BITS) - 1
        )
        transitions = self._cached_moves[slots]
        misses = np.flatnonzero(self._cached_keys[slots] != keys)
        transitions[misses] = [
            self._transitions.get(key) or self._compile(key)
            for key in keys[misses].tolist()
        ]
        self._cached_keys[slots[misses]], self._cached_moves[slots[misses]] = (
            keys[misses],
            transitions[misses],
        )
        return transitions

    def _compile(self, key: int) -> int:
        """Compile a transition, packing the next state into the high bits and the token count into the low bits."""
        state, symbol = divmod(key, len(self._alphabet))
        text = self._pending[state] + self._alphabet[symbol]
        final_boundaries = self._boundaries(text)
        for start in range(len(text)):
            if text[start:] in self._beginnings:
                final_boundaries &= self._boundaries(text[:start])
        last_boundary = final_boundaries.bit_length() - 1
        transition = self._transitions[key] = self._state(
            text[last_boundary:]
        ) << _COUNT_BITS | self._count(text[:last_boundary])
        return transition

    def _state(self, pending: str) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
            self._lengths.append(len(pending))
            self._final_counts.append(self._count(pending))
        return self._states[pending]

    def _count(self, text: str) -> int:
        boundaries = self._boundaries(text)
        fallback_chars = (
            char
            for pos, char in enumerate(text)
            if char not in self._scores and boundaries >> pos & 3 == 3
        )
        return (
            boundaries.bit_count()
            - 1
            + sum(len(char.encode()) - 1 for char in fallback_chars)
        )

    def _boundaries(self, text: str) -> int:
        """Return the token boundary bitmask of ``text`` in isolation. Pairs merge by highest score, then leftmost."""
        if text not in self._segmentations:
            tokens, get_score = list(text), self._scores.get
            while pair_scores := [
                get_score(left + right, -math.inf) for left, right in pairwise(tokens)
            ]:
                if (best_score := max(pair_scores)) == -math.inf:
                    break
                merge_index = pair_scores.index(best_score)
                tokens[merge_index] += tokens.pop(merge_index + 1)
            self._segmentations[text] = sum(
                1 << end for end in accumulate(map(len, tokens), initial=0)
            )
        return self._segmentations[text]
