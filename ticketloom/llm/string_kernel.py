"""Gap-weighted subsequence kernel for phrases (Lodhi et al., 2002) and a support vector machine (SVM) built on it.

Two phrases are similar if they share subsequences, which need not be contiguous: each skipped letter only reduces
the weight of a match. Spaces are treated as ordinary letters, and phrases are padded with one at each end, so
subsequences can span words and skip the space between them. A phrase's weights are normalized for its length.

The SVM is fitted in the Nyström feature space of a set of landmark phrases (Williams and Seeger, 2001). Its decision
function is a weighted sum of kernel values against the landmarks, which is collapsed into one weight per subsequence.
Prefix sums of these weights over a text then give the margin of any of its phrases in constant time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ticketloom.llm.arrays import code_points, mix64, lengths_to_offsets, concat_ranges
from ticketloom.llm.optimize import minimize

SPACE = ord(" ")

# Weights are summed in fixed point with this unit, so a phrase's margin does not depend on the preceding text.
_UNIT = 2.0**-24
_PREFILTER_BITS = 20

# Maps (letters, span starts, inclusive span ends) to the margin of each span.
SpanMargins = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Spellings:
    """Words or phrases stored as code points. Item ``i`` is ``letters[offsets[i]:offsets[i + 1]]``."""

    letters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, phrases: Sequence[str]) -> "Spellings":
        return cls(*code_points(pa.array(phrases, pa.string())))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> "Spellings":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Spellings(
            self.letters[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def followed_by(self, other: "Spellings") -> "Spellings":
        offsets = np.concatenate([self.offsets, self.offsets[-1] + other.offsets[1:]])
        return Spellings(np.concatenate([self.letters, other.letters]), offsets)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given ``lengths`` with up to ``max_gap`` skips, each weighted by ``decay``."""

    lengths: tuple[int, ...] = (5, 6)
    max_gap: int = 1
    decay: float = 0.8

    def subsequences(
        self, letters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, float]]:
        """Yield (hashes, span, weight) for each gap pattern, with one subsequence hash per valid start position."""
        letter_hashes = mix64(letters)
        position_hashes = [
            letter_hashes * multiplier
            for multiplier in mix64(np.arange(max(self.lengths))) | 1
        ]
        stack = [(position_hashes[0], 1, 0)]
        while stack:
            hashes, length, gap = stack.pop()
            if length in self.lengths:
                yield hashes, length + gap, self.decay**gap
            for next_gap in (
                range(gap, self.max_gap + 1) if length < len(position_hashes) else ()
            ):
                next_hashes = position_hashes[length][length + next_gap :]
                stack.append(
                    (hashes[: len(next_hashes)] + next_hashes, length + 1, next_gap)
                )

    def scales(self, sizes: np.ndarray) -> np.ndarray:
        """Return the normalization factor for each phrase length. Lengths include the padding spaces."""
        size_range = np.arange(sizes.max(initial=0) + 1)
        sq_norms = sum(
            weight**2 * np.maximum(0, size_range - span + 1)
            for _, span, weight in self.subsequences(sizes[:0])
        )
        return np.where(sq_norms > 0, sq_norms, 1)[sizes] ** -0.5

    def entries(self, phrases: Spellings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrases' sparse vectors in COO format as (features, phrase indices, values), sorted by feature."""
        sizes = np.diff(phrases.offsets) + 2
        letters = np.insert(phrases.letters, np.repeat(phrases.offsets, 2)[1:-1], SPACE)
        phrase_ids = np.repeat(np.arange(len(phrases)), sizes)
        scales = self.scales(sizes)
        parts = []
        for hashes, span, weight in self.subsequences(letters):
            valid_starts = np.flatnonzero(
                phrase_ids[: len(hashes)] == phrase_ids[span - 1 :]
            )
            parts.append(
                (
                    hashes[valid_starts],
                    phrase_ids[valid_starts],
                    weight * scales[phrase_ids[valid_starts]],
                )
            )
        features, row_ids, values = map(np.concatenate, zip(*parts))
        order = np.argsort(features)
        return features[order], row_ids[order], values[order]

    def matrix(self, phrases: Spellings, landmarks: Spellings) -> np.ndarray:
        """Compute the kernel matrix between phrases and landmarks."""
        landmark_features, landmark_ids, landmark_values = self.entries(landmarks)
        kernel = np.zeros((len(phrases), len(landmarks)), np.float32)
        for batch in np.array_split(np.arange(len(phrases)), 1 + len(phrases) // 64):
            features, phrase_ids, values = self.entries(phrases.take(batch))
            match_starts = np.searchsorted(landmark_features, features)
            n_matches = (
                np.searchsorted(landmark_features, features, "right") - match_starts
            )
            matches = concat_ranges(match_starts, n_matches)
            cell_ids = (
                np.repeat(phrase_ids * len(landmarks), n_matches)
                + landmark_ids[matches]
            )
            sums = np.bincount(
                cell_ids,
                np.repeat(values, n_matches) * landmark_values[matches],
                len(batch) * len(landmarks),
            )
            kernel[batch] = sums.reshape(len(batch), len(landmarks))
        return kernel


@dataclass(frozen=True)
class KernelMachine:
    """SVM whose margin is ``bias`` plus a phrase's kernel values for ``landmarks``, weighted by ``coefficients``."""

    kernel: SubsequenceKernel
    landmarks: Spellings
    coefficients: np.ndarray
    bias: float = -1.0

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Spellings,
        phrases: Spellings,
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> "KernelMachine":
        """Minimize the squared hinge loss. The bias is fixed at -1, so a phrase unlike any landmark is negative."""
        eigvals, eigvecs = np.linalg.eigh(
            kernel.matrix(landmarks, landmarks).astype(float)
        )
        whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)
        embeddings = kernel.matrix(phrases, landmarks) @ whitening

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            slack = np.maximum(
                0, 1 - labels * (embeddings @ weights.astype(np.float32) - 1)
            )
            hinge_term = (costs * slack * labels).astype(np.float32) @ embeddings
            return weights @ weights / 2 + costs @ slack**2, weights - 2 * hinge_term

        return cls(
            kernel,
            landmarks,
            whitening @ minimize(objective, np.zeros(embeddings.shape[1])),
        )

    def span_margins(self) -> SpanMargins:
        """Build a span scorer by summing landmark weights per subsequence. A hash prefilter skips most lookup misses."""
        features, landmark_ids, values = self.kernel.entries(self.landmarks)
        feature_weights = (
            pd.Series(values * self.coefficients[landmark_ids] / _UNIT)
            .groupby(features)
            .sum()
        )
        weight_or_zero = np.append(feature_weights, 0)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[features >> 64 - _PREFILTER_BITS] = True

        def compute_margins(
            letters: np.ndarray, starts: np.ndarray, ends: np.ndarray
        ) -> np.ndarray:
            weights_by_span: dict[int, np.ndarray] = {}
            for hashes, span, weight in self.kernel.subsequences(letters):
                hits = np.flatnonzero(
                    prefilter.take(
                        (hashes >> 64 - _PREFILTER_BITS).view(np.int64), mode="clip"
                    )
                )
                if span not in weights_by_span:
                    weights_by_span[span] = np.zeros(len(letters), np.int64)
                weights_by_span[span][hits] += (
                    weight
                    * weight_or_zero[feature_weights.index.get_indexer(hashes[hits])]
                ).astype(int)
            prefix_sums = (
                (span, lengths_to_offsets(weights))
                for span, weights in weights_by_span.items()
            )
            sums = sum(
                cumsum[np.maximum(starts, ends + 2 - span)] - cumsum[starts]
                for span, cumsum in prefix_sums
            )
            return self.bias + sums * _UNIT * self.kernel.scales(ends - starts + 1)

        return compute_margins
