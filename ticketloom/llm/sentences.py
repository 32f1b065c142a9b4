"""Tokenize texts into words and sentences over a flat code point array, normalizing obfuscated spellings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import (
    code_points,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_slices,
)
from ticketloom.llm.string_kernel import SPACE, Spellings

# Leetspeak substitutions, applied only to tokens that contain at least one letter.
_LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Longer words are split so that embedded terms are still detected. The kernel matches across the splits.
_MAX_LETTERS = 12
_SPELLED_OUT_LETTERS = 3


@dataclass(frozen=True)
class Sentences:
    """A batch of tokenized texts, stored as flat arrays.

    ``letters`` has a space around every word, and word ``i`` lies between ``spaces[i]`` and ``spaces[i + 1]``.
    For each word, ``spelling`` holds its hash, ``sentence`` its sentence id and ``text`` its text index.
    """

    letters: np.ndarray
    spaces: np.ndarray
    spelling: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split on whitespace, lowercase and keep only letters. Runs of single letters are merged into one word."""
        if (
            len(parts := [cls._of_slice(texts[rows]) for rows in text_slices(texts)])
            < 2
        ):
            return parts[0] if parts else cls._of_slice(texts)

        def concat_with_offsets(field: str, sizes: list[int]) -> np.ndarray:
            offsets = lengths_to_offsets(np.array(sizes)).tolist()
            return np.concatenate(
                [
                    getattr(part, field)[: len(part.text)] + offset
                    for part, offset in zip(parts, offsets)
                ]
            )

        letters = np.concatenate(
            [parts[0].letters[:1], *(part.letters[1:] for part in parts)]
        )
        return cls(
            letters,
            np.append(
                concat_with_offsets(
                    "spaces", [len(part.letters) - 1 for part in parts]
                ),
                len(letters) - 1,
            ),
            np.concatenate([part.spelling for part in parts]),
            concat_with_offsets(
                "sentence", [part.sentence.max(initial=0) + 1 for part in parts]
            ),
            concat_with_offsets("text", [part.texts for part in parts]),
            len(texts),
        )

    @classmethod
    def _of_slice(cls, texts: pa.Array) -> "Sentences":
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        text_ids = tokens.value_parent_indices().to_numpy().astype(np.int32)
        ends_sentence = pc.match_substring_regex(encoded.dictionary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )[token_ids]
        sentence_ids = (
            np.cumsum(ends_sentence, dtype=np.int32) - ends_sentence + text_ids
        )

        spellings, token_ids = _merge_single_letters(
            _extract_letters(encoded.dictionary), token_ids, sentence_ids
        )
        spellings, piece_offsets, piece_counts = _split_into_pieces(spellings)
        repeats = np.where(token_ids >= 0, piece_counts[token_ids], 0)
        piece_ids = concat_ranges(piece_offsets[token_ids], repeats)
        words = spellings.take(piece_ids)
        letters = np.append(words.letters, np.uint32(SPACE))
        hashes = hash_spans(
            spellings.letters.view(np.uint8),
            4 * spellings.offsets[:-1],
            4 * spellings.offsets[1:],
        )
        sentence_ids = np.repeat(sentence_ids, repeats)
        text_ids = np.repeat(text_ids, repeats)
        return cls(
            letters,
            words.offsets,
            hashes[piece_ids],
            sentence_ids,
            text_ids,
            len(texts),
        )

    def phrases(self, word_starts: np.ndarray, word_counts: np.ndarray) -> list[str]:
        """Return the phrase for each starting word index and word count."""
        spans = zip(
            self.spaces[word_starts] + 1, self.spaces[word_starts + word_counts]
        )
        return [
            self.letters[start:end].tobytes().decode("utf-32-le")
            for start, end in spans
        ]


def _extract_letters(tokens: pa.Array) -> Spellings:
    codes, offsets = code_points(pc.utf8_lower(tokens))
    is_letter = np.bincount(codes, minlength=128) > 0
    is_letter[is_letter] = [
        chr(code).isalpha() for code in np.flatnonzero(is_letter).tolist()
    ]
    char_map = np.arange(len(is_letter), dtype=np.uint32) * is_letter
    char_map[list(map(ord, _LOOKALIKES))] = list(map(ord, _LOOKALIKES.values()))
    has_letter = np.diff(lengths_to_offsets(is_letter[codes])[offsets]) > 0
    letters = char_map[codes] * np.repeat(has_letter, np.diff(offsets))
    return Spellings(letters[letters > 0], lengths_to_offsets(letters > 0)[offsets])


def _merge_single_letters(
    spellings: Spellings, token_ids: np.ndarray, sentence_ids: np.ndarray
) -> tuple[Spellings, np.ndarray]:
    """Merge each run of single letters into a new word. Its id replaces the run's first token; the rest become -1."""
    single_indices = np.flatnonzero((np.diff(spellings.offsets) == 1)[token_ids])
    starts = run_starts(
        single_indices - np.arange(len(single_indices)) + sentence_ids[single_indices]
    )
    lengths = np.diff(starts, append=len(single_indices))
    merge_starts = single_indices[starts[lengths >= _SPELLED_OUT_LETTERS]]
    lengths = lengths[lengths >= _SPELLED_OUT_LETTERS]
    merged_letters = spellings.letters[
        spellings.offsets[token_ids[concat_ranges(merge_starts, lengths)]]
    ]
    token_ids = token_ids.copy()
    token_ids[concat_ranges(merge_starts, lengths)] = -1
    token_ids[merge_starts] = len(spellings) + np.arange(len(merge_starts))
    return (
        spellings.followed_by(Spellings(merged_letters, lengths_to_offsets(lengths))),
        token_ids,
    )


def _split_into_pieces(
    spellings: Spellings,
) -> tuple[Spellings, np.ndarray, np.ndarray]:
    """Return the space-prefixed pieces, plus each word's piece offset and count. Empty words have no pieces."""
    piece_counts = -(-np.diff(spellings.offsets) // _MAX_LETTERS)
    starts = np.repeat(
        spellings.offsets[:-1], piece_counts
    ) + _MAX_LETTERS * concat_ranges(0, piece_counts)
    letters = np.insert(spellings.letters, starts, SPACE)
    return (
        Spellings(letters, np.append(starts + np.arange(len(starts)), len(letters))),
        lengths_to_offsets(piece_counts)[:-1],
        piece_counts,
    )
