"""Load SentencePiece models and validate the properties that the tokenization operators rely on."""

import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Used to detect normalization, which would change some of these characters or the surrounding spaces.
_PROBE_TEXT = f"  {''.join(map(chr, range(1, 0xD800)))}  "


@dataclass(frozen=True)
class PieceModel:
    """The bytes of a model file. They are serialized with each task, so executors do not need a copy of the file."""

    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load and validate a model, defaulting to ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory.

        Raises ``ValueError`` unless the model has byte fallback, applies no normalization other than whitespace
        markers and the dummy prefix, and has no pieces that cross a word boundary.
        """
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        model = cls(path.read_bytes())
        processor = model.processor()
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(f"{path} has no byte fallback")
        if processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", MARKER):
            raise ValueError(f"{path} normalizes text")
        if any(" " in piece.lstrip(" ") for piece in model.scores()):
            raise ValueError(f"{path} has pieces that cross a whitespace marker")
        return model

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content, num_threads=1)

    def scores(self) -> dict[str, float]:
        """Return the score of each non-special piece, with whitespace markers replaced by spaces."""
        processor = self.processor()
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        return {
            processor.id_to_piece(piece_id).replace(MARKER, " "): processor.get_score(
                piece_id
            )
            for piece_id in range(processor.vocab_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }


def add_dummy_prefix(texts: pa.Array) -> pa.Array:
    """Replace whitespace markers with spaces and prepend a space (the model's dummy prefix) to each non-empty text."""
    texts = pc.replace_substring(texts.cast(pa.string()), MARKER, " ")
    return pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
    )
