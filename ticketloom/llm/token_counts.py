"""Compute exact token counts without materializing tokens.

Texts are split into fixed-size chunks regardless of token boundaries, and all chunks run through a counting transducer
in parallel. A chunk's entry state is not known in advance, so each chunk yields a map from every possible entry state
to its exit state and emitted token count. A parallel prefix scan composes these maps along each text.

A state is a suffix of the preceding text, so the maps identify it by its length. No shuffle is needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from ticketloom.llm.arrays import code_points, map_texts, concat_ranges
from ticketloom.llm.frames import sanitize_text
from ticketloom.llm.piece_model import PieceModel, add_dummy_prefix
from ticketloom.llm.transducer import CountingTransducer
from ticketloom.operators.relational import with_column_evaluated_once
from ticketloom.sources.tables import open_table

CHUNK_CHARS = 192
CONTEXT_TOKENS = 4096

_CHUNKS_PER_BATCH = 16_384
_SLICE_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of ``text``, excluding BOS and EOS tokens.

    ``model`` must be a byte-pair encoding (BPE) model without user-defined symbols. Null text is treated as empty and
    has no tokens. Each row is counted independently and in full, regardless of length or id, so duplicate rows get the
    same count and empty input gives empty output. Other columns pass through; an existing ``n_tokens`` is replaced.
    """
    scores = model.scores()
    _validate_transducer(model, CountingTransducer(scores), list(scores)[::100])
    counts = map_texts(
        sanitize_text(),
        lambda: partial(
            count_texts, transducer=CountingTransducer(scores), chunk_chars=chunk_chars
        ),
        "bigint",
        _SLICE_BYTES,
    )
    return with_column_evaluated_once(docs, "n_tokens", counts)


def count_texts(
    texts: pa.Array, transducer: CountingTransducer, chunk_chars: int = CHUNK_CHARS
) -> pa.Array:
    """Return the token count of each text in a slice."""
    codes, offsets = code_points(add_dummy_prefix(texts))
    symbols = transducer.symbols(codes)
    is_boundary = transducer.sure_boundaries(symbols)
    is_boundary[offsets] = True

    chunks_per_text = -(-np.diff(offsets) // chunk_chars)
    chunk_positions = concat_ranges(0, chunks_per_text)
    starts = np.repeat(offsets[:-1], chunks_per_text) + chunk_chars * chunk_positions
    ends = np.minimum(starts + chunk_chars, np.repeat(offsets[1:], chunks_per_text))

    # The maps must be wide enough to cover every possible exit state.
    width = 16
    while (maps := _state_maps(transducer, symbols, is_boundary, starts, ends, width))[
        0
    ].max(initial=0) >= width:
        width *= 2
    cumulative_counts = _prefix_scan(*maps, chunk_positions)

    counts = np.zeros(len(texts), np.int64)
    counts[chunks_per_text > 0] = cumulative_counts[
        np.cumsum(chunks_per_text)[chunks_per_text > 0] - 1, 0
    ]
    return pa.array(counts)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    docs_with_counts = count_tokens(
        open_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    )
    n_bytes = octet_length(sanitize_text()).cast("bigint")
    over_limit = col("n_tokens") > limit
    return docs_with_counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def _state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    is_boundary: np.ndarray,
    all_starts: np.ndarray,
    all_ends: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute exit states and emitted token counts, indexed by chunk and entry state.

    An entry state never extends back past a guaranteed token boundary. All entry states converge at the chunk's first
    such boundary, so only the head before it is processed per state, and the tail is processed once.
    """
    maps = np.zeros((2, len(all_starts), width), np.int64)
    boundaries = np.flatnonzero(is_boundary)
    for offset in range(0, len(all_starts), _CHUNKS_PER_BATCH):
        starts = all_starts[offset : offset + _CHUNKS_PER_BATCH]
        ends = all_ends[offset : offset + _CHUNKS_PER_BATCH]
        n_states = np.minimum(
            starts - boundaries[np.searchsorted(boundaries, starts, "right") - 1] + 1,
            width,
        )
        sync_points = np.minimum(boundaries[np.searchsorted(boundaries, starts)], ends)
        chunk_ids = np.repeat(np.arange(len(starts)), n_states)
        entry_states = concat_ranges(0, n_states)
        heads = transducer.run(
            symbols,
            starts[chunk_ids] - entry_states,
            sync_points[chunk_ids],
            is_boundary[sync_points[chunk_ids]],
        )
        tails = transducer.run(symbols, sync_points, ends, is_boundary[ends])
        maps[:, offset + chunk_ids, entry_states] = (
            np.array(heads) + np.array(tails)[:, chunk_ids]
        )
    return maps


def _prefix_scan(
    exit_states: np.ndarray, counts: np.ndarray, chunk_positions: np.ndarray
) -> np.ndarray:
    """Return token counts from the start of each text to the end of each chunk, using a Hillis-Steele scan."""
    stride = 1
    while len(active := np.flatnonzero(chunk_positions >= stride)):
        indexer = (active[:, None], exit_states[active - stride])
        exit_states[active], counts[active] = (
            exit_states[indexer],
            counts[active - stride] + counts[indexer],
        )
        stride *= 2
    return counts


def _validate_transducer(
    model: PieceModel, transducer: CountingTransducer, pieces: list[str]
) -> None:
    """Check transducer counts against SentencePiece on sample texts, as the library does not expose the model type."""
    samples = ["".join(pieces[start : start + 3]) for start in range(len(pieces))]
    if count_texts(pa.array(samples), transducer).to_pylist() != list(
        map(len, model.processor().encode(samples))
    ):
        raise ValueError("the model does not segment by merging pairs")
