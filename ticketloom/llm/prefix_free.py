"""Compute exact counts of frequent phrases (n-grams) from the dictionary of a prefix-free parse.

A window of words is a trigger if its hash is divisible by ``spacing``. A chunk runs from the start of one trigger to
the end of the next, so adjacent chunks overlap by one window (Boucher et al., 2019). Chunk boundaries are
content-defined, so a repeated passage is split the same way wherever it occurs, and the dictionary stores each of its
chunks once, with its frequency in the parse.

The window is one word shorter than the longest phrase. A phrase is assigned to the chunk in which it starts before the
closing trigger, so it is fully contained in that chunk and is never double-counted.

Phrases are counted one length at a time with Apriori pruning: an n-gram can be frequent only if its (n-1)-word prefix
and suffix both are. A Bloom filter of frequent (n-1)-grams therefore drops most rare phrases before the shuffle. The
filter's size is capped; a saturated filter admits more false positives but does not affect the counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    split,
    xxhash64,
)

from ticketloom.llm.arrays import (
    binary_array,
    hash_spans,
    list_array,
    mix64,
    concat_ranges,
    run_starts,
    text_bytes,
    text_slices,
)
from ticketloom.llm.words import Words
from ticketloom.sources.scratch import checkpoint_iteration

# Phrases never cross these boundary characters. Words are delimited by them, spaces and tabs.
_BOUNDARY_BYTES = b".,;:!?\x0a\x0b\x0c\x0d"
_WORD_CHARACTER = r"[^.,;:!?\x09-\x0D\x20]"


@dataclass(frozen=True)
class ParseSizes:
    """Chunk, Bloom filter, buffer and bucket sizing settings. These do not affect results."""

    spacing: int = 32
    filter_bytes: int = 32 << 20
    combined_phrases: int = 1_500_000
    bucket_words: int = 2_000_000


def build_chunk_dictionary(texts: DataFrame, window: int, spacing: int) -> DataFrame:
    """Return the distinct chunks of ``text`` per ``lang``, with their ``frequency`` and ``own_words`` count.

    ``own_words`` excludes the words of the closing trigger. The last chunk of a text has no closing trigger.
    """
    parse_chunks = partial(_parse_chunks, window=window, spacing=spacing)
    chunks = texts.mapInArrow(parse_chunks, "lang string, chunk string, own_words int")
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("frequency"))


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, sizes: ParseSizes = ParseSizes()
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent phrases (``lang``, ``phrase``, ``size``, ``count``) and the word count ``n`` per ``lang``."""
    dictionary = build_chunk_dictionary(texts, max(1, max_words - 1), sizes.spacing)
    dictionary, metrics = checkpoint_iteration(
        dictionary, {"words": "coalesce(sum(own_words), 0)"}
    )
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(shuffle_partitions, math.ceil(metrics["words"] / sizes.bucket_words))

    levels, bloom_filter = [], None
    for size in range(1, max_words + 1):
        counts = _weighted_counts(
            dictionary, size, bloom_filter, buckets, sizes.combined_phrases
        )
        frequent, metrics = checkpoint_iteration(
            counts.filter(col("count") >= min_count), {"phrases": "count(*)"}
        )
        levels.append(
            frequent.select("lang", "phrase", lit(size).alias("size"), "count")
        )
        if size == max_words or not metrics["phrases"]:
            break
        bloom_filter = _build_bloom_filter(
            frequent, size, min(metrics["phrases"] // 3 + 1, sizes.filter_bytes // 8)
        )
    return reduce(DataFrame.union, levels), dictionary.groupBy("lang").agg(
        expr("sum(own_words * frequency) AS n")
    )


def _parse_chunks(
    batches: Iterator[pa.RecordBatch], window: int, spacing: int
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, "text"):
        words = Words.of(batch["text"], _WORD_CHARACTER)
        text_ends = np.repeat(words.firsts[1:], words.counts)
        is_chunk_start = (words.sliding_hashes(window) % spacing == 0) & (
            np.arange(len(text_ends)) + window <= text_ends
        )
        is_chunk_start[words.firsts[:-1][words.counts > 0]] = True
        first_words = np.flatnonzero(is_chunk_start)
        own_words = np.diff(first_words, append=len(text_ends))
        byte_starts = words.starts[first_words]
        lengths = (
            words.ends[
                np.minimum(first_words + own_words + window, text_ends[first_words]) - 1
            ]
            - byte_starts
        )
        chunks = binary_array(
            words.data[concat_ranges(byte_starts, lengths)],
            np.append(0, np.cumsum(lengths)),
        )
        langs = batch["lang"].take(words.text_of(first_words))
        yield pa.record_batch(
            {
                "lang": langs,
                "chunk": chunks.cast(pa.string()),
                "own_words": own_words.astype("i4"),
            }
        )


def _weighted_counts(
    dictionary: DataFrame,
    size: int,
    bloom_filter: Broadcast | None,
    buckets: int,
    flush_threshold: int,
) -> DataFrame:
    """Count candidate phrases of ``size`` words, weighted by chunk frequency.

    Each task shuffles its phrases as per-bucket lists, since one row per phrase would be several times larger.
    """

    def combine_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunks in _slice_batches(batches, "chunk"):
            buffer.append(_extract_candidate_phrases(chunks, size, bloom_filter))
            if sum(map(len, buffer)) >= flush_threshold:
                yield _pack_phrases(pa.concat_tables(buffer), buckets)
                buffer.clear()
        if sum(map(len, buffer)):
            yield _pack_phrases(pa.concat_tables(buffer), buckets)

    return (
        dictionary.withColumn("lang_hash", xxhash64("lang"))
        .mapInArrow(
            combine_phrases,
            "bucket int, lang string, phrases string, counts array<bigint>",
        )
        .repartitionById(buckets, "bucket")
        .select(
            "bucket",
            "lang",
            inline(arrays_zip(split("phrases", "\n"), "counts")).alias(
                "phrase", "count"
            ),
        )
        .groupBy("bucket", "lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .drop("bucket")
    )


def _extract_candidate_phrases(
    chunks: pa.RecordBatch, size: int, bloom_filter: Broadcast | None
) -> pa.Table:
    """Return the potentially frequent ``size``-word phrases assigned to each chunk, with that chunk's frequency."""
    words = Words.of(chunks["chunk"], _WORD_CHARACTER)
    word_to_chunk = np.repeat(np.arange(len(chunks)), words.counts)
    starts = concat_ranges(
        words.firsts[:-1],
        np.clip(words.counts - size + 1, 0, chunks["own_words"].to_numpy()),
    )
    if bloom_filter:
        is_boundary = np.frombuffer(
            words.data.tobytes().translate(
                bytes(byte in _BOUNDARY_BYTES for byte in range(256))
            ),
            bool,
        )
        segment_ids = np.searchsorted(np.flatnonzero(is_boundary), words.starts)
        lang_hashes = chunks["lang_hash"].take(word_to_chunk)
        cells, masks = _bloom_filter_bits(
            words.sliding_hashes(size - 1), lang_hashes, len(bloom_filter.value)
        )
        in_filter = bloom_filter.value[cells] & masks == masks
        starts = starts[
            in_filter[starts]
            & in_filter[starts + 1]
            & (segment_ids[starts] == segment_ids[starts + size - 1])
        ]
    words_and_separators = binary_array(
        words.data, np.append(0, np.column_stack([words.starts, words.ends]))
    )
    phrase_words = (
        words_and_separators.take(2 * (starts + offset) + 1) for offset in range(size)
    )
    phrases = pc.binary_join_element_wise(
        *phrase_words, pa.scalar(b" ", pa.large_binary())
    ).cast(pa.string())
    source_chunks = chunks.select(["lang", "frequency"]).take(word_to_chunk[starts])
    return pa.table(
        {
            "lang": source_chunks["lang"],
            "phrase": phrases,
            "count": source_chunks["frequency"],
        }
    )


def _pack_phrases(phrases: pa.Table, buckets: int) -> pa.RecordBatch:
    partial_counts = phrases.group_by(["lang", "phrase"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    texts = partial_counts["phrase"].combine_chunks()
    langs = partial_counts["lang"].combine_chunks()
    data, offsets = text_bytes(texts)
    bucket_ids = (hash_spans(data, offsets[:-1], offsets[1:]) % buckets).astype(
        np.int32
    )
    lang_ids = langs.dictionary_encode().indices.to_numpy()
    order = np.lexsort([lang_ids, bucket_ids])
    starts = run_starts(bucket_ids[order], lang_ids[order])
    lengths = np.diff(starts, append=len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "lang": langs.take(order[starts]),
            "phrases": pc.binary_join(list_array(texts.take(order), lengths), "\n"),
            "counts": list_array(
                partial_counts["count_sum"].to_numpy()[order], lengths
            ),
        }
    )


def _build_bloom_filter(phrases: DataFrame, size: int, cell_count: int) -> Broadcast:
    """Build and broadcast a Bloom filter of ``size``-word phrases, stored as ``cell_count`` 64-bit cells."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "phrase"):
            hashes = Words.of(batch["phrase"], _WORD_CHARACTER).sliding_hashes(size)[
                ::size
            ]
            cells, masks = _bloom_filter_bits(hashes, batch["lang_hash"], cell_count)
            yield pa.record_batch({"cell": cells, "bits": masks})

    phrase_masks = phrases.withColumn("lang_hash", xxhash64("lang")).mapInArrow(
        compute_masks, "cell int, bits bigint"
    )
    cell_masks = (
        phrase_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(cell_count, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(cells)


def _bloom_filter_bits(
    hashes: np.ndarray, lang_hashes: pa.Array, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's cell index and the bitmask of its four bit positions in that cell."""
    hashes = mix64(hashes ^ lang_hashes.to_numpy().view(np.uint64))
    masks = reduce(
        np.bitwise_or,
        (np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12, 18)),
    )
    return ((hashes >> 32) * cell_count >> 32).astype(np.int32), masks.view(np.int64)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in text_slices(batch[column]))
