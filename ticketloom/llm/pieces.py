"""SentencePiece encoding and decoding. Encoding uses a lookup table of the corpus's distinct chunks.

A chunk is a run of whitespace markers plus the following word. Pieces never cross chunk boundaries, so a text's token
ids are the concatenation of its chunks' ids, and each distinct chunk in the table is tokenized only once:

1. Tasks split their documents into dictionary-encoded blocks: the distinct chunks, and an index (slot) per position.
2. The dictionaries are hash-partitioned into buckets by chunk. Each bucket builds its part of the lookup table.
3. Token ids are shuffled back to their blocks and put in document order using the slots stored in the shared folder.

A block requests each chunk once, which limits skew: the most frequent word costs no more than any other word present
in every block. Chunks and ids are shuffled as compressed lists, since one row per word would be several times the size
of the corpus.

A table has at most ``table_buckets`` buckets. If a corpus needs more, its blocks are salted across several tables, each
of which tokenizes a chunk once. This bounds the number of lists sent per block and received per bucket at any scale.
"""

import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from ticketloom.llm import arrays
from ticketloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    pack_integers,
    text_bytes,
    unpack_integers,
)
from ticketloom.llm.frames import sanitize_text
from ticketloom.llm.piece_model import MARKER, PieceModel, add_dummy_prefix
from ticketloom.llm.shared_files import create_file, open_file, require_empty_folder_uri
from ticketloom.sources.scratch import materialize_with_metrics, create_working_folder
from ticketloom.sources.tables import open_table

# Approximate number of token ids that a task assembles or decodes at a time.
_IDS_PER_BATCH = 250_000


@dataclass(frozen=True)
class TableSizes:
    """Block and bucket sizing settings. These do not affect results."""

    block_bytes: int = 16 << 20
    bucket_chunks: int = 250_000
    table_buckets: int = 2048


def encode_documents(
    docs: DataFrame, model: PieceModel, sizes: TableSizes = TableSizes()
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the SentencePiece library with BOS and EOS added.

    Null text is treated as empty and yields only BOS and EOS. Long texts are never truncated. ``doc_id`` is passed
    through, so every input row produces one output row, including duplicate rows and those with null or duplicate ids.
    Empty input gives empty output. Other columns are ignored.
    """
    return _encode(docs, model, lambda ids: {"ids": ids}, "ids array<int>", sizes)


def encode_and_decode(
    docs: DataFrame, model: PieceModel, sizes: TableSizes = TableSizes()
) -> DataFrame:
    """Like ``encode_documents``, but return ``packed_ids`` (little-endian 32-bit integers) and the ``decoded`` text."""
    processor = model.processor()

    def build_outputs(ids: pa.ListArray) -> dict[str, pa.Array]:
        packed = binary_array(
            ids.values.to_numpy().astype("<u4"),
            4 * ids.offsets.to_numpy().astype(np.int64),
        )
        return {
            "packed_ids": packed.cast(pa.binary()),
            "decoded": _decode_id_lists(ids, processor),
        }

    return _encode(
        docs, model, build_outputs, "packed_ids binary, decoded string", sizes
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode arrays of token ids with the SentencePiece library. A null array decodes to an empty string."""
    processor = model.processor()

    def decode(id_lists: pa.Array) -> pa.Array:
        slices = arrays.bounded_slices(id_lists.offsets.to_numpy(), _IDS_PER_BATCH)
        return pa.concat_arrays(
            [_decode_id_lists(id_lists[rows], processor) for rows in slices]
        )

    return arrow_udf(decode, "string")(coalesce(ids, array()))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    return encode_and_decode(
        open_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _encode(
    docs: DataFrame,
    model: PieceModel,
    build_outputs: Callable[[pa.ListArray], dict[str, pa.Array]],
    output_schema: str,
    sizes: TableSizes,
) -> DataFrame:
    """Return ``doc_id`` and the columns from ``build_outputs``, which runs in the worker that assembles the token ids."""
    folder = require_empty_folder_uri(
        docs.sparkSession, create_working_folder(docs.sparkSession, "positions")
    )
    texts = docs.select("doc_id", sanitize_text()).toDF("doc_id", "text")
    split_into_blocks = partial(
        _split_into_blocks, folder=folder, block_bytes=sizes.block_bytes
    )
    blocks = texts.mapInArrow(
        split_into_blocks,
        "block string, n_chunks bigint, lengths binary, chunks binary",
    )
    # Materialize so that downstream stages only see blocks from each task's single successful attempt.
    blocks, metrics = materialize_with_metrics(
        blocks, {"blocks": "count(*)", "chunks": "coalesce(sum(n_chunks), 0)"}
    )

    def assemble_block(responses: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in _assemble_documents(
            pa.Table.from_batches(responses), folder, model
        ):
            yield pa.record_batch({"doc_id": doc_ids, **build_outputs(ids)})

    required_buckets = max(1, math.ceil(metrics["chunks"] / sizes.bucket_chunks))
    tables = math.ceil(required_buckets / sizes.table_buckets)
    buckets = math.ceil(required_buckets / tables)
    partition_chunks = partial(_partition_chunks, tables=tables, buckets=buckets)
    common_schema = "block string, slot_gaps binary, lengths binary"
    return (
        blocks.mapInArrow(
            partition_chunks, f"bucket int, {common_schema}, chunks binary"
        )
        .repartitionById(tables * buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: _segment(requests, model), f"{common_schema}, ids binary"
        )
        .repartition(max(1, metrics["blocks"]), "block")
        .groupBy("block")
        .applyInArrow(assemble_block, f"doc_id {texts.dtypes[0][1]}, {output_schema}")
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct chunks and write its slots to a file whose name is unique across task attempts."""
    for batch in batches:
        for rows in arrays.text_slices(batch["text"], block_bytes):
            chunks, chunk_counts = _split_chunks(batch["text"][rows])
            dictionary, slots = _dictionary_encode_by_frequency(chunks)
            block_id = uuid.uuid4().hex
            metadata = {"slots": pack_integers(slots)}
            documents = pa.record_batch(
                {"doc_id": batch["doc_id"][rows], "chunks": chunk_counts},
                metadata=metadata,
            )
            with create_file(f"{folder}/{block_id}") as file, pa.ipc.new_stream(
                file, documents.schema
            ) as writer:
                writer.write_batch(documents)
            # A block is only assembled if it gets a response, so request a placeholder chunk if all texts are empty.
            requested = dictionary if len(dictionary) else pa.array([" "])
            yield pa.RecordBatch.from_pylist(
                [
                    {"block": block_id, "n_chunks": len(requested)}
                    | _pack_chunks(requested)
                ]
            )


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts in order, and the chunk count per text."""
    data, offsets = text_bytes(add_dummy_prefix(texts))
    is_marker = data == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_marker[1:] > is_marker[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return binary_array(data, starts), np.diff(np.searchsorted(starts, offsets))


def _dictionary_encode_by_frequency(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct chunks and each input chunk's slot. Sorting by descending frequency keeps most slots small."""
    encoded = chunks.dictionary_encode()
    codes = encoded.indices.to_numpy()
    frequencies = pa.table({"count": np.bincount(codes), "chunk": encoded.dictionary})
    order = pc.sort_indices(
        frequencies, [("count", "descending"), ("chunk", "ascending")]
    )
    return encoded.dictionary.take(order), np.argsort(order).astype(np.int32)[codes]


def _partition_chunks(
    batches: Iterator[pa.RecordBatch], tables: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            chunks = _unpack_chunks(block)
            data, offsets = text_bytes(chunks)
            first_bucket = zlib.crc32(block["block"].encode()) % tables * buckets
            requests = [
                {"bucket": np.int32(first_bucket + bucket), "block": block["block"]}
                | {
                    "slot_gaps": pack_integers(np.diff(slots, prepend=0)),
                    **_pack_chunks(chunks.take(slots)),
                }
                for bucket, slots in arrays.group_indices(
                    arrays.hash_spans(data, offsets[:-1], offsets[1:]) % buckets
                )
            ]
            yield pa.RecordBatch.from_pylist(requests)


def _segment(requests: pa.Table, model: PieceModel) -> pa.Table:
    """Tokenize one bucket's distinct chunks and return the token ids requested by each block."""
    requested_chunks = [_unpack_chunks(request) for request in requests.to_pylist()]
    encoded = pa.concat_arrays(requested_chunks).dictionary_encode()
    # SentencePiece prepends the first whitespace marker itself, unless the input is empty.
    processor = model.processor()
    marker_only_ids = [processor.piece_to_id(MARKER)]
    words = [chunk[1:].decode() for chunk in encoded.dictionary.to_pylist()]
    lookup = pa.array(
        [ids or marker_only_ids for ids in processor.encode(words)],
        pa.list_(pa.int32()),
    )
    request_boundaries = np.cumsum(list(map(len, requested_chunks)))[:-1]
    responses = [
        lookup.take(codes)
        for codes in np.split(encoded.indices.to_numpy(), request_boundaries)
    ]
    return (
        requests.select(["block", "slot_gaps"])
        .append_column(
            "lengths",
            [[pack_integers(ids.value_lengths().to_numpy()) for ids in responses]],
        )
        .append_column(
            "ids", [[pack_integers(ids.flatten().to_numpy()) for ids in responses]]
        )
    )


def _assemble_documents(
    responses: pa.Table, folder: str, model: PieceModel
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Reassemble one block's documents, yielding batches of document ids and their token ids."""

    def unpack_column(column: str) -> list[np.ndarray]:
        return list(map(unpack_integers, responses[column].to_pylist()))

    lookup = arrays.list_array(
        np.concatenate(unpack_column("ids")).astype(np.int32),
        np.concatenate(unpack_column("lengths")),
    )
    lookup = lookup.take(
        np.argsort(
            np.concatenate([np.cumsum(deltas) for deltas in unpack_column("slot_gaps")])
        )
    )
    with open_file(f"{folder}/{responses['block'][0]}") as file:
        documents = pa.ipc.open_stream(file).read_next_batch()
    slots = unpack_integers(documents.schema.metadata[b"slots"])
    starts = lengths_to_offsets(documents["chunks"].to_numpy())
    processor = model.processor()
    for rows in arrays.bounded_slices(starts, _IDS_PER_BATCH):
        chunk_tokens = lookup.take(slots[starts[rows.start] : starts[rows.stop]])
        doc_offsets = chunk_tokens.offsets.to_numpy()[
            starts[rows.start : rows.stop + 1] - starts[rows.start]
        ]
        bos_eos_ids = np.tile(
            [processor.bos_id(), processor.eos_id()], len(doc_offsets) - 1
        )
        ids = np.insert(
            chunk_tokens.values.to_numpy(), np.repeat(doc_offsets, 2)[1:-1], bos_eos_ids
        )
        yield documents["doc_id"][rows], arrays.list_array(
            ids, np.diff(doc_offsets) + 2
        )


def _pack_chunks(chunks: pa.Array) -> dict[str, bytes]:
    data, offsets = text_bytes(chunks)
    return {
        "lengths": pack_integers(np.diff(offsets)),
        "chunks": zstandard.compress(data),
    }


def _unpack_chunks(row: dict[str, bytes]) -> pa.Array:
    return binary_array(
        zstandard.decompress(row["chunks"]),
        lengths_to_offsets(unpack_integers(row["lengths"])),
    )


def _decode_id_lists(
    id_lists: pa.ListArray, processor: SentencePieceProcessor
) -> pa.Array:
    return pa.array(
        [processor.decode(ids.values.to_numpy().tolist()) or "" for ids in id_lists],
        pa.string(),
    )
