"""Process texts against hash-array lookup tables of any size.

Tables within a size limit are fully memory-mapped by every worker, which avoids a shuffle. Larger tables use a
distributed lookup: rows are staged as blocks in the shared folder, each block sends its distinct hashes to tasks
that map one shard each, and the responses are regrouped by block. A block requests each hash once, however frequent.
Blocks are processed in waves; once a wave's results are stored, its blocks and shuffle files are deleted.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.llm.arrays import (
    binary_array,
    downcast_unsigned,
    run_starts,
    sort_with_indices,
    text_bytes,
    text_slices,
)
from ticketloom.llm.hash_arrays import MappedTable, shard_of
from ticketloom.llm.shared_files import (
    create_file,
    mappable_folder,
    open_file,
    require_empty_folder_uri,
)
from ticketloom.llm.waves import MAX_WAVES, count_waves, freeing_shuffles
from ticketloom.llm.words import Words
from ticketloom.sources.filesystem import Folder, WorkingFolder
from ticketloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    get_checkpoint_folder,
    create_working_folder,
)

# Maximum bytes that one machine memory-maps, and downloads if the tables are not in a mounted folder.
MAX_MAPPED_BYTES = 4 << 30

_BLOCK_BYTES = 8 << 20
# In a request, `wide` holds the hashes to look up. In a response, `narrow` holds one byte per value of the matching
# rows, and `wide` holds the values that overflow it.
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.string(),
        "table": pa.int32(),
        "shard": pa.int32(),
        "narrow": pa.binary(),
        "wide": pa.binary(),
    }
)
_OVERFLOW_SENTINEL = 255


@dataclass(frozen=True)
class LookupResults:
    """The subset of a table requested by one block."""

    hashes: np.ndarray
    columns: np.ndarray

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        sorted_hashes, sort_indices = sort_with_indices(hashes)
        positions = np.empty_like(sort_indices)
        positions[sort_indices] = np.searchsorted(self.hashes, sorted_hashes)
        return self.columns.take(positions, axis=1).astype(np.int64)

    lookup_repeated = lookup


Table = MappedTable | LookupResults


@dataclass(frozen=True)
class StoredTable:
    """A sharded table on disk. ``hashes_of`` computes its lookup keys from words and the tables of earlier ``step``s."""

    path: str
    shards: int
    width: int
    step: int
    hashes_of: Callable[[Words, Sequence[Table]], np.ndarray]


def make_table_loader(
    spark: SparkSession, tables: Sequence[StoredTable], mapped_bytes: int
) -> Callable[[], list[MappedTable]] | None:
    """Return a function that memory-maps all tables in a task, or None if their total size exceeds ``mapped_bytes``."""
    if sum(Folder(spark, table.path).size() for table in tables) > mapped_bytes:
        return None
    folders = [mappable_folder(spark, table.path) for table in tables]
    return lambda: [
        MappedTable(folder(), table.shards, table.width)
        for folder, table in zip(folders, tables)
    ]


def map_with_shard_lookups(
    rows: DataFrame,
    text: str,
    tables: Sequence[StoredTable],
    map_fn: Callable[[pa.RecordBatch, list[Table]], pa.RecordBatch],
    schema: StructType,
    open_mapped: Callable[[], list[Table]] = list,
) -> DataFrame:
    """Apply ``map_fn`` to each block of rows and the lookup results for its ``text``. ``tables`` must be in step order.

    Tables from ``open_mapped`` (see ``make_table_loader``) need no shard requests and precede all others.
    """
    spark = rows.sparkSession
    messages_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    buckets = [
        WorkingFolder(spark, get_checkpoint_folder(spark), "blocks")
        for _ in range(MAX_WAVES)
    ]
    bucket_uris = [bucket.uri() for bucket in buckets]
    results_uri = require_empty_folder_uri(
        spark, create_working_folder(spark, "results")
    )
    table_uris = [Folder(spark, table.path).uri() for table in tables]

    def stage_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch[text], _BLOCK_BYTES)
        ):
            name = uuid.uuid4().hex
            _write_block(
                f"{bucket_uris[_parse_block_number(name) % len(bucket_uris)]}/{name}",
                block,
            )
            yield pa.RecordBatch.from_pylist(
                [{"block": name, "table": -1, "shard": _parse_block_number(name)}],
                _MESSAGE_SCHEMA,
            )

    def load_block_with_lookups(
        messages: pa.Table, num_resolved: int
    ) -> tuple[pa.RecordBatch, Words, list[Table]]:
        name = messages["block"][0].as_py()
        block = _read_block(
            f"{bucket_uris[_parse_block_number(name) % len(bucket_uris)]}/{name}"
        )
        words = Words.of(block[text])
        lookup_tables = open_mapped()
        for table_id, table in enumerate(tables[:num_resolved]):
            hashes, shard_order = _lookup_keys(table, words, lookup_tables)
            responses = messages.filter(pc.field("table") == table_id).sort_by("shard")
            values = downcast_unsigned(_decode_response_values(responses))
            columns = np.empty((table.width, len(hashes)), values.dtype)
            columns[:, shard_order] = values.reshape(-1, table.width).T
            lookup_tables.append(LookupResults(hashes, columns))
        return block, words, lookup_tables

    def run_lookup_step(
        messages: DataFrame, num_blocks: int, table_ids: list[int]
    ) -> DataFrame:
        def append_requests(prior_messages: pa.Table) -> pa.Table:
            _, words, lookup_tables = load_block_with_lookups(
                prior_messages, table_ids[0]
            )
            requests = (
                _build_requests(
                    prior_messages["block"][0], i, tables[i], words, lookup_tables
                )
                for i in table_ids
            )
            return pa.concat_tables([prior_messages.cast(_MESSAGE_SCHEMA), *requests])

        def serve_requests(
            key: tuple[pa.Scalar, ...], requests: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            if (table_id := key[0].as_py()) not in table_ids:
                yield from requests
                return
            shard = MappedTable(
                table_uris[table_id], tables[table_id].shards, tables[table_id].width
            )
            for batch in requests:
                yield _answers(batch, shard)

        requests_df = (
            messages.repartition(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(append_requests, messages_schema)
        )
        sharded_df = requests_df.repartition(num_blocks, "table", "shard")
        return sharded_df.groupBy("table", "shard").applyInArrow(
            serve_requests, messages_schema
        )

    def process_block(responses: pa.Table) -> pa.Table:
        block, words, lookup_tables = load_block_with_lookups(responses, len(tables))
        del words
        _write_block(
            f"{results_uri}/{responses['block'][0]}", map_fn(block, lookup_tables)
        )
        return responses.select(["block"])[:1]

    def load_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _read_block(f"{results_uri}/{name}")
            for batch in batches
            for name in batch["block"]
        )

    # Materialize so that later steps only see the blocks written by each task's successful attempt.
    bucket_sizes = {
        f"lot_{bucket_id}": f"count_if(shard % {len(buckets)} = {bucket_id})"
        for bucket_id in range(len(buckets))
    }
    staged_df, bucket_sizes = materialize_with_metrics(
        rows.mapInArrow(stage_blocks, messages_schema), bucket_sizes
    )
    num_waves = count_waves(spark, sum(bucket_sizes.values()))
    for bucket_ids in (
        range(wave, len(buckets), num_waves) for wave in range(num_waves)
    ):
        if num_blocks := sum(
            bucket_sizes[f"lot_{bucket_id}"] for bucket_id in bucket_ids
        ):
            with freeing_shuffles(spark):
                messages_df = staged_df.where(
                    (col("shard") % len(buckets)).isin(*bucket_ids)
                )
                for _, step_table_ids in groupby(
                    range(len(tables)), lambda table_id: tables[table_id].step
                ):
                    messages_df = run_lookup_step(
                        messages_df, num_blocks, list(step_table_ids)
                    )
                materialize(
                    messages_df.repartition(num_blocks, "block")
                    .groupBy("block")
                    .applyInArrow(process_block, "block string")
                )
        for bucket_id in bucket_ids:
            buckets[bucket_id].release()
    return (
        staged_df.select("block")
        .repartition(max(1, sum(bucket_sizes.values())))
        .mapInArrow(load_results, schema)
    )


def _parse_block_number(block_name: str) -> int:
    return int(block_name[:7], 16)


def _write_block(uri: str, block: pa.RecordBatch) -> None:
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with create_file(uri) as file, pa.ipc.new_stream(
        file, block.schema, options=options
    ) as writer:
        writer.write_batch(block)


def _read_block(uri: str) -> pa.RecordBatch:
    with open_file(uri) as file:
        return pa.ipc.open_stream(file).read_next_batch()


def _lookup_keys(
    table: StoredTable, words: Words, prior_tables: list[Table]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and the indices that sort them by shard."""
    hashes = np.sort(table.hashes_of(words, prior_tables))
    hashes = hashes[run_starts(hashes)]
    return hashes, np.argsort(
        downcast_unsigned(shard_of(hashes, table.shards)), kind="stable"
    )


def _build_requests(
    block: pa.Scalar,
    table_id: int,
    table: StoredTable,
    words: Words,
    prior_tables: list[Table],
) -> pa.Table:
    hashes = np.take(*_lookup_keys(table, words, prior_tables))
    shards = shard_of(hashes, table.shards)
    starts = run_starts(shards)
    routing_columns = [
        pa.repeat(block, len(starts)),
        [table_id] * len(starts),
        shards[starts],
    ]
    wide = binary_array(hashes, 8 * np.append(starts, len(hashes)))
    return pa.table(
        [*routing_columns, pa.nulls(len(starts), pa.binary()), wide],
        schema=_MESSAGE_SCHEMA,
    )


def _answers(requests: pa.RecordBatch, shard: MappedTable) -> pa.RecordBatch:
    hashes, offsets = text_bytes(requests["wide"])
    result_columns = shard.lookup(hashes.view(np.uint64))
    values = result_columns.T.ravel()
    offsets = offsets // 8 * len(result_columns)
    overflow_indices = np.flatnonzero(values >= _OVERFLOW_SENTINEL)
    narrow = binary_array(
        np.minimum(values, _OVERFLOW_SENTINEL).astype(np.uint8), offsets
    )
    wide = binary_array(
        values[overflow_indices], 8 * np.searchsorted(overflow_indices, offsets)
    )
    return pa.record_batch(
        [*requests.select(["block", "table", "shard"]).columns, narrow, wide],
        schema=_MESSAGE_SCHEMA,
    )


def _decode_response_values(responses: pa.Table) -> np.ndarray:
    values = text_bytes(responses["narrow"].combine_chunks())[0].astype(np.int64)
    values[values == _OVERFLOW_SENTINEL] = text_bytes(
        responses["wide"].combine_chunks()
    )[0].view(np.int64)
    return values
