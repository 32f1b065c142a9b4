"""Build the word and n-gram count tables of a Kneser-Ney model from a corpus, without pruning.

Words are counted first and assigned ids by frequency. The highest-order n-grams are then hash-partitioned into
shards. Each shard aggregates and writes its n-grams, then sends updates to the next lower order: each n-gram adds
one predecessor to its suffix and one follower to its prefix. Each order therefore takes one shuffle, nothing is
grouped by context, and a task sends each n-gram once regardless of its frequency.

A message consists of a word sequence, a ``follower_count`` and an ``increment``. If the follower count is 0, the
increment is added to the sequence's own count; otherwise it is the number of followers with that count. Messages are
batched into compressed packs, one per sender and shard, since one shuffled row per message would be several times the
size of the corpus.

Each task sends to at most ``fan_out`` others. With more shards than that, messages go through relays, each of which
combines messages from a subset of senders for one shard range and forwards them to narrower ranges. This keeps packs
full at any corpus size, and even the most frequent n-gram reaches its shard from a bounded number of tasks.

Each order's packs are staged in the shared folder, and its shards are processed in waves. A wave's packs and shuffle
files are deleted as soon as it completes, so disk usage stays close to the size of the model plus unread messages.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.llm import arrays
from ticketloom.llm.arrays import (
    hash_columns,
    downcast_unsigned,
    run_starts,
    sort_with_indices,
    text_slices,
)
from ticketloom.llm.hash_arrays import shard_of, write_shard
from ticketloom.llm.lookups import (
    StoredTable,
    Table,
    map_with_shard_lookups,
    make_table_loader,
)
from ticketloom.llm.waves import count_waves, freeing_shuffles
from ticketloom.llm.words import Words
from ticketloom.sources.filesystem import WorkingFolder
from ticketloom.sources.scratch import materialize, get_checkpoint_folder

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)

# The vocabulary stores each word's id and count. An n-gram table stores each n-gram's count, the sum of its followers'
# counts, and the number of followers with a count of 1, 2, and 3 or more.
VOCABULARY_WIDTH, NGRAM_WIDTH = 2, 5

# Per order: the number of n-grams with a count of 1, 2, 3, 4, and 5 or more, followed by the sum of all counts.
_TALLY_WIDTH = 6
_SEND_BUFFER_BYTES = 8 << 20
_PACK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "columns": pa.list_(pa.binary()),
        "tallies": pa.list_(pa.int64()),
    }
)
# Packs are already compressed, and small row groups limit writer and reader memory usage.
_PACK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Route:
    """A route to a table's ``shards`` through ``relays`` intermediate hops, with ``choices`` destinations per hop."""

    shards: int
    relays: int
    choices: int

    @classmethod
    def to(cls, shards: int, fan_out: int) -> "Route":
        num_hops = max(1, math.ceil(math.log(shards, fan_out)))
        return cls(shards, num_hops - 1, math.ceil(shards ** (1 / num_hops)))

    def next_stops(self, hashes: np.ndarray, sender: int) -> np.ndarray:
        """Return each n-gram's next hop: its shard, or the sender's relay for the range containing that shard."""
        range_size = self.choices**self.relays
        return (
            shard_of(hashes, self.shards) // range_size * range_size
            + sender % range_size
        )

    def wave_width(self, max_waves: int) -> int:
        """Return the number of consecutive shards per wave for at most ``max_waves`` waves. No relay spans two waves."""
        range_size = self.choices**self.relays
        return math.ceil(self.shards / (max_waves * range_size)) * range_size


def count_words(
    texts: DataFrame, folder_uri: str, shard_entries: int
) -> dict[str, int]:
    """Write the vocabulary table and return the counts of ``texts``, ``words``, ``distinct_words`` and ``shards``."""
    with freeing_shuffles(texts.sparkSession):
        counts = texts.mapInArrow(_word_counts, "hash bigint, count bigint")
        counts = materialize(counts.groupBy("hash").agg(F.sum("count").alias("count")))
    stats = counts.selectExpr(
        "coalesce(sum(IF(hash IS NULL, count, 0)), 0) AS texts",
        "coalesce(sum(IF(hash IS NULL, 0, count)), 0) AS words",
        "count(hash) AS distinct_words",
    ).first()
    shards = max(1, math.ceil(stats.distinct_words / shard_entries))

    def write_vocabulary_shard(words: pa.Table) -> pa.Table:
        shard = words["shard"][0].as_py()
        words = words.drop_null()
        hashes = words["hash"].to_numpy().view(np.uint64)
        counts = words["count"].to_numpy()
        sort_indices = np.argsort(hashes)
        # Shards are random samples of the words, so assigning ids round-robin roughly orders them by frequency.
        ids = (
            FIRST_WORD
            + shard
            + shards * np.argsort(np.argsort(-counts[sort_indices], kind="stable"))
        )
        write_shard(
            folder_uri, shard, hashes[sort_indices], [ids, counts[sort_indices]], shards
        )
        return pa.table({"shard": [shard]})

    sharded_df = counts.dropna().withColumn(
        "shard", pmod("hash", lit(shards)).cast("int")
    )
    _group_by_shard(sharded_df, range(shards)).applyInArrow(
        write_vocabulary_shard, "shard bigint"
    ).count()
    return stats.asDict() | {"shards": shards}


def count_ngrams(
    texts: DataFrame,
    vocabulary: StoredTable,
    folder_uris: list[str],
    shards: list[int],
    fan_out: int,
    mapped_bytes: int,
) -> list[list[int]]:
    """Write one table per order, starting at 1, using the given folders and shard counts. Return per-order tallies."""
    order = len(shards)
    routes = [Route.to(count, fan_out) for count in shards]
    spark = texts.sparkSession
    schema = from_arrow_schema(_PACK_SCHEMA)
    open_tables = make_table_loader(spark, [vocabulary], mapped_bytes)
    # Indexed by n-gram length. Length 0 receives only the tallies.
    staging_folders = [
        WorkingFolder(spark, get_checkpoint_folder(spark), "packs")
        for _ in range(order + 1)
    ]
    wave_widths = [
        shards[0],
        *(route.wave_width(count_waves(spark, route.shards)) for route in routes),
    ]

    def stage_packs(packs: DataFrame, length: int) -> None:
        writer = packs.withColumn(
            "wave", expr(f"shard DIV {wave_widths[length]}")
        ).write.partitionBy("wave")
        writer.options(**_PACK_FILE_OPTIONS).mode("append").parquet(
            staging_folders[length].path
        )

    def count_block_ngrams(
        block: pa.RecordBatch, tables: list[Table]
    ) -> pa.RecordBatch:
        return _count_highest_order(block["text"], *tables, order, routes[-1])

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = open_tables()
        return (
            count_block_ngrams(batch[rows], tables)
            for batch in batches
            for rows in text_slices(batch["text"], _SEND_BUFFER_BYTES)
        )

    def process_wave(length: int, wave: int) -> None:
        route = routes[length - 1]
        staging_folder = staging_folders[length]
        width = wave_widths[length]
        wave_shards = range(wave * width, min((wave + 1) * width, route.shards))
        packs = spark.read.schema(schema).parquet(
            *map(staging_folder.child, staging_folder.find(f"wave={wave}"))
        )
        relays = [
            _make_relay(length, replace(route, relays=remaining))
            for remaining in reversed(range(route.relays))
        ]
        for step in (
            *relays,
            _make_shard_writer(length, folder_uris[length - 1], routes),
        ):
            packs = _group_by_shard(packs, wave_shards, per_task=2).applyInArrow(
                step, schema
            )
        stage_packs(packs, length - 1)
        staging_folder.release_wave(wave)

    initial_packs = (
        texts.mapInArrow(count_partition_ngrams, schema)
        if open_tables
        else map_with_shard_lookups(
            texts, "text", [vocabulary], count_block_ngrams, schema
        )
    )
    with freeing_shuffles(spark):
        stage_packs(initial_packs, order)
        for length in range(order, 0, -1):
            for wave in range(math.ceil(shards[length - 1] / wave_widths[length])):
                process_wave(length, wave)
    tallies = spark.read.schema(schema).parquet(staging_folders[0].path)
    sums = tallies.select(
        [F.sum(col("tallies")[i]) for i in range(order * _TALLY_WIDTH)]
    ).first()
    for staging_folder in staging_folders:
        staging_folder.release()
    return np.reshape(sums, (order, _TALLY_WIDTH)).tolist()


def pad_word_ids(
    word_ids: np.ndarray, words_per_text: np.ndarray, order: int
) -> np.ndarray:
    """Pad each text in the concatenated ``word_ids`` with ``order - 1`` leading ``BEGIN`` ids and a trailing ``END``."""
    ends = np.cumsum(words_per_text + order)
    ids = np.full(ends[-1], BEGIN)
    ids[ends - 1] = END
    ids[arrays.concat_ranges(ends - 1 - words_per_text, words_per_text)] = word_ids
    return ids


def _group_by_shard(rows: DataFrame, shards: range, per_task: int = 1) -> GroupedData:
    """Group rows by shard, including empty shards. Shards go to tasks round-robin, since hashing would cause skew."""
    placeholders = rows.sparkSession.range(
        shards.start, shards.stop, numPartitions=1
    ).selectExpr("int(id) AS shard")
    all_shards_df = rows.unionByName(placeholders, allowMissingColumns=True)
    return all_shards_df.repartitionById(
        math.ceil(len(shards) / per_task), "shard"
    ).groupBy("shard")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word counts of each batch, plus a null-hash row holding its number of texts."""
    for batch in batches:
        hashes = np.concatenate(
            [
                Words.of(batch["text"][rows]).hashes
                for rows in text_slices(batch["text"])
            ]
        )
        hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"hash": hashes, "count": counts})
        yield pa.record_batch(
            {"hash": pa.nulls(1, pa.int64()), "count": [batch.num_rows]}
        )


def _count_highest_order(
    texts: pa.Array, vocabulary: Table, order: int, route: Route
) -> pa.RecordBatch:
    word_chunks = (Words.of(texts[rows]) for rows in text_slices(texts))
    ids = np.concatenate(
        [
            pad_word_ids(
                vocabulary.lookup_repeated(words.hashes)[0], words.counts, order
            )
            for words in word_chunks
        ]
    )
    end_positions = np.flatnonzero(ids != BEGIN)
    ngrams = [ids[end_positions - offset] for offset in reversed(range(order))]
    return _pack_messages(
        ngrams,
        np.zeros(len(end_positions), np.int8),
        np.ones(len(end_positions), np.int8),
        route,
    )


def _make_relay(length: int, next_route: Route) -> Callable[[pa.Table], pa.Table]:
    def forward_packs(packs: pa.Table) -> pa.Table:
        tallies = pa.RecordBatch.from_pylist(
            packs.select(["shard", "tallies"]).drop_null().to_pylist(), _PACK_SCHEMA
        )
        return pa.Table.from_batches(
            [tallies, _pack_messages(*_unpack_messages(packs, length), next_route)]
        )

    return forward_packs


def _make_shard_writer(
    length: int, folder_uri: str, routes: list[Route]
) -> Callable[[pa.Table], pa.Table]:
    def write_ngram_shard(packs: pa.Table) -> pa.Table:
        shard = packs["shard"][0].as_py()
        hashes, ngrams, values = _aggregate_ngrams(*_unpack_messages(packs, length))
        counts = values[0]
        # A sequence starting with two BEGIN ids is only a placeholder for the shorter n-gram at the start of a text.
        is_valid = ngrams[1] != BEGIN if length > 1 else np.ones(len(hashes), bool)
        valid_values = [column[is_valid] for column in values]
        write_shard(
            folder_uri, shard, hashes[is_valid], valid_values, routes[length - 1].shards
        )

        tallies = np.zeros((len(routes), _TALLY_WIDTH), np.int64)
        tallies[length - 1] = [
            *np.bincount(np.minimum(counts[is_valid], 5), minlength=6)[1:],
            counts[is_valid].sum(),
        ]
        tallies = sum(
            map(np.array, packs["tallies"].drop_null().to_pylist()), tallies.ravel()
        )
        next_route = routes[max(0, length - 2)]
        output_batches = [
            pa.RecordBatch.from_pylist(
                [{"shard": shard % next_route.shards, "tallies": tallies}], _PACK_SCHEMA
            )
        ]
        if length > 1:
            output_batches.append(
                _pack_messages(
                    ngrams[1:],
                    np.zeros_like(counts),
                    np.where(is_valid, 1, counts),
                    next_route,
                )
            )
            contexts = [ids[is_valid] for ids in ngrams[:-1]]
            follower_counts = counts[is_valid]
            output_batches.append(
                _pack_messages(
                    contexts, follower_counts, np.ones_like(follower_counts), next_route
                )
            )
        return pa.Table.from_batches(output_batches)

    return write_ngram_shard


def _aggregate_ngrams(
    ngrams: list[np.ndarray], follower_counts: np.ndarray, increments: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Aggregate messages by n-gram. Return the sorted distinct hashes, their word ids and their table columns."""
    hashes, sort_indices = sort_with_indices(hash_columns(ngrams))
    starts = run_starts(hashes)
    follower_counts, increments, distinct_indices = (
        follower_counts.take(sort_indices),
        increments.take(sort_indices),
        sort_indices.take(starts),
    )
    weights = [
        follower_counts == 0,
        follower_counts,
        follower_counts == 1,
        follower_counts == 2,
        follower_counts >= 3,
    ]
    values = [np.add.reduceat(increments * weight, starts) for weight in weights]
    return hashes.take(starts), [ids.take(distinct_indices) for ids in ngrams], values


def _pack_messages(
    ngrams: list[np.ndarray],
    follower_counts: np.ndarray,
    increments: np.ndarray,
    route: Route,
) -> pa.RecordBatch:
    """Combine matching messages and pack them by next hop. Packs are sorted by first word id, which is delta-encoded."""
    hashes = hash_columns(ngrams)
    word_bits = max(1, int(ngrams[0].max(initial=0)).bit_length())
    message_hashes = hashes * (2 * follower_counts.astype(np.uint64) + 1)
    keys, sort_indices = sort_with_indices(
        ngrams[0].astype(np.uint64) << (64 - word_bits) | message_hashes >> word_bits
    )
    columns = [
        keys >> (64 - word_bits),
        *(
            downcast_unsigned(column).take(sort_indices)
            for column in (*ngrams[1:], follower_counts)
        ),
    ]
    starts = run_starts(*columns)
    totals = np.add.reduceat(
        downcast_unsigned(increments).take(sort_indices), starts, dtype=np.int64
    )
    columns = [
        *(downcast_unsigned(column.take(starts)) for column in columns),
        downcast_unsigned(totals),
    ]

    def encode_pack(indices: np.ndarray) -> list[bytes]:
        first_word_ids, *other_columns = (column.take(indices) for column in columns)
        first_word_ids[1:] -= first_word_ids[:-1]
        return list(map(arrays.pack_integers, [first_word_ids, *other_columns]))

    next_hops = downcast_unsigned(
        route.next_stops(hashes, TaskContext.get().partitionId())
    )
    indices_by_hop = arrays.group_indices(next_hops.take(sort_indices.take(starts)))
    return pa.RecordBatch.from_pylist(
        [
            {"shard": hop, "columns": encode_pack(indices)}
            for hop, indices in indices_by_hop
        ],
        _PACK_SCHEMA,
    )


def _unpack_messages(
    packs: pa.Table, length: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    decoded_packs = [np.empty((length + 2, 0), np.int64)]
    for columns in packs["columns"].drop_null().to_pylist():
        first_word_deltas, *other_columns = map(arrays.unpack_integers, columns)
        decoded_packs.append(np.stack([np.cumsum(first_word_deltas), *other_columns]))
    *ngrams, follower_counts, increments = np.hstack(decoded_packs)
    return ngrams, follower_counts, increments
