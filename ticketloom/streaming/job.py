"""Base classes for streaming jobs: file sources, exactly-once writes to a store, and backfills from stored tables."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ticketloom.operators.relational import broadcast_if_small
from ticketloom.sources.merging import DatasetFormat, merge_small_folders
from ticketloom.sources.schemas import table_ddl
from ticketloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_working_folder,
)
from ticketloom.sources.store import COMPACT_EVERY, Commit, Store
from ticketloom.sources.tables import read_table

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Stream Parquet files from a folder using the named table's schema."""
    return (
        spark.readStream.schema(table_ddl(table))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


class StreamJob(ABC):
    """A streaming job that writes to a store. When restarted on the same folder, it resumes from its checkpoint.

    With a trigger ``interval`` such as '1 minute' it runs until stopped; otherwise it processes available data and exits.
    """

    # Source tables, in the order in which `start` takes their streams.
    feeds: tuple[str, ...]
    # Formats of the append-only datasets. Their small folders are merged as the job runs.
    appended: Mapping[str, DatasetFormat] = {}

    def __init__(self, store: Store, interval: str | None = None):
        self.store = store
        self.interval = interval

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def run(self, landing_dir: str, state_partitions: int | None = None) -> None:
        """Process the files in ``<landing_dir>/<table>`` and wait for the queries to terminate.

        The number of state partitions is fixed on the first run and defaults to the session's shuffle partitions.
        """
        spark = (
            _with_shuffle_partitions(self.store.spark, state_partitions)
            if state_partitions
            else self.store.spark
        )
        queries = self.start(
            *(
                read_parquet_stream(spark, f"{landing_dir}/{name}", name)
                for name in self.feeds
            )
        )
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def backfill(
        self, data_dir: str, num_chunks: int = 2, state_partitions: int | None = None
    ) -> DataFrame:
        """Replay stored tables in evenly sized chunks, restarting the job for each, and return the result."""
        spark = self.store.spark
        landing_dir = create_working_folder(spark, "arrivals")
        tables = {name: read_table(spark, data_dir, name) for name in self.feeds}
        for chunk_index in range(num_chunks):
            for name, df in tables.items():
                chunk_df = df.filter(
                    pmod(xxhash64(df.columns[0]), lit(num_chunks)) == chunk_index
                )
                chunk_df.write.mode("append").parquet(f"{landing_dir}/{name}")
            self.run(landing_dir, state_partitions)
        return self.result()

    def _each_batch(
        self,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode(mode).option(
            "checkpointLocation", self.store.folder.child("_checkpoint")
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def _commit_batches(
        self, rows: DataFrame, write: Callable[[DataFrame, Commit], object]
    ) -> StreamingQuery:
        return self._each_batch(rows, partial(self._commit_once, write=write))

    def _upsert_once(
        self, changes_df: DataFrame, batch_id: int, dataset: str, keys: Sequence[str]
    ) -> None:
        self._commit_once(
            changes_df, batch_id, lambda rows, commit: commit.append(dataset, rows)
        )
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.store.compact(dataset, keys)

    def _commit_once(
        self,
        batch_df: DataFrame,
        batch_id: int,
        write: Callable[[DataFrame, Commit], object],
    ) -> None:
        label = f"batch-{batch_id}"
        if self.store.has_commit(label):
            # Spark replays the in-flight batch on restart. It is already committed, but must still run to update state.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.commit(label) as commit:
            write(batch_df, commit)
        merge_small_folders(self.store, self.appended)


class AggregateJob(StreamJob):
    """A job that maintains an aggregate table over its source stream, upserting only the rows each batch changes."""

    dataset: str
    keys: tuple[str, ...]

    @abstractmethod
    def aggregate(self, rows: DataFrame) -> DataFrame:
        """Aggregate the input to one row per distinct value of ``keys``."""

    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        upsert = partial(self._upsert_once, dataset=self.dataset, keys=self.keys)
        return [self._each_batch(self.aggregate(*streams), upsert, "update")]

    def result(self) -> DataFrame:
        return self.store.read_keyed(self.dataset, self.keys)


class DeduplicatedTotalsJob(StreamJob):
    """A job that maintains running totals, counting each event once regardless of duplicate or late delivery.

    It uses no streaming state. Duplicates within a batch are combined before the shuffle, and previously seen events
    are stored in a table, from which each batch reads only the affected periods. Both tables are updated in one commit.
    """

    dataset: str
    keys: tuple[str, ...]
    # Deduplication key columns. The first is a date shared by all duplicates of an event.
    identity: tuple[str, ...]

    @abstractmethod
    def events(self, rows: DataFrame) -> DataFrame:
        """Extract events from the input rows. Events with the same ``identity`` must match in every column."""

    @abstractmethod
    def contributions(self, events_df: DataFrame) -> DataFrame:
        """Compute increments to the totals from a batch's distinct events, which include ``copies`` and ``is_new``."""

    @abstractmethod
    def sums(self) -> list[Column]:
        """Return the aggregate expressions that combine both increments and previous totals into new totals."""

    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._commit_once(batch_df, batch_id, self._add)
            if (batch_id + 1) % COMPACT_EVERY == 0:
                with self.store.commit("compaction") as commit:
                    commit.overwrite(self.dataset, self.result())
                    commit.overwrite(
                        "seen", self.store.read("seen").orderBy(*self.identity)
                    )

        return [self._each_batch(self.events(*streams), process_batch)]

    def result(self) -> DataFrame:
        return self.store.read_keyed(self.dataset, self.keys)

    def _add(self, batch_df: DataFrame, commit: Commit) -> None:
        id_cols = list(self.identity)
        period_col = self.identity[0]
        events_df = (
            batch_df.groupBy(*batch_df.columns)
            .agg(count("*").alias("copies"))
            .withColumn("is_new", lit(True))
        )
        metric_exprs = {
            "rows": "count(*)",
            "periods": f"to_json(collect_set({period_col}))",
        }
        events_df, metrics = materialize_with_metrics(events_df, metric_exprs)
        has_history = bool(self.store.folders("seen"))
        if has_history:
            affected_periods = map(date.fromisoformat, json.loads(metrics["periods"]))
            seen_df = self.store.read("seen").filter(
                col(period_col).isin(*affected_periods)
            )
            seen_df = seen_df.join(
                broadcast_if_small(events_df.select(*id_cols), metrics["rows"]),
                id_cols,
                "left_semi",
            )
            events_df = events_df.drop("is_new").join(
                seen_df.withColumn("is_new", lit(False)), id_cols, "left"
            )
            events_df = materialize(events_df.fillna({"is_new": True}))
        totals_df = self.contributions(events_df).groupBy(*self.keys).agg(*self.sums())
        if has_history:
            totals_df = totals_df.unionByName(
                self.result().join(totals_df, list(self.keys), "left_semi")
            )
            totals_df = totals_df.groupBy(*self.keys).agg(*self.sums())
        commit.append(self.dataset, totals_df)
        commit.append(
            "seen",
            events_df.filter("is_new")
            .select(*id_cols)
            .sortWithinPartitions(period_col),
        )


def _with_shuffle_partitions(spark: SparkSession, partitions: int) -> SparkSession:
    """Return a new session with the same config and the given shuffle partition count. The original is unchanged."""
    session = spark.newSession()
    target_conf = {**spark.conf.getAll, _SHUFFLE_PARTITIONS: str(partitions)}
    for key, value in target_conf.items() - session.conf.getAll.items():
        # Spark rejects runtime changes to application-level configs.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session
