"""Versioned job output, stored as numbered folders with atomic commits.

    <root>/00000007-report/added/<dataset>/    appended rows, or the merged contents of the dataset's latest folders
    <root>/00000007-report/full/<dataset>/     full snapshot that supersedes all earlier data
    <root>/_commits/00/00/00/00000007-report   commit marker: written last, with the row counts as JSON

A commit is visible only once its marker is complete, so an interrupted job never exposes partial output. The latest
marker points to each dataset's latest commit, which points to its predecessor, so no reader or writer scans the full
history. Nothing is renamed or deleted, which makes this safe on object stores. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import count
from string import digits
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, regexp_extract

from ticketloom.sources.filesystem import Folder
from ticketloom.sources.scratch import new_output_path, observe_metrics
from ticketloom.vocabulary import SEGMENTS

log = logging.getLogger(__name__)

# Tombstone flag: a row with this set deletes its key from a keyed dataset.
DELETED_COLUMN = "is_deleted"

# Jobs compact a keyed dataset after this many commits to it, which bounds the number of folders a reader opens.
COMPACT_EVERY = 50

# Label for commits that only merge folders. They change no rows and are excluded from the job's history.
MERGE = "merge"

_MARKER_BYTES = 1 << 24

Metrics = dict[str, Any]
Writer = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, read back from its store, and the metrics it reported."""

    rows: DataFrame
    figures: Metrics


class Part(NamedTuple):
    """One folder of a dataset. ``before`` names the commit that holds the previous part, if any."""

    commit_no: int
    folder: str
    rows: int
    before: str | None


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def write_json_lines(rows: DataFrame, path: str) -> None:
    rows.write.options(
        timeZone="UTC", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).json(path)


def segment_count_exprs(column: str = "business_type") -> dict[str, str]:
    """Return SQL aggregate expressions that count the rows in each segment."""
    return {segment: f"count_if({column} = '{segment}')" for segment in SEGMENTS}


class Commit:
    """A set of dataset writes that become visible atomically.

    Row counts are collected during each write. ``tally`` defines additional SQL aggregates to compute in the same pass.
    """

    def __init__(self, path: str, newest: Mapping[str, str]):
        self.path = path
        self.figures: Metrics = {}
        self.parts: dict[str, dict] = {}
        self._newest = newest
        self._written: dict[str, tuple[str, DataFrame]] = {}

    def append(
        self,
        dataset: str,
        rows: DataFrame,
        write: Writer = write_parquet,
        tally: Mapping[str, str] | None = None,
    ) -> str:
        """Append rows to a dataset and return the output path."""
        return self._write(
            dataset,
            self._claim(dataset, "added", self._newest.get(dataset)),
            rows,
            write,
            tally,
        )

    def overwrite(
        self,
        dataset: str,
        rows: DataFrame,
        write: Writer = write_parquet,
        tally: Mapping[str, str] | None = None,
    ) -> str:
        """Overwrite a dataset and return the output path."""
        return self._write(dataset, self.reserve(dataset), rows, write, tally)

    def replace(
        self, dataset: str, start_part: Part, rows: DataFrame, write: Writer
    ) -> str:
        """Replace ``start_part`` and all later parts of a dataset with ``rows``."""
        return self._write(
            dataset, self._claim(dataset, "added", start_part.before), rows, write, None
        )

    def reserve(self, dataset: str) -> str:
        """Reserve and return the output path for a dataset with its own writer, such as a fitted model."""
        return self._claim(dataset, "full", None)

    def written(self, dataset: str) -> DataFrame:
        """Read back the rows this commit wrote as Parquet, to avoid recomputing them."""
        path, df = self._written[dataset]
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _claim(self, dataset: str, kind: str, previous_commit: str | None) -> str:
        self.parts[dataset] = {"kind": kind, "rows": 0, "before": previous_commit}
        return f"{self.path}/{kind}/{dataset}"

    def _write(
        self,
        dataset: str,
        path: str,
        rows: DataFrame,
        write: Writer,
        tally: Mapping[str, str] | None,
    ) -> str:
        observed_df, observation = observe_metrics(
            rows, {"rows": "count(*)", **(tally or {})}
        )
        write(observed_df, path)
        self.figures[dataset] = observation.get
        self.parts[dataset]["rows"] = self.figures[dataset]["rows"]
        self._written[dataset] = (path, rows)
        return path


class Store:
    """One job's output datasets, which are overwritten, appended to or upserted through atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._markers: dict[str, dict] = {}

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Open the next commit. It takes effect only if the block exits without an exception."""
        last_commit_no, latest_commits = self._newest()
        candidates = (
            f"{commit_no:08d}-{label}" for commit_no in count(last_commit_no + 1)
        )
        name = next(
            name
            for name in candidates
            if not self.folder.find(name) + self.folder.find(_marker_path(name))
        )
        commit = Commit(self.folder.child(name), latest_commits)
        yield commit
        latest_commits = latest_commits | dict.fromkeys(commit.parts, name)
        marker = {
            "figures": commit.figures,
            "parts": commit.parts,
            "newest": latest_commits,
        }
        self.folder.create_file(_marker_path(name), json.dumps(marker, indent=2))
        log.info("committed %s: %s", commit.path, json.dumps(commit.figures))

    def history(self) -> Iterator[tuple[int, str]]:
        """Yield the number and label of each non-merge commit, newest first. Markers are read lazily."""
        return (
            (int(name[:8]), name[9:]) for name in self._names() if name[9:] != MERGE
        )

    def labels(self) -> list[str]:
        """Return the labels of all non-merge commits, oldest first."""
        return [label for _, label in self.history()][::-1]

    def has_commit(self, label: str) -> bool:
        """Return whether ``label`` is committed and is the latest of the labels that differ only in numeric suffix."""
        return label == next(
            (
                lbl
                for _, lbl in self.history()
                if lbl.rstrip(digits) == label.rstrip(digits)
            ),
            None,
        )

    def figures(self) -> Metrics:
        """Return the metrics of the latest non-merge commit."""
        return next(
            (
                self._marker(f"{commit_no:08d}-{label}")["figures"]
                for commit_no, label in self.history()
            ),
            {},
        )

    def parts(self, dataset: str) -> list[Part]:
        """Return a dataset's current parts, oldest first, or an empty list if it was never written."""
        parts = []
        commit_name = self._newest()[1].get(dataset)
        while commit_name:
            part = self._marker(commit_name)["parts"][dataset]
            folder = self.folder.child(f"{commit_name}/{part['kind']}/{dataset}")
            parts.append(
                Part(int(commit_name[:8]), folder, part["rows"], part["before"])
            )
            commit_name = part["before"]
        return parts[::-1]

    def folders(self, dataset: str) -> list[str]:
        """Return the paths of a dataset's current parts."""
        return [part.folder for part in self.parts(dataset)]

    def latest(self, dataset: str) -> str:
        """Return the path of a dataset's most recently written part."""
        return self._required_folders(dataset)[-1]

    def read(self, dataset: str) -> DataFrame:
        """Read all rows of a Parquet dataset."""
        return self.spark.read.parquet(*self._required_folders(dataset)).drop(
            "commit_no"
        )

    def read_history(self, dataset: str, after: int = 0) -> DataFrame:
        """Read the rows written to a Parquet dataset after commit number ``after``, each with its ``commit_no``."""
        folders = [
            part.folder for part in self.parts(dataset) if part.commit_no > after
        ] or [self.latest(dataset)]
        return read_with_commit_no(self.spark, folders).filter(col("commit_no") > after)

    def read_keyed(self, dataset: str, keys: Sequence[str]) -> DataFrame:
        """Read the latest row per key of a Parquet dataset. Keys must be non-null and unique within each commit.

        Merge-on-read makes the cost of an upsert proportional to the changes rather than the table size. While the
        change set is small, the base data is not shuffled either.
        """
        base_path, *change_paths = self._required_folders(dataset)
        df = self.spark.read.parquet(base_path)
        if change_paths:
            changes_df = read_with_commit_no(self.spark, change_paths, like=df)
            row_number = F.row_number().over(
                Window.partitionBy(*keys).orderBy(desc("commit_no"))
            )
            latest_df = (
                changes_df.withColumn("_age", row_number)
                .filter("_age = 1")
                .select(*df.columns)
            )
            df = latest_df.unionByName(df.join(changes_df, list(keys), "left_anti"))
        return (
            df.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
            if DELETED_COLUMN in df.columns
            else df
        )

    def compact(self, dataset: str, keys: Sequence[str]) -> None:
        """Compact a keyed dataset into a single folder so that readers have no changes to merge."""
        df = self.read_keyed(dataset, keys)
        if DELETED_COLUMN in self.read(dataset).columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        with self.commit("compaction") as commit:
            commit.overwrite(dataset, df)

    def _newest(self) -> tuple[int, dict[str, str]]:
        """Return the latest commit number and the name of each dataset's latest commit."""
        if name := next(self._names(), None):
            return int(name[:8]), self._marker(name)["newest"]
        if self.folder.find("*/_COMMITTED"):
            raise RuntimeError(
                f"{self.folder.path} was written by version 0.1; adopt its CSV reports in a new folder"
            )
        return 0, {}

    def _names(self, parent_dir: str = "_commits") -> Iterator[str]:
        for entry in reversed(self.folder.find(f"{parent_dir}/[0-9]*")):
            name = entry.rpartition("/")[2]
            if name.isdigit():
                yield from self._names(entry)
            elif self._marker(name):
                yield name

    def _marker(self, name: str) -> dict | None:
        """Return a commit's marker, or None if it is incomplete. Complete markers are immutable, so they are cached."""
        if name not in self._markers:
            with suppress(json.JSONDecodeError):
                self._markers[name] = json.loads(
                    self.folder.read_bytes(_marker_path(name), _MARKER_BYTES)
                )
        return self._markers.get(name)

    def _required_folders(self, dataset: str) -> list[str]:
        folders = self.folders(dataset)
        if not folders:
            raise FileNotFoundError(f"{self.folder.path} holds no dataset '{dataset}'")
        return folders


def open_store(spark: SparkSession, output_dir: str | None, job: str) -> Store:
    """Open a job's store under ``output_dir``, or a new one in the shared checkpoint folder if none is given."""
    return Store(
        spark,
        (
            f"{str(output_dir).rstrip('/')}/{job}"
            if output_dir
            else new_output_path(spark, job)
        ),
    )


def read_with_commit_no(
    spark: SparkSession, folders: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Read Parquet parts with a ``commit_no`` column, which is stored in merged parts and otherwise parsed from paths."""
    like = like or spark.read.option("mergeSchema", True).parquet(*folders)
    df = spark.read.schema(like.withColumn("commit_no", lit(0)).schema).parquet(
        *folders
    )
    path_commit_no = regexp_extract(
        "_metadata.file_path", r"/(\d{8})-[^/]*(?:/[^/]+){3}\z", 1
    ).cast("int")
    return df.withColumn("commit_no", coalesce("commit_no", path_commit_no))


def _marker_path(name: str) -> str:
    return f"_commits/{name[:2]}/{name[2:4]}/{name[4:6]}/{name}"
