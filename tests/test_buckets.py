"""Tests for key lookups in bucketed folders and compaction of appended datasets."""

import json
import math
import random
from functools import partial
from pathlib import Path

import pytest

from tests.support import Interrupted, frame, collect_sorted_tuples, values
from ticketloom.sources import merging
from ticketloom.sources.filesystem import Folder
from ticketloom.sources.merging import (
    FAN_IN,
    ParquetFormat,
    count_folders_to_merge,
    merge_small_folders,
)
from ticketloom.sources.segment_files import (
    TranscriptLinesFormat,
    read_transcripts,
    write_transcripts,
)
from ticketloom.sources.store import Store


@pytest.mark.parametrize(
    "size", [lambda _: 2000, lambda _: 0, lambda rng: int(10 ** rng.uniform(0, 5))]
)
def test_folder_count_and_write_amplification_grow_logarithmically(size):
    rng = random.Random(1)
    folder_sizes = []
    max_folders = 0
    rows_rewritten = 0
    for _ in range(20_000):
        folder_sizes.append(size(rng))
        if merge_count := count_folders_to_merge(folder_sizes):
            folder_sizes[-merge_count:] = [sum(folder_sizes[-merge_count:])]
            rows_rewritten += folder_sizes[-1]
        max_folders = max(max_folders, len(folder_sizes))
    tiers = math.ceil(math.log(20_000, FAN_IN))
    assert max_folders <= FAN_IN * (tiers + 1)
    assert rows_rewritten <= (tiers + 1) * sum(folder_sizes)


def test_compaction_preserves_rows_and_history(spark, store, monkeypatch):
    monkeypatch.setattr(merging, "FAN_IN", 3)
    expected_history = []
    for batch_id in range(13):
        with store.commit(f"batch-{batch_id}") as commit:
            commit.append(
                "numbers", spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
        expected_history.append((batch_id, next(store.history())[0]))
        merge_small_folders(
            store, {"numbers": ParquetFormat(), "absent": ParquetFormat()}
        )
    assert [part.rows for part in store.parts("numbers")] == [9, 3, 1]
    assert collect_sorted_tuples(store.read("numbers")) == list(zip(range(13)))
    assert collect_sorted_tuples(store.read_history("numbers")) == expected_history
    assert (
        collect_sorted_tuples(
            store.read_history("numbers", after=expected_history[9][1])
        )
        == expected_history[10:]
    )
    assert store.labels() == [f"batch-{batch_id}" for batch_id in range(13)]


def test_interrupted_compaction_succeeds_on_retry(spark, store, monkeypatch):
    def interrupt(*_):
        raise Interrupted

    monkeypatch.setattr(merging, "FAN_IN", 2)
    compact = partial(merge_small_folders, store, {"lines": TranscriptLinesFormat()})
    for row in [(1, "vip", "é\n"), (2, "verified", "")]:
        df = frame(spark, "ticket_id business_type cleaned_conversation", [row])
        with store.commit("batch") as commit:
            commit.append("lines", df, write_transcripts)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Folder, "create_file", interrupt)
        compact()
    assert len(store.folders("lines")) == 2
    compact()
    [folder] = store.folders("lines")
    assert collect_sorted_tuples(read_transcripts(spark, folder)) == [
        (1, None, None, "é\n", "vip"),
        (2, None, None, "", "verified"),
    ]


def test_reader_opens_only_required_markers_in_long_commit_log(
    spark, store, monkeypatch
):
    with store.commit("first") as commit:
        commit.append("numbers", spark.range(3))
    root = Path(store.folder.path)
    marker = json.dumps(
        {"figures": {}, "parts": {}, "newest": {"numbers": "00000001-first"}}
    )
    for commit_id in range(2, 1002):
        path = (
            root
            / f"_commits/00/00/{commit_id // 100:02d}/{commit_id:08d}-batch-{commit_id}"
        )
        path.parent.mkdir(exist_ok=True)
        # The last marker is intentionally truncated.
        path.write_text(marker[:20] if commit_id == 1001 else marker)

    opened_paths, read_bytes = [], Folder.read_bytes
    monkeypatch.setattr(
        Folder,
        "read_bytes",
        lambda *args: opened_paths.append(args[1]) or read_bytes(*args),
    )
    reader = Store(spark, str(root))
    assert values(reader.read("numbers"), "id") == [0, 1, 2]
    assert reader.has_commit("batch-1000") and not reader.has_commit("batch-1001")
    with reader.commit("batch-1001"):
        pass
    assert next(reader.history()) == (1002, "batch-1001")
    assert len(set(opened_paths)) == 4


def test_legacy_layout_raises_instead_of_reading_as_empty(store):
    store.folder.create_file("00000001-report/_COMMITTED", "{}")
    with pytest.raises(RuntimeError, match="version 0.1"):
        store.folders("report")
