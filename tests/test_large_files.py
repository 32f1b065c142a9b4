"""Tests for files split across tasks and the archive that preserves all columns. All data and corruption are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.support import session_settings, table
from ticketloom.sources.segment_files import read_ticket_lists, read_transcripts
from ticketloom.sources.tables import SchemaMismatch

HEADER = "Id,business_id,business_order_count"
EDGE_CASE_FRAGMENTS = [
    *'"\\{}[],\n',
    "\r\n",
    '""',
    '\\"',
    '"},\n  {"Id": 9',
    "\n9,9,9,",
    "NaN",
    "é🦜",
    " ",
    "word",
]

# Names that collide with the library's own columns, differ only by case, or require quoting.
EDGE_CASE_COLUMN_NAMES = (
    *(
        "requester_id",
        "turns",
        "line_no",
        "row_no",
        "comments",
        "id",
        "ticket_id",
        "business_type",
        "extras",
    ),
    *("Note", "note", "via.channel", "Ticket status", "a`b", 'say "x"', ""),
)


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 3, 8, 8, 8, 400])))
        for _ in range(count)
    ]


@pytest.fixture
def small_ranges(spark):
    split_options = {
        "maxPartitionBytes": "701",
        "openCostInBytes": "0",
        "maxPartitionNum": "8",
    }
    settings = {
        f"spark.sql.files.{name}": value for name, value in split_options.items()
    }
    with session_settings(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        yield


def largest_share(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("name", "content", "error"),
    [
        ("json", '[{"Id": 1}, 5, {"Id": 2}]', PySparkException),
    ],
)
def test_corrupt_file_raises_error(spark, tmp_path, name, content, error):
    (tmp_path / f"vip_conversations.{name}").write_text(content)
    with pytest.raises(error, match="vip_conversations"):
        {"json": read_transcripts, "csv": read_ticket_lists}[name](
            spark, str(tmp_path)
        ).collect()


def test_files_without_records_return_empty_dataframes(spark, tmp_path):
    contents = {"vip": ("", "[\n]"), "verified": (HEADER, "")}
    for segment, texts in contents.items():
        for extension, text in zip(("csv", "json"), texts):
            (tmp_path / f"{segment}_conversations.{extension}").write_text(text)
        assert (
            read_ticket_lists(spark, str(tmp_path)).isEmpty()
            and read_transcripts(spark, str(tmp_path)).isEmpty()
        )


def test_part_files_with_different_headers_raise_schema_mismatch(spark, tmp_path):
    (tmp_path / "vip_conversations.csv").mkdir()
    for name, header in {
        "a": HEADER,
        "b": "business_id,Id,business_order_count",
    }.items():
        (tmp_path / "vip_conversations.csv" / name).write_text(f"{header}\n1,2,3\n")
    with pytest.raises(SchemaMismatch, match="different headers"):
        read_ticket_lists(spark, str(tmp_path))
