"""Read and write WARC 1.1 archives as DataFrames of records.

Records follow ``RECORD_SCHEMA``. ``other_fields`` holds the header lines that have no dedicated column, and the
record's block is ``http_headers`` followed by ``payload``. Content lengths and block digests are computed on write.
``origin`` is not stored in the archive: it is the path of the record's source file, if any.
"""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.llm.shared_files import create_file, open_file, require_empty_folder_uri
from ticketloom.sources.filesystem import Folder

# Maps column names to WARC header fields. Page-ID is this library's extension.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "page_id": "Page-ID",
}
_REGENERATED_HEADERS = {
    "content-length",
    "warc-block-digest",
    *(name.lower() for name in _FIELDS.values()),
}

RECORD_SCHEMA = pa.schema(
    {column: pa.string() for column in _FIELDS}
    | {
        "page_id": pa.int64(),
        "other_fields": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
    | {"origin": pa.string()}
)

_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 4096

Record = dict[str, Any]


def write_archives(records: DataFrame, path: str, compression_level: int = 3) -> int:
    """Write one ``.warc.gz`` file per non-empty partition into an empty folder, and return the record count.

    Each record is a separate gzip member, as indexers expect. ``_SUCCESS`` is written last.
    """
    folder = require_empty_folder_uri(records.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        num_written = 0
        with create_file(
            f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as archive:
            for batch in chain([first_batch], batches):
                for record in batch.to_pylist():
                    archive.write(
                        gzip.compress(
                            _format_record(record), compression_level, mtime=0
                        )
                    )
                num_written += batch.num_rows
        yield pa.record_batch({"records": [num_written]})

    counts = records.select(*RECORD_SCHEMA.names).mapInArrow(
        write_partition, "records bigint"
    )
    total = counts.agg(F.sum("records")).first()[0] or 0
    Folder(records.sparkSession, path).create_file("_SUCCESS", "")
    return total


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files record by record. A corrupt file raises an error naming it."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            try:
                with io.BufferedReader(open_file(uri), 1 << 20) as archive:
                    yield from _batch_records(
                        record | {"origin": uri} for record in _parse_records(archive)
                    )
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read the archive {uri}: {error}") from error

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _format_record(record: Record) -> bytes:
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    fields = {
        name: record[column]
        for column, name in _FIELDS.items()
        if record[column] is not None
    }
    fields["WARC-Block-Digest"] = (
        "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    )
    fields["Content-Length"] = len(block)
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {_escape_control_characters(value)}"
            for name, value in fields.items()
        ),
        record["other_fields"],
    ]
    return "\r\n".join(filter(None, lines)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _escape_control_characters(value: str | int) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), str(value))


def _parse_records(archive: BinaryIO) -> Iterator[Record]:
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = _read_fields(archive)
        headers = {name.lower(): value for name, value in fields}
        length = int(headers.get("content-length", ""))
        block = archive.read(length)
        if len(block) != length:
            raise ValueError("the last record is cut off")
        record: Record = {
            column: headers.get(name.lower()) for column, name in _FIELDS.items()
        }
        payload_start = (
            _payload_start(block)
            if headers.get("content-type", "").startswith("application/http")
            else 0
        )
        yield record | {
            "page_id": int(record["page_id"]) if record["page_id"] else None,
            "other_fields": "\r\n".join(
                ": ".join(field)
                for field in fields
                if field[0].lower() not in _REGENERATED_HEADERS
            ),
            "http_headers": block[:payload_start],
            "payload": block[payload_start:],
        }


def _read_fields(archive: BinaryIO) -> list[tuple[str, str]]:
    fields: list[tuple[str, str]] = []
    while line := archive.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            name, partial_value = fields.pop()
            value = f"{partial_value} {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
        fields.append((name, value.strip(" \t")))
    return fields


def _payload_start(http_message: bytes) -> int:
    blank_line = re.search(rb"\n\r?\n", http_message)
    return blank_line.end() if blank_line else len(http_message)


def _batch_records(records: Iterator[Record]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"])
        if batch_bytes >= _BATCH_BYTES or len(batch) == _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
