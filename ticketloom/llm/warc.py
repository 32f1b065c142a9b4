"""WARC payload deduplication: each payload is stored once, and duplicates become revisit records that refer to it.

Only headers are shuffled by payload digest. Originals are selected with map-side partial aggregation and attached
with a salted join, so any number of captures can share a payload. Payloads are never shuffled, regardless of size:
the duplicate keys for each input file are written to the shared folder, for the tasks that re-read that file.
"""

from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    format_string,
    length,
    lit,
    lpad,
    max_by,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

from ticketloom.llm.arrays import group_indices, text_bytes
from ticketloom.llm.frames import join_salted, let, sanitize_text
from ticketloom.llm.shared_files import create_file, open_file, require_empty_folder_uri
from ticketloom.llm.warc_files import RECORD_SCHEMA, read_archives, write_archives
from ticketloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_working_folder,
    checkpoint_iteration,
)
from ticketloom.sources.tables import open_table

# The standard WARC profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``. Other columns are ignored.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a null id is omitted from the header.
    Identical rows produce identical records.
    """
    records = pages.select(
        col("page_id").cast("bigint"),
        lit("response").alias("record_type"),
        lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        lit(None).cast("string").alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        lit("").alias("other_fields"),
        sanitize_text("html").cast("binary").alias("payload"),
        _source_file_column(pages).alias("origin"),
    )
    return (
        records.withColumn("payload_digest", sha1_digest(col("payload")))
        .withColumn(
            "http_headers",
            format_string(_HTTP_HEADERS, length("payload")).cast("binary"),
        )
        .withColumn(
            "record_id", _record_id("page_id", "target_uri", "date", "payload_digest")
        )
        .select(*RECORD_SCHEMA.names)
    )


def deduplicate_records(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Keep one response per payload of at least ``min_payload_bytes``, and convert its duplicates to revisits.

    The response with the largest ``page_id`` is kept; nulls sort lowest, and ties are broken by date and record id.
    Exact copies of that record are all kept. Existing revisits are updated to refer to it. Smaller payloads, revisits
    whose payload is missing and other record types pass through unchanged. Empty input gives empty output.

    The input is read twice. If any record has a null ``origin``, all are first checkpointed to the shared folder.
    """
    is_response = col("record_type") == "response"
    digest = when(is_response, sha1_digest(col("payload"))).otherwise(
        col("payload_digest")
    )
    records = records.select(*RECORD_SCHEMA.names).withColumn("payload_digest", digest)
    is_candidate = (is_response & (length("payload") >= min_payload_bytes)) | (
        col("record_type") == "revisit"
    )
    headers, metrics = materialize_with_metrics(
        records.filter(is_candidate).drop("payload"), {"loose": "any(origin IS NULL)"}
    )
    if metrics["loose"]:
        checkpointed, _ = checkpoint_iteration(records, {"records": "count(*)"})
        return deduplicate_records(
            checkpointed.withColumn("origin", _source_file_column(checkpointed)),
            min_payload_bytes,
        )

    latest = F.max(struct("page_id", "date", "record_id", "target_uri"))
    originals = (
        headers.filter(is_response)
        .groupBy("payload_digest")
        .agg(latest.alias("original"))
    )
    duplicates = join_salted(headers, originals, "payload_digest", "record_id").filter(
        "record_id != original.record_id"
    )
    duplicates = materialize(duplicates)
    return (
        records.filter(~_is_selected_record(duplicates))
        .unionByName(_to_revisit_records(duplicates))
        .select(*RECORD_SCHEMA.names)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with all columns of the response that stores each record's payload.

    A response is its own original. A revisit is joined on ``refers_to``, falling back to the payload digest if that is
    null. The struct is null for unmatched revisits and other types. Drop ``payload`` first to shuffle only headers.

    If several responses match, the one with the largest ``page_id``, then record id, is used. Duplicate records are
    preserved, and empty input gives empty output. Other columns pass through, but an existing ``original`` is replaced.
    """
    records = materialize(records.drop("original"))
    is_response, is_revisit = (
        col("record_type").eqNullSafe(record_type)
        for record_type in ("response", "revisit")
    )
    with_original = records.withColumn("original", when(is_response, struct("*")))
    originals = (
        with_original.filter(is_response)
        .select(explode(array("record_id", "payload_digest")).alias("name"), "original")
        .groupBy("name")
        .agg(
            max_by("original", struct("original.page_id", "original.record_id")).alias(
                "original"
            )
        )
    )
    revisits = records.filter(is_revisit).select(
        coalesce("refers_to", "payload_digest").alias("name"),
        "record_id",
        struct("*").alias("revisit"),
    )
    resolved = join_salted(revisits, originals, "name", "record_id", "left").select(
        "revisit.*", "original"
    )
    return with_original.filter(~is_revisit).unionByName(resolved)


def sha1_digest(payload: Column) -> Column:
    """Return the payload's Base32 SHA-1, prefixed with ``sha1:``. Every ten hex digits map to eight Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), let(sha1(payload), hex_to_base32))


def warc_revisits(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, and return a summary of each page's stored record."""
    archive_dir = archive_dir or create_working_folder(spark, "archives")
    records = build_response_records(
        open_table(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    write_archives(deduplicate_records(records), archive_dir)
    headers = read_archives(spark, archive_dir).select(
        *("page_id", "record_type", "record_id", "refers_to", "payload_digest"),
        length("payload").cast("bigint").alias("stored_bytes"),
        sha1_digest(col("payload")).alias("stored_digest"),
    )
    return resolve_revisits(headers).select(
        "page_id",
        col("original.stored_bytes").alias("payload_bytes"),
        substring_index("original.stored_digest", ":", -1).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def _source_file_column(df: DataFrame) -> Column:
    """Return each row's source file path, or null if ``df`` does not come from a file scan."""
    with suppress(AnalysisException):
        return df.metadataColumn("_metadata")["file_path"]
    return lit(None).cast("string")


def _is_selected_record(selected: DataFrame) -> Column:
    """Return a predicate for membership in ``selected``. A task loads only the keys for the file it is reading."""
    folder = require_empty_folder_uri(
        selected.sparkSession, create_working_folder(selected.sparkSession, "revisits")
    )
    key_file_name = md5(concat_ws("", "origin"))
    record_key = unhex(md5(concat_ws("", "record_id")))

    def write_keys(group: pa.Table) -> pa.Table:
        with create_file(f"{folder}/{group['name'][0]}") as file:
            file.write(
                np.sort(
                    text_bytes(group["key"].combine_chunks())[0].view("S16")
                ).tobytes()
            )
        return group.select(["name"])[:1]

    def look_up_keys(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def load_keys(file_name: str) -> np.ndarray:
            with suppress(FileNotFoundError), open_file(
                f"{folder}/{file_name}"
            ) as file:
                return np.frombuffer(file.read(), "S16")
            return np.empty(0, "S16")

        for file_names, keys in batches:
            file_names = file_names.dictionary_encode()
            keys = text_bytes(keys)[0].view("S16")
            is_selected = np.zeros(len(keys), bool)
            for file_index, rows in group_indices(file_names.indices.to_numpy()):
                selected_keys = load_keys(file_names.dictionary[file_index].as_py())
                is_selected[rows] = np.searchsorted(
                    selected_keys, keys[rows]
                ) < np.searchsorted(selected_keys, keys[rows], "right")
            yield pa.array(is_selected)

    selected.select(key_file_name.alias("name"), record_key.alias("key")).groupBy(
        "name"
    ).applyInArrow(write_keys, "name string").count()
    return arrow_udf(look_up_keys, "boolean")(key_file_name, record_key)


def _to_revisit_records(duplicates: DataFrame) -> DataFrame:
    """Convert duplicates to revisit records that keep their HTTP headers and refer to their ``original``."""
    fields = {
        "WARC-Profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": col("original.target_uri"),
        "WARC-Refers-To-Date": col("original.date"),
    }
    lines = [
        concat(lit(f"{name}: "), _escape_newlines(value))
        for name, value in fields.items()
    ]
    revisit_columns = {
        "record_type": lit("revisit"),
        "record_id": _record_id("record_id", "original"),
        "refers_to": col("original.record_id"),
        "other_fields": concat_ws("\r\n", *lines),
        "payload": lit(b""),
    }
    return duplicates.withColumns(revisit_columns).drop("original")


def _escape_newlines(value: Column) -> Column:
    return regexp_replace(regexp_replace(value, "\r", "%0D"), "\n", "%0A")


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same record ids."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
