"""Read and write ticket lists (CSV) and transcripts (JSON), stored as one file or set of files per segment.

A segment's data is either an external file, ``<segment>_conversations.<extension>``, or a partition written by this
module, ``business_type=<segment>``. External files can be arbitrarily large, so they are read in byte ranges; each
file in a partition holds a single task's rows. The ticket id column is named ``Id`` in the files.

Undeclared columns are stored as strings in a single map column, ``extras``, to avoid name collisions.
"""

import logging
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lead,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    min_by,
    nullif,
    pmod,
    raise_error,
    right,
    row_number,
    rtrim,
    struct,
    transform,
    when,
)

from ticketloom.functions.csv_records import parse_fields_leniently
from ticketloom.functions.json_values import (
    UNLIMITED_STRING_OPTIONS,
    to_json_scalar,
    nan_as_null,
    string_array,
)
from ticketloom.functions.numbers import whole_number
from ticketloom.operators.column_types import (
    VALUE_TYPES,
    SegmentTypes,
    quoted,
    typed_json,
)
from ticketloom.operators.relational import with_column_evaluated_once
from ticketloom.sources import records
from ticketloom.sources.filesystem import Folder
from ticketloom.sources.scratch import materialize_with_metrics
from ticketloom.sources.tables import SchemaMismatch
from ticketloom.vocabulary import SEGMENTS

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, values may span lines, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ARRAY_FILE_BYTES = 128 << 20

_NUMERIC_COLUMNS = ("Id", "business_id", "business_order_count")
_RESERVED_KEYS = (*_NUMERIC_COLUMNS, "cleaned_conversation")
_LIST_SCHEMA = """
    id bigint, business_id bigint, business_order_count bigint, extras map<string, string>, business_type string,
    row_no bigint
"""
# Characters allowed between objects in JSON arrays or JSON Lines.
_JSON_SEPARATOR_CHARS = "[], \t\r\n"


class TranscriptLinesFormat:
    """Dataset format for compacting the output of ``write_transcripts``. Lines are copied verbatim."""

    def read(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        segment_expr = "regexp_extract(_metadata.file_path, 'business_type=([^/]*)/[^/]*$') AS business_type"
        return spark.read.text(list(folders), recursiveFileLookup=True).selectExpr(
            "value", segment_expr
        )

    def write(self, rows: DataFrame, path: str, count: int) -> None:
        rows.hint("rebalance", "business_type").write.partitionBy("business_type").text(
            path
        )


def read_ticket_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ticket lists, with ``id``, ``business_type`` and a ``row_no`` that sorts in file order.

    Columns are matched by header, so their order may differ between segments. Empty fields are read as null.
    """
    external, partitioned = _segment_paths(spark, folder, "csv")
    line_seps = {
        segment: _detect_line_separator(spark, path)
        for segment, path in external.items()
    }
    dfs = [
        _read_external_lists(
            spark,
            {name: external[name] for name in external if line_seps[name] == sep},
            sep,
        )
        for sep in set(line_seps.values())
    ]
    for segment, path in partitioned.items():
        # With `enforceSchema` off, a part file with a mismatched header fails instead of silently swapping columns.
        df = spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(path)
        # Multi-line files are never split, so the monotonically increasing id follows each file's row order.
        row_no = "struct(_metadata.file_path AS file, 0L AS start, monotonically_increasing_id() AS number) AS row_no"
        entry = _parse_list_entry(
            path, segment, df.columns, [col(quoted(column)) for column in df.columns]
        )
        dfs.append(df.select(entry.alias("entry"), expr(row_no)))
    if not dfs:
        return spark.createDataFrame([], _LIST_SCHEMA)
    return reduce(DataFrame.union, dfs).select("entry.*", "row_no")


def write_ticket_lists(listings: DataFrame, folder: str) -> None:
    """Write the listings as CSV, partitioned by ``business_type``."""
    listings.withColumnRenamed("ticket_id", "Id").write.options(
        **CSV_OPTIONS
    ).partitionBy("business_type").csv(folder)


def read_transcripts(
    spark: SparkSession, folder: str, with_extras: bool = False
) -> DataFrame:
    """Read the transcripts of all segments, optionally collecting undeclared keys into ``extras``.

    Files may contain JSON Lines or arrays, indented or not. An unquoted ``NaN`` is read as null. Malformed input fails.
    """
    external, partitioned = _segment_paths(spark, folder, "json")
    raw_df = TranscriptLinesFormat().read(spark, partitioned.values())
    if external:
        raw_df = raw_df.union(_read_external_transcripts(spark, external))
    record = from_json(
        "value", "map<string, string>", {"mode": "FAILFAST", **UNLIMITED_STRING_OPTIONS}
    )
    extras = map_filter("record", lambda key, _: ~key.isin(*_RESERVED_KEYS)).alias(
        "extras"
    )
    parsed = with_column_evaluated_once(raw_df, "record", record).select(
        *(whole_number(col("record")[key]).alias(key) for key in _NUMERIC_COLUMNS),
        "record.cleaned_conversation",
        "business_type",
        *([extras] if with_extras else []),
    )
    return parsed.withColumnRenamed("Id", "ticket_id")


def write_transcripts(
    transcripts: DataFrame, folder: str, types: SegmentTypes | None = None
) -> None:
    """Write JSON Lines partitioned by ``business_type``, flattening ``extras`` using each segment's ``types``."""
    line = concat(
        lit("{"), array_join(_format_json_members(transcripts, types), ", "), lit("}")
    )
    transcripts.select(line.alias("value"), "business_type").write.partitionBy(
        "business_type"
    ).text(folder)


def write_transcript_arrays(
    transcripts: DataFrame,
    folder: str,
    types: SegmentTypes | None = None,
    file_bytes: int = ARRAY_FILE_BYTES,
) -> None:
    """Write each non-empty segment as files of about ``file_bytes``, each one JSON array indented by two spaces.

    Records are streamed to each file in ticket id order, so no array is ever held in memory.
    """
    record = concat(
        lit("  {\n    "),
        array_join(_format_json_members(transcripts, types), ",\n    "),
        lit("\n  }"),
    )
    sizes = {
        name: f"sum(IF(business_type = '{name}', octet_length(record), 0))"
        for name in SEGMENTS
    }
    df, sizes = materialize_with_metrics(
        transcripts.select("business_type", "ticket_id", record.alias("record")), sizes
    )
    file_window = Window.partitionBy("file_no").orderBy("ticket_id")
    prefix = when(row_number().over(file_window) == 1, "[\n").otherwise("")
    suffix = when(lead("file_no").over(file_window).isNull(), "\n]").otherwise(",")
    for segment in filter(sizes.get, SEGMENTS):
        num_files = math.ceil(sizes[segment] / file_bytes)
        segment_df = df.filter(col("business_type") == segment).withColumn(
            "file_no", pmod(F.hash("ticket_id"), num_files)
        )
        lines = segment_df.repartitionById(num_files, "file_no").select(
            concat(prefix, "record", suffix).alias("value")
        )
        lines.write.option("maxRecordsPerFile", 0).text(
            f"{folder}/{segment}_conversations.json"
        )


def read_typed_segments(
    spark: SparkSession, folder: str, types: SegmentTypes
) -> dict[str, DataFrame]:
    """Read ``Id`` and the extra columns of each segment written with ``types``. Fails on a type mismatch."""

    def build_schema(segment: str) -> str:
        extras = (
            f"{quoted(column)} {VALUE_TYPES[value_type]}"
            for column, value_type in types[segment].items()
        )
        return ", ".join(["Id bigint", *extras])

    return {
        segment: spark.read.schema(build_schema(segment))
        .options(mode="FAILFAST", **UNLIMITED_STRING_OPTIONS)
        .json(path)
        for segment, path in _segment_paths(spark, folder, "json")[1].items()
        if segment in types
    }


def _segment_paths(
    spark: SparkSession, folder: str, extension: str
) -> tuple[dict[str, str], dict[str, str]]:
    """Return the external file paths and the partition paths, each keyed by segment."""
    existing = set(Folder(spark, folder).find("*"))
    external, partitioned = (
        {
            segment: f"{folder}/{name}"
            for segment in SEGMENTS
            if (name := pattern.format(segment)) in existing
        }
        for pattern in (f"{{}}_conversations.{extension}", "business_type={}")
    )
    for segment in SEGMENTS:
        if segment not in external | partitioned:
            log.warning(
                "%s has no %s file for the segment %s",
                folder,
                extension.upper(),
                segment,
            )
    return external, partitioned


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator from a file's first line, since some spreadsheets use a bare CR. Folders use LF."""
    parent, _, name = path.rpartition("/")
    head = (
        b""
        if Folder(spark, path).is_folder()
        else Folder(spark, parent).read_bytes(name, 1 << 16)
    )
    return "\r" if re.match(rb"[^\r\n]*\r[^\r\n]", head) else "\n"


def _read_external_lists(
    spark: SparkSession, paths: dict[str, str], line_sep: str
) -> DataFrame:
    syntax = replace(records.CSV, separator=line_sep)
    raw_df = records.read_records(spark, list(paths.values()), syntax).filter(
        col("text").rlike(r"\S")
    )
    headers = (
        raw_df.groupBy("source", "position.file")
        .agg(parse_fields_leniently(min_by("text", "position")).alias("header"))
        .groupBy("source")
        .agg(F.min("header"), F.max("header"))
    )
    parsed = with_column_evaluated_once(
        raw_df, "fields", parse_fields_leniently("text")
    )
    entries = []
    for source, header, other_header in headers.collect():
        segment, path = list(paths.items())[source]
        if header != other_header:
            raise SchemaMismatch(
                f"the files of {path} have different headers: {header} and {other_header}"
            )
        fields = [nullif(get("fields", index), lit("")) for index in range(len(header))]
        entries.append(
            when(
                col("source") == source,
                _parse_list_entry(path, segment, header, fields),
            )
        )
        parsed = parsed.filter(col("fields") != string_array(header))
    null_entry = lit(None).cast(
        spark.createDataFrame([], _LIST_SCHEMA).drop("row_no").schema
    )
    return parsed.select(
        coalesce(*entries, null_entry).alias("entry"), col("position").alias("row_no")
    )


def _parse_list_entry(
    path: str, segment: str, header: Sequence[str], fields: Sequence[Column]
) -> Column:
    if missing := [column for column in _NUMERIC_COLUMNS if column not in header]:
        raise SchemaMismatch(f"{path} lacks the columns {missing}")
    fields_by_name = dict(zip(_deduplicate_column_names(header), fields))
    numeric_fields = [
        whole_number(fields_by_name.pop(column)).alias(column.lower())
        for column in _NUMERIC_COLUMNS
    ]
    extras = map_from_arrays(
        string_array(fields_by_name),
        array(*fields_by_name.values()).cast("array<string>"),
    )
    return struct(
        *numeric_fields, extras.alias("extras"), lit(segment).alias("business_type")
    )


def _deduplicate_column_names(header: Sequence[str]) -> Iterator[str]:
    """Yield unique names, adding a numeric suffix (as in ``note.1``) to duplicates and ``cleaned_conversation``."""
    seen = {"cleaned_conversation"}
    for name in header:
        unique_name = next(
            alias
            for alias in chain([name], (f"{name}.{i}" for i in count(1)))
            if alias not in seen
        )
        seen.add(unique_name)
        yield unique_name


def _read_external_transcripts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    raw_df = records.read_records(spark, list(paths.values()), records.JSON)
    body = rtrim("text", lit(_JSON_SEPARATOR_CHARS))
    error_msg = concat(
        "position.file",
        lit(" holds something other than objects: "),
        right(body, lit(80)),
    )
    record = when(body.endswith("}"), nan_as_null(concat(lit("{"), body))).otherwise(
        raise_error(error_msg)
    )
    return raw_df.filter(body != "").select(record, string_array(paths)[col("source")])


def _format_json_members(transcripts: DataFrame, types: SegmentTypes | None) -> Column:
    """Return an array of ``"key": value`` strings for each record, with the transcript last."""

    def format_member(key: Column, value: Column) -> Column:
        return concat(to_json_scalar(key), lit(": "), value)

    def format_columns(*columns: str) -> Column:
        return array(
            *(
                format_member(
                    lit("Id" if name == "ticket_id" else name), to_json_scalar(name)
                )
                for name in columns
            )
        )

    def format_extra(entry: Column) -> Column:
        return format_member(
            entry["key"],
            typed_json(col("business_type"), entry["key"], entry["value"], types or {}),
        )

    declared = format_columns(
        *transcripts.drop("business_type", "extras", "cleaned_conversation").columns
    )
    extras = (
        [transform(map_entries("extras"), format_extra)]
        if "extras" in transcripts.columns
        else []
    )
    return concat(
        declared,
        *extras,
        format_columns(*{"cleaned_conversation"} & {*transcripts.columns}),
    )
