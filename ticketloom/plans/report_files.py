"""Import, repair and export report files, and load the taxonomy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketloom.functions.csv_records import record_fields
from ticketloom.operators.report_lines import damaged_lines
from ticketloom.operators.report_records import (
    damaged_records,
    parse_records,
    sound_records,
)
from ticketloom.operators.taxonomy import phrase_lookup
from ticketloom.settings import DEFAULT_LINKS, LinkPrefixes
from ticketloom.sources.json_files import read_taxonomy
from ticketloom.sources.report_csv import (
    in_export_order,
    read_export,
    read_report_lines,
    write_cells,
    write_report_csv,
)
from ticketloom.sources.store import JobResult, Store, open_store, segment_count_exprs
from ticketloom.sources.tables import read_table
from ticketloom.vocabulary import REPORT_COLUMNS


def import_report(
    records: DataFrame, store: Store, links: LinkPrefixes = DEFAULT_LINKS
) -> JobResult:
    """Parse raw CSV records, overwriting ``report`` with typed rows and ``quarantine`` with malformed records."""
    parsed = parse_records(records, links)
    with store.commit("import") as commit:
        commit.overwrite("report", sound_records(parsed))
        commit.overwrite("quarantine", damaged_records(parsed))
    return JobResult(commit.written("report"), commit.figures)


def repair_report_file(
    path: str, store: Store, links: LinkPrefixes = DEFAULT_LINKS
) -> JobResult:
    """Write a repaired copy of a partially written report CSV to resume from, and return each line's outcome.

    Overwrites ``repaired`` with the valid records as CSV, in order, ``quarantine`` with malformed lines, and ``done``
    with the tickets that have a valid record. A missing or empty file is treated as an empty report.
    """
    lines = read_report_lines(store.spark, path, links)
    valid_records = lines.filter("outcome = 'record'")
    fields = valid_records.orderBy("first_line").select(
        record_fields("raw_text").alias("fields")
    )
    cells = fields.select(
        *(col("fields")[index].alias(name) for index, name in enumerate(REPORT_COLUMNS))
    )
    with store.commit("repair") as commit:
        commit.overwrite("repaired", cells, write_cells)
        commit.overwrite("quarantine", damaged_lines(lines))
        commit.overwrite("done", valid_records.select("ticket_id").distinct())
    return JobResult(lines, commit.figures)


def export_report(
    report: DataFrame, store: Store, links: LinkPrefixes = DEFAULT_LINKS
) -> str:
    """Overwrite ``csv`` with the report, sorted by segment and ticket in filename order, and return the directory."""
    writer = partial(write_report_csv, links=links)
    with store.commit("export") as commit:
        return commit.overwrite(
            "csv", in_export_order(report), writer, segment_count_exprs()
        )


def load_taxonomy(path: str, store: Store) -> JobResult:
    """Overwrite ``phrases`` with the phrase-to-tag lookup table built from a taxonomy file."""
    metric_exprs = {
        "repeated": "count_if(times_listed > 1)",
        "ambiguous": "count_if(tag_count > 1)",
    }
    with store.commit("taxonomy") as commit:
        commit.overwrite(
            "phrases",
            phrase_lookup(read_taxonomy(store.spark, path)),
            tally=metric_exprs,
        )
    return JobResult(commit.written("phrases"), commit.figures)


def report_csv_import(
    spark: SparkSession,
    data_dir: str,
    *,
    links: LinkPrefixes = DEFAULT_LINKS,
    output_dir: str | None = None
) -> DataFrame:
    """Import a legacy report with hyperlink formulas, an incorrect header and malformed records into a typed table."""
    records = read_table(spark, data_dir, "report_records")
    return import_report(
        records, open_store(spark, output_dir, "report_import"), links
    ).rows


def report_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    links: LinkPrefixes = DEFAULT_LINKS,
    output_dir: str | None = None
) -> DataFrame:
    """Export the issue report as CSV for spreadsheets, and return the rows read back from the exported files."""
    report = read_table(spark, data_dir, "issue_rows")
    return read_export(
        spark,
        export_report(report, open_store(spark, output_dir, "report_export"), links),
    )
