"""Build issue report rows from analyses, and derive the views shared by downstream reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, struct

from ticketloom.functions.labels import joined_tags
from ticketloom.functions.text import folded, has_text, is_blank, or_empty
from ticketloom.operators.relational import join_lookup
from ticketloom.vocabulary import ISSUE_FIELDS


def explode_issues(analyses: DataFrame) -> DataFrame:
    """Explode ``issues`` into one row per issue, with a 1-based ``issue_no`` and '' for null fields.

    A ticket without issues keeps one row, with ``issue_no`` 0 and all fields empty.
    """
    return analyses.selectExpr(
        "*", "posexplode_outer(issues) AS (_position, _issue)"
    ).selectExpr(
        "* EXCEPT (issues, _position, _issue)",
        "coalesce(_position + 1, 0) AS issue_no",
        *(f"coalesce(_issue.{field}, '') AS {field}" for field in ISSUE_FIELDS),
    )


def format_report_text(report: DataFrame) -> DataFrame:
    """Format report rows for display: join raw tags with commas and replace null strings with ''."""
    return report.withColumn(
        "raw_discovery_tags", joined_tags("raw_discovery_tags")
    ).fillna("")


def filter_taggable_rows(report: DataFrame) -> DataFrame:
    """Return the rows that have raw tags to standardize, whether or not they contain an issue."""
    return report.filter(joined_tags("raw_discovery_tags") != "")


def build_tagging_inputs(report: DataFrame) -> DataFrame:
    """Build the tagging model's input for each taggable row: ``summary`` and ``raw_discovery_tags`` as text."""
    return format_report_text(
        filter_taggable_rows(report).select(
            "ticket_id", "summary", "raw_discovery_tags"
        )
    )


def flag_redundant_rows(report: DataFrame) -> DataFrame:
    """Flag redundant rows with a ``reason``: 'superseded' if the ticket has a later analysis, 'copy' for duplicates.

    Within the latest analysis, rows that differ only in ``row_no`` are duplicates. The one with the lowest
    ``row_no`` is left unflagged, and the others reference it in ``copy_of``.
    """
    latest = report.groupBy("ticket_id").agg(F.max("analysed_at").alias("_latest"))
    keyed = join_lookup(report, latest, ["ticket_id"]).withColumn(
        "_content", struct(*report.drop("row_no").columns)
    )
    first_rows = (
        keyed.filter("analysed_at = _latest")
        .groupBy("_content")
        .agg(F.min("row_no").alias("_first"))
    )
    return join_lookup(keyed, first_rows, ["_content"], "left").selectExpr(
        *report.columns,
        "CASE WHEN analysed_at < _latest THEN 'superseded' WHEN row_no > _first THEN 'copy' END AS reason",
        "nullif(_first, row_no) AS copy_of",
    )


def technical_issues(report: DataFrame) -> DataFrame:
    """Return the rows with an issue, adding the normalized ``component`` ('' if missing) and an ``unresolved`` flag."""
    return report.filter(has_text("category")).withColumns(
        {
            "component": or_empty(folded("affected_component")),
            "unresolved": is_blank("resolution"),
        }
    )


def component_issues(report: DataFrame) -> DataFrame:
    """Return the ``technical_issues`` with a non-blank component."""
    return technical_issues(report.filter(has_text("affected_component")))


def join_ticket_columns(df: DataFrame, tickets: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns from ``tickets``, dropping rows with no matching ticket."""
    return join_lookup(
        df, tickets.selectExpr("id AS ticket_id", *columns), ["ticket_id"]
    )


def component_reports(issues: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return distinct (component, business, ticket) rows, inner joined to ``tickets`` to add ``created_at``."""
    return join_ticket_columns(
        issues.select("component", "business_id", "ticket_id").distinct(),
        tickets,
        "created_at",
    )


def explode_raw_tags(report: DataFrame) -> DataFrame:
    """Explode each report row into one row per non-blank raw tag, normalized as ``raw_tag``."""
    exploded = report.withColumn("raw_tag", explode("raw_discovery_tags")).drop(
        "raw_discovery_tags"
    )
    return exploded.filter(has_text("raw_tag")).withColumn("raw_tag", folded("raw_tag"))


def ticket_raw_tags(report: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``ticket_id`` and normalized ``raw_tag``."""
    return explode_raw_tags(report).select("ticket_id", "raw_tag").distinct()
