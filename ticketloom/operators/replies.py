"""Parse LLM replies and replay the call log within the attempt limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    when,
)

from ticketloom.functions import ColumnOrName
from ticketloom.functions.json_values import parse_strict_object, all_originally_strings
from ticketloom.functions.text import or_empty, trimmed
from ticketloom.operators.relational import top_n_per_group, with_column_evaluated_once
from ticketloom.settings import DEFAULT_POLICY, CallPolicy
from ticketloom.vocabulary import EXTRACT_STAGE, ISSUE_FIELDS, TAG_STAGE

_ANALYSIS_SCHEMA = f"""
    summary string, raw_discovery_tags array<string>,
    technical_issues array<struct<{", ".join(f"{field}: string" for field in ISSUE_FIELDS)}>>
"""
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Numeric issue fields are quoted before parsing, because the parser would normalize 4.10 to 4.1.
_NUMERIC_FIELD = rf'("(?:{"|".join(ISSUE_FIELDS)})"\s*+:\s*+)({_NUMBER})'


def unwrap_reply(reply: ColumnOrName) -> Column:
    """Trim a reply, strip any enclosing code fence and unescape ``\\'`` to ``'``."""
    # A fenced block with fewer than three lines is not stripped, so the reply fails to parse.
    unfenced = regexp_replace(
        trimmed(reply), r"(?s)\A```[^\n]*+\n(.*)\n[^\n]*+\z", "$1"
    )
    return replace(trimmed(unfenced), lit("\\'"), lit("'"))


def mark_readable(calls: DataFrame) -> DataFrame:
    """Add ``readable``, which is true if the call returned HTTP 200 and its ``reply`` is a single JSON object."""
    return _parse_json_fields(calls, "").drop("_text", "_read")


def parse_analyses(calls: DataFrame) -> DataFrame:
    """Parse extraction replies into ``readable``, ``verdict``, ``summary``, raw tags, ``issues`` and ``issue_count``.

    ``verdict`` is 'no_reply', 'unreadable', 'incomplete' or 'complete'. Parsed fields are null unless it is 'complete'.
    """
    is_complete = (
        expr("NOT startswith(_read.summary, 'Error:')")
        & all_originally_strings(
            array("_read.summary"), array(_parse_json_field("summary", "variant"))
        )
        & all_originally_strings(
            col("_read.raw_discovery_tags"),
            _parse_json_field("raw_discovery_tags", "array<variant>"),
        )
        & expr(
            "_read.technical_issues IS NOT NULL OR array_contains(json_object_keys(_text), 'technical_issues')"
        )
    )
    verdict = (
        when(expr("http_status IS DISTINCT FROM 200"), "no_reply")
        .when(expr("NOT readable"), "unreadable")
        .when(is_complete, "complete")
        .otherwise("incomplete")
    )
    parsed = _parse_json_fields(
        calls, _ANALYSIS_SCHEMA, regexp_replace("_text", _NUMERIC_FIELD, '$1"$2"')
    )
    return (
        with_column_evaluated_once(parsed, "verdict", verdict)
        .withColumn("_said", expr("IF(verdict = 'complete', _read, NULL)"))
        .selectExpr(
            "* EXCEPT (_text, _read, _said)",
            "_said.summary",
            "IF(verdict = 'complete', coalesce(_said.raw_discovery_tags, array()), NULL) AS raw_discovery_tags",
            "IF(verdict = 'complete', coalesce(_said.technical_issues, array()), NULL) AS issues",
        )
        .withColumn("issue_count", array_size("issues"))
    )


def parse_tag_names(calls: DataFrame) -> DataFrame:
    """Parse tagging replies into ``readable`` and ``tag_names``, which is '' if missing or not a JSON string."""
    is_string = all_originally_strings(
        array("_read.tag_names"), array(_parse_json_field("tag_names", "variant"))
    )
    tag_names = or_empty(when(is_string, col("_read.tag_names")))
    return (
        _parse_json_fields(calls, "tag_names string")
        .withColumn("tag_names", tag_names)
        .drop("_text", "_read")
    )


def select_attempts_within_budget(
    calls: DataFrame,
    policy: CallPolicy = DEFAULT_POLICY,
    request_keys: Sequence[str] = ("ticket_id",),
) -> DataFrame:
    """Return the logged calls that a single run would make for each request, numbered by ``attempt_no``.

    Calls are deduplicated and kept in order, up to and including the first ``readable`` one or the attempt limit.
    All columns are shuffled, so parse replies and drop unused columns first.
    """
    attempts = top_n_per_group(
        calls.distinct(), request_keys, ["call_id"], policy.max_attempts, "attempt_no"
    )
    preceding = (
        Window.partitionBy(*request_keys)
        .orderBy("call_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        attempts.withColumn("_answers", count_if("readable").over(preceding))
        .filter("_answers = 0")
        .drop("_answers")
    )


def extraction_answers(calls: DataFrame, *select_exprs: str) -> DataFrame:
    """Select ``select_exprs`` from each ticket's first readable extraction call within the attempt limit, if complete."""
    parsed = parse_analyses(filter_calls_by_stage(calls, EXTRACT_STAGE))
    attempts = select_attempts_within_budget(
        parsed.selectExpr("call_id", "ticket_id", "readable", "verdict", *select_exprs)
    )
    return attempts.filter("verdict = 'complete'")


def tagging_answers(calls: DataFrame) -> DataFrame:
    """Return ``ticket_id`` and ``tag_names`` from each ticket's first readable tagging call within the attempt limit."""
    parsed = parse_tag_names(filter_calls_by_stage(calls, TAG_STAGE)).select(
        "call_id", "ticket_id", "readable", "tag_names"
    )
    return (
        select_attempts_within_budget(parsed)
        .filter("readable")
        .select("ticket_id", "tag_names")
    )


def filter_calls_by_stage(calls: DataFrame, stage: str) -> DataFrame:
    """Return the logged calls for the given model stage."""
    return calls.filter(col("stage") == stage)


def _parse_json_fields(
    calls: DataFrame, schema: str, text: ColumnOrName = "_text"
) -> DataFrame:
    """Add ``_text`` (the unwrapped reply), ``_read`` (``text`` parsed if it matches ``schema``) and ``readable``."""
    unwrapped = with_column_evaluated_once(
        calls, "_text", when(expr("http_status = 200"), unwrap_reply("reply"))
    )
    parsed = with_column_evaluated_once(
        unwrapped, "_read", parse_strict_object(text, schema)
    )
    return with_column_evaluated_once(
        parsed, "readable", isnotnull("_read") | isnotnull(parse_strict_object("_text"))
    )


def _parse_json_field(name: str, sql_type: str) -> Column:
    return parse_strict_object("_text", f"{name} {sql_type}")[name]
