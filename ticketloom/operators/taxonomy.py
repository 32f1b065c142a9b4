"""Operators for the standard tag taxonomy: phrase lookups, prompt serialization and ticket tag assignments."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, count, explode, lit, sort_array, struct

from ticketloom.functions.labels import split_tag_names
from ticketloom.functions.text import folded, has_text
from ticketloom.operators.replies import tagging_answers

# Every tagging prompt includes the full taxonomy, so a usable taxonomy is well below this limit.
MAX_TAXONOMY_BYTES = 8 << 20


def validate_taxonomy_size(taxonomy: DataFrame) -> DataFrame:
    """Return the taxonomy entries, or raise ``ValueError`` if they are too large to collect to the driver."""
    entries = taxonomy.select("tag_name", "definition", "raw_tags")
    size_bytes = (
        entries.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    if size_bytes > MAX_TAXONOMY_BYTES:
        raise ValueError(
            f"the taxonomy takes {size_bytes} bytes, but at most {MAX_TAXONOMY_BYTES} fit in a prompt"
        )
    return entries


def collect_taxonomy_entries(taxonomy: DataFrame) -> list[dict]:
    """Collect the taxonomy to the driver as a list of dicts sorted by tag name."""
    return sorted(
        (row.asDict() for row in validate_taxonomy_size(taxonomy).collect()),
        key=lambda entry: entry["tag_name"],
    )


def tag_names(taxonomy: DataFrame) -> Column:
    """Return the sorted array of all tag names as a scalar subquery."""
    return taxonomy.agg(sort_array(collect_list("tag_name"))).scalar()


def taxonomy_json(taxonomy: DataFrame) -> Column:
    """Serialize the taxonomy to a compact JSON array, as a literal column for use in prompts."""
    return lit(
        json.dumps(
            collect_taxonomy_entries(taxonomy),
            ensure_ascii=False,
            separators=(",", ":"),
        )
    )


def tag_phrases(taxonomy: DataFrame) -> DataFrame:
    """Return one row per ``tag_name`` and normalized, non-blank phrase, with its count in ``times_listed``."""
    return (
        taxonomy.selectExpr("tag_name", "explode(raw_tags) AS phrase")
        .filter(has_text("phrase"))
        .groupBy("tag_name", folded("phrase").alias("phrase"))
        .agg(count("*").alias("times_listed"))
    )


def phrase_lookup(taxonomy: DataFrame) -> DataFrame:
    """Return ``tag_phrases`` with the number of tags that list each phrase and the names of the other such tags."""
    return (
        tag_phrases(taxonomy)
        .groupBy("phrase")
        .agg(sort_array(collect_list(struct("tag_name", "times_listed"))).alias("tags"))
        .selectExpr("phrase", "tags.tag_name AS names", "inline(tags)")
        .selectExpr(
            "tag_name",
            "phrase",
            "times_listed",
            "CAST(size(names) AS bigint) AS tag_count",
            "array_remove(names, tag_name) AS other_tags",
        )
    )


def explode_returned_tags(answers: DataFrame) -> DataFrame:
    """Explode model answers to one row per ``ticket_id`` and distinct ``tag_name``, including unknown tags."""
    return answers.select(
        "ticket_id", explode(split_tag_names("tag_names")).alias("tag_name")
    )


def count_unknown_tags(answers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count the ``tickets`` for each ``returned_name`` that is not in the taxonomy."""
    return (
        explode_returned_tags(answers)
        .groupBy("tag_name")
        .agg(count("*").alias("tickets"))
        .join(taxonomy, "tag_name", "left_anti")
        .withColumnRenamed("tag_name", "returned_name")
    )


def ticket_tags(calls: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the sorted taxonomy ``tags`` of each ticket that has any. Array size is bounded by the taxonomy size."""
    return (
        explode_returned_tags(tagging_answers(calls))
        .join(taxonomy.select("tag_name"), "tag_name")
        .groupBy("ticket_id")
        .agg(sort_array(collect_list("tag_name")).alias("tags"))
    )
