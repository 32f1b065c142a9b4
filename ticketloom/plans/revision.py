"""Revise the taxonomy based on agreement between raw tags and manually reviewed labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, collect_list, count, explode, expr

from ticketloom.operators.issues import ticket_raw_tags, join_ticket_columns
from ticketloom.operators.taxonomy import tag_phrases
from ticketloom.sources.json_files import write_taxonomy
from ticketloom.sources.scratch import materialize
from ticketloom.sources.store import JobResult, Store, open_store
from ticketloom.sources.tables import read_tables

MIN_REVIEWED_TICKETS = 3


def revise_phrases(
    taxonomy: DataFrame,
    report: DataFrame,
    tickets: DataFrame,
    min_reviewed: int = MIN_REVIEWED_TICKETS,
) -> DataFrame:
    """Return each (tag, normalized phrase) pair in the old or new taxonomy, with its ``action`` and ticket counts.

    A phrase that occurs on at least ``min_reviewed`` labelled tickets is assigned to the tags that a majority of those
    tickets have. All other phrases keep their current tags.
    """
    labelled = tickets.filter("reviewed_tags IS NOT NULL")
    ticket_phrases = join_ticket_columns(
        ticket_raw_tags(report), labelled, "reviewed_tags"
    )
    ticket_phrases = materialize(ticket_phrases.withColumnRenamed("raw_tag", "phrase"))
    reviewed_counts = ticket_phrases.groupBy("phrase").agg(
        count("*").alias("reviewed_tickets")
    )
    agreement_counts = (
        ticket_phrases.select(
            "phrase", explode(array_distinct("reviewed_tags")).alias("tag_name")
        )
        .groupBy("tag_name", "phrase")
        .agg(count("*").alias("agreeing_tickets"))
        .join(taxonomy, "tag_name", "left_semi")
    )
    keep_expr = f"IF(reviewed_tickets >= {min_reviewed}, 2 * agreeing_tickets > reviewed_tickets, times_listed > 0)"
    action_expr = "CASE WHEN times_listed = 0 THEN 'added' WHEN stands THEN 'kept' ELSE 'dropped' END AS action"
    return (
        tag_phrases(taxonomy)
        .join(agreement_counts, ["tag_name", "phrase"], "full")
        .join(reviewed_counts, "phrase", "left")
        .fillna(0)
        .withColumn("stands", expr(keep_expr))
        .filter("stands OR times_listed > 0")
        .selectExpr(
            "tag_name", "phrase", action_expr, "reviewed_tickets", "agreeing_tickets"
        )
    )


def publish_revision(
    taxonomy: DataFrame, revision: DataFrame, store: Store
) -> JobResult:
    """Overwrite ``taxonomy`` with the revised document, preserving every tag, and append to ``change_log``."""
    revision = materialize(revision)
    phrases = (
        revision.filter("action != 'dropped'")
        .groupBy("tag_name")
        .agg(collect_list("phrase").alias("phrases"))
    )
    revised = taxonomy.join(phrases, "tag_name", "left")
    revised = revised.withColumn(
        "raw_tags", expr("sort_array(coalesce(phrases, array()))")
    )
    metrics = {
        action: f"count_if(action = '{action}')" for action in ("added", "dropped")
    }
    with store.commit("revision") as commit:
        write_taxonomy(revised, commit.reserve("taxonomy"))
        commit.append("change_log", revision.filter("action != 'kept'"), tally=metrics)
    return JobResult(revision, commit.figures)


def taxonomy_revision(
    spark: SparkSession,
    data_dir: str,
    *,
    min_reviewed: int = MIN_REVIEWED_TICKETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a revised taxonomy, adding phrases that manual labels map to a tag and dropping unreliable ones."""
    taxonomy, report, tickets = read_tables(
        spark, data_dir, "issue_taxonomy", "issue_rows", "support_tickets"
    )
    revision = revise_phrases(taxonomy, report, tickets, min_reviewed)
    return publish_revision(
        taxonomy, revision, open_store(spark, output_dir, "taxonomy_revision")
    ).rows
