"""Mine remedies for each component from the free-text notes that agents write when they solve a ticket.

No keyword list is used. A sentence is a remedy for a component if it recurs on that component's tickets far more
often than on others. This filters out boilerplate, pasted logs and case-specific details.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    regexp_replace,
    split,
)

from ticketloom.functions.dates import utc_midnight
from ticketloom.functions.text import SPACE_PATTERN, folded, has_text
from ticketloom.operators.issues import component_issues
from ticketloom.operators.relational import (
    first_row_per_group,
    join_lookup,
    top_n_per_group,
)
from ticketloom.settings import DEFAULT_AS_OF, months_before
from ticketloom.sources.scratch import materialize, materialize_with_metrics
from ticketloom.sources.tables import read_tables

# A remedy's minimum support (tickets per component) and lift (share of the component's tickets / share of all).
MIN_TICKETS = 2
MIN_LIFT = 2
REMEDIES_PER_COMPONENT = 3
# Trailing holdout period: the backtest trains on earlier notes and is evaluated on the notes within it.
BACKTEST_MONTHS = 6


def closing_notes(notes: DataFrame) -> DataFrame:
    """Return the latest non-blank ``note`` for each ticket, with its timestamp."""
    return first_row_per_group(
        notes.filter(has_text("note")), ["ticket_id"], [desc("note_id")]
    )


def extract_note_sentences(latest_notes: DataFrame) -> DataFrame:
    """Split each ticket's note into distinct ``remedy`` sentences.

    Sentences are case-folded, with whitespace collapsed and the final punctuation mark removed.
    """
    sentence = explode(split("note", rf"[.!?](?:{SPACE_PATTERN}|\z)|\n")).alias(
        "remedy"
    )
    normalized = folded(regexp_replace("remedy", f"{SPACE_PATTERN}+", " "))
    return (
        latest_notes.select("ticket_id", sentence)
        .withColumn("remedy", normalized)
        .filter("remedy != ''")
        .distinct()
    )


def rank_remedies(latest_notes: DataFrame, report: DataFrame) -> DataFrame:
    """Return each component's top remedies by the ``tickets`` that mention them, out of its ``noted_tickets``."""
    latest_notes, metrics = materialize_with_metrics(
        latest_notes.select("ticket_id", "note"), {"tickets": "count(*)"}
    )
    sentences = materialize(extract_note_sentences(latest_notes))
    ticket_components = _distinct_ticket_components(report).join(
        latest_notes, "ticket_id", "left_semi"
    )
    global_counts = (
        sentences.groupBy("remedy")
        .agg(count("*").alias("everywhere"))
        .filter(f"everywhere >= {MIN_TICKETS}")
    )
    remedy_counts = (
        join_lookup(
            join_lookup(sentences, global_counts, ["remedy"]),
            ticket_components,
            ["ticket_id"],
        )
        .groupBy("component", "remedy", "everywhere")
        .agg(count("*").alias("tickets"))
    )
    candidates = join_lookup(
        remedy_counts,
        ticket_components.groupBy("component").agg(count("*").alias("noted_tickets")),
        ["component"],
    )
    meets_min_lift = (
        f"tickets * {metrics['tickets']}BD >= {MIN_LIFT}BD * everywhere * noted_tickets"
    )
    remedies = candidates.filter(f"tickets >= {MIN_TICKETS} AND {meets_min_lift}")
    ranked = top_n_per_group(
        remedies,
        ["component"],
        [desc("tickets"), "remedy"],
        REMEDIES_PER_COMPONENT,
        "remedy_no",
    )
    return ranked.select("component", "remedy_no", "remedy", "tickets", "noted_tickets")


def score_remedies(
    remedies: DataFrame, latest_notes: DataFrame, report: DataFrame
) -> DataFrame:
    """Count each component's tickets with a note, and how many mention its top remedy or any of its remedies."""
    ticket_components = _distinct_ticket_components(report).join(
        latest_notes, "ticket_id", "left_semi"
    )
    suggestions = join_lookup(
        ticket_components,
        remedies.select("component", "remedy_no", "remedy"),
        ["component"],
        "left",
    )
    return (
        suggestions.join(
            extract_note_sentences(latest_notes).withColumn("is_given", lit(True)),
            ["ticket_id", "remedy"],
            "left",
        )
        .groupBy("component", "ticket_id")
        .agg(
            count("remedy").alias("remedies"),
            expr("min(IF(is_given, remedy_no, NULL)) AS best"),
        )
        .groupBy("component")
        .agg(
            F.max("remedies").alias("remedies"),
            count("*").alias("tickets"),
            expr("count_if(best = 1) AS first_fits"),
            count("best").alias("any_fits"),
        )
    )


def remedy_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most frequent closing-note sentences that are distinctive to each component."""
    notes, report = read_tables(spark, data_dir, "closing_notes", "issue_rows")
    return rank_remedies(closing_notes(notes), report)


def remedy_backtest(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Evaluate, per component, how well a playbook built from notes older than six months predicts later notes."""
    notes, report = read_tables(spark, data_dir, "closing_notes", "issue_rows")
    latest_notes = materialize(closing_notes(notes))
    is_training = col("written_at") < utc_midnight(
        months_before(as_of, BACKTEST_MONTHS)
    )
    return score_remedies(
        rank_remedies(latest_notes.filter(is_training), report),
        latest_notes.filter(~is_training),
        report,
    )


def _distinct_ticket_components(report: DataFrame) -> DataFrame:
    return component_issues(report).select("ticket_id", "component").distinct()
