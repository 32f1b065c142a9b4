"""Bug feed for the engineering issue tracker, with one current record per distinct unresolved fault."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    expr,
    lit,
    nullif,
    sort_array,
)

from ticketloom.functions.dates import utc_midnight
from ticketloom.functions.text import folded, trimmed
from ticketloom.operators.issues import technical_issues
from ticketloom.operators.relational import join_lookup, top_n_per_group
from ticketloom.settings import DEFAULT_AS_OF, months_before
from ticketloom.sources.scratch import materialize
from ticketloom.sources.store import Store, open_store, write_json_lines
from ticketloom.sources.tables import read_table

FAULT_KEY = ["category", "component", "error_code"]
MAX_RECENT_TICKETS = 5


def extract_fault_occurrences(report: DataFrame) -> DataFrame:
    """Return unresolved technical issues with their fault key: normalized category, component and error code."""
    return (
        technical_issues(report)
        .filter("unresolved")
        .select(
            "row_no",
            folded("category").alias("category"),
            "component",
            coalesce(folded("error_code"), lit("")).alias("error_code"),
            "ticket_id",
            expr("IF(business_type = 'vip', business_id, NULL) AS vip_id"),
            nullif(trimmed("system_message"), lit("")).alias("system_message"),
            "analysed_at",
        )
    )


def summarize_faults(occurrences: DataFrame) -> DataFrame:
    """Aggregate ticket and VIP counts, first and last seen times, distinct messages and latest tickets per fault."""
    tickets = occurrences.groupBy(*FAULT_KEY, "ticket_id").agg(
        F.max("analysed_at").alias("seen_at")
    )
    latest_tickets = (
        top_n_per_group(
            tickets,
            FAULT_KEY,
            [desc("seen_at"), desc("ticket_id")],
            MAX_RECENT_TICKETS,
            "place",
        )
        .groupBy(*FAULT_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(place, ticket_id))).ticket_id AS latest_tickets"
            )
        )
    )
    counts = occurrences.groupBy(*FAULT_KEY).agg(
        count_distinct("ticket_id").alias("tickets"),
        count_distinct("vip_id").alias("vip_businesses"),
    )
    details = occurrences.groupBy(*FAULT_KEY).agg(
        F.min("analysed_at").alias("first_seen_at"),
        F.max("analysed_at").alias("last_seen_at"),
        sort_array(collect_set("system_message")).alias("system_messages"),
    )
    return counts.join(details, FAULT_KEY).join(latest_tickets, FAULT_KEY)


def load_increment(increment: DataFrame, store: Store) -> None:
    """Append fault occurrences to ``sightings`` and upsert affected faults, skipping any ``row_no`` already loaded."""
    incoming = extract_fault_occurrences(increment)
    existing = (
        store.read("sightings") if store.folders("sightings") else incoming.limit(0)
    )
    with store.commit("increment") as commit:
        commit.append("sightings", incoming.join(existing, "row_no", "left_anti"))
        inserted = commit.written("sightings")
        affected_history = join_lookup(
            existing, inserted.select(*FAULT_KEY).distinct(), FAULT_KEY, "left_semi"
        )
        commit.append(
            "faults", summarize_faults(inserted.unionByName(affected_history))
        )


def export_faults(store: Store) -> DataFrame:
    """Overwrite ``feed`` with the current faults as JSON lines, and return them."""
    faults = materialize(store.read_keyed("faults", FAULT_KEY))
    with store.commit("feed") as commit:
        commit.overwrite("feed", faults, write_json_lines)
    return faults


def engineering_bug_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Backfill the fault table from the issue report, load the last month incrementally, and export the feed."""
    report = read_table(spark, data_dir, "issue_rows")
    store = open_store(spark, output_dir, "bug_feed")
    is_historical = col("analysed_at") < utc_midnight(months_before(as_of, 1))
    load_increment(report.filter(is_historical), store)
    load_increment(report.filter(~is_historical), store)
    return export_faults(store)
