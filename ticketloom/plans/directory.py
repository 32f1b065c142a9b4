"""Stage 1: build the business directory and the ticket lists derived from it."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketloom.operators.contacts import (
    CONTACT_ORDER,
    attribute_tickets,
    resolve_email_owners,
    number_contacts,
    build_segments_and_contacts,
)
from ticketloom.operators.segments import segment_businesses, warehouse_as_of
from ticketloom.settings import DEFAULT_RULES, SegmentRules, months_before
from ticketloom.sources.json_files import read_directory, write_with_lists
from ticketloom.sources.schemas import WAREHOUSE_TABLES
from ticketloom.sources.scratch import materialize
from ticketloom.sources.segment_files import write_ticket_lists
from ticketloom.sources.store import (
    DELETED_COLUMN,
    JobResult,
    Store,
    open_store,
    segment_count_exprs,
    write_json_lines,
)
from ticketloom.sources.tables import read_tables
from ticketloom.vocabulary import SEGMENTS

_EMAIL_METRICS = {
    f"{name}_emails": f"coalesce(sum(IF(business_type = '{name}', copies, 0)), 0)"
    for name in SEGMENTS
}
_CHANGE_TYPE_SQL = """
    CASE WHEN old_type IS NULL THEN 'inserted'
         WHEN new_type IS NULL THEN 'deleted'
         WHEN old_type != new_type OR old_order_count != new_order_count THEN 'updated'
         ELSE 'unchanged' END
"""


def publish_directory(
    segments: DataFrame, contacts: DataFrame, store: Store, with_lists: bool = True
) -> JobResult:
    """Overwrite ``directory`` with one JSON record per business, and collect business and email counts.

    The ``role_emails`` array has no size limit and is omitted if ``with_lists`` is false. The same commit writes the
    Parquet tables ``businesses`` and ``contacts`` for downstream stages.
    """
    with store.commit("directory") as commit:
        commit.overwrite("businesses", segments)
        commit.overwrite("contacts", contacts, tally=_EMAIL_METRICS)
        emails = commit.written("contacts").withColumn("value", col("email"))
        list_writer = partial(
            write_with_lists,
            key="business_id",
            name="role_emails",
            elements=emails,
            order=CONTACT_ORDER,
        )
        writer = list_writer if with_lists else write_json_lines
        path = commit.overwrite(
            "directory",
            commit.written("businesses"),
            writer,
            segment_count_exprs("type"),
        )
        commit.figures["directory"] |= {
            name: commit.figures["contacts"][name] for name in _EMAIL_METRICS
        }
    return JobResult(read_directory(store.spark, path), commit.figures)


def read_published_owners(store: Store) -> DataFrame:
    """Return the business that owns each email address in the latest published directory."""
    return resolve_email_owners(store.read("businesses"), store.read("contacts"))


def publish_ticket_lists(
    tickets: DataFrame, owners: DataFrame, store: Store
) -> JobResult:
    """Overwrite ``lists`` with ticket CSV files per segment, and ``unowned`` with tickets that match no business."""
    attributed = materialize(attribute_tickets(tickets, owners))
    matched = attributed.filter("business_id IS NOT NULL").drop("requester_email")
    unmatched = attributed.filter("business_id IS NULL").select(
        "ticket_id", "requester_email", "subject"
    )
    with store.commit("lists") as commit:
        commit.overwrite("lists", matched, write_ticket_lists, segment_count_exprs())
        commit.overwrite("unowned", unmatched)
    return JobResult(matched, commit.figures)


def refresh_segments(segments: DataFrame, store: Store) -> JobResult:
    """Merge new segments into the keyed table ``segments``, append to ``change_log``, and return old and new values.

    The merge is idempotent: only changed businesses are written, so rerunning with the same input writes no rows.
    """
    incoming = segments.select("business_id", "type", "order_count")
    existing = (
        store.read_keyed("segments", ["business_id"])
        if store.folders("segments")
        else incoming.limit(0)
    )
    diff = materialize(
        existing.toDF("business_id", "old_type", "old_order_count")
        .join(
            incoming.toDF("business_id", "new_type", "new_order_count"),
            "business_id",
            "full",
        )
        .selectExpr(
            "business_id",
            f"{_CHANGE_TYPE_SQL} AS action",
            "old_type",
            "new_type",
            "old_order_count",
            "new_order_count",
        )
    )
    changes = diff.filter("action != 'unchanged'")
    upserts = changes.selectExpr(
        "business_id",
        "new_type AS type",
        "new_order_count AS order_count",
        f"action = 'deleted' AS {DELETED_COLUMN}",
    )
    metric_exprs = {
        action: f"count_if(action = '{action}')"
        for action in ("inserted", "updated", "deleted")
    }
    with store.commit("refresh") as commit:
        commit.append("segments", upserts)
        commit.append("change_log", changes, tally=metric_exprs)
    return JobResult(diff, commit.figures)


def business_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SegmentRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Segment businesses and publish them with their order counts and contact emails."""
    segments, contacts = build_segments_and_contacts(
        *read_tables(spark, data_dir, *WAREHOUSE_TABLES), rules
    )
    return publish_directory(
        segments, contacts, open_store(spark, output_dir, "directory")
    ).rows


def directory_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SegmentRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the directory's contact lists with one row per entry, so that list size is not limited."""
    _, contacts = build_segments_and_contacts(
        *read_tables(spark, data_dir, *WAREHOUSE_TABLES), rules
    )
    with open_store(spark, output_dir, "contacts").commit("contacts") as commit:
        commit.overwrite(
            "contacts", number_contacts(contacts), tally=segment_count_exprs()
        )
    return commit.written("contacts")


def segment_ticket_files(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SegmentRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Match tickets to businesses by requester email, and write the ticket lists by segment."""
    *warehouse_tables, tickets = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES, "support_tickets"
    )
    owners = resolve_email_owners(
        *build_segments_and_contacts(*warehouse_tables, rules)
    )
    return publish_ticket_lists(
        tickets, owners, open_store(spark, output_dir, "ticket_lists")
    ).rows


def directory_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SegmentRules = DEFAULT_RULES,
    backfill_as_of: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored segments and return each business with its change type.

    On the first run, the table is backfilled as of ``backfill_as_of`` (default: six months before ``rules.as_of``).
    """
    orders, businesses = read_tables(spark, data_dir, "fct_orders", "dim_businesses")
    store = open_store(spark, output_dir, "segment_history")
    if not store.folders("segments"):
        as_of = backfill_as_of or months_before(rules.as_of, 6)
        snapshot = segment_businesses(
            *warehouse_as_of(orders, businesses, as_of), replace(rules, as_of=as_of)
        )
        backfill_rows = snapshot.selectExpr(
            "business_id", "type", "order_count", f"false AS {DELETED_COLUMN}"
        )
        with store.commit("backfill") as commit:
            commit.overwrite("segments", backfill_rows)
    return refresh_segments(segment_businesses(orders, businesses, rules), store).rows
