"""Tests for incremental jobs that merge into the output of earlier runs. The export lines are synthetic."""

import json

from tests.support import (
    assert_same_rows,
    run_sql,
    table,
    collect_sorted_tuples,
    utc,
    values,
)
from ticketloom.definitions import definition
from ticketloom.plans.bug_feed import export_faults, load_increment
from ticketloom.plans.recovery import failed_ticket_recovery
from ticketloom.plans.ticket_store import ingest_export, merge_export
from ticketloom.sources.store import open_store
from ticketloom.sources.tables import read_table


def export(spark, *lines):
    raw_lines = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return table(spark, "ticket_lines", enumerate(raw_lines))


def test_ingest_preserves_comment_order(spark, store):
    comments = [
        {"body": "second", "created_at": "2025-01-02T00:00:00Z"},
        None,
        {"author_id": 3, "created_at": "today"},
    ]
    result = ingest_export(
        export(spark, {"id": 0, "comments": comments}, {}, {"id": 1.0}), store
    )
    assert collect_sorted_tuples(result.rows, "line_no", "outcome") == [
        (0, "loaded"),
        (1, "no_id"),
        (2, "rejected"),
    ]
    assert values(store.read("tickets"), "comments") == [
        [
            {"author_id": None, "body": "second", "created_at": utc("2025-01-02")},
            None,
            {"author_id": 3, "body": None, "created_at": None},
        ]
    ]
    assert collect_sorted_tuples(store.read("quarantine")) == [
        (1, "{}", "no_id"),
        (2, '{"id": 1.0}', "wrong_type"),
    ]


def test_merge_preserves_other_columns_and_is_idempotent(spark, store):
    timestamps = {"created_at": utc("2024-01-01"), "updated_at": utc("2025-01-01")}
    existing = [
        {"id": ticket_id, "subject": "stored", "priority": "high", **timestamps}
        for ticket_id in (1, 2)
    ]
    with store.commit("first-load") as commit:
        commit.overwrite("tickets", table(spark, "support_tickets", existing))
    lines = export(
        spark,
        {"id": 1, "updated_at": "2025-01-02T00:00:00Z"},
        {"id": 1, "subject": "undated"},
        {"id": 2, "subject": "as old", "updated_at": "2025-01-01T00:00:00Z"},
        {"id": 3, "subject": "first"},
        {"id": 3, "subject": "last"},
        "{broken",
    )
    expected = [
        (1, None, "high", utc("2024-01-01")),
        (2, "stored", "high", utc("2024-01-01")),
        (3, "last", None, None),
    ]

    first_run = merge_export(lines, store)
    assert collect_sorted_tuples(first_run.rows, "id", "action") == [
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]
    second_run = merge_export(lines, store)
    assert second_run.figures["tickets"] == {"rows": 0}
    assert (
        collect_sorted_tuples(
            second_run.rows, "id", "subject", "priority", "created_at"
        )
        == expected
    )
    assert values(store.read("quarantine"), "raw_line") == ["{broken"]


def test_bug_feed_deduplicates_overlapping_and_repeated_increments(
    spark, store, awkward_dir
):
    report = read_table(spark, awkward_dir, "issue_rows")
    for predicate in ("row_no >= 100", "row_no < 150", "row_no < 150"):
        load_increment(report.filter(predicate), store)
    assert store.figures() == {"sightings": {"rows": 0}, "faults": {"rows": 0}}

    expected = run_sql(awkward_dir, definition("engineering_bug_feed"))
    assert_same_rows(export_faults(store).toArrow(), expected)
    assert spark.read.text(store.latest("feed")).count() == expected.num_rows


def test_recovery_stores_each_ticket_as_either_done_or_failed(
    spark, awkward_dir, tmp_path
):
    outcomes = failed_ticket_recovery(spark, awkward_dir, output_dir=tmp_path)
    store = open_store(spark, tmp_path, "recovery")
    assert values(store.read("results"), "ticket_id") == values(
        outcomes.filter("status = 'done'"), "ticket_id"
    )
    assert values(store.read("failures"), "ticket_id") == values(
        outcomes.filter("status = 'pending'"), "ticket_id"
    )
