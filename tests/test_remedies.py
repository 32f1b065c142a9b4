"""Tests for extracting remedies from closing notes. All notes are synthetic."""

import pytest

from tests.support import table, collect_sorted_tuples
from ticketloom.analytics.remedies import (
    closing_notes,
    rank_remedies,
    remedy_backtest,
    score_remedies,
)
from ticketloom.analytics.resolutions import draft_answers

NOTES = [
    (1, "Wrong ticket. Rotate the key."),
    (1, "Done. Sign in  again! Credited 3.40 EUR."),
    (1, " "),
    (2, "sign in again\r\nDone. Sign in again."),
    *((ticket_id, "Done. Rotate the key.") for ticket_id in (3, 4)),
    (5, "Done."),
]


@pytest.fixture
def notes(spark):
    return table(
        spark,
        "closing_notes",
        [(i, ticket_id, 9, note) for i, (ticket_id, note) in enumerate(NOTES)] * 2,
    )


@pytest.fixture
def report(spark):
    components = {
        1: "Gate",
        2: " gate",
        3: "Keys",
        4: "Keys",
        6: "Gate",
        7: "Gate",
        8: "Ledger",
    }
    rows = [
        {"ticket_id": ticket_id, "category": "Other", "affected_component": name}
        for ticket_id, name in components.items()
    ]
    return table(spark, "issue_rows", rows * 2)


def test_remedies_exclude_boilerplate_and_ticket_specific_details(notes, report):
    assert collect_sorted_tuples(rank_remedies(closing_notes(notes), report)) == [
        ("gate", 1, "sign in again", 2, 2),
        ("keys", 1, "rotate the key", 2, 2),
    ]


def test_remedies_are_scored_against_holdout_notes(spark, notes, report):
    holdout = table(
        spark,
        "closing_notes",
        [(1, 6, 9, "SIGN IN AGAIN."), (2, 7, 9, "Rotate the key"), (3, 8, 9, "Done")],
    )
    remedies = rank_remedies(closing_notes(notes), report)
    assert collect_sorted_tuples(score_remedies(remedies, holdout, report)) == [
        ("gate", 1, 2, 1, 1),
        ("ledger", 0, 1, 0, 0),
    ]


def test_draft_quotes_top_ranked_remedy(spark, notes, report):
    tickets = table(spark, "support_tickets", [(6,), (8,)])
    comments = table(spark, "ticket_comments", [])
    drafts = collect_sorted_tuples(
        draft_answers(report, tickets, comments, notes=notes), "basis", "draft"
    )
    assert [(basis, draft.partition(": ")[2]) for basis, draft in drafts] == [
        ("closing_note", "sign in again."),
        ("none", ""),
    ]


def test_backtest_hit_rate_exceeds_threshold(spark, data_root):
    scores = remedy_backtest(spark, str(data_root / "sf0.1"))
    assert scores.selectExpr("sum(any_fits) / sum(tickets)").first()[0] > 0.25
