"""Tests for stopping and resuming the two model stages. Conversations and replies are synthetic."""

import json
from dataclasses import replace

import pytest

from tests.support import (
    analysis,
    frame,
    read_input_rows,
    table,
    collect_sorted_tuples,
    utc,
    values,
)
from ticketloom.model.backends import RecordedBackend, recorded_backend
from ticketloom.plans.tagging import (
    TagStandardization,
    standardize_tags_live_model,
    tag_cases,
)


class SpyBackend:
    """Test backend that returns a canned reply for each ticket and records the prompts it receives."""

    is_paid = False

    def __init__(
        self,
        spark,
        replies: dict[int, str],
        identity: str = "watched",
        requests_per_commit: int = 100,
    ):
        self.spark = spark
        self.replies = replies
        self.prompts = []
        self.identity = identity
        self.requests_per_commit = requests_per_commit

    @property
    def asked(self) -> list[int]:
        return sorted(ticket_id for ticket_id, _ in self.prompts)

    def ask(self, requests, prompt, stage, journal=None):
        self.prompts += collect_sorted_tuples(
            requests.select("ticket_id", prompt.alias("prompt"))
        )
        calls = [
            (ticket_id, stage, ticket_id, "watched", utc("2025-01-01"), 5, 200, reply)
            for ticket_id, reply in self.replies.items()
        ]
        return RecordedBackend(table(self.spark, "model_calls", calls)).ask(
            requests, prompt, stage
        )


def transcripts(spark, *ticket_ids):
    columns = (
        "ticket_id business_id business_type business_order_count cleaned_conversation"
    )
    return frame(
        spark,
        columns,
        [
            (ticket_id, 10, "vip", 3, "Help" + "!" * i)
            for i, ticket_id in enumerate(ticket_ids)
        ],
    )


def issue_row(row_no, ticket_id, *tags):
    return {
        "row_no": row_no,
        "ticket_id": ticket_id,
        "summary": "A fault.",
        "raw_discovery_tags": list(tags),
    }


def test_tagging_sends_one_request_per_ticket_and_records_unknown_tags(spark, store):
    report = [
        issue_row(*row)
        for row in [(1, 1, "a", "b"), (2, 1, "a"), (3, 2), (4, 3, "c"), (5, 4, "d")]
    ]
    backend = SpyBackend(
        spark, {1: json.dumps({"tag_names": "Known, Made Up"}), 3: "Sorry.", 4: "{}"}
    )
    taxonomy = table(spark, "issue_taxonomy", [("Known", None, ["é"])])
    stage = TagStandardization(
        store,
        backend,
        taxonomy,
        template="{summary}|{raw_discovery_tags}|{issue_types}",
    )

    assert collect_sorted_tuples(
        stage.run_with_status(table(spark, "issue_rows", report)),
        "row_no",
        "subcategory",
        "status",
    ) == [
        (1, "Known, Made Up", "ok"),
        (2, "Known, Made Up", "ok"),
        (4, "", "failed"),
        (5, "", "ok"),
    ]
    assert backend.asked == [1, 3, 4]
    assert (
        backend.prompts[0][1]
        == 'A fault.|a,b|[{"tag_name":"Known","definition":null,"raw_tags":["é"]}]'
    )
    assert collect_sorted_tuples(store.read("unknown_names")) == [("Made Up", 1)]

    assert stage.run(table(spark, "issue_rows", report)).rows.isEmpty()
    assert backend.asked == [1, 3, 3, 4]
    assert values(stage.failures(), "ticket_id") == [3]


def test_only_complete_imported_records_mark_ticket_as_done(spark, store):
    backend = SpyBackend(spark, {1: "{}", 2: "{}"})
    stage = TagStandardization(store, backend, table(spark, "issue_taxonomy", []))
    stage.adopt_records(
        table(spark, "report_records", [(1, "1" + "," * 14), (2, "2,,,cut off")])
    )
    stage.run(table(spark, "issue_rows", [issue_row(1, 1, "a"), issue_row(2, 2, "a")]))
    assert backend.asked == [2]
    assert values(store.read("quarantine"), "record_no") == [2]


def test_each_distinct_case_is_tagged_once(spark, awkward_dir):
    cases = {
        (
            row["summary"] or "",
            ",".join(tag for tag in row["raw_discovery_tags"] or [] if tag is not None),
        )
        for row in read_input_rows(awkward_dir, "issue_rows")
    }
    tagged = standardize_tags_live_model(
        spark, awkward_dir, backend=recorded_backend(spark, awkward_dir)
    )
    assert collect_sorted_tuples(tagged, "summary", "raw_discovery_tags") == sorted(
        case for case in cases if case[1]
    )
    assert set(values(tagged.filter("status = 'failed'"), "tag_names")) == {""}


def test_case_is_resent_only_after_failure_or_taxonomy_or_backend_change(spark, store):
    report = table(
        spark,
        "issue_rows",
        [issue_row(1, 1, "a"), issue_row(2, 2, "a"), issue_row(3, 3, "b")],
    )

    def run_tagging(
        tag_name: str, replies: dict[int, str], identity: str = "first"
    ) -> tuple[list[int], list[str]]:
        backend = SpyBackend(spark, replies, identity)
        tagged = tag_cases(
            report, table(spark, "issue_taxonomy", [(tag_name,)]), backend, store
        )
        return backend.asked, values(tagged, "status")

    assert run_tagging("Old", {1: "{}"}) == ([1, 3], ["failed", "ok"])
    assert run_tagging("Old", {3: "{}"}) == ([3], ["ok", "ok"])
    assert run_tagging("New", {}) == ([1, 3], ["failed", "failed"])
    assert run_tagging("Old", {}, identity="second") == ([1, 3], ["failed", "failed"])
    assert run_tagging("Old", {}) == ([], ["ok", "ok"])
