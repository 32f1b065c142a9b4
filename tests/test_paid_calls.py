"""Tests that paid model responses are reused, not requested again. Models, replies and conversations are synthetic."""

import json
import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import analysis, frame, table, collect_sorted_tuples, utc, values
from tests.test_model_stages import issue_row, transcripts
from ticketloom.model.backends import LiveBackend
from ticketloom.model.clients import FunctionClient
from ticketloom.plans.analysis_tables import build_model_calls
from ticketloom.plans.call_journal import model_call_journal, send_with_journal
from ticketloom.plans.reanalysis import Reanalysis
from ticketloom.plans.tagging import TagStandardization
from ticketloom.settings import CallPolicy

TASK_FAILURE = (PySparkException, Py4JJavaError)


class CallCounter:
    """Factory for live backends that log each call to a file so tests can count calls."""

    def __init__(self, folder: Path):
        self.folder = folder

    def backend(
        self,
        model: Callable[[str, int], str],
        crash_on_call: int | None = None,
        **policy
    ) -> LiveBackend:
        """Wrap ``model(prompt, times_sent_before)`` in a backend whose worker exits on call ``crash_on_call``."""
        folder = self.folder

        def call_model(prompt: str) -> str:
            previous_prompts = [
                path.read_bytes().decode(errors="replace") for path in folder.iterdir()
            ]
            (folder / uuid.uuid4().hex).write_bytes(prompt.encode())
            if len(previous_prompts) + 1 == crash_on_call:
                raise SystemExit("the worker dies with a call in flight")
            return model(prompt, previous_prompts.count(prompt))

        settings = {
            "pause_seconds": 0,
            "retry_wait_seconds": 0,
            "concurrency": 1,
        } | policy
        return LiveBackend(
            FunctionClient("made up", lambda: call_model), CallPolicy(**settings)
        )

    @property
    def calls(self) -> Counter:
        return Counter(path.read_bytes().decode() for path in self.folder.iterdir())


@pytest.fixture
def meter(tmp_path_factory) -> CallCounter:
    return CallCounter(tmp_path_factory.mktemp("calls"))


def test_retry_limit_survives_restart_and_truncated_journal_entry_is_resent(
    spark, store, meter
):
    requests = frame(spark, "ticket_id text", [(1, "one"), (2, "two")])
    backend = meter.backend(lambda prompt, _: "" if prompt == "one" else "{}")
    expected = [
        (1, attempt, 200, "", "unreadable", attempt == 5) for attempt in range(1, 6)
    ] + [(2, 1, 200, "{}", "incomplete", True)]
    assert (
        collect_sorted_tuples(
            send_with_journal(requests, col("text"), backend, store).rows
        )
        == expected
    )

    [fifth_entry] = Path(store.folder.path).glob("journal/*/*-5.json")
    fifth_entry.write_bytes(fifth_entry.read_bytes()[:-1])
    rerun = send_with_journal(requests, col("text"), backend, store)
    assert collect_sorted_tuples(rerun.rows) == expected
    assert (rerun.figures["sent"], rerun.figures["recovered"], meter.calls) == (
        1,
        5,
        {"one": 6, "two": 1},
    )


def test_tagging_deduplicates_calls_across_tickets_and_runs(spark, store, meter):
    backend = meter.backend(lambda prompt, _: json.dumps({"tag_names": prompt.upper()}))
    stage = TagStandardization(
        store,
        backend,
        table(spark, "issue_taxonomy", []),
        template="{raw_discovery_tags}",
    )
    rows = [issue_row(i, i, tag) for i, tag in enumerate("aababc")]
    stage.run(table(spark, "issue_rows", rows[:3]))
    metrics = stage.run(table(spark, "issue_rows", rows)).figures
    assert collect_sorted_tuples(stage.report(), "ticket_id", "subcategory") == list(
        enumerate("AABABC")
    )
    assert (meter.calls, metrics["sent"], metrics["recovered"]) == (
        {"a": 1, "b": 1, "c": 1},
        1,
        2,
    )
    assert values(
        build_model_calls(store, store).filter("stage = 'tag'"), "ticket_id"
    ) == [0, 2, 5]


def test_reanalysis_reuses_extraction_after_tagging_failure(spark, store, meter):
    reply = analysis("New")

    def fake_model(prompt: str, times_sent_before: int) -> str:
        return (
            reply
            if prompt == "extract"
            else '{"tag_names": "Tagged"}' if times_sent_before else "Sorry."
        )

    job = Reanalysis(
        store,
        meter.backend(fake_model, max_attempts=1),
        table(spark, "issue_taxonomy", []),
        "extract",
        "tag",
    )
    old_issues = table(
        spark,
        "issue_rows",
        [{"row_no": 1, "ticket_id": 1, "analysed_at": utc("2025-02-01")}],
    )
    job.adopt(old_issues, table(spark, "report_records", []))
    tickets = transcripts(spark, 1).withColumn("requester_id", lit(7))
    for _ in range(2):
        job.run(
            tickets,
            table(spark, "ticket_comments", [(1, 1, 7, "Again", utc("2025-03-01"))]),
        )
    assert values(job.rows(), "summary") == ["New", "New"]
    assert meter.calls == {"extract": 1, "tag": 2}
