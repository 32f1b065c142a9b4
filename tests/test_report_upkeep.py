"""Tests for report repair, compaction, reanalysis and taxonomy revision. All rows and corruption are synthetic."""

import csv
import io
import json
import random
import re
from pathlib import Path

import pytest

from tests.support import (
    Interrupted,
    analysis,
    frame,
    table,
    collect_sorted_tuples,
    utc,
    values,
)
from tests.test_model_stages import SpyBackend
from ticketloom.plans.compaction import compact_report
from ticketloom.plans.reanalysis import Reanalysis
from ticketloom.plans.report_files import repair_report_file
from ticketloom.settings import DEFAULT_LINKS
from ticketloom.sources.filesystem import Folder
from ticketloom.vocabulary import REPORT_COLUMNS

FIELD = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'


def parse_ticket_id(text: str) -> int | None:
    if not re.fullmatch(rf"{FIELD}(?:,{FIELD}){{14}}", text):
        return None
    link = next(csv.reader(io.StringIO(text, newline="")))[0]
    formula_label = [*link.split('"'), "", "", ""][3]
    label = (
        formula_label
        if link.startswith("=HYPERLINK")
        else link.removeprefix(DEFAULT_LINKS.ticket)
    )
    return int(label) if re.fullmatch("[0-9]{1,18}", label) else None


def reference_parse_report(content: str) -> list[tuple]:
    """Parse a report sequentially, taking the shortest span of up to 50 lines that forms a valid record."""
    lines, offset, rows = content.removesuffix("\n").split("\n"), 0, []
    while offset < len(lines):
        spans = [
            (count, "\n".join(lines[offset : offset + count]).removesuffix("\r"))
            for count in range(1, 51)
        ]
        count, text = next(
            (span for span in spans if parse_ticket_id(span[1]) is not None), spans[0]
        )
        ticket_id = parse_ticket_id(text)
        outcome = (
            "record"
            if ticket_id is not None
            else "header" if text.startswith("ticket_id,") else "damaged"
        )
        rows.append((offset + 1, count, outcome, ticket_id, text))
        offset += count
    return rows


def stop(*_):
    raise Interrupted


def test_repair_matches_sequential_reference_parser(spark, store, tmp_path, spread_out):
    rng, commas = random.Random(0), "," * 14
    # This line can either end or start a record, so parsing consecutive copies depends on all the preceding ones.
    ambiguous_line = f'7{commas}"'
    fragments = [
        f"1{commas}",
        '2,"open',
        "inside",
        'say ""hi""',
        f'shut"{commas[1:]}',
        "ticket_id,x",
        "",
        '","',
    ]
    fragments += [ambiguous_line] * 3
    content = "".join(
        rng.choice(fragments) + rng.choice(["\r\n", "\n"]) for _ in range(600)
    )
    (tmp_path / "report.csv").write_bytes(content.encode())
    expected = reference_parse_report(content)
    assert (
        collect_sorted_tuples(
            repair_report_file(str(tmp_path / "report.csv"), store).rows
        )
        == expected
    )
    assert collect_sorted_tuples(store.read("quarantine")) == [
        (row[0], row[4]) for row in expected if row[2] == "damaged"
    ]
    assert values(store.read("done"), "ticket_id") == [1, 2, 7]
    assert (tmp_path / "report.csv").read_bytes() == content.encode()

    def parse_csv(text):
        return list(csv.reader(io.StringIO(text, newline="")))

    parts = [
        parse_csv(part.read_bytes().decode())
        for part in sorted(Path(store.latest("repaired")).glob("part-*"))
    ]
    assert {tuple(part[0]) for part in parts} == {REPORT_COLUMNS}
    assert [row for part in parts for row in part[1:]] == [
        parse_csv(row[4])[0] for row in expected if row[2] == "record"
    ]


@pytest.mark.parametrize("name", ["absent.csv", "empty.csv"])
def test_missing_or_empty_file_yields_empty_report(store, tmp_path, name):
    (tmp_path / "empty.csv").touch()
    assert repair_report_file(str(tmp_path / name), store).rows.isEmpty()
    assert store.read("done").isEmpty()


def test_compaction_is_atomic_and_idempotent(spark, store, monkeypatch):
    analyses = [
        (1, "2025-01-02", ["a"]),
        (1, "2025-01-01", ["a"]),
        (1, "2025-01-02", ["a"]),
        (1, "2025-01-02", None),
    ]
    rows = [
        {
            "row_no": row_no,
            "ticket_id": ticket_id,
            "analysed_at": utc(day),
            "raw_discovery_tags": tags,
        }
        for row_no, (ticket_id, day, tags) in enumerate(analyses)
    ]
    with store.commit("adoption") as commit:
        commit.append("report", table(spark, "issue_rows", rows))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Folder, "create_file", stop)
        compact_report(store)
    assert (store.read("report").count(), store.folders("archive")) == (4, [])
    for _ in range(2):
        compacted = compact_report(store).rows
        assert collect_sorted_tuples(
            compacted, "row_no", "times_written", "superseded_rows"
        ) == [(0, 2, 1), (3, 1, 1)]
        assert collect_sorted_tuples(store.read("archive"), "row_no", "reason") == [
            (1, "superseded"),
            (2, "copy"),
        ]
        assert store.labels() == ["adoption", "compaction"]


def test_reanalysis_replaces_ticket_in_both_reports_atomically(
    spark, store, monkeypatch
):
    reply = json.dumps({**json.loads(analysis("New", issues=2)), "tag_names": "Tagged"})
    backend = SpyBackend(
        spark, {1: reply, 2: "Sorry.", 4: reply, 5: analysis("Untagged", tags=[])}
    )
    old_issues = [
        {
            "row_no": i,
            "ticket_id": i,
            "summary": "Old",
            "analysed_at": utc("2025-02-01"),
        }
        for i in range(1, 6)
    ]
    records = [(i, f"{i},,,,Old" + "," * 10) for i in (1, 2, 5)] + [(9, "3,cut off")]
    comments = table(
        spark,
        "ticket_comments",
        [(i, i, 7, "Again", utc("2025-03-01")) for i in (1, 2, 3, 5)],
    )
    columns = "ticket_id requester_id business_id business_type business_order_count"
    tickets = frame(spark, columns, [(i, 7, 9, "vip", 1) for i in (1, 2, 4, 5)])
    job = Reanalysis(store, backend, table(spark, "issue_taxonomy", []))
    create_file = Folder.create_file
    job.adopt(
        table(spark, "issue_rows", old_issues), table(spark, "report_records", records)
    )

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(
            Folder,
            "create_file",
            lambda *args: (stop if "replacement" in args[1] else create_file)(*args),
        )
        job.run(tickets, comments)
    assert values(job.rows(), "summary") == ["Old"] * 8

    expected = [
        *[("final", 1, "New", "Tagged")] * 2,
        ("final", 2, "Old", ""),
        *[("issue", 1, "New", "")] * 2,
        *(("issue", i, "Old", "") for i in (2, 3, 4)),
        ("issue", 5, "Untagged", ""),
    ]
    for expected_requests in ([1, 1, 2, 5], [2]):
        backend.prompts.clear()
        job.run(tickets, comments)
        assert (
            backend.asked,
            collect_sorted_tuples(
                job.rows(), "report", "ticket_id", "summary", "subcategory"
            ),
        ) == (expected_requests, expected)
        assert collect_sorted_tuples(job.not_replaced()) == [
            (2, "extraction_unreadable"),
            (3, "not_listed"),
        ]
    assert values(store.read("quarantine"), "record_no") == [9]
