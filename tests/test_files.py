"""Tests for the data exchange files. All contents, including the malformed lines, are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from tests.support import table, collect_sorted_tuples, values
from ticketloom.plans.report_files import import_report
from ticketloom.sources.segment_files import read_ticket_lists, read_transcripts
from ticketloom.sources.tables import SchemaMismatch
from ticketloom.vocabulary import REPORT_COLUMNS

EDGE_CASE_TEXTS = [' "a", \\b\r\nc\nd é\\ ', "\rlone return", " padded ", '\\"\0"\0']


@pytest.fixture
def lists_dir(tmp_path) -> Path:
    folder = tmp_path / "lists"
    folder.mkdir()
    (folder / "vip_conversations.csv").write_text(
        'Id,business_id,business_order_count,Req. name\n1,10,,"A, ""B""\nC"\n1,11,5,later\n,12,5,no id\n'
    )
    (folder / "unverified_conversations.csv").write_text(
        "business_order_count,Id,business_id\n7,1,13\n3.0,0,14\n"
    )
    (folder / "internal_conversations.csv").write_text(
        "Id,business_id,business_order_count\n2,15,1\n"
    )
    return folder


@pytest.fixture
def export_file(tmp_path) -> Path:
    comments = [(7, "hi"), (9, None), (9, "<i></i>"), (9, "**ok**")]
    lines = [
        json.dumps(
            {
                "id": 1,
                "requester_id": 7,
                "comments": [
                    {"author_id": author_id, "body": body}
                    for author_id, body in comments
                ],
            }
        ),
        '{"id": 0}',
        '{"id": 0}',
        '{"id": 2}',
        '{"comments": []}',
        '{"id": "1"}',
        '{"id": 1, "comm',
        "",
    ]
    (tmp_path / "export.json").write_text("\n".join(lines) + "\n")
    return tmp_path / "export.json"


def test_reads_ticket_list_with_utf8_bom_and_crlf(spark, tmp_path):
    text = "Id,business_id,business_order_count,subject\r\n1,2,3,Café\r\n"
    (tmp_path / "vip_conversations.csv").write_bytes(text.encode("utf-8-sig"))
    assert collect_sorted_tuples(
        read_ticket_lists(spark, str(tmp_path)), "id", "extras.subject"
    ) == [(1, "Café")]


def test_ticket_list_without_id_column_raises_schema_mismatch(spark, tmp_path):
    (tmp_path / "vip_conversations.csv").write_text(
        "ticket,business_id,business_order_count\n1,2,3\n"
    )
    with pytest.raises(SchemaMismatch, match="Id"):
        read_ticket_lists(spark, str(tmp_path))


def test_folder_without_segment_files_reads_as_empty(spark, tmp_path, caplog):
    assert read_ticket_lists(spark, str(tmp_path)).isEmpty()
    assert read_transcripts(spark, str(tmp_path / "absent")).isEmpty()
    assert "no JSON file for the segment vip" in caplog.text


def test_reads_mixed_json_array_and_json_lines_part_files(spark, tmp_path):
    folder = tmp_path / "two words" / "vip_conversations.json"
    folder.mkdir(parents=True)
    json_array = " " * 5000 + '[\n{"Id": 1},\n{"Id": 2}\n]'
    json_lines = '{"Id": 3}\n{"Id": 4}\n{"Id": 5}'
    contents = [json_array, json_lines, '[{"Id": 6}]\n[{"Id": 7}]']
    for index, content in enumerate(contents):
        (folder / f"part {index}.json").write_text(content)
    assert values(read_transcripts(spark, str(folder.parent)), "ticket_id") == list(
        range(1, 8)
    )


def test_reads_transcripts_from_json_arrays_and_json_lines(spark, tmp_path):
    record = {
        "Id": 1,
        "business_id": 10.0,
        "business_order_count": float("nan"),
        "cleaned_conversation": "a\nb",
    }
    (tmp_path / "vip_conversations.json").write_text(
        json.dumps([record, {**record, "Id": 2}], indent=2)
    )
    (tmp_path / "verified_conversations.json").write_text(
        '{"Id": 3}\n{"Id": 4, "business_order_count": 5}\n'
    )
    assert collect_sorted_tuples(read_transcripts(spark, str(tmp_path))) == [
        (1, 10, None, "a\nb", "vip"),
        (2, 10, None, "a\nb", "vip"),
        (3, None, None, None, "verified"),
        (4, None, 5, None, "verified"),
    ]


def test_malformed_records_are_quarantined_with_reason(spark, store):
    valid_line = "5" + "," * 14
    lines = [
        ",".join(REPORT_COLUMNS),
        '5,"cut',
        valid_line,
        valid_line[:-1],
        f"{valid_line},",
        f"#REF!{valid_line[1:]}",
    ]
    result = import_report(table(spark, "report_records", enumerate(lines)), store)
    assert collect_sorted_tuples(
        result.rows, "record_no", "ticket_id", "business_id", "summary"
    ) == [(2, 5, None, "")]
    assert collect_sorted_tuples(store.read("quarantine")) == [
        (0, lines[0], "header"),
        (1, lines[1], "broken_quoting"),
        (3, lines[3], "too_few_fields"),
        (4, lines[4], "too_many_fields"),
        (5, lines[5], "no_ticket_id"),
    ]
