"""Fuzz export line and reply parsing against Python's JSON parser, using randomly corrupted synthetic inputs."""

import json
import random
import re

from tests.support import table, collect_sorted_tuples
from ticketloom.operators.replies import parse_analyses

TICKET = '{"id": 12, "subject": "é", "via": {"x": [1.5, "y"]}, "comments": [{"author_id": 7, "body": "a\\nb"}, null]}'
REPLY = '{"summary": "é", "raw_discovery_tags": ["a", null], "x": [true], "technical_issues": [{"category": "c"}, {}]}'
TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[\w.]+|\S')
NOISE = [
    *'{}[],:"\\\t\x01\xa0',
    *[
        "",
        "null",
        "true",
        "NaN",
        "-",
        "0",
        "01",
        "1e2",
        "-0",
        "2.0",
        str(2**63),
        str(-(2**63)),
        "'a'",
        "/**/",
    ],
    *[
        "{}",
        "[]",
        "[[]]",
        "[1]",
        '{"é": 1, "è": 2}',
        '""',
        '"7"',
        '"Error: x"',
        '"\\x"',
        '"\\u00e9"',
        '"\t"',
    ],
]


def generate_corruptions(document: str, count: int = 6000) -> list[str]:
    rng, texts = random.Random(0), set()
    for _ in range(count):
        tokens = TOKEN.findall(document)
        start = rng.randrange(len(tokens) + 1)
        tokens[start : start + rng.choice([0, 1, 1, 1, 4, 5, 10, 13])] = [
            rng.choice(NOISE)
        ]
        texts.add(" ".join(tokens))
    return sorted(texts)


def parse_strict_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_type(value, expected_type: type) -> bool:
    return value is None or (
        type(value) is expected_type
        and (expected_type is not int or -(2**63) <= value < 2**63)
    )


def is_list_of(values, element_type: type) -> bool:
    return matches_type(values, list) and all(
        matches_type(value, element_type) for value in values or []
    )


def expected_line(text: str) -> tuple:
    ticket = parse_strict_object(text)
    if ticket is None:
        return "not_a_json_object", None, None
    matches_schema = (
        matches_type(ticket.get("id"), int)
        and matches_type(ticket.get("subject"), str)
        and is_list_of(ticket.get("comments"), dict)
    )
    comments = filter(None, ticket.get("comments") or []) if matches_schema else []
    if not matches_schema or not all(
        matches_type(comment.get("author_id"), int)
        and matches_type(comment.get("body"), str)
        for comment in comments
    ):
        return "wrong_type", None, None
    return (
        ("no_id", None, None)
        if ticket.get("id") is None
        else (None, ticket["id"], ticket.get("subject"))
    )


def expected_reply(text: str) -> tuple:
    reply = parse_strict_object(text.strip())
    if reply is None:
        return "unreadable", None, None, None
    summary = reply.get("summary")
    tags = reply.get("raw_discovery_tags")
    issues = reply.get("technical_issues", "")
    if (
        isinstance(summary, str)
        and summary[:6] != "Error:"
        and is_list_of(tags, str)
        and is_list_of(issues, dict)
    ):
        return "complete", summary, tags or [], len(issues or [])
    return "incomplete", None, None, None


def test_corrupted_reply_parsing_matches_reference_parser(spark):
    calls_df = table(
        spark,
        "model_calls",
        [{"http_status": 200, "reply": text} for text in generate_corruptions(REPLY)],
    )
    actual = collect_sorted_tuples(
        parse_analyses(calls_df),
        "reply",
        "verdict",
        "summary",
        "raw_discovery_tags",
        "issue_count",
    )
    assert {row[1] for row in actual} == {"complete", "incomplete", "unreadable"}
    assert [row for row in actual if row[1:] != expected_reply(row[0])] == []
