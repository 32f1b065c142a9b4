"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, frame, read_input_rows
from ticketloom.llm.identifiers import BASE_KINDS, find_validated_spans, mentions
from ticketloom.llm.personal_data import (
    BootstrapRules,
    bootstrap,
    find_personal_data,
    personal_data_spans,
    redact,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return (
            kind == "email"
            or (kind == "ip" and max(map(int, value.split("."))) <= 255)
            or (
                kind == "card"
                and 14 <= len(digits) <= 19
                and sum(map(int, luhn_digits)) % 10 == 0
            )
            or (kind == "phone" and 10 <= len(digits) <= 15)
        )

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    ]


def collect_detected_values(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    rows = collect_dicts(
        find_personal_data(documents(spark, enumerate(texts)), **options).documents
    )
    spans = (
        (texts[row["doc_id"]], span)
        for row in rows
        for span in row["spans"]
        if not span["is_base"]
    )
    return {(span["kind"], text[span["start"] : span["end"]]) for text, span in spans}


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ ()é07",
                "255.",
                "256",
                "1.2.",
                "x@y.z",
                "4111 1111 ",
                "1111",
                "+1555",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(parts):
    assert list(find_validated_spans("".join(parts))) == reference_spans("".join(parts))


@pytest.mark.parametrize(
    "unit", ["a", "7", "7 ", "7.", "a@", "a.", "+1 ", "(", "a [at] ", "0"]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.monotonic()
    assert mentions(unit * 200_000 + ".1.1.1 and ann@mail.example")
    assert time.monotonic() - start_time < 20


def test_only_trusted_patterns_detect_unseen_formats(spark, spread_out):
    texts = [
        f"Call me on +1 555 010 {2000 + n} today, or write to user{n}@mail.example."
        for n in range(20)
    ]
    texts += [f"Your order {700100 + n} ships on 2024-01-{10 + n}." for n in range(20)]
    texts += [
        "🦜 Call me on (030) 5550 1234.",
        "Please write to ann [at] mail [dot] example",
        "Call me on Monday.",
    ]
    assert collect_detected_values(spark, texts) == {
        ("phone", "(030) 5550 1234"),
        ("email", "ann [at] mail [dot] example"),
    }


def test_bootstrap_learns_new_patterns_from_discovered_instances(spark):
    edges = [("phone _", f"seed{n}") for n in range(288)] + [
        ("phone _", f"local{n}") for n in range(30)
    ]
    edges += [("fax _", f"local{n}") for n in range(30)] + [
        ("fax _", "far"),
        ("ref _", "far"),
        ("ref _", "other"),
    ]
    edges = frame(spark, "pattern instance", edges)
    seeds_df = frame(
        spark, "instance kind", [(f"seed{n}", "phone") for n in range(288)]
    )
    instances_df, patterns_df = bootstrap(edges, seeds_df)
    assert canonical_rows(patterns_df) == [
        ("fax _", "phone", pytest.approx(27 / 33), 2),
        ("phone _", "phone", 0.9, 1),
    ]
    assert canonical_rows(instances_df.filter("generation > 1"), "instance") == [
        ("far",)
    ]
    assert (
        bootstrap(edges, seeds_df, BootstrapRules(generations=1))[0]
        .filter("instance = 'far'")
        .isEmpty()
    )


def test_duplicate_documents_do_not_increase_pattern_confidence(spark):
    assert (
        collect_detected_values(
            spark, ["Server 10.0.0.1 is down"] * 50 + ["Server build-20240101 is down"]
        )
        == set()
    )


def test_custom_seeds_detect_new_pii_kind(spark):
    texts = [f"passport:X{90000 + n}K" for n in range(12)]
    seeds_df = frame(
        spark, "kind instance", [("passport", f"X{90000 + n}K") for n in range(10)]
    )
    assert collect_detected_values(spark, texts, seeds=seeds_df) == {
        ("passport", f"X{90000 + n}K") for n in range(12)
    }


def test_redacts_spans_and_preserves_edge_case_rows(spark):
    pii_text = (
        "é🦜 10.0.0.1@mail.example, 4111-1111-1111-1111, 4111-1111-1111-1112, 1.2.3.256"
    )
    rows = [*edge_case_documents(), (5, pii_text), (5, pii_text), (None, pii_text)]
    docs_df = with_clashing_columns(documents(spark, rows))
    detections = find_personal_data(docs_df)
    kinds = canonical_rows(detections.documents.select("doc_id", "spans.kind"))
    assert kinds == canonical_rows(
        (doc_id, ["email", "ip", "card"] if text == pii_text else [])
        for doc_id, text in rows
    )
    redacted_df = redact(docs_df, detections)
    assert redacted_df.columns == docs_df.columns
    redacted_text = "é🦜 [email], [card], 4111-1111-1111-1112, 1.2.3.256"
    assert canonical_rows(redacted_df, "doc_id", "text") == canonical_rows(
        (i, redacted_text if text == pii_text else text) for i, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    detections = find_personal_data(documents(spark, []))
    assert detections.documents.count() == detections.patterns.count() == 0


def test_query_matches_reference_regexes(spark, corpus_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(personal_data_spans(spark, corpus_dir))
    }
    docs = read_input_rows(corpus_dir, "documents")
    assert len(rows_by_id) == len(docs) and any(
        row["spans"] for row in rows_by_id.values()
    )
    for doc in docs:
        spans, row = (
            sorted(reference_spans(doc["text"]), key=lambda span: span[0]),
            rows_by_id[doc["doc_id"]],
        )
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            sum(s[2] == kind for s in spans) for kind in BASE_KINDS
        ]
