"""Tests for column expressions. All input strings, including the malformed ones, are synthetic."""

import csv
import io
import sys
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull

from tests.support import evaluate, utc
from ticketloom.functions.csv_records import record_fields
from ticketloom.functions.dates import iso_text, parse_utc, add_seconds, utc_day
from ticketloom.functions.emails import email_domain, is_valid_email
from ticketloom.functions.json_values import all_strings, parse_strict_object
from ticketloom.functions.labels import (
    joined_tags,
    segment_rank,
    split_tag_names,
    standard_category,
)
from ticketloom.functions.numbers import whole_number
from ticketloom.functions.text import (
    WHITE_SPACE,
    cleaned_message,
    folded,
    is_blank,
    has_text_after_cleaning,
)
from ticketloom.settings import months_before

PREFIX = "https://desk.example/t/"


def assert_maps(spark, function, cases: dict):
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(WHITE_SPACE) == {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }


def test_message_cleaning(spark):
    cases = {
        "<p>Hello **there**</p>": "Hello there",
        "order_id 2*3": "orderid 23",
        "a < b and c > d": "a  d",
        "x <> y &amp; z": "x <> y &amp; z",
        "one<br>two": "onetwo",
        "<a\nhref=x>go</a>": "go",
        "a\n \n\t\nb": "a\nb",
        "a\r\n\r\nb": "a\r\nb",
        "a\n<i>\n*\nb": "a\nb",
        "\xa0\thi\n\u3000": "hi",
        "<b> __ </b>": "",
        "<<b>> $1 <open": "> $1 <open",
        None: None,
    }
    assert_maps(spark, cleaned_message, cases)


def test_cleaning_takes_linear_time_on_pathological_input(spark):
    texts = [
        "<" * 2_000_000,
        "a" + " " * 2_000_000 + "b",
        "a\n" + " " * 2_000_000 + "b",
    ]
    assert (
        evaluate(spark, lambda text: cleaned_message(text) == text, texts) == [True] * 3
    )


def test_has_text_after_cleaning_agrees_with_cleaned_message(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("<>*\n a", repeat=length)
    ]
    texts += [
        None,
        "_\u3000",
        "<b> " * 500_000,
        "<b> " * 500_000 + "a",
        "<" * 2_000_000,
    ]
    assert all(
        evaluate(
            spark,
            lambda text: has_text_after_cleaning(text)
            == ~is_blank(cleaned_message(text)),
            texts,
        )
    )


def test_case_folding_and_blank_detection(spark):
    assert_maps(
        spark,
        folded,
        {"\u2028 ÉCRAN\x1f": "écran", "ΟΔΟΣ": "οδος", "A  B": "a  b", None: None},
    )
    assert_maps(
        spark,
        is_blank,
        {None: True, "": True, WHITE_SPACE: True, "\u200b": False, " x ": False},
    )


def test_email_domain_and_validation(spark):
    assert_maps(
        spark,
        email_domain,
        {"a@b@c": "b", "a@": "", "a": None, "a@B.example ": "B.example ", None: None},
    )
    assert_maps(
        spark,
        is_valid_email,
        {"a@b": True, "a@b\n": False, "a@b@c": False, "@b": False, None: False},
    )


def test_timestamp_formatting_and_parsing(spark):
    cases = {
        utc("2024-03-10 02:30:00"): "2024-03-10T02:30:00+00:00",
        utc("2024-01-02 03:04:05.25"): "2024-01-02T03:04:05.250000+00:00",
        None: None,
    }
    assert_maps(spark, iso_text, cases)
    invalid = [
        "2024-01-02",
        "2024-02-30T00:00:00Z",
        "2024-01-02T03:04:05+01:00",
        "2024-01-02T03:04:05Z\n",
        None,
    ]
    assert_maps(
        spark,
        parse_utc,
        {"2024-01-02T03:04:05Z": utc("2024-01-02 03:04:05"), **dict.fromkeys(invalid)},
    )


def test_date_functions_ignore_session_time_zone(spark):
    days = {
        utc("2025-01-01 00:00"): date(2025, 1, 1),
        utc("1969-12-31 23:59:59.9"): date(1969, 12, 31),
    }
    assert_maps(spark, utc_day, days)
    assert_maps(
        spark,
        lambda start: add_seconds(start, 86_400),
        {utc("2025-03-09"): utc("2025-03-10")},
    )


def test_months_before_clamps_to_month_end():
    assert months_before(date(2024, 2, 29), 12) == date(2023, 2, 28)
    assert months_before(date(2025, 1, 31), -1) == date(2025, 2, 28)


def test_integer_parsing(spark):
    assert_maps(
        spark,
        whole_number,
        {"12": 12, "120.0": 120, "-3": -3, "1.5": None, "NaN": None, "": None},
    )


def test_strict_json_parsing_accepts_only_single_valid_object(spark):
    rejected = [
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\n"}',
        "[{}]",
        "null",
        "",
        None,
    ]
    trailing_content = ["{} x", "{}{}", "{}}", "{}]", "{},{}"]
    cases = {
        "{}": True,
        ' {"a": null}\r': True,
        **dict.fromkeys(rejected + trailing_content, False),
    }
    assert_maps(spark, lambda text: isnotnull(parse_strict_object(text)), cases)


def test_nested_json_types_are_validated(spark):
    def matches_schema(text):
        parsed = parse_strict_object(text, "a array<struct<n bigint, s variant>>")
        return parsed.isNotNull() & all_strings(parsed["a"]["s"])

    valid = [
        "{}",
        '{"a": null}',
        '{"a": []}',
        '{"a": [null, {}, {"n": -1, "s": "é", "é": 1, "è": []}]}',
    ]
    fields = [
        '"n": "1"',
        '"n": 1.0',
        f'"n": {2**63}',
        '"n": true',
        '"s": 1',
        '"s": ["x"]',
        '"s": {"é": 1, "è": 2}',
    ]
    bad_arrays = [
        "{}",
        '"[]"',
        '""',
        "[[]]",
        "[1]",
        '[""]',
        '[{"n": ""}]',
        *(f"[{{{field}}}]" for field in fields),
    ]
    invalid = [f'{{"a": {value}}}' for value in bad_arrays]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert_maps(spark, matches_schema, cases)


def test_malformed_csv_quoting_returns_null(spark):
    cases = {
        'a,"b""",': ["a", 'b"', ""],
        "a,b\r\n": ["a", "b"],
        'a,"b': None,
        'a"b': None,
        '"a"b': None,
        "a\nb": None,
    }
    assert_maps(spark, record_fields, cases)


def test_long_csv_field_is_not_truncated(spark):
    assert evaluate(spark, record_fields, ['"' + 'a""' * 200_000 + '",b']) == [
        ['a"' * 200_000, "b"]
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ \r\né'), min_size=2, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_records_round_trip(spark, records):
    buffers = [io.StringIO() for _ in records]
    for buffer, record in zip(buffers, records):
        csv.writer(buffer).writerow(record)
    assert (
        evaluate(spark, record_fields, [buffer.getvalue() for buffer in buffers])
        == records
    )


def test_labels(spark):
    assert_maps(spark, segment_rank, {"vip": 1, "unverified": 4, "VIP": 5, None: 5})
    assert_maps(
        spark,
        standard_category,
        {" payments & FUNDS\n": "Payments & Funds", "Billing": None, None: None},
    )
    assert_maps(spark, split_tag_names, {" B ,A,, B": ["B", "A"], "": [], None: []})
    assert evaluate(spark, joined_tags, [["a", None, "b,c"], ["", ""], [], None]) == [
        "a,b,c",
        ",",
        "",
        "",
    ]
