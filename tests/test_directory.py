"""Tests for segments, contacts and ticket attribution. All businesses and email addresses are synthetic."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    physical_plan,
    session_settings,
    collect_sorted_tuples,
    utc,
    values,
    write_tables,
)
from ticketloom.analytics.businesses import dormant_verified_businesses, vip_ranking
from ticketloom.analytics.data_quality import warehouse_integrity_checks
from ticketloom.plans.directory import (
    business_directory,
    directory_contacts,
    directory_refresh,
    publish_directory,
    read_published_owners,
    segment_ticket_files,
)
from ticketloom.settings import SegmentRules
from ticketloom.sources.store import open_store

RULES = SegmentRules(as_of=date(2024, 2, 29), lookback_months=12, vip_count=1)
EARLIER_TIMESTAMP = utc("2023-01-02 03:04:05")
LATER_TIMESTAMP = utc("2024-01-01")


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory) -> str:
    tables = {
        "fct_orders": [
            (1, 1, "paid", date(2023, 2, 28), Decimal(5), EARLIER_TIMESTAMP),
            (2, 1, "paid", date(2030, 1, 1), Decimal(5), EARLIER_TIMESTAMP),
            (3, 2, "paid", date(2023, 2, 27), Decimal(900), EARLIER_TIMESTAMP),
            (4, 3, "paid", date(2024, 1, 1), Decimal(10), LATER_TIMESTAMP),
            (5, 4, "paid", date(2024, 1, 1), None, LATER_TIMESTAMP),
            (6, 99, "paid", date(2024, 1, 1), Decimal(900), LATER_TIMESTAMP),
        ],
        "dim_businesses": [
            (1, "main@vip.example", None, None, None, EARLIER_TIMESTAMP),
            (2, "a@vip.example", "success", EARLIER_TIMESTAMP, EARLIER_TIMESTAMP, None),
            (
                3,
                "three@other.example",
                "expired",
                LATER_TIMESTAMP,
                EARLIER_TIMESTAMP,
                None,
            ),
            (4, None, "pending", None, None, None),
            (
                5,
                "gone@other.example",
                "success",
                EARLIER_TIMESTAMP,
                EARLIER_TIMESTAMP,
                LATER_TIMESTAMP,
            ),
        ],
        "dim_users": [
            (1, "a@vip.example", EARLIER_TIMESTAMP),
            (2, None, None),
            (3, "b@vip.example"),
            (4, "b@vip.example"),
        ],
        "bridge_business_users": [
            (1, 2, "owner"),
            (1, 1, "admin"),
            (1, 1, None),
            (4, 3, "owner"),
            (3, 77, "owner"),
        ],
        "support_tickets": [
            (1, 7, " A@VIP.example\n", "Help, now"),
            (2, 8, "stranger@other.example", "Hello"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("warehouse"), tables)


def test_business_directory_returns_and_publishes_expected_rows(
    spark, warehouse, tmp_path
):
    directory_df = business_directory(
        spark, warehouse, rules=RULES, output_dir=tmp_path
    )
    vip_emails = [
        "a@vip.example",
        "a@vip.example",
        None,
        "b@vip.example",
        "b@vip.example",
    ]
    assert collect_sorted_tuples(directory_df.drop("main_email")) == [
        (1, "vip", vip_emails, 2, 10.0, None),
        (2, "verified", [], 0, None, "2023-01-02T03:04:05+00:00"),
        (3, "previously_verified", [], 1, None, "2023-01-02T03:04:05+00:00"),
        (4, "unverified", [], 1, None, None),
    ]
    store = open_store(spark, tmp_path, "directory")
    assert (
        store.figures()["directory"].items()
        >= {"rows": 4, "vip": 1, "vip_emails": 5}.items()
    )
    lines = [
        line
        for path in Path(store.latest("directory")).glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert [
        record["type"]
        for record in map(json.loads, lines)
        if "total_amount_eur" in record
    ] == ["vip"]


def test_ignored_domain_adds_no_domain_matched_contacts(spark, warehouse):
    directory_df = business_directory(
        spark, warehouse, rules=replace(RULES, ignored_domains=("vip.example",))
    )
    assert values(directory_df.filter("type = 'vip'"), "role_emails") == [
        ["a@vip.example", "a@vip.example", None]
    ]


def test_vip_ranking_breaks_ties_by_lowest_id_and_sorts_nulls_last(spark, warehouse):
    ranking_df = vip_ranking(spark, warehouse, rules=replace(RULES, vip_count=25))
    assert collect_sorted_tuples(
        ranking_df, "vip_rank", "business_id", "total_amount_eur"
    ) == [(1, 1, 10.0), (2, 3, 10.0), (3, 4, None)]


def test_vip_ranking_pushes_down_filters_and_avoids_global_sort(spark, warehouse):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(vip_ranking(spark, warehouse, rules=RULES))
    assert (
        "(status,paid)" in plan and "GreaterThanOrEqual(created_at,2023-02-28)" in plan
    )
    assert "loaded_at" not in plan and "order_id" not in plan
    assert "TakeOrderedAndProject" in plan


def test_shared_email_maps_to_higher_segment_and_unmatched_tickets_are_stored_separately(
    spark, warehouse, tmp_path
):
    tickets_df = segment_ticket_files(
        spark, warehouse, rules=RULES, output_dir=tmp_path
    )
    assert collect_sorted_tuples(tickets_df) == [(1, 1, "vip", 2, "Help, now")]
    store = open_store(spark, tmp_path, "ticket_lists")
    [csv_path] = Path(store.latest("lists")).glob("business_type=vip/*.csv")
    assert (
        csv_path.read_text()
        == 'Id,business_id,business_order_count,subject\n1,1,2,"Help, now"\n'
    )
    assert values(store.read("unowned"), "ticket_id") == [2]


def test_directory_refresh_applies_changes_and_is_idempotent(
    spark, warehouse, tmp_path
):
    # Six months earlier, business 2 was the only VIP, so the deleted business 1 had no segment.
    expected_changes = [
        (1, "inserted"),
        (2, "updated"),
        (3, "updated"),
        (4, "updated"),
        (5, "deleted"),
    ]
    first_run_df = directory_refresh(spark, warehouse, rules=RULES, output_dir=tmp_path)
    assert (
        collect_sorted_tuples(first_run_df, "business_id", "action") == expected_changes
    )
    second_run_df = directory_refresh(
        spark, warehouse, rules=RULES, output_dir=tmp_path
    )
    assert values(second_run_df, "action") == ["unchanged"] * 4

    store = open_store(spark, tmp_path, "segment_history")
    expected_segments = [
        (1, "vip", 2),
        (2, "verified", 0),
        (3, "previously_verified", 1),
        (4, "unverified", 1),
    ]
    assert (
        collect_sorted_tuples(store.read_keyed("segments", ["business_id"]))
        == expected_segments
    )
    assert (
        collect_sorted_tuples(store.read("change_log"), "business_id", "action")
        == expected_changes
    )


def test_dormant_businesses_are_listed_and_counted(spark, warehouse, tmp_path):
    dormant_df = dormant_verified_businesses(
        spark, warehouse, rules=RULES, output_dir=tmp_path
    )
    assert collect_sorted_tuples(dormant_df) == [
        (2, "a@vip.example", EARLIER_TIMESTAMP, date(2023, 2, 27))
    ]
    assert open_store(spark, tmp_path, "dormant_businesses").figures() == {
        "dormant": {"rows": 1}
    }


def test_integrity_violations_are_written_with_check_name(spark, warehouse, tmp_path):
    assert (
        warehouse_integrity_checks(spark, warehouse, output_dir=tmp_path).count() == 12
    )
    violations_df = open_store(spark, tmp_path, "integrity").read("faults")
    [record] = values(
        violations_df.filter("check_name = 'order_unknown_business'"), "record"
    )
    assert json.loads(record)["entity_id"] == 99


def test_exploded_role_emails_match_directory_contacts(spark, awkward_dir):
    exploded_df = business_directory(spark, awkward_dir).selectExpr(
        "business_id", "posexplode(role_emails)"
    )
    contacts_df = directory_contacts(spark, awkward_dir).selectExpr(
        "business_id", "contact_no - 1 AS place", "email"
    )
    assert collect_sorted_tuples(exploded_df) == collect_sorted_tuples(contacts_df)
    assert max(values(contacts_df, "place")) > 1


def test_large_contact_list_is_fully_published_without_collect_list(
    spark, store, spread_out, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    get_writer = dataframe_cls.write.fget
    write_with_plan_capture = property(
        lambda df: plans.append(physical_plan(df)) or get_writer(df)
    )
    monkeypatch.setattr(dataframe_cls, "write", write_with_plan_capture)
    segments_df = spark.sql(
        "SELECT id AS business_id, 'vip' AS type, '}' AS main_email, 1L AS order_count FROM range(20)"
    )
    contacts_df = spark.range(200_000).selectExpr(
        *(
            "7L AS business_id",
            "'vip' AS business_type",
            "1L AS business_order_count",
            "false AS by_domain",
        ),
        *(
            "'owner' AS roles",
            "-id AS user_id",
            "IF(id = 5, NULL, concat('é\"', id)) AS email",
        ),
        "IF(id = 3, 2500L, 1L) AS copies",
    )
    assert (
        publish_directory(segments_df, contacts_df, store).figures["directory"][
            "vip_emails"
        ]
        == 202_499
    )
    assert not any("collect_list" in plan for plan in plans)

    texts = (
        path.read_text("utf-8")
        for path in Path(store.latest("directory")).glob("part-*")
    )
    records = [json.loads(line) for text in texts for line in text.splitlines()]
    emails = [
        None if i == 5 else f'é"{i}'
        for i in reversed(range(200_000))
        for _ in range(2500 if i == 3 else 1)
    ]
    assert {row["business_id"]: row["role_emails"] for row in records} == dict.fromkeys(
        range(20), []
    ) | {7: emails}
    assert read_published_owners(store).count() == 200_000
