"""Validate sketch- and sample-based estimates against exact counts."""

from collections import Counter, defaultdict
from datetime import date

from tests.support import fold, read_input_rows, table, collect_sorted_tuples, values
from ticketloom.analytics.sketches import (
    approx_affected_businesses,
    approx_frequent_raw_tags,
    approx_order_value_quantiles,
    estimate_businesses,
    estimate_frequent_tags,
    sketch_businesses,
)
from ticketloom.sources.tables import read_table


def test_affected_business_estimates_are_within_five_percent(spark, data_dir):
    business_ids = defaultdict(list)
    for row in read_input_rows(data_dir, "issue_rows"):
        if (
            fold(row["category"])
            and fold(row["affected_component"])
            and row["business_id"] is not None
        ):
            for period in (row["analysed_at"].strftime("%Y-%m"), "all"):
                business_ids[fold(row["affected_component"]), period].append(
                    row["business_id"]
                )
    estimates = collect_sorted_tuples(approx_affected_businesses(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(ids)) for key, ids in business_ids.items()
    )
    for component, period, _, approx_count in estimates:
        exact_count = len(set(business_ids[component, period]))
        assert approx_count >= 1 and abs(approx_count - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_high_cardinality_monthly_sketches_merge_without_double_counting(spark):
    report_df = spark.range(400_000).selectExpr(
        "id % 150000 AS business_id",
        "timestamp_seconds(id DIV 200000 * 4000000) AS analysed_at",
        "'Other' AS category",
        "'gate' AS affected_component",
        "'' AS resolution",
    )
    estimates = collect_sorted_tuples(
        estimate_businesses(sketch_businesses(report_df)), "period", "businesses"
    )
    assert [period for period, _ in estimates] == ["1970-01", "1970-02", "all"]
    assert all(
        abs(approx_count - 150_000) <= 0.05 * 150_000 for _, approx_count in estimates
    )


def test_order_value_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dir
):
    amounts_by_business = defaultdict(dict)
    for order in read_input_rows(data_dir, "fct_orders"):
        if (
            order["status"] == "paid"
            and None not in order.values()
            and order["created_at"] >= date(2024, 7, 1)
        ):
            amounts_by_business[order["entity_id"]][order["order_id"]] = order[
                "pay_amount_eur"
            ]
    estimates = collect_sorted_tuples(approx_order_value_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (business_id, len(amounts))
        for business_id, amounts in amounts_by_business.items()
    )
    for business_id, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            amounts = amounts_by_business[business_id].values()
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(amount <= value for amount in amounts)
                >= (probability - 0.005) * count - 1
            )


def assert_frequent_tags(estimates: list[tuple], exact_counts: dict[str, Counter]):
    totals = {segment: counts.total() for segment, counts in exact_counts.items()}
    required = {
        (name, tag)
        for name in exact_counts
        for tag, count in exact_counts[name].items()
        if count >= 0.005 * totals[name]
    }
    assert required and required <= {row[:2] for row in estimates}
    for segment, tag, occurrences, total in estimates:
        assert total == totals[segment]
        assert exact_counts[segment][tag] >= 0.004 * total
        assert abs(occurrences - exact_counts[segment][tag]) <= 0.001 * total


def test_frequent_raw_tag_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = defaultdict(Counter)
    for row in read_input_rows(data_dir, "issue_rows"):
        exact_counts[row["business_type"]].update(
            filter(None, map(fold, row["raw_discovery_tags"] or []))
        )
    assert_frequent_tags(
        collect_sorted_tuples(approx_frequent_raw_tags(spark, data_dir)), exact_counts
    )


def test_finds_frequent_raw_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'borderline' ELSE string(id) END"
    report_df = spark.range(300_000, numPartitions=5).selectExpr(
        "'vip' AS business_type", f"array({tag_expr}) AS tags"
    )
    exact_counts = Counter(tags[0] for tags in values(report_df, "tags"))
    estimates_df = estimate_frequent_tags(
        report_df.withColumnRenamed("tags", "raw_discovery_tags")
    )
    assert_frequent_tags(collect_sorted_tuples(estimates_df), {"vip": exact_counts})
