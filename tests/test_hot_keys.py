"""Tests for operators that handle data skew by distributing a large group across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, sha1

from tests.support import frame, physical_plan, session_settings, collect_sorted_tuples
from ticketloom.operators import relational
from ticketloom.operators.ordering import exact_quantiles, scan_in_order
from ticketloom.operators.relational import (
    materialize_and_broadcast_if_small,
    join_lookup,
    top_n_per_group,
    with_column_evaluated_once,
)

EAGER_SKEW_HANDLING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_partitioned_scan_matches_window_functions(spark, spread_out):
    rng = random.Random(0)
    keys = ["hot"] * 10 + [None] * 5 + ["a", "b", "z"]
    rows = [
        (rng.choice(keys), rng.choice([None, 1, 2]), i, rng.choice([None, "x", "y"]))
        for i in range(600)
    ]
    rows = frame(spark, "key grade id note", rows)
    window = Window.partitionBy("key").orderBy("grade", "id")
    expected = rows.withColumns(
        {
            "place": count("*").over(window),
            "total": F.sum("id").over(window),
            "previous_note": lag("note").over(window),
        }
    )
    actual = scan_in_order(
        rows, ["key"], ["grade", "id"], {"place": "1", "total": "id"}, previous=["note"]
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


def test_quantiles_are_exact_across_partitions(spark, spread_out):
    rng = random.Random(0)
    groups = {
        "hot": [float(rng.randint(0, 80)) for _ in range(501)],
        "pair": [1.0, 2.0],
        "one": [7.0],
    }
    df = frame(
        spark,
        "key value",
        [("one", None), *((key, value) for key in groups for value in groups[key])],
    )
    actual = collect_sorted_tuples(
        exact_quantiles(
            df, ["key"], "value", {"least": 0, "middle": 0.5, "high": 0.913, "most": 1}
        )
    )
    assert {key: quantiles for key, *quantiles in actual} == {
        key: pytest.approx(np.quantile(group, [0, 0.5, 0.913, 1]))
        for key, group in groups.items()
    }


def test_join_lookup_enables_skew_join_against_aggregate(spark):
    range_df = spark.range(60_000, numPartitions=12)
    skewed_df = range_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "sha1(string(id)) AS x"
    )
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        result = joined_df.groupBy("key").agg(F.max("x"), F.max("count"))
        result.collect()
        return "skew=true" in physical_plan(result)

    with session_settings(spark, EAGER_SKEW_HANDLING):
        assert not uses_skew_join(skewed_df.join(counts_df, "key"))
        assert uses_skew_join(join_lookup(skewed_df, counts_df, ["key"]))


def test_join_lookup_does_not_match_null_keys(spark):
    df = frame(spark, "key", [(None,), (0,)])
    lookup_df = frame(spark, "key name", [(None, "null"), (0, "zero")])
    assert collect_sorted_tuples(join_lookup(df, lookup_df, ["key"], "left")) == [
        (None, None),
        (0, "zero"),
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        top_n_per_group(
            spark.range(100).selectExpr("id % 2 AS key", "id"),
            ["key"],
            ["id"],
            3,
            "place",
        )
    )
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_broadcasts_only_within_byte_limit(spark, spread_out, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTE_LIMIT", 200)
    assert "Broadcast" in physical_plan(
        spark.range(9).join(materialize_and_broadcast_if_small(spark.range(5)), "id")
    )
    assert "Broadcast" not in physical_plan(
        spark.range(9).join(materialize_and_broadcast_if_small(spark.range(500)), "id")
    )


def test_computed_column_is_not_inlined_into_filters(spark):
    df = with_column_evaluated_once(
        spark.range(9), "digest", sha1(col("id").cast("string"))
    ).filter("digest > 'a'")
    assert physical_plan(df).count("sha1(") == 1
