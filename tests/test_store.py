"""Tests for store commits, input tables and checkpointing."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import Interrupted, frame, table, collect_sorted_tuples, utc, values
from ticketloom.sources.schemas import TABLE_SCHEMAS
from ticketloom.sources.scratch import (
    CHECKPOINT_SETTING,
    LOCAL_CHECKPOINT_ENV_VAR,
    IterationCheckpointer,
    new_output_path,
    get_checkpoint_folder,
    checkpoint_iteration,
)
from ticketloom.sources.store import DELETED_COLUMN
from ticketloom.sources.tables import SchemaMismatch, conform_to_schema, read_table


def test_overwrite_supersedes_appends_without_deleting_files(spark, store):
    with store.commit("first") as commit:
        first_folder = commit.append("numbers", spark.range(0, 2))
    with store.commit("second") as commit:
        commit.append("numbers", spark.range(2, 3))
    assert values(store.read("numbers"), "id") == [0, 1, 2]

    with store.commit("third") as commit:
        commit.overwrite(
            "numbers", spark.range(7, 9), tally={"odd": "count_if(id % 2 = 1)"}
        )
    assert values(store.read("numbers"), "id") == [7, 8]
    assert store.figures() == {"numbers": {"rows": 2, "odd": 1}}
    assert Path(first_folder).exists()


def test_interrupted_commit_is_invisible_to_readers(spark, store):
    with store.commit("whole") as commit:
        commit.append("numbers", spark.range(1))
    with pytest.raises(Interrupted), store.commit("stopped") as commit:
        commit.overwrite("numbers", spark.range(5))
        commit.append("others", spark.range(5))
        raise Interrupted
    with store.commit("retried") as commit:
        commit.append("numbers", spark.range(1, 2))

    assert store.labels() == ["whole", "retried"]
    assert not store.has_commit("stopped")
    assert values(store.read("numbers"), "id") == [0, 1]
    with pytest.raises(FileNotFoundError, match="others"):
        store.read("others")


def test_upserts_and_deletes_apply_before_and_after_compaction(spark, store):
    def upsert(*rows):
        with store.commit("upsert") as commit:
            commit.append("table", frame(spark, f"key value {DELETED_COLUMN}", rows))

    upsert((1, "old", False), (2, "doomed", False), (3, "kept", False))
    upsert((1, "new", False), (2, "", True))
    assert collect_sorted_tuples(store.read_keyed("table", ["key"])) == [
        (1, "new"),
        (3, "kept"),
    ]

    store.compact("table", ["key"])
    assert len(store.folders("table")) == 1
    upsert((3, "", True))
    assert collect_sorted_tuples(store.read_keyed("table", ["key"])) == [(1, "new")]


def test_conform_to_schema_widens_types_and_drops_extra_columns(spark):
    df = spark.sql(
        "SELECT 'owner' AS roles, 1 AS business_id, 2L AS user_id, 'x' AS extra"
    )
    assert (
        conform_to_schema(df, "bridge_business_users").dtypes
        == table(spark, "bridge_business_users", []).dtypes
    )


def test_conform_to_schema_treats_timestamp_ntz_as_utc_and_widens_decimals(spark):
    order = (
        "1, 2, 'paid', DATE '2025-03-09', 1.5, TIMESTAMP_NTZ '2025-03-09 02:30:00.25'"
    )
    orders = conform_to_schema(
        spark.sql(f"SELECT {order}").toDF(*TABLE_SCHEMAS["fct_orders"]), "fct_orders"
    )
    assert collect_sorted_tuples(orders, "pay_amount_eur", "loaded_at") == [
        (Decimal("1.50"), utc("2025-03-09 02:30:00.25"))
    ]


def test_schema_mismatch_lists_all_errors(spark):
    with pytest.raises(
        SchemaMismatch,
        match="business_id should be bigint but is string; roles .* missing",
    ):
        conform_to_schema(
            spark.sql("SELECT '1' AS business_id, 2L AS user_id"),
            "bridge_business_users",
        )


def test_reads_table_from_catalog(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    table(spark, "bridge_business_users", [(1, 2, "owner")]).write.saveAsTable(
        "shop.bridge_business_users"
    )
    assert collect_sorted_tuples(
        read_table(spark, "catalog:shop", "bridge_business_users")
    ) == [(1, 2, "owner")]


def test_output_paths_are_unique_and_under_checkpoint_folder(spark):
    assert new_output_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_SETTING, None) or get_checkpoint_folder(spark)
    )
    assert new_output_path(spark, "work") != new_output_path(spark, "work")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_folder(master, monkeypatch):
    monkeypatch.setenv(LOCAL_CHECKPOINT_ENV_VAR, "/on/one/machine")
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df, metrics = checkpoint_iteration(df.join(df, "id"), {"rows": "count(*)"})
    assert metrics == {"rows": 10}
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_previous_checkpoint_is_deleted_after_next_write(spark):
    checkpointer = IterationCheckpointer()
    first, _ = checkpointer.write(spark.range(3, numPartitions=1), {"rows": "count(*)"})
    second, _ = checkpointer.write(
        first.selectExpr("id + 1 AS id"), {"rows": "count(*)"}
    )
    assert values(second, "id") == [1, 2, 3]
    assert not Path(first.inputFiles()[0].removeprefix("file://")).exists()
