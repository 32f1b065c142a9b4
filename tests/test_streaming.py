"""Tests for streaming jobs with late, duplicate and out-of-order data, and with restarts. All rows are synthetic."""

import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Interrupted,
    analysis,
    arrow_table,
    table,
    collect_sorted_tuples,
    utc,
    values,
)
from ticketloom.sources.filesystem import Folder
from ticketloom.streaming import job
from ticketloom.streaming.monitors import PaidVolumeStream


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one Parquet file per source and runs the job on all available input."""

    def run(stream_job, *batches):
        for name, rows in zip(stream_job.feeds, batches):
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(name, rows), tmp_path / name / f"{uuid.uuid4().hex}.parquet"
            )
        stream_job.run(str(tmp_path), state_partitions=2)
        return stream_job.result()

    return run


def order(order_id, day, amount):
    return order_id, 1, "paid", day, Decimal(amount), utc("2025-06-01")


@pytest.mark.parametrize("committed", [False, True])
def test_failure_before_or_after_commit_preserves_exactly_once(
    store, deliver, monkeypatch, committed
):
    create_file = Folder.create_file

    def interrupt_commit(*args):
        if committed:
            create_file(*args)
        raise Interrupted

    january = order(1, date(2025, 1, 31), 5)
    may = order(2, date(2025, 5, 1), 7)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_file", interrupt_commit)
        deliver(PaidVolumeStream(store), [january, may])

    volume = deliver(PaidVolumeStream(store), [may, order(3, date(2025, 1, 1), -1)])
    assert collect_sorted_tuples(volume) == [
        (1, date(2025, 1, 1), 2, Decimal(4)),
        (1, date(2025, 5, 1), 1, Decimal(7)),
    ]
    assert store.labels() == ["batch-0", "batch-1"]
    assert store.figures() == {"volume": {"rows": 1}, "seen": {"rows": 1}}


def test_job_with_trigger_interval_keeps_running_between_batches(
    spark, store, tmp_path
):
    folder = tmp_path / "orders"
    folder.mkdir()
    stream = PaidVolumeStream(store, interval="100 milliseconds")
    [query] = stream.start(job.read_parquet_stream(spark, str(folder), "fct_orders"))
    try:
        for i in (1, 2):
            table(spark, "fct_orders", [order(i, date(2025, 1, 1), 5)]).write.mode(
                "append"
            ).parquet(str(folder))
            query.processAllAvailable()
            assert values(stream.result(), "paid_orders") == [i]
    finally:
        query.stop()


def test_orders_are_deduplicated_across_compactions_and_empty_batches(
    store, deliver, monkeypatch
):
    monkeypatch.setattr(job, "COMPACT_EVERY", 2)
    duplicates = [order(1, date(2025, 1, 31), 5)] * 1000
    for batch in (duplicates, [], [*duplicates, order(2, date(2025, 1, 1), 1)]):
        volume = deliver(PaidVolumeStream(store), batch)
    assert collect_sorted_tuples(volume) == [(1, date(2025, 1, 1), 2, Decimal(6))]
    assert len(store.folders("seen")) == 2


def issue(ticket_id, business_id=1):
    ticket_fields = {
        "ticket_id": ticket_id,
        "business_id": business_id,
        "business_type": "vip",
    }
    return {**ticket_fields, "category": "Other", "analysed_at": utc("2025-01-01")}
