"""Streaming tests. Each input file starts a new job that must resume from its checkpoint."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketmill.datasets import ORDER_ITEMS, ORDER_REVIEWS, ORDER_UPDATES
from marketmill.marketplace import Marketplace
from marketmill.streaming.batch_folders import BatchPartitionedTable
from marketmill.streaming.handovers import LateHandoverStream
from marketmill.streaming.items import CategorySalesStream, ItemStream
from marketmill.streaming.orders import HourlyUpdateStream, StatusCountStream
from marketmill.streaming.reviews import ReviewStream
from tests.helpers import make_arrow_table, collect_as_set, capture_tasks
from tests.small_shop import SHOP_TABLES, update

ITEMS = SHOP_TABLES["order_items"]


@pytest.fixture
def deliver(spark, shop_dir, tmp_path):
    def write_input_and_run_job(job_type, dataset, rows):
        input_dir = tmp_path / "inbox" / dataset.name
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(dataset, rows), input_dir / f"{uuid.uuid4().hex}.parquet"
        )
        source = (
            Marketplace(spark, shop_dir) if issubclass(job_type, ItemStream) else spark
        )
        job = job_type(source, str(input_dir.parent), str(tmp_path / "job"))
        job.catch_up()
        return job.result()

    return write_input_and_run_job


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Fail once between writing a micro-batch and committing it, forcing a replay."""
    original_write = BatchPartitionedTable.write

    def write_and_crash(*args):
        monkeypatch.undo()
        original_write(*args)
        raise OSError("power cut")

    return lambda: monkeypatch.setattr(BatchPartitionedTable, "write", write_and_crash)


def status(update_id: int, day: int, order_id: str, order_status: str | None) -> dict:
    return update(update_id, day, {"order_id": order_id, "order_status": order_status})


def april_date(day: int) -> datetime:
    return datetime(2022, 4, day)


def test_sales_report_is_idempotent_on_batch_replay(deliver, crash_after_next_write):
    report = deliver(CategorySalesStream, ORDER_ITEMS, ITEMS[:1])
    assert collect_as_set(report) == {("fun_things", 1, 12, 12)}
    crash_after_next_write()
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(CategorySalesStream, ORDER_ITEMS, ITEMS[1:])
    report = deliver(CategorySalesStream, ORDER_ITEMS, [])
    assert collect_as_set(report) == {(None, 1, 43, 43), ("fun_things", 3, 30, 10)}


def test_review_deduplication_keeps_earliest_record_across_batches(deliver):
    first, second, duplicate = SHOP_TABLES["order_reviews"]
    columns = "review_id", "line_no", "review_comment_title", "copies"
    reviews = deliver(ReviewStream, ORDER_REVIEWS, [duplicate, {"line_no": 8}])
    assert collect_as_set(reviews, *columns) == {
        ("r1", 3, "again", 1),
        (None, 8, "", 1),
    }
    reviews = deliver(ReviewStream, ORDER_REVIEWS, [first, second, {"line_no": 9}])
    assert collect_as_set(reviews, *columns) == {
        ("r1", 1, "", 2),
        ("r2", 2, "meh", 1),
        (None, 8, "", 2),
    }


def test_status_counts_drop_statuses_with_no_orders(deliver):
    counts = deliver(StatusCountStream, ORDER_UPDATES, [status(1, 2, "a", "approved")])
    assert collect_as_set(counts) == {("approved", 1, april_date(2))}
    next_batch = [
        status(2, 2, "a", "shipped"),
        status(3, 1, "a", "created"),
        status(4, 9, "a", None),
    ]
    assert collect_as_set(deliver(StatusCountStream, ORDER_UPDATES, next_batch)) == {
        ("shipped", 1, april_date(2))
    }


def test_duplicate_updates_are_counted_once(deliver, crash_after_next_write):
    on_time = {**status(1, 1, "a", None), "received_at": april_date(2)}
    late = {
        **status(2, 1, "b", None),
        "received_at": april_date(2) + timedelta(microseconds=1),
    }
    deliver(HourlyUpdateStream, ORDER_UPDATES, [on_time, on_time])
    crash_after_next_write()
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(HourlyUpdateStream, ORDER_UPDATES, [on_time, late])
    counts = deliver(
        HourlyUpdateStream, ORDER_UPDATES, [late, status(3, 5, "a", "shipped")]
    )
    assert collect_as_set(counts) == {
        (april_date(1), "unknown", 1, 1),
        (april_date(5), "shipped", 1, 0),
    }


def test_late_handover_flag_is_retracted_by_on_time_shipment(deliver):
    item = {"order_id": "a", "seller_id": "s", "shipping_limit_date": april_date(3)}
    assert deliver(
        LateHandoverStream, ORDER_UPDATES, [status(1, 5, "a", "shipped")]
    ).isEmpty()
    flags = deliver(
        LateHandoverStream, ORDER_ITEMS, [item, {**item, "seller_id": None}]
    )
    assert collect_as_set(flags) == {("a", "s", april_date(3), april_date(5), 48.0)}
    assert deliver(
        LateHandoverStream, ORDER_UPDATES, [status(2, 3, "a", "shipped")]
    ).isEmpty()


def test_readers_ignore_partially_written_batch(spark, tmp_path):
    table = BatchPartitionedTable(spark, str(tmp_path), "line_no bigint")
    assert table.read().isEmpty()
    table.write(spark.range(1).toDF("line_no"), 0)
    partial_batch_dir = tmp_path / "batch_id=1"
    partial_batch_dir.mkdir()
    pq.write_table(
        make_arrow_table(ORDER_REVIEWS, [{"line_no": 1}]),
        partial_batch_dir / "part-0.parquet",
    )
    assert (collect_as_set(table.read()), collect_as_set(table.last_batch())) == (
        {(0, 0)},
        {(0,)},
    )


def test_oldest_order_is_recomputed_after_status_change(
    deliver, crash_after_next_write
):
    noon_update = {
        **status(2, 1, "b", "approved"),
        "updated_at": april_date(1) + timedelta(hours=12),
    }
    deliver(
        StatusCountStream, ORDER_UPDATES, [status(1, 1, "a", "approved"), noon_update]
    )
    deliver(StatusCountStream, ORDER_UPDATES, [status(3, 5, "c", "approved")])
    crash_after_next_write()
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(StatusCountStream, ORDER_UPDATES, [status(4, 7, "a", "shipped")])
    counts = deliver(StatusCountStream, ORDER_UPDATES, [noon_update])
    assert collect_as_set(counts) == {
        ("approved", 2, noon_update["updated_at"]),
        ("shipped", 1, april_date(7)),
    }
    counts = deliver(StatusCountStream, ORDER_UPDATES, [status(5, 6, "b", "shipped")])
    assert collect_as_set(counts) == {
        ("approved", 1, april_date(5)),
        ("shipped", 2, april_date(6)),
    }


@pytest.mark.parametrize("job_type", [StatusCountStream, LateHandoverStream])
def test_small_batch_does_not_scan_history(spark, deliver, job_type):
    history = [
        {
            **status(i, 1, f"o{i}", "shipped"),
            "updated_at": april_date(1) + timedelta(0, i),
        }
        for i in range(2_000)
    ]
    deliver(job_type, ORDER_UPDATES, history)
    small_batch = [status(9_999, 9, "new", "shipped")]
    tasks = capture_tasks(spark, lambda: deliver(job_type, ORDER_UPDATES, small_batch))
    assert 0 < sum(task.rows_scanned + task.rows_received for task in tasks) < 50


def test_compacted_batches_are_not_rescanned(spark, tmp_path):
    table = BatchPartitionedTable(
        spark, str(tmp_path / "table"), "id bigint, value int"
    )
    for batch_id, ids in enumerate([range(100), range(100), range(1)]):
        table.compact(["id"])
        table.write(
            spark.range(len(ids)).selectExpr("id", f"{batch_id} AS value"), batch_id
        )
    assert collect_as_set(table.latest(["id"])) == {
        (0, 2),
        *((key, 1) for key in range(1, 100)),
    }
    assert (
        sum(
            task.rows_scanned
            for task in capture_tasks(spark, table.latest(["id"]).collect)
        )
        == 101
    )


def test_orders_in_same_state_shard_are_evaluated_independently(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("marketmill.streaming.state.SHARDS", 4, raising=False)
    order_ids = [f"o{i}" for i in range(100)]
    item = {"seller_id": "s", "shipping_limit_date": april_date(3)}
    deliver(
        LateHandoverStream,
        ORDER_ITEMS,
        [{**item, "order_id": order_id} for order_id in order_ids],
    )
    shipped_updates = [
        status(i, 5, order_id, "shipped") for i, order_id in enumerate(order_ids)
    ]
    deliver(LateHandoverStream, ORDER_UPDATES, shipped_updates)
    flags = deliver(
        LateHandoverStream, ORDER_UPDATES, [status(100, 2, "o0", "shipped")]
    )

    assert collect_as_set(flags) == {
        (order_id, "s", april_date(3), april_date(5), 48.0)
        for order_id in order_ids[1:]
    }
    assert spark.read.parquet(str(tmp_path / "job/handovers/batch_id=2")).count() == 1
    assert (
        spark.read.format("statestore").load(str(tmp_path / "job/checkpoint")).count()
        == 4
    )
