from __future__ import annotations

import pytest

from marketmill.plans import etl
from marketmill.plans.etl import EtlOptions, run_etl
from marketmill.star.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDER_ITEMS,
)
from tests.helpers import (
    collect_as_set,
    list_data_files,
    read_csv_folder,
    capture_tasks,
    write_csv_files,
)
from tests.small_shop import SHOP_TABLES

SKIPPED_ITEM_OUTPUTS = dict.fromkeys(
    ["clean_order_items", "window_customer_sales", "window_category_delivery_time"],
    "skipped",
)


class SimulatedInterruption(BaseException):
    """Raised to simulate the job being killed."""


def get_failure_statuses(outcomes) -> dict[str, str]:
    return {
        outcome.output_name: outcome.status
        for outcome in outcomes
        if not outcome.succeeded
    }


def make_etl_options(tmp_path, tables, **options) -> EtlOptions:
    return EtlOptions(
        write_csv_files(tmp_path / "in", tables), str(tmp_path / "out"), **options
    )


def shop_tables_without(excluded_table: str) -> dict:
    return {name: rows for name, rows in SHOP_TABLES.items() if name != excluded_table}


def test_resume_rebuilds_only_incomplete_or_stale_outputs(spark, tmp_path):
    def interrupt_at_items_stage(stage: str) -> None:
        if stage == etl.ITEMS_STAGE:
            raise SimulatedInterruption

    options = make_etl_options(tmp_path, SHOP_TABLES, resume=True)
    output_dir = tmp_path / "out"
    with pytest.raises(SimulatedInterruption):
        run_etl(spark, options, interrupt_at_items_stage)
    spark.range(1).write.csv(str(output_dir / "clean_sellers"), mode="overwrite")
    write_csv_files(
        tmp_path / "in", {"order_payments": SHOP_TABLES["order_payments"][:1]}
    )
    files_before = list_data_files(output_dir)

    assert get_failure_statuses(run_etl(spark, options).outcomes) == {}
    rebuilt_outputs = {
        path.split("/")[0] for path in files_before - list_data_files(output_dir)
    }
    assert rebuilt_outputs == {
        "clean_sellers",
        "clean_order_payments",
        "clean_order_items",
    }
    assert len(read_csv_folder(output_dir / "clean_sellers")) == 2
    items = read_csv_folder(output_dir / "clean_order_items")
    assert sorted(row["payment_installments"] for row in items) == [
        "",
        "",
        "",
        "2",
        "2",
    ]


def test_unexpected_error_fails_one_output_and_skips_its_dependents(
    spark, tmp_path, monkeypatch
):
    def fake_write_csv(df, output_dir: str) -> int:
        if output_dir.endswith("clean_orders"):
            raise OSError("disk full")
        return 0

    monkeypatch.setattr(etl, "write_csv", fake_write_csv)
    outcomes = run_etl(spark, make_etl_options(tmp_path, SHOP_TABLES)).outcomes
    assert get_failure_statuses(outcomes) == {
        "clean_orders": "failed",
        **SKIPPED_ITEM_OUTPUTS,
    }


def test_resume_does_not_repeat_deduplication(spark, tmp_path):
    points = [
        {**SHOP_TABLES["geolocation"][0], "geolocation_lat": -i / 1e3}
        for i in range(2_000)
    ]
    options = make_etl_options(tmp_path, {"geolocation": points * 2}, resume=True)
    initial_outcomes = run_etl(spark, options).outcomes
    resumed_outcomes = []
    tasks = capture_tasks(
        spark, lambda: resumed_outcomes.extend(run_etl(spark, options).outcomes)
    )
    assert resumed_outcomes == initial_outcomes
    assert [outcome.row_count for outcome in resumed_outcomes if outcome.succeeded] == [
        len(points)
    ]
    assert sum(task.rows_sent for task in tasks) < 50
