from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from marketmill.catalog import JOBS
from marketmill.cli import main
from marketmill.datasets import ORDER_ITEMS, ORDER_UPDATES
from tests.helpers import make_arrow_table
from tests.small_shop import SHOP_TABLES, update

pytestmark = pytest.mark.usefixtures("spark")

REPORT_SPECS = {
    "sales_by_category": "report_sales_by_category",
    "delivery_by_seller": "report_delivery_by_seller",
    "orders_by_state": "report_orders_by_state",
    "primary_keys": "warehouse_primary_key_check",
    "foreign_keys": "warehouse_foreign_key_check",
    "columns": "warehouse_column_check",
}


def test_stream_processes_backlog_one_file_per_batch(spark, shop_dir, tmp_path):
    input_dir = tmp_path / "order_items"
    input_dir.mkdir()
    for name in ("a", "b"):
        pq.write_table(
            make_arrow_table(ORDER_ITEMS, SHOP_TABLES["order_items"]),
            input_dir / f"{name}.parquet",
        )
    path_args = [
        f"--inbox={tmp_path}",
        f"--folder={tmp_path}/job",
        f"--data={shop_dir}",
    ]
    assert main(["stream", "fact_load", *path_args, "--files-per-batch=1"]) == 0
    fact_df = spark.read.parquet(f"{tmp_path}/job/fact_order_items")
    assert sorted(fact_df.groupBy("batch_id").count().collect()) == [(0, 5), (1, 5)]


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["jobs"]) == 0
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, *description in lines if description] == list(JOBS)
