"""Test job results and published outputs against hand-computed values for the sample shop."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketmill import datasets
from marketmill.catalog import JOBS
from marketmill.cleaning import jobs as cleaning
from marketmill.intake.gate import export_intake_status
from marketmill.intake.inspection import csv_read_order_items
from marketmill.marketplace import Marketplace
from marketmill.operators.rules import DatasetRejected
from marketmill.plans.quarantine import etl_run_quarantine
from marketmill.reports import standing, windows
from marketmill.sources.tables import table_path
from marketmill.sql_specs import load_sql_spec
from marketmill.star.build import build_fact
from tests.comparison import assert_matches_sql
from tests.helpers import (
    make_arrow_table,
    collect_as_set,
    list_data_files,
    read_csv_folder,
    capture_tasks,
    write_tables,
)
from tests.small_shop import SHOP_TABLES


def column(folder, name: str) -> list[str]:
    return [row[name] for row in read_csv_folder(folder)]


def test_dropped_products_do_not_affect_medians(spark, shop_dir):
    assert {row[:5] for row in cleaning.clean_products(spark, shop_dir).collect()} == {
        ("p1", "toys", 10.0, 200.0, 1),
        ("p2", "unknown", 12.5, 300.0, 2),
        ("p4", "Toys", 15.0, 100.0, 3),
    }


def test_dataset_is_published_only_if_all_rows_are_valid(
    spark, shop_dir, tmp_path, caplog
):
    output_dir = tmp_path / "clean_customers"
    cleaning.clean_customers(spark, shop_dir, str(tmp_path))
    assert column(output_dir, "customer_city") == ["São Paulo", "D'Ouro-Sul", "Rio"]
    assert "row_valid" not in read_csv_folder(output_dir)[0]

    published_files = list_data_files(output_dir)
    invalid_customer = {
        **SHOP_TABLES["customers"][0],
        "customer_id": "c4",
        "customer_zip_code_prefix": 999,
    }
    data_dir = write_tables(
        tmp_path / "bad", customers=[*SHOP_TABLES["customers"], invalid_customer]
    )
    customers_df = cleaning.clean_customers(spark, data_dir, str(tmp_path))
    assert collect_as_set(customers_df.filter("NOT row_valid"), "customer_id") == {
        ("c4",)
    }
    assert list_data_files(output_dir) == published_files
    assert "customer_zip_code_prefix:range in 1 rows" in caplog.text


def test_rejects_table_with_extra_column(spark, tmp_path):
    sellers = make_arrow_table(datasets.SELLERS, SHOP_TABLES["sellers"]).append_column(
        "vat", pa.array([1, 2])
    )
    pq.write_table(sellers, table_path(str(tmp_path), datasets.SELLERS))
    with pytest.raises(DatasetRejected, match="vat"):
        cleaning.clean_sellers(spark, str(tmp_path))


def test_items_omit_derived_column_when_source_table_is_missing(spark, tmp_path):
    for dataset in (datasets.ORDER_ITEMS, datasets.ORDERS):
        pq.write_table(
            make_arrow_table(dataset, SHOP_TABLES[dataset.name]),
            table_path(str(tmp_path), dataset),
        )
    added_columns = cleaning.clean_order_items(spark, str(tmp_path)).columns[7:]
    assert added_columns == [
        "total_price",
        "profit_margin",
        "delivery_time_days",
        "row_valid",
    ]


def test_fact_derives_only_missing_measures(spark, shop_dir):
    marketplace = Marketplace(spark, shop_dir)
    items = marketplace.raw(datasets.ORDER_ITEMS).filter("order_id = 'o2'")
    items = items.selectExpr("*", "-1 AS total_price", "9 AS delivery_time")
    fact = build_fact(items, marketplace.orders())
    measures = "total_price", "profit_margin", "delivery_time", "payment_installments"
    assert collect_as_set(fact, *measures) == {(-1.0, 9.0, 9, 1)}


def test_standard_reports_are_sorted(spark, shop_dir):
    by_category = standing.report_sales_by_category(spark, shop_dir).collect()
    assert by_category == [(None, 1, 43.0, 43.0), ("fun_things", 3, 30.0, 10.0)]
    assert standing.report_delivery_by_seller(spark, shop_dir).collect() == [(3, "s1")]
    by_state = standing.report_orders_by_state(spark, shop_dir).collect()
    assert by_state == [("RJ", 2, 2), ("SP", 1, 1)]


def test_reports_prune_unused_columns(spark, shop_dir, capsys):
    standing.report_orders_by_state(spark, shop_dir).explain("formatted")
    assert {
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    } == {
        "ReadSchema: struct<order_id:string>",
        "ReadSchema: struct<order_id:string,customer_id:string>",
        "ReadSchema: struct<customer_id:string,customer_state:string>",
    }


def test_window_reports(spark, shop_dir):
    assert windows.customer_sales(spark, shop_dir).collect() == [
        ("ann", "o1", 10.0, 10.0, 60.0, 16.67, 2.0),
        ("ann", "o1", 40.0, 50.0, 60.0, 83.33, 1.0),
        ("ann", "o2", 10.0, 60.0, 60.0, 100.0, 2.0),
        ("bob", "o3", 50.0, 50.0, 50.0, 100.0, 1.0),
    ]
    assert windows.category_delivery_time(spark, shop_dir).collect() == [
        ("o2", "p1", "toys", 2.25, 2.25, 2.25, 2.25, 3.38),
        ("o1", "p1", "toys", 4.5, 3.38, 3.38, 3.38, 3.38),
        ("o1", "p2", "unknown", 4.5, 4.5, 4.5, 4.5, 4.5),
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "job", [windows.customer_sales, windows.category_delivery_time]
)
def test_chunked_window_reports_match_sql_and_are_published_in_order(
    spark, awkward_dir, tmp_path, job
):
    result = job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result, awkward_dir, load_sql_spec(job.__name__))
    output_dir = tmp_path / f"window_{job.__name__}"
    (partition_key,) = {"customer_unique_id", "product_category_name"} & set(
        result.columns
    )
    assert len(list_data_files(output_dir)) > 1
    assert column(output_dir, partition_key) == sorted(
        row[partition_key] for row in result.collect()
    )


def test_quarantine_keeps_invalid_rows_with_their_reasons(spark, tmp_path):
    invalid_payment = {"order_id": None, "payment_type": "cash", "payment_value": 1.0}
    tables = {
        **SHOP_TABLES,
        "order_payments": [*SHOP_TABLES["order_payments"], invalid_payment],
    }
    counts = etl_run_quarantine(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path)
    )
    assert {("order_payments", 4, 0, 1, 3), ("products", 4, 1, 0, 3)} <= collect_as_set(
        counts
    )
    reasons = column(tmp_path / "quarantine_order_payments", "broken_rules")
    assert reasons == ["order_id:not_null payment_type:allowed"]
    assert column(tmp_path / "clean_order_payments", "payment_installments") == [
        "2",
        "1",
        "",
    ]


def test_ingestion_publishes_only_accepted_files_and_records_rejection_reasons(
    spark, small_dir, tmp_path
):
    statuses = export_intake_status(spark, small_dir, str(tmp_path)).collect()
    for dataset in datasets.DATASETS:
        accepted = (
            row for row in statuses if row.dataset == dataset.name and row.row_count
        )
        expected = [
            str(row.export_id) for row in accepted for _ in range(row.row_count)
        ]
        assert sorted(
            column(tmp_path / f"clean_{dataset.name}", "export_id")
        ) == sorted(expected)
    published_statuses = read_csv_folder(tmp_path / "intake_status")
    assert len(published_statuses) == len(statuses)
    assert all(
        (row["status"] == "accepted") == (row["reason"] == "")
        for row in published_statuses
    )


def test_unreadable_item_files_are_reported(spark, tmp_path):
    header = ",".join(datasets.ORDER_ITEMS.columns)
    export_lines = [(1, header), (1, "o,1"), (2, header), (2, "o,1"), (2, "o,1.5")]
    records = [
        {
            "record_id": record_id,
            "export_id": export_id,
            "dataset": "order_items",
            "record_text": text,
        }
        for record_id, (export_id, text) in enumerate(export_lines)
    ]
    items_df = csv_read_order_items(
        spark, write_tables(tmp_path, csv_records=records), str(tmp_path)
    )
    assert collect_as_set(items_df, "record_id", "export_id") == {(1, 1)}
    reasons = column(tmp_path / "unreadable_order_items", "reason")
    assert reasons == ["unreadable value '1.5' in order_item_id (record 4)"]


@pytest.mark.parametrize(
    "name",
    [
        "customer_sales",
        "category_delivery_time",
        "clean_geolocation",
        "clean_order_reviews",
        "clean_order_items",
    ],
)
def test_collecting_published_result_does_not_shuffle(spark, shop_dir, name):
    tasks = capture_tasks(spark, JOBS[name](spark, shop_dir).collect)
    assert {task.rows_received for task in tasks} == {0}
