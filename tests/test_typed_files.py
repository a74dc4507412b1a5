from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketmill.cleaning.jobs import clean_sellers
from marketmill.cli import main
from marketmill.datasets import ORDER_ITEMS, SELLERS
from marketmill.intake.typed import ingest_typed_files
from marketmill.operators.rules import DatasetRejected
from marketmill.sources.footers import group_files_by_schema
from tests.helpers import (
    make_arrow_table,
    collect_as_set,
    read_csv_folder,
    write_csv_files,
)
from tests.small_shop import SHOP_TABLES

ZIP = "seller_zip_code_prefix"
DEADLINE = "shipping_limit_date"
VALID_TABLE = make_arrow_table(SELLERS, SHOP_TABLES["sellers"])
INVALID_TABLES = {
    "missing_column": VALID_TABLE.drop_columns(ZIP),
    "extra_column": VALID_TABLE.append_column("vat", pa.array([1, 2])),
    "wrong_type": VALID_TABLE.set_column(1, ZIP, VALID_TABLE[ZIP].cast(pa.int32())),
}


def write_part_files(folder, *tables: pa.Table) -> str:
    folder.mkdir(parents=True)
    for i, table in enumerate(tables):
        pq.write_table(table, folder / f"part {i}.parquet")
    return str(folder)


def make_items_with_deadlines(*deadlines: str | None) -> pa.Table:
    table = make_arrow_table(ORDER_ITEMS, SHOP_TABLES["order_items"][: len(deadlines)])
    return table.set_column(4, DEADLINE, pa.array(deadlines))


@pytest.mark.parametrize("fault", INVALID_TABLES)
@pytest.mark.parametrize("order", [1, -1])
def test_schema_mismatch_in_one_empty_file_rejects_table(spark, tmp_path, fault, order):
    write_part_files(
        tmp_path / "shop_sellers.parquet",
        *[VALID_TABLE, INVALID_TABLES[fault][:0]][::order],
    )
    with pytest.raises(DatasetRejected, match=fault):
        clean_sellers(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_accepts_reordered_columns_and_partition_columns(spark, tmp_path):
    reversed_columns = VALID_TABLE[1:].select(VALID_TABLE.column_names[::-1])
    folder = write_part_files(
        tmp_path / "a" / "shop_sellers.parquet",
        VALID_TABLE[:1],
        VALID_TABLE[:0],
        reversed_columns,
    )
    assert sorted(
        len(schema_group.files) for schema_group in group_files_by_schema(spark, folder)
    ) == [1, 2]
    pq.write_to_dataset(
        VALID_TABLE, tmp_path / "b" / "shop_sellers.parquet", ["seller_state"]
    )
    for name in "ab":
        assert (
            clean_sellers(spark, str(tmp_path / name)).filter("row_valid").count() == 2
        )


def test_rejection_reports_all_invalid_files_and_columns_and_writes_no_rows(
    spark, tmp_path
):
    write_part_files(
        tmp_path / "in" / "sellers",
        VALID_TABLE,
        INVALID_TABLES["wrong_type"],
        INVALID_TABLES["extra_column"],
    )
    status = ingest_typed_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_as_set(status) == {
        ("sellers", False, "extra_column", f"{ZIP},vat", None, None)
    }
    rejections = spark.read.parquet(str(tmp_path / "out" / "rejections")).collect()
    assert {(row.file[-9:], *row[2:]) for row in rejections} == {
        ("1.parquet", "wrong_type", ZIP, "bigint", "int"),
        ("2.parquet", "extra_column", "vat", None, "bigint"),
    }
    assert not (tmp_path / "out" / "sellers").exists()


def test_date_only_strings_parse_as_midnight_only_when_enabled(spark, tmp_path):
    timestamp_items = make_arrow_table(ORDER_ITEMS, SHOP_TABLES["order_items"])
    write_part_files(
        tmp_path / "in" / "order_items",
        timestamp_items,
        make_items_with_deadlines("2022-03-13", None),
    )
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    assert main(["admit", "--inbox", folders[0], "--output", folders[1]]) == 1
    status = ingest_typed_files(spark, *folders, bare_dates=True)
    assert collect_as_set(status) == {
        ("order_items", True, "accepted", None, 7, datetime(2022, 3, 13))
    }
    assert (
        dict(spark.read.parquet(f"{folders[1]}/order_items").dtypes)
        == ORDER_ITEMS.columns
    )


@pytest.mark.parametrize("text", ["2022-02-30", "2022-03-13 10:00:00", "soon"])
def test_rejects_invalid_date_only_strings(spark, tmp_path, text):
    write_part_files(
        tmp_path / "in" / "order_items",
        make_items_with_deadlines("2022-03-13"),
        make_items_with_deadlines(text),
    )
    status = ingest_typed_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), bare_dates=True
    )
    assert collect_as_set(status, "status", "bad_columns") == {("wrong_type", DEADLINE)}
    assert spark.read.parquet(str(tmp_path / "out" / "rejections")).count() == 1


def test_etl_accepts_date_only_strings_in_csv_when_enabled(spark, tmp_path):
    review = SHOP_TABLES["order_reviews"][1] | {"review_creation_date": "2022-02-10"}
    input_dir = write_csv_files(tmp_path / "in", {"order_reviews": [review]})
    output_dir = tmp_path / "out" / "clean_order_reviews"
    main(["etl", f"--input={input_dir}", f"--output={output_dir.parent}"])
    assert not output_dir.exists()
    main(
        ["etl", f"--input={input_dir}", f"--output={output_dir.parent}", "--bare-dates"]
    )
    assert (
        read_csv_folder(output_dir)[0]["review_creation_date"] == "2022-02-10 00:00:00"
    )
