"""The CSV data in these tests is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import gzip
import random
from datetime import datetime

import pytest

from marketmill.cleaning.cleaners import clean
from marketmill.datasets import ORDER_ITEMS, ORDER_REVIEWS, PRODUCTS, SELLERS
from marketmill.operators.rules import DatasetRejected
from marketmill.sources.csv_files import (
    DatasetMissing,
    count_csv_rows,
    read_csv,
    write_csv,
)
from marketmill.sources.csv_format import LOSSLESS_DIALECT
from tests.comparison import assert_same_rows
from tests.helpers import (
    collect_as_set,
    make_raw_df,
    read_csv_folder,
    settings,
    write_csv_files,
)

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
ITEM_HEADER = ",".join(ORDER_ITEMS.columns)
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def read_text(spark, tmp_path, dataset, *file_contents: str):
    for index, text in enumerate(file_contents):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    return read_csv(spark, str(tmp_path), dataset)


def make_messy_reviews(count: int) -> list[dict]:
    rng = random.Random(count)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "🙂",
        "word",
        "review_id",
    ]
    lengths = [1, 1, 3, 8, 20] * 8 + [900]
    return [
        {
            "line_no": index,
            "review_id": f"r{rng.randrange(count // 2)}",
            "review_score": index,
            "review_comment_message": "".join(
                rng.choices(tokens, k=rng.choice(lengths))
            ),
        }
        for index in range(count)
    ]


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    sellers = read_text(
        spark,
        tmp_path,
        SELLERS,
        f'\ufeff{SELLER_HEADER}\r\na,007,"x, ""y""",SP\r\n\r\nb,2.0,"NA", z \r\nc',
        '"seller_state",seller_city,seller_id,seller_zip_code_prefix\nRJ,back\\,d,N/A\n',
        SELLER_HEADER,
    )
    assert collect_as_set(sellers) == {
        ("a", 7, 'x, "y"', "SP"),
        ("b", 2, None, " z "),
        ("c", None, None, None),
        ("d", None, "back\\", "RJ"),
    }


def test_reads_gzip_file_with_corrected_column_spelling(spark, tmp_path):
    header = ",".join(PRODUCTS.columns).replace("name_lenght", "name_length")
    (tmp_path / "products.csv.gz").write_bytes(
        gzip.compress(f"{header}\np,,1e1,.5".encode())
    )
    (product,) = read_csv(spark, str(tmp_path / "products.csv.gz"), PRODUCTS).collect()
    assert (product.product_name_lenght, product.product_description_lenght) == (
        10.0,
        0.5,
    )


@pytest.mark.parametrize(
    "text, reason",
    [
        ("", "no header"),
        (ITEM_HEADER.replace("price", "Price"), r"\[price\] missing and 1 extra"),
        (f"{ITEM_HEADER},price", "1 extra"),
        (f"o,1\n{ITEM_HEADER}", "wrong columns"),
        (f"{ITEM_HEADER}\n{ITEM_HEADER}", "'order_item_id' in order_item_id"),
        (f"{ITEM_HEADER}\no,1\no,2.5", "'2.5' in order_item_id"),
        (f"{ITEM_HEADER}\no,1,p,s,2022-02-30 00:00:00", "in shipping_limit_date"),
        (f'{ITEM_HEADER}\no,1,p,s,,"12,90"', "'12,90' in price"),
        (f"{ITEM_HEADER}\no,1,p,s,,1,1,surplus", "malformed"),
        (f'{ITEM_HEADER}\no"x",1', "malformed"),
        (f'{ITEM_HEADER}\n"o,1\no,2', "unpaired quote"),
    ],
)
def test_invalid_file_is_rejected_with_reason(spark, tmp_path, text, reason):
    with pytest.raises(DatasetRejected, match=reason):
        read_text(spark, tmp_path, ORDER_ITEMS, text)


def test_missing_file_raises_dataset_missing(spark, tmp_path):
    with pytest.raises(DatasetMissing):
        read_csv(spark, str(tmp_path / "sellers.csv"), SELLERS)


def test_records_spanning_splits_are_read_intact_and_in_file_order(spark, tmp_path):
    reviews = make_messy_reviews(200)
    write_csv_files(tmp_path, {"order_reviews": reviews})
    with settings(spark, SMALL_SPLIT_CONF):
        reviews_df = read_csv(spark, str(tmp_path / "order_reviews.csv"), ORDER_REVIEWS)
    messages = [
        row.review_comment_message for row in reviews_df.orderBy("line_no").collect()
    ]
    assert messages == [review["review_comment_message"] for review in reviews]
    first_scores = {
        review["review_id"]: review["review_score"] for review in reversed(reviews)
    }
    assert collect_as_set(
        clean(ORDER_REVIEWS, reviews_df), "review_id", "review_score"
    ) == set(first_scores.items())


def test_written_csv_round_trips_with_spark_and_external_reader(spark, tmp_path):
    reviews = make_messy_reviews(150)
    reviews[0].update(
        order_id="NA", review_creation_date=datetime(2021, 3, 14, 2, 30, 0, 1200)
    )
    df = make_raw_df(spark, ORDER_REVIEWS, reviews).repartition(3)
    output_dir = str(tmp_path / "out")
    assert [write_csv(df, output_dir), write_csv(df, output_dir)] == [150, 150]
    assert count_csv_rows(spark, output_dir) == 150
    with settings(spark, SMALL_SPLIT_CONF):
        assert_same_rows(
            read_csv(spark, output_dir, ORDER_REVIEWS, LOSSLESS_DIALECT), df.collect()
        )
    external_messages = [
        row["review_comment_message"] for row in read_csv_folder(tmp_path / "out")
    ]
    assert sorted(external_messages) == sorted(
        review["review_comment_message"] for review in reviews
    )
