"""Generate a copy of the tables with skewed keys, duplicates, nulls and edge-case values.

All values here are synthetic, and many are deliberately corrupt.
"""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

from marketmill.datasets import (
    DATASETS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDER_UPDATES,
    Dataset,
)
from tests.helpers import read_tables, write_tables

_EDGE_CASE_ORDER_TIMES = [
    "2021-03-14 02:30:00",
    "2022-11-06 01:30:00",
    "2020-02-29 23:59:59",
    "2021-02-29 10:00:00",
    "2022-06-01 24:00:00",
    "2022-06-01 10:00:60",
    "2022-06-01 10:00:00 ",
    "2022-06-01 10:00:00\n",
    "2022-06-01T10:00:00",
    "2022-06-01 10:00:00.5",
    "2022-6-1 10:00:00",
    "0000-01-01 00:00:00",
    "",
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "all",
    "Two  Words ",
    "d'ouro-SUL 3o.",
    "ÉÃ\tçé",
    'a,"b"\r\nc\\',
    "🙂z",
]
_EDGE_CASE_NUMBERS = [math.nan, -0.0, 0.0, -12.5, 0.005, 0.125, 95.5, -181.25]
_EDGE_CASES_BY_TYPE = {
    "string": [*_EDGE_CASE_TEXTS, "x" * 300],
    "bigint": [-1, 0, 1, 999, 6, 2**40],
    "double": [*_EDGE_CASE_NUMBERS, 1e9],
    "timestamp_ntz": [
        datetime(2021, 3, 14, 2, 30, 0, 123456),
        datetime(1969, 12, 31, 23, 59, 59),
    ],
}
_EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, _EDGE_CASE_ORDER_TIMES),
    # Use a smaller outlier: at 1e9 degrees, summation order would shift a centroid by millimetres.
    **dict.fromkeys(["geolocation_lat", "geolocation_lng"], [*_EDGE_CASE_NUMBERS, 1e4]),
}
# Non-nullable columns that identify a row in the tables where they are the leading columns.
_IDENTITY_COLUMNS = {"line_no", "update_id", "updated_at", "received_at"}
_KEYED_TABLES = {"customers", "orders", "products", "sellers", "order_reviews"}
_SKEWED_COLUMNS = {
    "customers": ["customer_unique_id"],
    "geolocation": ["geolocation_zip_code_prefix"],
    "order_items": ["order_id", "product_id", "seller_id"],
    "order_payments": ["order_id"],
    "order_reviews": ["review_id"],
    "order_updates": ["order_id"],
}

_ITEMS_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"
_PRODUCTS_HEADER = (
    "product_id,product_category_name,product_name_length,product_description_lenght,"
    "product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm"
)
_REVIEWS_HEADER = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp"
)
_TRANSLATION_HEADER = "product_category_name,product_category_name_english"
_LONG_QUOTED_TEXT = 'say ""hi"",\n' * 9000
_EDGE_CASE_FILES = [
    (
        "order_items",
        [
            f"\ufeff{_ITEMS_HEADER}\r",
            "",
            "\r",
            '"o",+007.00,"NA",s,2022-01-01 00:00:00,.5,1.E2',
        ],
    ),
    (
        "order_items",
        [_ITEMS_HEADER, "o,-9223372036854775808,p", "o,2.,p,s,,1e-3,-0\r", '""'],
    ),
    (
        "order_items",
        [
            _ITEMS_HEADER,
            "o,9223372036854775808,p,s,2022-02-30 00:00:00,1d, 1",
            "o,2.5,,,,inf",
        ],
    ),
    (
        "order_items",
        [
            _ITEMS_HEADER,
            'o"x,1',
            '"o"x,1',
            '"o,1',
            "o,1,p,s,,1,1,",
            'o,"1\n"',
            "o,1\r\r",
        ],
    ),
    ("order_items", [_ITEMS_HEADER]),
    ("order_items", ["", _ITEMS_HEADER]),
    ("order_items", [f'"{_ITEMS_HEADER}', "o"]),
    ("order_items", [f"{_ITEMS_HEADER},price, price", "o"]),
    (
        "products",
        [
            _PRODUCTS_HEADER,
            "a,,-4,1,,1,1,1,1",
            "b,,,2,,1,1,1,1",
            "c,,900,,,1,1,1",
            "c,,1,,,1,1,1,1",
        ],
    ),
    ("products", [f"{_PRODUCTS_HEADER},product_name_lenght"]),
    ("products", [_PRODUCTS_HEADER, "a"]),
    (
        "order_reviews",
        [_REVIEWS_HEADER, ",a,1", "NULL,b,2", f'r,c,3," x ","{_LONG_QUOTED_TEXT}"'],
    ),
    ("category_translation", [_TRANSLATION_HEADER, "A b,x", '"A b","x"', "NA,y"]),
    ("category_translation", [_TRANSLATION_HEADER, "A b,x", "a_b,x"]),
    ("coupons", ["code", "x"]),
]


def write_edge_case_tables(source_dir: str, folder: Path) -> str:
    rng = random.Random(7)
    tables = read_tables(source_dir)
    for dataset in (*DATASETS, ORDER_UPDATES):
        tables[dataset.name] = _inject_edge_cases(dataset, tables[dataset.name], rng)
    record_ids = iter(range(10**9, 10**10))
    tables["csv_records"] += [
        {
            "record_id": next(record_ids),
            "export_id": -index,
            "dataset": name,
            "record_text": text,
        }
        for index, (name, records) in enumerate(_EDGE_CASE_FILES)
        for text in records
    ]
    rng.shuffle(tables["csv_records"])
    return write_tables(folder, **tables)


def _inject_edge_cases(
    dataset: Dataset, rows: list[dict], rng: random.Random
) -> list[dict]:
    protected_columns = set(_IDENTITY_COLUMNS)
    if dataset is ORDER_UPDATES:
        rows = list({row["update_id"]: row for row in rows}.values())
        protected_columns.add("order_id")
    if dataset.name in _KEYED_TABLES:
        protected_columns.add(next(iter(dataset.stored_columns)))

    hot_keys = {name: rows[0][name] for name in _SKEWED_COLUMNS.get(dataset.name, [])}
    for row in rows:
        row.update(
            {name: value for name, value in hot_keys.items() if rng.random() < 1 / 3}
        )
        for name, dtype in dataset.columns.items():
            if name not in protected_columns and rng.random() < 0.04:
                edge_cases = _EDGE_CASES_BY_COLUMN.get(name, _EDGE_CASES_BY_TYPE[dtype])
                row[name] = rng.choice([None, None, None, *edge_cases])
    if dataset.name not in _KEYED_TABLES:
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[1]] * (len(rows) // 5)
    rng.shuffle(rows)
    return rows
