"""Synthetic marketplace data that is valid after cleaning and small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

from marketmill import datasets
from marketmill.datasets import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT, Dataset


def make_order(
    order_id: str, customer_id: str | None, purchased_at: str, delivered_at: str | None
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": "delivered" if delivered_at else "shipped",
        PURCHASED_AT: purchased_at,
        DELIVERED_AT: delivered_at,
        ESTIMATED_AT: "2022-03-01 00:00:00",
    }


def update(update_id: int, day: int, changed_order: dict) -> dict:
    """Build a change feed record updated and received on the given day of April 2022."""
    timestamp = datetime(2022, 4, day)
    return {
        "update_id": update_id,
        "updated_at": timestamp,
        "received_at": timestamp,
        **changed_order,
    }


def _table(dataset: Dataset, *rows: tuple) -> list[dict]:
    return [dict(zip(dataset.stored_columns, row, strict=True)) for row in rows]


SHOP_TABLES = {
    "customers": _table(
        datasets.CUSTOMERS,
        ("c1", "ann", 1001, "são paulo", "SP"),
        ("c2", "ann", 1002, "d'ouro-SUL", "RJ"),
        ("c3", "bob", None, "RIO", "RJ"),
    ),
    "geolocation": _table(
        datasets.GEOLOCATION,
        (1001, -10.0, -40.0, "são paulo", "SP"),
        (1001, -10.0, -40.0, "são paulo", "SP"),
        (1001, -10.0, -40.0, "SÃO PAULO", "SP"),
        (1001, -40.0, -70.0, "são paulo", "SP"),
    ),
    "orders": [
        make_order("o1", "c1", "2022-01-01 10:00:00", "2022-01-05 22:00:00"),
        make_order("o2", "c2", "2022-02-07 00:00:00", "2022-02-09 06:00:00"),
        make_order("o3", "c3", "2022-02-10 12:00:00", None),
    ],
    "order_items": _table(
        datasets.ORDER_ITEMS,
        ("o1", 1, "p1", "s1", datetime(2022, 1, 3), 10.0, 2.0),
        ("o1", 2, "p2", "s1", datetime(2022, 1, 3), 40.0, 3.0),
        ("o2", 1, "p1", "s1", datetime(2022, 2, 8), 10.0, 1.0),
        ("o3", 1, "p3", "s2", datetime(2022, 2, 12), 50.0, 5.0),
        ("lost", 1, "p1", "s2", datetime(2022, 3, 1), 7.0, 0.0),
    ),
    "order_payments": _table(
        datasets.ORDER_PAYMENTS,
        ("o1", 1, "credit_card", 2, 50.0),
        ("o1", 2, None, 0, 5.0),
        ("o2", 1, "boleto", None, 11.0),
    ),
    "order_reviews": _table(
        datasets.ORDER_REVIEWS,
        (1, "r1", "o1", 5, None, 'so "good",\nreally', datetime(2022, 1, 6), None),
        (2, "r2", "o2", 2, "meh", None, datetime(2022, 2, 10), None),
        (3, "r1", "o1", 9, "again", None, None, None),
    ),
    "products": _table(
        datasets.PRODUCTS,
        ("p1", "toys", 10.0, None, None, 1, 1, 1, 1),
        ("p2", None, None, 300.0, 2, 0, 1, 1, 1),
        ("p3", "toys", 99.0, 999.0, 1, None, 1, 1, 1),
        ("p4", "Toys", 15.0, 100.0, 3, 1, 1, 1, 1),
    ),
    "sellers": _table(
        datasets.SELLERS, ("s1", 1001, "mogi-guaçu", "SP"), ("s2", None, "x", "RJ")
    ),
    "category_translation": _table(
        datasets.CATEGORY_TRANSLATION, ("Toys", "Fun Things"), ("Toys", "Fun Things")
    ),
}
