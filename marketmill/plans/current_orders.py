"""A persisted table of cleaned orders, kept up to date by upserts from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from marketmill.datasets import (
    BIGINT,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PURCHASED_AT,
    TIMESTAMP,
    to_schema_ddl,
)
from marketmill.functions.times import month_key
from marketmill.plans.order_feed import filter_newer_updates, split_updates
from marketmill.sources.monthly_table import (
    MONTH_COLUMN,
    UNKNOWN_MONTH,
    MonthlyTable,
    collect_distinct_months,
)
from marketmill.workspace import materialize, scratch_scope

_VERSION_COLUMNS = {"update_id": BIGINT, "updated_at": TIMESTAMP}
_COLUMNS = {
    **ORDERS.columns,
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIMESTAMP),
    **_VERSION_COLUMNS,
}


class CurrentOrders:
    """Manages the `orders` and `invalid_updates` tables in `folder`.

    Orders are partitioned by purchase month, and a merge rewrites only the affected partitions.
    Each row stores its update version, so batches can be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._orders = MonthlyTable(spark, f"{folder}/orders", to_schema_ddl(_COLUMNS))
        self._invalid_path = f"{folder}/invalid_updates"

    def create(self, cleaned_orders: DataFrame) -> None:
        null_versions = {
            name: lit(None).cast(dtype) for name, dtype in _VERSION_COLUMNS.items()
        }
        self._orders.create(
            _with_purchase_month(cleaned_orders.withColumns(null_versions))
        )

    def merge(self, raw_updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch from the change feed. Can be used as a `foreachBatch` callback."""
        self._orders.recover()
        latest, invalid = split_updates(raw_updates)
        invalid.write.parquet(
            f"{self._invalid_path}/batch_id={batch_id}", mode="overwrite"
        )
        with scratch_scope(self._spark):
            changes = materialize(
                _with_purchase_month(filter_newer_updates(latest, self._orders.read()))
            )
            if not changes.isEmpty():
                self._apply(changes)

    def read(self) -> DataFrame:
        return self._orders.read().drop(MONTH_COLUMN)

    def invalid_updates(self) -> DataFrame:
        """Return all quarantined updates with their batch_id and broken_rules."""
        return self._spark.read.parquet(self._invalid_path)

    def _apply(self, changes: DataFrame) -> None:
        """Upsert the changes, also rewriting the old partition when a purchase month changes."""
        existing = self._orders.read()
        replaced = existing.join(changes, "order_id", "left_semi")
        months = collect_distinct_months(replaced.unionByName(changes))
        unchanged = existing.filter(col(MONTH_COLUMN).isin(months)).join(
            changes, "order_id", "left_anti"
        )
        self._orders.rewrite_months(months, unchanged.unionByName(changes))


def _with_purchase_month(orders: DataFrame) -> DataFrame:
    month = coalesce(month_key(PURCHASED_AT), lit(UNKNOWN_MONTH))
    return orders.select(*_COLUMNS, month.alias(MONTH_COLUMN))
