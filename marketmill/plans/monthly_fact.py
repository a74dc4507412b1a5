"""The fact table partitioned by purchase month, refreshed by partition reloads or merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from marketmill.datasets import DELIVERED_AT, ORDER_ITEMS, PURCHASED_AT, to_schema_ddl
from marketmill.functions.numbers import sum_or_zero, truncated_quotient
from marketmill.functions.times import month_key
from marketmill.marketplace import Marketplace
from marketmill.operators.joins import lookup_join
from marketmill.plans.order_feed import (
    VERSION_COLUMNS,
    filter_newer_updates,
    split_updates,
)
from marketmill.sources.monthly_table import (
    MONTH_COLUMN,
    UNKNOWN_MONTH,
    MonthlyTable,
    collect_distinct_months,
)
from marketmill.star.build import (
    build_dim_date,
    build_fact,
    fill_undelivered_defaults,
    select_order_fact_columns,
)
from marketmill.star.schema import DIM_DATE, FACT_ORDER_ITEMS
from marketmill.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    create_local_dataframe,
)

_APPLIED_SCHEMA = "order_id string, updated_at timestamp_ntz, update_id bigint"


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: int = 202206,
    reloads: int = 1,
) -> DataFrame:
    """Build the partitioned fact table, reload one month and return the stored monthly totals."""
    marketplace = Marketplace(spark, data_dir)
    inputs = (
        marketplace.cleaned(ORDER_ITEMS),
        marketplace.orders(),
        marketplace.payments(),
    )
    fact = MonthlyFact(spark, resolve_output_folder(spark, output_dir))
    fact.create(*inputs)
    for _ in range(reloads):
        fact.reload_month(month, *inputs)
    return fact.month_totals()


class MonthlyFact:
    """Manages the `fact_order_items` and `dim_date` tables in `folder`.

    Merged updates are logged to `applied_updates` in the same folder to detect stale or duplicate
    updates. Every write is safe to retry after a crash.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        schema_ddl = to_schema_ddl(FACT_ORDER_ITEMS.columns)
        self._fact = MonthlyTable(
            spark, f"{folder}/{FACT_ORDER_ITEMS.name}", schema_ddl
        )
        self._dates_path = f"{folder}/{DIM_DATE.name}"
        self._applied_path = f"{folder}/applied_updates"

    def create(self, items: DataFrame, orders: DataFrame, payments: DataFrame) -> None:
        """Run a full refresh from cleaned datasets and reset the applied updates log."""
        build_dim_date(orders).write.parquet(self._dates_path, mode="overwrite")
        self._fact.create(_with_purchase_month(build_fact(items, orders, payments)))
        empty_log = create_local_dataframe(self._spark, [], _APPLIED_SCHEMA)
        empty_log.write.parquet(self._applied_path, mode="overwrite")

    def reload_month(
        self, month: int, items: DataFrame, orders: DataFrame, payments: DataFrame
    ) -> None:
        """Rebuild one month's partition from cleaned datasets, leaving it as is if it has no items.

        `orders` must be up to date, including merged updates. It is used to filter items and
        payments to the month before the fact joins and aggregations.
        """
        self._fact.recover()
        in_month = coalesce(month_key(PURCHASED_AT), lit(UNKNOWN_MONTH)) == month
        orders = orders.select("order_id", "customer_id", PURCHASED_AT, DELIVERED_AT)
        with scratch_scope(self._spark):
            month_orders = materialize(orders.filter(in_month))

            def filter_to_month(df: DataFrame) -> DataFrame:
                if month == UNKNOWN_MONTH:
                    return lookup_join(
                        df, orders.filter(~in_month), "order_id", "left_anti"
                    )
                return lookup_join(df, month_orders, "order_id", "left_semi")

            self._add_dates(month_orders)
            rebuilt = build_fact(
                filter_to_month(items), month_orders, filter_to_month(payments)
            )
            self._fact.replace_months(_with_purchase_month(rebuilt))

    def merge(self, raw_updates: DataFrame) -> None:
        """Apply a batch from the order change feed, rewriting only the affected partitions."""
        self._fact.recover()
        latest, _ = split_updates(raw_updates)
        applied = self._spark.read.schema(_APPLIED_SCHEMA).parquet(self._applied_path)
        with scratch_scope(self._spark):
            changes = materialize(filter_newer_updates(latest, applied))
            if not changes.isEmpty():
                self._apply(changes)

    def read(self, month: int | None = None) -> DataFrame:
        """Read the fact table, pruning to a single partition if `month` is given."""
        df = self._fact.read()
        return (df if month is None else df.filter(col(MONTH_COLUMN) == month)).drop(
            MONTH_COLUMN
        )

    def dim_date(self) -> DataFrame:
        return self._spark.read.schema(to_schema_ddl(DIM_DATE.columns)).parquet(
            self._dates_path
        )

    def month_totals(self) -> DataFrame:
        by_month = self._fact.read().groupBy(MONTH_COLUMN)
        return by_month.agg(
            count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            sum_or_zero("total_price").alias("total_sales"),
        )

    def _apply(self, changes: DataFrame) -> None:
        self._add_dates(changes)
        existing = self._fact.read()
        new_values = fill_undelivered_defaults(select_order_fact_columns(changes))
        update_cols = [name for name in new_values.columns if name != "order_id"]
        # These rows still have their old partition value, which may differ from the new month.
        updated = materialize(
            lookup_join(existing.drop(*update_cols), new_values, "order_id")
        )
        replacements = _with_purchase_month(updated)
        months = collect_distinct_months(updated.unionByName(replacements))
        unchanged = lookup_join(
            existing.filter(col(MONTH_COLUMN).isin(months)),
            changes,
            "order_id",
            "left_anti",
        )
        self._fact.rewrite_months(months, unchanged.unionByName(replacements))
        changes.select("order_id", *VERSION_COLUMNS).write.parquet(
            self._applied_path, mode="append"
        )

    def _add_dates(self, orders: DataFrame) -> None:
        """Append missing dates to dim_date. Must run before the fact table references them."""
        new_dates = build_dim_date(orders).join(self.dim_date(), "date", "left_anti")
        new_dates.write.parquet(self._dates_path, mode="append")


def _with_purchase_month(fact: DataFrame) -> DataFrame:
    month = truncated_quotient(col("purchase_date_id"), lit(100))
    return fact.withColumn(
        MONTH_COLUMN, coalesce(month, lit(UNKNOWN_MONTH)).cast("int")
    )
