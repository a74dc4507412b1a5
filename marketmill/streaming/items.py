"""Streaming jobs that enrich incoming order items from static tables."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from marketmill.cleaning.enrichment import monetary_measures
from marketmill.datasets import ORDER_ITEMS, to_schema_ddl
from marketmill.marketplace import Marketplace
from marketmill.operators.joins import lookup_join
from marketmill.reports import standing
from marketmill.star.build import build_fact
from marketmill.star.schema import FACT_ORDER_ITEMS
from marketmill.streaming.batch_folders import BATCH_ID_COLUMN, BatchPartitionedTable
from marketmill.streaming.job import StreamingJob


class ItemStream(StreamingJob):
    """Processes each micro-batch of order items as a batch job, so Spark can re-plan for skew."""

    def __init__(
        self,
        marketplace: Marketplace,
        input_dir: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(marketplace.spark, input_dir, folder, files_per_batch)
        self._shop = marketplace

    def _writer(self) -> DataStreamWriter:
        return self._arrivals(ORDER_ITEMS).writeStream.foreachBatch(self._take_in)

    @abstractmethod
    def _take_in(self, items: DataFrame, batch_id: int) -> None:
        """Process a micro-batch and write its output. Implementations must be idempotent."""


class FactStream(ItemStream):
    """Appends each arriving order item to the fact table exactly once."""

    def result(self) -> DataFrame:
        return self._fact.read().drop(BATCH_ID_COLUMN)

    @property
    def _fact(self) -> BatchPartitionedTable:
        return self._table(
            FACT_ORDER_ITEMS.name, to_schema_ddl(FACT_ORDER_ITEMS.columns)
        )

    def _take_in(self, items: DataFrame, batch_id: int) -> None:
        """Build and write the fact rows for a micro-batch.

        A stream-static join would shuffle all orders and payments for every batch. Semi-joining
        them to a small batch's order IDs first requires only a scan.
        """
        order_ids = items.select("order_id").distinct()
        orders = lookup_join(self._shop.orders(), order_ids, "order_id", "left_semi")
        payments = lookup_join(
            self._shop.payments(), order_ids, "order_id", "left_semi"
        )
        self._fact.write(build_fact(items, orders, payments), batch_id)


class CategorySalesStream(ItemStream):
    """Publishes the category sales report after every batch of order items.

    Each batch is merged into the previous report, so the only state is one row per category.
    """

    def result(self) -> DataFrame:
        return self._reports.last_batch().select(*standing.CATEGORY_REPORT_COLUMNS)

    @property
    def _reports(self) -> BatchPartitionedTable:
        return self._table(
            "sales_by_category",
            "category string, product_category_name string, order_count bigint, "
            "total_sales double, priced_items bigint, average_order_value double",
        )

    def _take_in(self, items: DataFrame, batch_id: int) -> None:
        products = standing.translated_categories(self._shop)
        batch_totals = standing.aggregate_product_totals(
            items.withColumns(monetary_measures()), products
        )
        previous_totals = self._reports.batch(batch_id - 1).select(
            *batch_totals.columns
        )
        self._reports.write(
            standing.aggregate_category_totals(
                batch_totals.unionByName(previous_totals)
            ),
            batch_id,
        )
