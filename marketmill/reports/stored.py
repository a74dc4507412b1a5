"""The standard reports, computed from a loaded warehouse. Each reads only the tables it needs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from marketmill.operators.unions import union_all
from marketmill.plans.load import load_raw_tables
from marketmill.reports import standing
from marketmill.sources.warehouse import (
    DEFAULT_SCHEMA,
    CatalogWarehouse,
    DatabaseWarehouse,
    Warehouse,
)
from marketmill.star.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    FACT_ORDER_ITEMS,
)
from marketmill.workspace import resolve_output_folder

# Report name -> (report function, dimension table it reads in addition to the fact table).
REPORTS = {
    "sales_by_category": (standing.sales_by_category_of, DIM_PRODUCTS),
    "delivery_by_seller": (standing.delivery_by_seller_of, DIM_SELLERS),
    "orders_by_state": (standing.orders_by_state_of, DIM_CUSTOMERS),
}
_COLUMNS = (
    "category",
    "seller_id",
    "customer_state",
    "order_count",
    "customer_count",
    "total_sales",
    "average_order_value",
    "avg_delivery",
)


def reports_from_warehouse(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the star schema, then compute all three standard reports from the stored tables only.

    Without a `data_dir`, the load is skipped and the reports read previously loaded tables. Uses
    the Spark catalog by default, or the SQL database specified by the JDBC `options`.
    """
    if options is None:
        source = CatalogWarehouse(spark, output_dir, schema)
        target = CatalogWarehouse(
            spark, resolve_output_folder(spark, output_dir), schema
        )
    else:
        source = target = DatabaseWarehouse(spark, options, schema)
    if data_dir:
        load_raw_tables(data_dir, target)
    reports = union_all(
        _align_report_schema(name, build_warehouse_report(source, name))
        for name in REPORTS
    )
    measure_sort_keys = map(desc, ("total_sales", "avg_delivery", "order_count"))
    return reports.orderBy("report", *measure_sort_keys, "seller_id")


def build_warehouse_report(warehouse: Warehouse, report_name: str) -> DataFrame:
    """Build a report from `REPORTS`. Raises `TableMissing` if a required table is not loaded."""
    build_report, dimension = REPORTS[report_name]
    return build_report(warehouse.read(FACT_ORDER_ITEMS), warehouse.read(dimension))


def _align_report_schema(report_name: str, report: DataFrame) -> DataFrame:
    columns = (
        name if name in report.columns else lit(None).alias(name) for name in _COLUMNS
    )
    return report.select(lit(report_name).alias("report"), *columns)
