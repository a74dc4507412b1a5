"""End-to-end pipeline that cleans raw CSV files and loads the warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketmill.plans.etl import EtlOptions, run_etl
from marketmill.plans.load import load_warehouse
from marketmill.plans.outcomes import (
    FAILED,
    LOADED,
    Outcome,
    ProgressListener,
    ignore_progress,
)
from marketmill.sources.warehouse import Warehouse
from marketmill.star.schema import STAR_TABLES, Table
from marketmill.workspace import run_concurrently


def run_etl_and_load(
    spark: SparkSession,
    options: EtlOptions,
    warehouse: Warehouse,
    on_progress: ProgressListener = ignore_progress,
) -> list[Outcome]:
    """Run the cleaning stage, then load the warehouse from the datasets it published.

    Returns the outcomes of the eleven CSV outputs and the five warehouse tables. An interrupted
    run is safe to retry. All five tables are overwritten even when resuming, so that they always
    come from the same load.
    """
    etl_result = run_etl(spark, options, on_progress)
    errors = load_warehouse(etl_result.published, warehouse, on_progress)

    def get_load_outcome(table: Table) -> Outcome:
        if errors:
            return Outcome(table.name, FAILED, reason=errors[0].error_message)
        return Outcome(table.name, LOADED, warehouse.count(table))

    return etl_result.outcomes + run_concurrently(spark, get_load_outcome, STAR_TABLES)
