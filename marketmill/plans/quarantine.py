"""ETL job that quarantines invalid rows instead of rejecting the entire dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmill.cleaning.enrichment import enrich_order_items
from marketmill.datasets import DATASETS, ORDER_ITEMS, Dataset
from marketmill.marketplace import Marketplace
from marketmill.operators.rules import with_broken_rules
from marketmill.sources.csv_files import write_csv
from marketmill.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    create_local_dataframe,
)


def etl_run_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all nine datasets and return their raw, dropped, quarantined and published row counts.

    Valid rows overwrite the CSV output `clean_<dataset>`. Invalid rows overwrite
    `quarantine_<dataset>`, with all their rule violations listed in `broken_rules`.
    """
    marketplace = Marketplace(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)

    def publish(dataset: Dataset) -> tuple[str, int, int, int, int]:
        df = marketplace.cleaned(dataset)
        if dataset is ORDER_ITEMS:
            df = enrich_order_items(df, marketplace.orders(), marketplace.payments())
        validated = materialize(with_broken_rules(df, dataset.rules))
        is_valid = col("broken_rules") == ""
        valid = validated.filter(is_valid).drop("broken_rules")
        invalid = validated.filter(~is_valid)
        valid_count = write_csv(valid, f"{output_dir}/clean_{dataset.name}")
        invalid_count = write_csv(invalid, f"{output_dir}/quarantine_{dataset.name}")
        raw_count = marketplace.raw(dataset).count()
        return (
            dataset.name,
            raw_count,
            raw_count - valid_count - invalid_count,
            invalid_count,
            valid_count,
        )

    return create_local_dataframe(
        spark,
        run_concurrently(spark, publish, DATASETS),
        "dataset string, raw_rows bigint, dropped_rows bigint, quarantined_rows bigint, "
        "published_rows bigint",
    )
