"""Accept or reject each delivered file as a whole. Exports are validated independently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    format_string,
    lit,
    size,
    sort_array,
    when,
)

from marketmill.cleaning.enrichment import ENRICHMENT_DATASETS, enrich_order_items
from marketmill.datasets import (
    CSV_RECORDS,
    DATASETS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    Dataset,
)
from marketmill.intake.exports import EXPORT_KEY, FILE_KEY, ParsedExports
from marketmill.operators.joins import lookup_join
from marketmill.operators.rules import count_violations
from marketmill.operators.unions import union_labelled
from marketmill.sources.csv_files import write_csv
from marketmill.sources.tables import read_table
from marketmill.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    create_local_dataframe,
)

_RULE_KEY = ["dataset", "column_name", "rule"]


def export_intake_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read, clean and validate every export, returning one status row per export and dataset.

    A file is accepted, invalid, unreadable or missing. Order items are skipped unless the
    export's orders and payments are accepted. The cleaned rows of accepted files overwrite the CSV
    outputs `clean_<dataset>`, and `intake_status` records why the other files were not accepted.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    exports = ParsedExports(read_table(spark, data_dir, CSV_RECORDS))
    cleaned = {dataset: exports.cleaned(dataset) for dataset in DATASETS}
    statuses = materialize(
        _determine_dataset_status(exports.files, _count_violations_by_file(cleaned))
    )

    accepted_files = statuses.filter(col("status") == "accepted")
    accepted = {
        dataset: lookup_join(
            df,
            accepted_files.filter(col("dataset") == dataset.name),
            EXPORT_KEY,
            "left_semi",
        )
        for dataset, df in cleaned.items()
    }
    accepted[ORDER_ITEMS] = enrich_order_items(
        accepted[ORDER_ITEMS], accepted[ORDERS], accepted[ORDER_PAYMENTS], EXPORT_KEY
    )
    outputs = {f"clean_{dataset.name}": df for dataset, df in accepted.items()}
    outputs["intake_status"] = statuses
    run_concurrently(
        spark, lambda name: write_csv(outputs[name], f"{output_dir}/{name}"), outputs
    )
    return statuses.drop("reason")


def export_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readable files and cleaned rows that violate each validation rule."""
    exports = ParsedExports(read_table(spark, data_dir, CSV_RECORDS))
    cleaned = {dataset: exports.cleaned(dataset) for dataset in DATASETS}
    violations = _count_violations_by_file(cleaned).filter(col("violations") > 0)
    failures = (
        lookup_join(violations, exports.unreadable_files(), FILE_KEY, "left_anti")
        .groupBy(*_RULE_KEY)
        .agg(count("*").alias("failed_files"), F.sum("violations").alias("violations"))
    )
    readable_counts = exports.files.groupBy("dataset").agg(
        count_if(col("reason").isNull()).alias("checked_files")
    )
    rules = create_local_dataframe(
        spark,
        [
            (dataset.name, rule.column, rule.kind)
            for dataset in DATASETS
            for rule in dataset.rules
        ],
        "dataset string, column_name string, rule string",
    )
    report = rules.join(readable_counts, "dataset", "left").join(
        failures, _RULE_KEY, "left"
    )
    return report.fillna(0)


def _count_violations_by_file(cleaned: Mapping[Dataset, DataFrame]) -> DataFrame:
    counts = {
        dataset.name: count_violations(df, dataset.rules, EXPORT_KEY)
        for dataset, df in cleaned.items()
    }
    return union_labelled("dataset", counts)


def _determine_dataset_status(files: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the status, row count and reason for each export and dataset."""
    violation_message = format_string(
        "%s:%s in %d rows", "column_name", "rule", "violations"
    )
    validation_results = violations.groupBy(*FILE_KEY).agg(
        F.max("checked_rows").alias("cleaned_rows"),
        sort_array(collect_list(when(col("violations") > 0, violation_message))).alias(
            "broken"
        ),
    )
    all_datasets = explode(lit([dataset.name for dataset in DATASETS])).alias("dataset")
    expected_files = (
        files.select(*EXPORT_KEY).distinct().select(*EXPORT_KEY, all_datasets)
    )
    received_files = files.withColumn("arrived", lit(True)).join(
        validation_results, FILE_KEY, "left"
    )
    file_status = (
        when(col("arrived").isNull(), "missing")
        .when(col("reason").isNotNull(), "unreadable")
        .when(size("broken") > 0, "invalid")
        .otherwise("accepted")
    )
    statuses = expected_files.join(received_files, FILE_KEY, "left").withColumn(
        "status", file_status
    )

    status = col("status")
    dependencies = [dataset.name for dataset in ENRICHMENT_DATASETS]
    accepted_dependency_count = count_if(
        col("dataset").isin(dependencies) & (status == "accepted")
    )
    is_skipped = (col("dataset") == ORDER_ITEMS.name) & (
        accepted_dependency_count.over(Window.partitionBy(*EXPORT_KEY))
        < len(dependencies)
    )
    reason = (
        when(status == "skipped", f"needs accepted {' and '.join(dependencies)}")
        .when(status == "missing", "no file")
        .when(
            status == "invalid",
            concat(lit("broken rules: "), array_join("broken", ", ")),
        )
        .otherwise(col("reason"))
    )
    return statuses.withColumn(
        "status", when(is_skipped, "skipped").otherwise(status)
    ).select(
        *FILE_KEY,
        status,
        when(status == "accepted", coalesce("cleaned_rows", lit(0))).alias("row_count"),
        reason.alias("reason"),
    )
