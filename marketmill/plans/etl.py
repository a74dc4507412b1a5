"""ETL job that cleans nine raw CSV datasets and publishes them along with two window reports."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.cleaners import DEDUPLICATED_DATASETS, clean
from marketmill.cleaning.enrichment import (
    ENRICHMENT_DATASETS,
    ORDER_DETAIL_COLUMNS,
    enrich_order_items,
)
from marketmill.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from marketmill.operators.rules import DatasetRejected, require_valid
from marketmill.plans import outcomes
from marketmill.plans.outcomes import (
    Outcome,
    ProgressListener,
    ignore_progress,
    outcome_frame,
)
from marketmill.reports import windows
from marketmill.sources import filesystem, receipts
from marketmill.sources.csv_files import (
    DatasetMissing,
    convert_csv,
    read_csv,
    require_file,
    write_csv,
)
from marketmill.sources.csv_format import SOURCE_DIALECT, Dialect
from marketmill.workspace import (
    SCRATCH_CODEC,
    run_concurrently,
    scratch_scope,
    shared_folder,
)

log = logging.getLogger(__name__)

BASE_STAGE = "base datasets"
ITEMS_STAGE = "order items"
WINDOWS_STAGE = "window products"
STATUS_OUTPUT = "run_status"

_BASE_DATASETS = [dataset for dataset in DATASETS if dataset is not ORDER_ITEMS]
_WINDOW_INPUTS = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)
# Maps each window report to its builder and the dataset it reads in addition to items and orders.
_WINDOWS = {
    windows.CUSTOMER_SALES_OUTPUT: (windows.running_spend, CUSTOMERS),
    windows.CATEGORY_DELIVERY_OUTPUT: (windows.rolling_delivery_days, PRODUCTS),
}


@dataclass(frozen=True)
class EtlOptions:
    input_dir: str
    output_dir: str
    # Per-dataset overrides of the input file or folder name, which defaults to `<dataset>.csv`.
    file_names: Mapping[str, str] = field(default_factory=dict)
    # Reuse outputs completed by a previous run if their input files are unchanged.
    resume: bool = False
    dialect: Dialect = SOURCE_DIALECT

    def input_path(self, dataset: Dataset) -> str:
        return f"{self.input_dir}/{self.file_names.get(dataset.name, f'{dataset.name}.csv')}"


class EtlResult(NamedTuple):
    outcomes: list[Outcome]
    # The cleaned rows of each published dataset. Enriched order items include ORDER_DETAIL_COLUMNS.
    published: dict[Dataset, DataFrame]


def run_etl(
    spark: SparkSession,
    options: EtlOptions,
    on_progress: ProgressListener = ignore_progress,
) -> EtlResult:
    """Read, clean, validate and publish all datasets in the input folder.

    A schema mismatch, unparseable value or rule violation rejects the entire dataset. Its
    downstream outputs are skipped and the rest continue. Each published output overwrites its CSV
    folder; the others are left unchanged, with the reasons recorded in `run_status`. An
    interrupted run can therefore be retried without clean-up.
    """
    runner = _EtlRunner(spark, options)
    stages = (
        (BASE_STAGE, runner.publish_dataset, _BASE_DATASETS),
        (ITEMS_STAGE, runner.publish_dataset, [ORDER_ITEMS]),
        (WINDOWS_STAGE, runner.publish_window, _WINDOWS),
    )
    results = []
    for stage, publish, outputs in stages:
        results += run_concurrently(spark, publish, outputs)
        on_progress(stage)
    write_csv(
        outcome_frame(spark, results).coalesce(1),
        f"{options.output_dir}/{STATUS_OUTPUT}",
    )
    return EtlResult(results, runner.published)


class _EtlRunner:
    def __init__(self, spark: SparkSession, options: EtlOptions):
        self.published: dict[Dataset, DataFrame] = {}
        self._spark = spark
        self._options = options
        self._fingerprints: dict[Dataset, str] = {}
        # Runs with the same output folder share staged data, so a later run can resume from it.
        path_hash = hashlib.sha256(
            filesystem.qualify_path(spark, options.output_dir).encode()
        )
        self._prepared_dir = (
            f"{shared_folder(spark)}/prepared-{path_hash.hexdigest()[:32]}"
        )

    def publish_dataset(self, dataset: Dataset) -> Outcome:
        dependencies = ENRICHMENT_DATASETS if dataset is ORDER_ITEMS else ()

        def write(df: DataFrame, folder: str) -> int:
            require_valid(df, dataset.rules)
            return write_csv(
                df.drop(*ORDER_DETAIL_COLUMNS) if dependencies else df, folder
            )

        def publish(folder: str) -> int:
            df = self._prepare(dataset, dependencies)
            row_count = self._produce(
                folder, [dataset, *dependencies], lambda: write(df, folder)
            )
            self.published[dataset] = df
            return row_count

        return self._attempt(f"clean_{dataset.name}", dependencies, publish)

    def publish_window(self, name: str) -> Outcome:
        build, dimension = _WINDOWS[name]
        sources = (ORDER_ITEMS, ORDERS, dimension)

        def publish(folder: str) -> int:
            inputs = [self.published[dataset] for dataset in sources]
            return self._produce(
                folder, sources, lambda: write_csv(build(*inputs), folder)
            )

        return self._attempt(name, _WINDOW_INPUTS, publish)

    def _prepare(self, dataset: Dataset, dependencies: Sequence[Dataset]) -> DataFrame:
        """Return the cleaned dataset, staging it as Parquet so parsing and shuffles run once.

        Downstream steps and resumed runs read only the typed columns they need.
        """
        spark = self._spark
        dialect = self._options.dialect
        path = self._options.input_path(dataset)
        folder = f"{self._prepared_dir}/{dataset.name}"
        require_file(spark, path)
        self._fingerprints[dataset] = f"{receipts.fingerprint(spark, path)} {dialect}"
        requires_shuffle = dataset in DEDUPLICATED_DATASETS or bool(dependencies)

        def stage_dataset() -> int:
            if not requires_shuffle:
                return convert_csv(spark, path, dataset, folder, dialect)
            df = clean(dataset, read_csv(spark, path, dataset, dialect))
            if dependencies:
                sources = (self.published[dependency] for dependency in dependencies)
                df = enrich_order_items(
                    df, *sources, order_columns=ORDER_DETAIL_COLUMNS
                )
            df.write.parquet(folder, mode="overwrite", compression=SCRATCH_CODEC)
            return spark.read.parquet(folder).count()

        self._produce(folder, [dataset, *dependencies], stage_dataset)
        staged = spark.read.parquet(folder)
        return staged if requires_shuffle else clean(dataset, staged)

    def _produce(
        self, folder: str, sources: Sequence[Dataset], write: Callable[[], int]
    ) -> int:
        """Write to `folder`, or reuse its completed output when resuming; return the row count."""
        fingerprints = [self._fingerprints[dataset] for dataset in sources]
        if self._options.resume:
            row_count = receipts.read_manifest_row_count(
                self._spark, folder, fingerprints
            )
            if row_count is not None:
                log.info("%s is kept from an earlier run", folder)
                return row_count
        with scratch_scope(self._spark):
            row_count = write()
        receipts.write_manifest(self._spark, folder, fingerprints, row_count)
        return row_count

    def _attempt(
        self, name: str, dependencies: Sequence[Dataset], publish: Callable[[str], int]
    ) -> Outcome:
        """Publish one output, reporting missing dependencies and exceptions in its outcome."""
        missing = [
            dataset.name for dataset in dependencies if dataset not in self.published
        ]
        if missing:
            return _unpublished_outcome(
                name, outcomes.SKIPPED, f"needs {', '.join(missing)}"
            )
        try:
            row_count = publish(f"{self._options.output_dir}/{name}")
        except DatasetMissing as error:
            return _unpublished_outcome(name, outcomes.MISSING, str(error))
        except DatasetRejected as error:
            return _unpublished_outcome(name, outcomes.REJECTED, str(error))
        except Exception as error:
            log.exception("%s failed", name)
            return Outcome(name, outcomes.FAILED, reason=str(error))
        log.info("%s published with %d rows", name, row_count)
        return Outcome(name, outcomes.PUBLISHED, row_count)


def _unpublished_outcome(name: str, status: str, reason: str) -> Outcome:
    log.warning("%s %s: %s", name, status, reason)
    return Outcome(name, status, reason=reason)
