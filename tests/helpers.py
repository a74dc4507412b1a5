"""Helpers for building small test inputs and inspecting outputs."""

from __future__ import annotations

import csv
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketmill.datasets import (
    CSV_RECORDS,
    DATASETS,
    DELIVERY_ADDRESSES,
    ORDER_UPDATES,
    SURVEY_COMMENTS,
    Dataset,
)
from marketmill.sources.tables import table_path

ALL_TABLES = (
    *DATASETS,
    ORDER_UPDATES,
    CSV_RECORDS,
    DELIVERY_ADDRESSES,
    SURVEY_COMMENTS,
)
MANY_SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

csv.field_size_limit(1 << 30)


def make_arrow_table(dataset: Dataset, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in dataset.stored_columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_df(
    spark: SparkSession, dataset: Dataset, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows), dataset.stored_schema)


def write_tables(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for dataset in ALL_TABLES:
        table = make_arrow_table(dataset, rows_by_table.get(dataset.name, []))
        pq.write_table(table, table_path(str(folder), dataset))
    return str(folder)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        ds.name: pq.read_table(table_path(data_dir, ds)).to_pylist()
        for ds in ALL_TABLES
    }


def write_csv_files(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write one `<dataset>.csv` per table, as an external tool would."""
    folder.mkdir(parents=True, exist_ok=True)
    for dataset in (ds for ds in DATASETS if ds.name in tables):
        with (folder / f"{dataset.name}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, list(dataset.columns), extrasaction="ignore")
            writer.writeheader()
            writer.writerows(tables[dataset.name])
    return str(folder)


def list_data_files(folder: Path) -> set[str]:
    """List part files. Spark names each one uniquely, so an unchanged set means no rewrites."""
    return {str(part_file.relative_to(folder)) for part_file in folder.rglob("part-*")}


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    """Read CSV part files in filename order, as an external tool would."""
    rows = []
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, strict=True)
    return rows


def collect_as_set(df: DataFrame, *columns: str) -> set[tuple]:
    return set(map(tuple, df.select(*columns or df.columns).collect()))


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Task(NamedTuple):
    rows_scanned: int
    rows_received: int
    rows_sent: int
    bytes_sent: int


def capture_tasks(spark: SparkSession, action: Callable[[], object]) -> list[Task]:
    """Run `action` and return its task metrics from an event log. No other jobs may be running."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf = log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(folder).as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(folder, "events").read_bytes().splitlines())
    return [
        Task(
            metrics["Input Metrics"]["Records Read"],
            metrics["Shuffle Read Metrics"]["Total Records Read"],
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        )
        for metrics in filter(None, (event.get("Task Metrics") for event in events))
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
