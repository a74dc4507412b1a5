"""A Parquet table partitioned by purchase month, with per-partition overwrites."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from marketmill.sources import filesystem

MONTH_COLUMN = "purchase_month"
# Partition value for rows without a purchase timestamp.
UNKNOWN_MONTH = 0


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by `purchase_month` (yyyymm).

    `columns` is the DDL schema without the partition column. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: str

    def read(self) -> DataFrame:
        return self._scan(self.path)

    def create(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._note_pending([])
        _rebalanced_writer(df, "static").parquet(self.path)

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite only the month partitions present in `df`."""
        _rebalanced_writer(df, "dynamic").parquet(self.path)

    def rewrite_months(self, months: Collection[int], df: DataFrame) -> None:
        """Overwrite the `months` partitions with rows derived from the table itself.

        The rows cannot be recomputed once the first partition is overwritten, so they are staged
        next to the table first. After a crash, `recover` completes the write from the staged copy.
        """
        if not months:
            return
        _rebalanced_writer(df, "static").parquet(self._pending_rows)
        self._note_pending(sorted(months))
        self.recover()

    def recover(self) -> None:
        """Complete any interrupted rewrite. Writers call this before reading the table."""
        pending_json = filesystem.read_text(self.spark, self._pending_note)
        months = json.loads(pending_json) if pending_json.endswith("]") else []
        if not months:
            return
        staged_df = self._scan(self._pending_rows)
        _partitioned_writer(staged_df, "dynamic").parquet(self.path)
        staged_partitions = filesystem.list_directory(self.spark, self._pending_rows)
        for partition in (f"{MONTH_COLUMN}={month}" for month in months):
            if partition not in staged_partitions:
                empty_df = staged_df.drop(MONTH_COLUMN).filter(lit(False))
                empty_df.write.parquet(f"{self.path}/{partition}", mode="overwrite")
        self._note_pending([])

    @property
    def _pending_rows(self) -> str:
        return f"{self.path}.pending/rows"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}.pending/months.json"

    def _note_pending(self, months: list[int]) -> None:
        filesystem.write_text(self.spark, self._pending_note, json.dumps(months))

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{self.columns}, {MONTH_COLUMN} int").parquet(
            path
        )


def collect_distinct_months(df: DataFrame) -> list[int]:
    """Collect the distinct months. The result is bounded by the date range, not the row count."""
    return [row[MONTH_COLUMN] for row in df.select(MONTH_COLUMN).distinct().collect()]


def _rebalanced_writer(df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    """Return a writer that splits large months across tasks and writes small ones as one file."""
    return _partitioned_writer(df.hint("rebalance", MONTH_COLUMN), overwrite_mode)


def _partitioned_writer(df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    return writer.partitionBy(MONTH_COLUMN)
