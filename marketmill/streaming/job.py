"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketmill.datasets import Dataset
from marketmill.sources.tables import read_parquet_stream
from marketmill.streaming.batch_folders import BatchPartitionedTable


class StreamingJob(ABC):
    """Streams Parquet files from `<input_dir>/<dataset>` and incrementally updates a result.

    The result and checkpoint are stored in `folder`, which all executors must share. A job
    restarted with the same `folder` resumes from its checkpoint. Jobs do not use watermarks, so
    late data is never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self._inbox_dir = input_dir
        self._folder = folder
        self._files_per_batch = files_per_batch

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that polls for new files at the given trigger interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self._start(availableNow=True).awaitTermination()

    def compact(self) -> None:
        """Compact the stored changelog, if the job has one, to keep reads fast."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its output mode and sink."""

    def _start(self, **trigger) -> StreamingQuery:
        writer = self._writer().option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def _arrivals(self, dataset: Dataset) -> DataFrame:
        dataset_dir = f"{self._inbox_dir}/{dataset.name}"
        return read_parquet_stream(
            self.spark, dataset_dir, dataset, self._files_per_batch
        )

    def _table(self, name: str, schema_ddl: str) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self._folder}/{name}", schema_ddl)
