"""The sink for streaming jobs: a Parquet table with one partition per micro-batch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketmill.operators.dedup import keep_last
from marketmill.sources import filesystem
from marketmill.workspace import create_local_dataframe

BATCH_ID_COLUMN = "batch_id"
_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table where each batch writes its own partition, at a cost independent of table size.

    A batch retried after a crash overwrites its partition, which readers ignore until it is
    committed. Rows are therefore neither lost nor duplicated.
    """

    spark: SparkSession
    path: str
    columns: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(self._folder(batch_id), mode="overwrite")

    def read(self, after: int = _BEFORE_FIRST_BATCH) -> DataFrame:
        """Read all committed batches, or only those after a given ID, including batch_id."""
        last_id = self._last_complete()
        return self.batches(
            batch_id for batch_id in self._batch_ids() if after < batch_id <= last_id
        )

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given committed batches, including batch_id. No other partition is listed."""
        schema = f"{self.columns}, {BATCH_ID_COLUMN} bigint"
        paths = list(map(self._folder, batch_ids))
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read one committed batch, or return an empty DataFrame for `_BEFORE_FIRST_BATCH`."""
        if batch_id == _BEFORE_FIRST_BATCH:
            return create_local_dataframe(self.spark, [], self.columns)
        return self.spark.read.schema(self.columns).parquet(self._folder(batch_id))

    def last_batch(self) -> DataFrame:
        """Read the last committed batch, for tables where each batch writes a full snapshot."""
        return self.batch(self._last_complete())

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key, for tables where each batch writes only changed keys."""
        snapshot_id = self._snapshots._last_complete()
        snapshot = self._snapshots.batch(snapshot_id).withColumn(
            BATCH_ID_COLUMN, lit(snapshot_id)
        )
        return keep_last(
            self.read(after=snapshot_id).unionByName(snapshot), keys, BATCH_ID_COLUMN
        ).drop(BATCH_ID_COLUMN)

    def compact(self, keys: Sequence[str]) -> None:
        """Write the result of `latest` as a snapshot, so it can skip the compacted batches."""
        last_id = self._last_complete()
        if last_id > self._snapshots._last_complete():
            self._snapshots.write(self.latest(keys), last_id)

    @property
    def _snapshots(self) -> BatchPartitionedTable:
        return replace(self, path=f"{self.path}_compacted")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID_COLUMN}={batch_id}"

    def _batch_ids(self) -> list[int]:
        prefix = f"{BATCH_ID_COLUMN}="
        names = filesystem.list_directory(self.spark, self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _last_complete(self) -> int:
        """Return the ID of the last committed batch.

        Batches run sequentially, so only the newest can be uncommitted.
        """
        for batch_id in reversed(self._batch_ids()):
            if filesystem.is_committed(self.spark, self._folder(batch_id)):
                return batch_id
        return _BEFORE_FIRST_BATCH
