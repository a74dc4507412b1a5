"""Streaming jobs that consume the order change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from marketmill.datasets import ORDER_UPDATES
from marketmill.functions.numbers import sums
from marketmill.functions.times import from_micros, hour_start, hours_between, to_micros
from marketmill.streaming.batch_folders import BATCH_ID_COLUMN, BatchPartitionedTable
from marketmill.streaming.job import StreamingJob
from marketmill.streaming.state import OrderState
from marketmill.workspace import materialize, scratch_scope

# An update is late if it first arrives more than this many hours after its event time.
LATE_THRESHOLD_HOURS = 24

_STATUS_COUNTS_SCHEMA = (
    "order_status string, order_count bigint, oldest_update timestamp_ntz"
)


class StatusCountStream(StreamingJob):
    """Publishes the order count and oldest update time per status after every batch.

    The state holds each order's latest update, and each batch emits only the changed orders.
    When the oldest order leaves a status, the next oldest has to be found, so update times are
    stored by day and a batch rewrites only the affected days. A summary with one row per status
    and day tracks which batch last wrote that day, and the counts are aggregated from it.
    """

    def result(self) -> DataFrame:
        return self._counts.last_batch()

    @property
    def _times(self) -> BatchPartitionedTable:
        return self._table("update_times", f"{_STATUS_COUNTS_SCHEMA}, day date")

    @property
    def _days(self) -> BatchPartitionedTable:
        return self._table(
            "update_days", f"{_STATUS_COUNTS_SCHEMA}, day date, written_by bigint"
        )

    @property
    def _counts(self) -> BatchPartitionedTable:
        return self._table("order_status_counts", _STATUS_COUNTS_SCHEMA)

    def _writer(self) -> DataStreamWriter:
        updates = self._arrivals(ORDER_UPDATES).select(
            "order_id",
            "order_status",
            to_micros("updated_at").alias("micros"),
            "update_id",
        )
        changes = OrderState(["order_id"], ["micros", "update_id"], max).changes(
            updates.dropna()
        )
        return changes.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, changes: DataFrame, batch_id: int) -> None:
        previous_days = self._days.batch(batch_id - 1)
        with scratch_scope(self.spark):
            is_affected = self._rewrite_touched_days(changes, previous_days, batch_id)
        updated_days = _aggregate_status_counts(self._times.batch(batch_id), "day")
        updated_days = updated_days.withColumn(
            "written_by", lit(batch_id).cast("bigint")
        )
        self._days.write(
            previous_days.filter(~is_affected).unionByName(updated_days), batch_id
        )
        self._counts.write(
            _aggregate_status_counts(self._days.batch(batch_id)), batch_id
        )

    def _rewrite_touched_days(
        self, changes: DataFrame, previous_days: DataFrame, batch_id: int
    ) -> Column:
        updated_at = from_micros("micros")
        changes = changes.select(
            "order_status", "sign", updated_at, to_date(updated_at)
        )
        changes = materialize(
            changes.toDF("order_status", "order_count", "oldest_update", "day")
        )
        is_affected = col("day").isin(
            [day for (day,) in changes.select("day").distinct().collect()]
        )
        day_batches = previous_days.filter(is_affected).select(
            "day", col("written_by").alias(BATCH_ID_COLUMN)
        )
        existing = self._times.batches(
            written_by
            for (written_by,) in day_batches.select(BATCH_ID_COLUMN)
            .distinct()
            .collect()
        )
        existing = (
            existing.filter(is_affected)
            .join(day_batches, ["day", BATCH_ID_COLUMN], "left_semi")
            .drop(BATCH_ID_COLUMN)
        )
        grouped = existing.unionByName(changes).groupBy(
            "order_status", "oldest_update", "day"
        )
        net_counts = grouped.agg(*sums("order_count")).filter("order_count > 0")
        self._times.write(net_counts.sortWithinPartitions("day"), batch_id)
        return is_affected


class HourlyUpdateStream(StreamingJob):
    """Counts deduplicated updates per event-time hour and status, split into on-time and late.

    `dropDuplicates` would send all duplicates of an update to one task. An aggregation combines
    them before the shuffle, and marks an update as new if its first and last batch times match.
    """

    def result(self) -> DataFrame:
        return self._counts.last_batch()

    @property
    def _counts(self) -> BatchPartitionedTable:
        return self._table(
            "order_updates_hourly",
            "hour_start timestamp_ntz, order_status string, on_time_count bigint, "
            "late_count bigint",
        )

    def _writer(self) -> DataStreamWriter:
        raw_updates = self._arrivals(ORDER_UPDATES).withColumn(
            "batch_time", current_timestamp()
        )
        updates = raw_updates.groupBy(
            "update_id",
            hour_start("updated_at").alias("hour_start"),
            coalesce("order_status", lit("unknown")).alias("order_status"),
            (hours_between("updated_at", "received_at") > LATE_THRESHOLD_HOURS).alias(
                "is_late"
            ),
        ).agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        return updates.writeStream.outputMode("update").foreachBatch(self._add)

    def _add(self, updates: DataFrame, batch_id: int) -> None:
        group_cols = ["hour_start", "order_status"]
        late_flag = col("is_late").cast("bigint")
        increments = updates.filter("is_new").select(
            *group_cols,
            (1 - late_flag).alias("on_time_count"),
            late_flag.alias("late_count"),
        )
        grouped = increments.unionByName(self._counts.batch(batch_id - 1)).groupBy(
            *group_cols
        )
        self._counts.write(grouped.agg(*sums("on_time_count", "late_count")), batch_id)


def _aggregate_status_counts(counts: DataFrame, *keys: str) -> DataFrame:
    oldest_update = F.min("oldest_update").alias("oldest_update")
    return counts.groupBy("order_status", *keys).agg(
        *sums("order_count"), oldest_update
    )
