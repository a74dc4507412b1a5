"""Flag sellers who missed a shipping deadline, using the item and order update streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from marketmill.datasets import ORDER_ITEMS, ORDER_UPDATES
from marketmill.functions.times import from_micros, hours_between, to_micros
from marketmill.streaming.batch_folders import BatchPartitionedTable
from marketmill.streaming.job import StreamingJob
from marketmill.streaming.state import OrderState

_SHIPMENT_KEY = ["order_id", "seller_id"]


class LateHandoverStream(StreamingJob):
    """Matches order items with order updates, regardless of arrival order.

    A stream-stream join would retain every row of both sides indefinitely and pair each item with
    each update. Instead, the state holds only each order's earliest `shipped` update and earliest
    deadline per seller. Each batch re-evaluates the orders whose state changed, which also
    retracts flags that no longer apply, without reading previous output.
    """

    def result(self) -> DataFrame:
        return self._verdicts.latest(_SHIPMENT_KEY).filter(col("hours_late") > 0)

    def compact(self) -> None:
        self._verdicts.compact(_SHIPMENT_KEY)

    @property
    def _verdicts(self) -> BatchPartitionedTable:
        return self._table(
            "handovers",
            "order_id string, seller_id string, deadline timestamp_ntz, "
            "shipped_at timestamp_ntz, hours_late double",
        )

    def _writer(self) -> DataStreamWriter:
        items = self._arrivals(ORDER_ITEMS)
        updates = self._arrivals(ORDER_UPDATES)
        deadlines = items.select(
            *_SHIPMENT_KEY, lit(True), to_micros("shipping_limit_date")
        )
        shipped = updates.filter(col("order_status") == "shipped")
        shipped = shipped.select(
            "order_id", lit(""), lit(False), to_micros("updated_at")
        )
        events = (
            deadlines.union(shipped)
            .toDF(*_SHIPMENT_KEY, "is_deadline", "micros")
            .dropna()
        )
        changes = OrderState([*_SHIPMENT_KEY, "is_deadline"], ["micros"], min).changes(
            events
        )
        return changes.writeStream.outputMode("update").foreachBatch(self._judge)

    def _judge(self, changes: DataFrame, batch_id: int) -> None:
        shipped_micros = F.min(when(~col("is_deadline"), col("micros")))
        timestamp_cols = {
            "deadline": from_micros("micros"),
            "shipped_at": from_micros(
                shipped_micros.over(Window.partitionBy("order_id"))
            ),
        }
        current_state = changes.filter("sign > 0").withColumns(timestamp_cols)
        handovers = current_state.filter(
            "is_deadline AND shipped_at IS NOT NULL"
        ).select(
            *_SHIPMENT_KEY,
            *timestamp_cols,
            hours_between(*timestamp_cols).alias("hours_late"),
        )
        self._verdicts.write(handovers, batch_id)
