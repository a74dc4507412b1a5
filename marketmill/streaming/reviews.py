"""Deduplicate a stream of reviews whose records may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from marketmill.cleaning.cleaners import fill_null_comments, deduplicate_reviews
from marketmill.datasets import ORDER_REVIEWS
from marketmill.streaming.batch_folders import BatchPartitionedTable
from marketmill.streaming.job import StreamingJob


class ReviewStream(StreamingJob):
    """Keeps each review's first record in file order and counts its occurrences in `copies`.

    `dropDuplicates` would keep the first record to arrive. An aggregation lets a late-arriving
    record from earlier in the file replace it.
    """

    def result(self) -> DataFrame:
        return self._reviews.latest(["review_id"])

    def compact(self) -> None:
        self._reviews.compact(["review_id"])

    @property
    def _reviews(self) -> BatchPartitionedTable:
        return self._table("reviews", f"{ORDER_REVIEWS.stored_schema}, copies bigint")

    def _writer(self) -> DataStreamWriter:
        deduplicated = deduplicate_reviews(
            self._arrivals(ORDER_REVIEWS), (), count("*").alias("copies")
        )
        writer = fill_null_comments(deduplicated).writeStream
        return writer.outputMode("update").foreachBatch(self._reviews.write)
