"""Order change feed processing: validation, deduplication and status history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from marketmill.cleaning.cleaners import clean
from marketmill.datasets import ORDER_UPDATES
from marketmill.operators.dedup import keep_last
from marketmill.operators.ordering import (
    ChunkedWindow,
    PlainWindow,
    balanced_window,
    chunked_window,
)
from marketmill.operators.rules import with_broken_rules
from marketmill.sources.tables import read_table

# An order's updates are sequenced by these columns, regardless of arrival time.
VERSION_COLUMNS = ("updated_at", "update_id")


def version_struct() -> Column:
    return struct(*VERSION_COLUMNS)


def split_updates(raw_updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid update per order, and the invalid updates with their broken_rules."""
    validated = with_broken_rules(
        clean(ORDER_UPDATES, raw_updates), ORDER_UPDATES.rules
    )
    is_valid = col("broken_rules") == ""
    valid = validated.filter(is_valid).drop("broken_rules", "received_at")
    return keep_last(valid, ["order_id"], version_struct()), validated.filter(~is_valid)


def filter_newer_updates(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the rows of `latest` that are newer than every version of their order in `applied`.

    The inner join can broadcast a small batch, so `applied` is scanned but not shuffled.
    """
    versions = applied.filter(col("update_id").isNotNull())
    versions = versions.select("order_id", version_struct().alias("applied"))
    stale = versions.join(latest, "order_id").filter(col("applied") >= version_struct())
    return latest.join(stale.select("order_id"), "order_id", "left_anti")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an SCD Type 2 history with a version number and validity period per status change."""
    return build_status_history(read_table(spark, data_dir, ORDER_UPDATES))


def build_status_history(updates: DataFrame) -> DataFrame:
    """Collapse each order's consecutive updates with the same status into one version.

    No deduplication is needed: a redelivered update sorts next to its original, so it never
    counts as a status change.
    """
    statuses = updates.select("order_id", "order_status", *VERSION_COLUMNS)
    statuses = statuses.filter(col("order_status").isNotNull())
    update_window = balanced_window(statuses, ["order_id"], VERSION_COLUMNS)
    status_changed = ~update_window.lag("order_status").eqNullSafe(col("order_status"))
    changes = update_window.select(
        *statuses.columns, status_changed.alias("starts_run")
    ).filter("starts_run")
    # The status changes can only be skewed if the updates were.
    window_factory = (
        chunked_window if isinstance(update_window, ChunkedWindow) else PlainWindow
    )
    change_window = window_factory(changes, ["order_id"], VERSION_COLUMNS)
    valid_to = change_window.lead("updated_at")
    return change_window.select(
        "order_id",
        change_window.row_number().cast("int").alias("version"),
        "order_status",
        col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
