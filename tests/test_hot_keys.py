"""Test that operators return exact results and keep tasks balanced under key skew."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    dense_rank,
    desc,
    expr,
    lag,
    lead,
    median,
    percentile,
    spark_partition_id,
)

from marketmill.marketplace import Marketplace
from marketmill.operators.dedup import keep_first, keep_top
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import ChunkedWindow, balanced_window, chunked_window
from marketmill.operators.quantiles import (
    compute_column_medians,
    group_distribution,
    mean,
    quantile,
)
from marketmill.star.build import build_fact
from marketmill.workspace import materialize
from tests.comparison import assert_same_rows
from tests.helpers import get_final_plan, settings

pytestmark = pytest.mark.usefixtures("many_partitions")

# Spark's AQE size thresholds, scaled down from hundreds of megabytes to suit the test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_skewed_df(spark, count):
    """Build a DataFrame in which about half the rows have key 0 and one group has a null key."""
    return spark.range(count, numPartitions=8).selectExpr(
        "id",
        "if(pmod(hash(id), 2) = 0, 0, nullif(pmod(hash(id, 1), 40), 7)) AS key",
        "double(pmod(hash(id, 2), 50) - 10) AS value",
    )


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "count, group", [(0, ["key"]), (20, []), (30, ["key"]), (3000, ["key"])]
)
def test_chunked_window_matches_native_window(spark, count, group):
    """Small row counts make a window frame span several chunks."""
    df = make_skewed_df(spark, count)
    chunked = chunked_window(df, group, [desc("value"), "id"])
    sums = chunked.sums(col("value"))
    result = chunked.select(
        "id",
        sums.running,
        sums.total,
        chunked.row_number(),
        chunked.moving_average("value", 14),
        chunked.lag("id", 2),
        chunked.lead("id", 5),
    )
    native_window = Window.partitionBy(*group).orderBy(desc("value"), "id")
    expected = df.select(
        "id",
        F.sum("value").over(native_window),
        F.sum("value").over(Window.partitionBy(*group)),
        F.row_number().over(native_window),
        avg("value").over(native_window.rowsBetween(-13, 0)),
        lag("id", 2).over(native_window),
        lead("id", 5).over(native_window),
    )
    assert_same_rows(result, expected.collect())


def test_dense_rank_spans_chunks_and_preserves_row_order(spark):
    df = make_skewed_df(spark, 3000).dropna()
    chunked = chunked_window(df, ["key"], ["id"])
    result = chunked.select("key", "id", chunked.dense_rank_descending("value"))
    rank = dense_rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert result.collect() == sorted(df.select("key", "id", rank).collect())


def test_duplicate_rows_are_distributed_across_chunks(spark):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "'same' AS key", "1 AS value"
    )
    chunked = chunked_window(materialize(duplicates_df), ["key"], ["value"])
    numbered_df = chunked.select(chunked.row_number().alias("place"))
    assert [row.place for row in numbered_df.collect()] == list(range(1, 4001))
    assert max_partition_fraction(numbered_df) <= 0.25


def test_quantiles_are_exact(spark):
    df = make_skewed_df(spark, 3000).withColumn(
        "value", expr("if(key = 3, null, sin(id))")
    )
    result = group_distribution(df, ["key"], "value").agg(
        quantile("value", 0.5), quantile("value", 0.9), mean("value")
    )
    native_aggs = median("value"), percentile("value", 0.9), avg("value")
    assert_same_rows(result, df.groupBy("key").agg(*native_aggs).collect())


@pytest.mark.parametrize("few_values", [3, 1000])
@pytest.mark.parametrize("count", [100, 101])
def test_column_medians_are_exact_regardless_of_cardinality(spark, count, few_values):
    df = make_skewed_df(spark, count).selectExpr(
        "value", "sin(id) AS wave", "double(null) AS void"
    )
    values, sine_values, _ = zip(*df.collect(), strict=True)
    expected = {"value": np.median(values), "wave": np.median(sine_values)}
    assert compute_column_medians(df, df.columns, few_values) == pytest.approx(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_uses_skew_join_with_aggregated_lookup_table(spark, how):
    df = make_skewed_df(spark, 20_000)
    lookup_df = spark.range(20).selectExpr("int(id) AS key").groupBy("key").count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = lookup_join(df, lookup_df, "key", how)
        assert "skew=true" in get_final_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how).collect())


def test_build_fact_distributes_skewed_order_across_partitions(spark, shop_dir):
    marketplace = Marketplace(spark, shop_dir)
    items = make_skewed_df(spark, 20_000).selectExpr(
        "if(key = 0, 'o1', string(id)) AS order_id",
        *(f"id AS {name}" for name in ("order_item_id", "product_id", "seller_id")),
        *(f"value AS {name}" for name in ("price", "freight_value")),
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        fact_df = build_fact(items, marketplace.orders(), marketplace.payments())
        rows = fact_df.withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in rows)
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 2_500


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_deduplication_reduces_rows_before_shuffle(spark):
    df = make_skewed_df(spark, 1000)
    first_df = keep_first(df, ["key"], "id")
    top_df = keep_top(df, ["key"], [asc("id")], 1)
    assert "partial_min_by" in get_final_plan(first_df)
    assert "Partial" in get_final_plan(top_df)
    assert_same_rows(first_df, top_df.drop("place").collect())


def test_balanced_window_is_chunked_only_for_skewed_input(spark):
    df = make_skewed_df(spark, 3000).dropna()
    for input_df, is_skewed in ((df, True), (df.filter("key <> 0"), False)):
        window = balanced_window(input_df, ["key"], ["id"])
        assert isinstance(window, ChunkedWindow) == is_skewed
        result = window.select("key", "id", window.row_number())
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
        assert result.collect() == sorted(
            input_df.select("key", "id", row_number).collect()
        )
