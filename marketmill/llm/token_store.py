"""Store token ids in ORC files, sorted by ascending `doc_id`.

`<store_dir>/tokens` holds one file, or *shard*, per `doc_id` range. ORC run-length encodes the
integers and keeps a row index with statistics and a Bloom filter on `doc_id`, so stripes are read
in parallel and document lookups skip irrelevant files, stripes and row groups.
`<store_dir>/shards` holds each shard's offset in the global token stream. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from marketmill.llm.tokenizing import ByteTokenizer
from marketmill.llm.workers import (
    iter_bounded_slices,
    flatten_with_offsets,
    map_batches,
)

STRIPE_BYTES = 32 << 20
ROW_INDEX_STRIDE = 1_000

_TOKENS_SCHEMA = "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start bigint"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer: ByteTokenizer,
    end_id: int = 0,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each full `text`, append `end_id` and write the ids to an unused `store_dir`.

    A null or empty text is stored as `end_id` alone. Null document ids sort first, and rows with
    duplicate ids are all stored, ordered by text. Other columns are dropped. An empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    # Sort before tokenizing so that the range partitioner's sampling pass does not tokenize.
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    tokens = map_batches(
        sorted_docs,
        lambda batches: _encode_shard(batches, tokenizer_bc.value, end_id),
        _TOKENS_SCHEMA,
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens.write.options(**orc_options).orc(f"{store_dir}/tokens")
    _compute_shard_offsets(_read_tokens(spark, store_dir)).write.orc(
        f"{store_dir}/shards"
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read doc_id, start (the global token offset), n_tokens and token_ids without a shuffle.

    Filters on `doc_id` are pushed down to the ORC indexes. Only one row per shard is broadcast.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{store_dir}/shards")
    start = col("shard_start") + col("start_in_shard")
    tokens = _read_tokens(spark, store_dir).join(broadcast(shards), "shard")
    return tokens.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def _read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{store_dir}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            ids, offsets = flatten_with_offsets(
                tokenizer.encode(batch["text"][row_slice])
            )
            ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": batch["shard"][row_slice],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)


def _compute_shard_offsets(tokens: DataFrame) -> DataFrame:
    """Compute each shard's start offset. The unpartitioned window has only one row per shard."""
    sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return sizes.select("shard", (running_total - col("n_tokens")).alias("shard_start"))
