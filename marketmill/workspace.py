"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing here lives only on an executor, so a job survives losing any of them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.session import is_local_mode
from marketmill.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's default codec, Snappy, barely compresses the random ids that dominate scratch tables.
SCRATCH_CODEC = "zstd"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return `output_folder` if given, otherwise a new path under the shared directory."""
    return output_folder or new_scratch_path(spark, "output")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    Besides truncating the lineage, Parquet enables column pruning downstream and gives the
    planner accurate size statistics, so the table is broadcast only if it really is small.
    Each call writes to a new path. The table is deleted when the enclosing `scratch_scope` exits
    or, outside a scope, when the application exits.
    """
    scratch_df, _ = _write_scratch_table(rows, partition_by)
    return scratch_df


def run_checkpointed_steps(
    rows: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    until: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    """Apply `steps` in order, materializing each result and stopping early once `until` is true.

    After each write, the previous result and the step's scratch tables are deleted, so storage
    does not grow with the number of iterations. The final result is cleaned up as in `materialize`.
    """
    spark = rows.sparkSession
    outer_context = copy_context()
    previous_folder = None
    for step in steps:
        if until and until(rows):
            break
        with scratch_scope(spark):
            rows, folder = outer_context.run(_write_scratch_table, step(rows))
        if previous_folder:
            fs, path = filesystem.locate(spark, previous_folder)
            fs.delete(path, True)
        previous_folder = folder
    return rows


def _write_scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    """Write a new scratch table and return a DataFrame over it, along with its path."""
    spark = rows.sparkSession
    scope_folder = _scope_folder.get()
    folder = (
        f"{scope_folder}/{uuid.uuid4().hex}"
        if scope_folder
        else new_scratch_path(spark, "scratch")
    )
    rows.write.partitionBy(*partition_by).parquet(folder, compression=SCRATCH_CODEC)
    if not scope_folder:
        fs, path = filesystem.locate(spark, folder)
        fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder), folder


def checkpoint_in_order(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves row order."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit; DataFrames reading them must not outlive it."""
    folder = new_scratch_path(spark, "scratch")
    fs, path = filesystem.locate(spark, folder)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(path, True)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a small number of Python rows, such as job results."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
