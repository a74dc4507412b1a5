"""Manifests that distinguish complete outputs from partial or stale ones.

A manifest is stored in the output directory, so overwriting the directory deletes it. The new
manifest is written only after Spark has committed every file.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from marketmill import __version__
from marketmill.sources import filesystem

# Spark and most other readers skip names that start with an underscore.
_MANIFEST_FILE = "_RECEIPT"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at `path` is added, removed or rewritten.

    The hash covers file paths, sizes and modification times; no file is opened.
    """
    files = spark.read.format("binaryFile").load(path)
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def write_manifest(
    spark: SparkSession, output_dir: str, fingerprints: Sequence[str], row_count: int
) -> None:
    """Mark `output_dir` as complete, recording its input fingerprints and row count."""
    manifest = {"made_from": [__version__, *fingerprints], "row_count": row_count}
    filesystem.write_text(spark, f"{output_dir}/{_MANIFEST_FILE}", json.dumps(manifest))


def read_manifest_row_count(
    spark: SparkSession, output_dir: str, fingerprints: Sequence[str]
) -> int | None:
    """Return the recorded row count if the library version and inputs match, else None."""
    try:
        manifest = json.loads(
            filesystem.read_text(spark, f"{output_dir}/{_MANIFEST_FILE}")
        )
    except json.JSONDecodeError:
        return None
    return (
        manifest["row_count"]
        if manifest["made_from"] == [__version__, *fingerprints]
        else None
    )
