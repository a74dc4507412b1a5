"""Distribute this package to executors for the few jobs that run its Python code in tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from marketmill.sources import filesystem
from marketmill.workspace import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent
_ARCHIVE_NAME = "marketmill-tasks.zip"
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package to shared storage and make it importable on executors, once per application."""
    with _shipping_lock:
        already_shipped = any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it is in an archive spark-submit already distributed.
        if already_shipped or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = filesystem.qualify_path(
            spark, f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        )
        fs, hadoop_path = filesystem.locate(spark, path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        fs.deleteOnExit(hadoop_path.getParent())
        spark.sparkContext.addPyFile(path)
