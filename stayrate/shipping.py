"""Distribute this library to the executors for tasks that run its Python code."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import stayrate
from stayrate.sources.storage import join_path, new_run_folder, write_bytes

_ARCHIVE_NAME = "stayrate-library.zip"
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if not any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            archive_path = join_path(new_run_folder(spark, "library"), _ARCHIVE_NAME)
            sc.addPyFile(write_bytes(spark, archive_path, _zip_sources()))


def _zip_sources() -> bytes:
    package_dir = Path(stayrate.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
