"""Shared storage utilities: the scratch directory, checkpointing and commit markers.

All I/O goes through the Hadoop FileSystem API, so a location may be any URI that the
cluster can reach. This module never deletes data.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = TypeVar("Rows", DataFrame, RDD)

_COMMIT_MARKER = "_SUCCESS"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayrate-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a run under the scratch directory."""
    return join_path(get_scratch_root(spark), f"{name}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the scratch directory if it is not already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory so it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: Rows) -> Iterator[Rows]:
    """Cache a DataFrame or RDD for the duration of a ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto a directory."""
    return posixpath.join(directory, *parts)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """The names of what a folder holds; none if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return [entry.getPath().getName() for entry in entries]


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return ``path, length, modified`` for each file Spark would read, without opening any."""
    files_df = spark.read.format("binaryFile").load(location)
    return files_df.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified")
    )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a hash of file metadata that changes when a file is added, modified or removed."""
    return (
        list_files(spark, location).agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0]
        or "none"
    )


def estimate_max_blocks(spark: SparkSession, location: str) -> int:
    """Return an upper bound on the number of input splits in a scan of the location."""
    num_files, total_bytes = (
        list_files(spark, location).agg(F.count("*"), F.sum("length")).first()
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return num_files + max(
        (total_bytes or 0) // split_bytes, spark.sparkContext.defaultParallelism
    )


def require_safe_overwrite(
    spark: SparkSession, directory: str, partition_by: str = ""
) -> None:
    """Raise if a directory contains non-table files, so a mistyped path cannot destroy them."""
    fs, path = _get_fs_and_path(spark, directory)
    if fs.exists(path):
        data_prefix = f"{partition_by}=" if partition_by else "part-"
        table_files = fs.globStatus(path.suffix(f"/{{{data_prefix},_,.}}*"))
        if len(table_files) < len(fs.listStatus(path)):
            raise FileExistsError(
                f"{directory} holds more than a table's files; it is not replaced"
            )


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has a commit marker, meaning it is fully written."""
    return exists(spark, join_path(directory, _COMMIT_MARKER))


def mark_committed(spark: SparkSession, directory: str) -> None:
    """Write the commit marker for a directory that was populated in several steps."""
    write_text(spark, join_path(directory, _COMMIT_MARKER), "")


def list_committed_numbers(
    spark: SparkSession, directory: str, prefix: str
) -> list[int]:
    """Return N for each committed subdirectory named ``<prefix>N``, in ascending order."""
    fs, pattern = _get_fs_and_path(
        spark, join_path(directory, f"{prefix}*", _COMMIT_MARKER)
    )
    markers = fs.globStatus(pattern) or []
    names = (marker.getPath().getParent().getName() for marker in markers)
    return sorted(int(name.removeprefix(prefix)) for name in names)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small file and return its fully qualified URI."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(path).toString()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, such as a marker or a manifest."""
    write_bytes(spark, location, text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a text file written by ``write_text``."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
