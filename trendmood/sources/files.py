"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

RETENTION_SETTING = "spark.trendmood.retentionSeconds"

_DEFAULT_RETENTION_SECONDS = 3600


def retention_seconds(spark: SparkSession) -> float:
    """Return how long a job retains superseded files so that in-flight reads can finish."""
    return float(spark.conf.get(RETENTION_SETTING, str(_DEFAULT_RETENTION_SECONDS)))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as "{a,b}" in one Py4J call instead of making three calls per name.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    names = (
        f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:] if len(paths) else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries in a folder, including hidden ones."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class OwnedPath:
    """A file or folder created by this run. The library never deletes any other path.

    Instances are returned by `create_unique_folder` and `publish`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._location = _resolve_hadoop_path(spark, path)
        self.path = path

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> OwnedPath:
    """Create an empty folder with a unique name."""
    path = f"{parent}/{unique_name(prefix)}"
    make_folder(spark, path)
    return OwnedPath(spark, path)


def publish(
    spark: SparkSession, parent: str, name: str, write_fn: Callable[[str], None]
) -> OwnedPath:
    """Publish output atomically by calling `write_fn` on a hidden staging path and renaming it.

    Never overwrites an existing path. Like Spark checkpoints, this requires an atomic rename.
    """
    staging_path = f"{parent}/{unique_name('_pending')}"
    path = f"{parent}/{name}"
    fs, source = _resolve_hadoop_path(spark, staging_path)
    _, target = _resolve_hadoop_path(spark, path)
    try:
        write_fn(staging_path)
        if fs.exists(target):
            raise FileExistsError(f"another writer has published {path}")
        if not fs.rename(source, target):
            raise OSError(f"could not rename {staging_path} to {path}")
    except Exception:
        OwnedPath(spark, staging_path).remove()
        raise
    return OwnedPath(spark, path)
