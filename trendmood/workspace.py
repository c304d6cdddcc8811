"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

Unlike cached blocks they outlive lost executors, and the optimizer knows their real size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trendmood.sources import files

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _run_folders:
        folder = files.create_unique_folder(spark, shared_folder, "trendmood")
        folder.remove_at_exit()
        _run_folders[shared_folder] = folder.path
    return _run_folders[shared_folder]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope exits."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{files.unique_name(label)}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the block on exit, e.g. after each micro-batch."""
    folder = files.create_unique_folder(spark, _get_run_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()
