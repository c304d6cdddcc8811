"""CSV snapshots of window averages, in the current and legacy formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.sources.outputs import OutputFolder
from trendmood.sources.tables import is_parquet_path, read_path

_SCHEMA = "window_start timestamp, window_end timestamp, title string, avg_score double"
# Escape quotes by doubling them (RFC 4180), and preserve whitespace and line breaks in fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_snapshot(averages: DataFrame, folder: OutputFolder) -> None:
    """Publish `averages` as the folder's current snapshot, even if it is empty."""
    snapshot_df = averages.select("window_start", "window_end", "title", "avg_score")
    folder.publish(snapshot_df.write.options(**_CSV_OPTIONS, quoteAll=True).csv)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of an output folder."""
    reader = spark.read.schema(_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(OutputFolder(spark, path).current()).fillna({"title": ""})


def read_legacy_files(spark: SparkSession, path: str) -> DataFrame:
    """Read legacy snapshots as `file_id`, `written_at` and `csv_text`, one row per file.

    `path` is either a `.parquet` table with these columns or the location of the raw CSV files, in
    which case each file's path is used as its `file_id`.
    """
    if is_parquet_path(path):
        return read_path(spark, path, "snapshot_files")
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("csv_text"),
    )
