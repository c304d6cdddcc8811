"""Chart job and CSV import/export of window averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators.charts import (
    explode_chart_bars,
    build_file_charts,
    get_latest_averages,
    parse_snapshots,
    parse_timed_snapshots,
    build_window_charts,
)
from trendmood.operators.windows import (
    batch_window_sums,
    filter_valid_scores,
    with_average,
)
from trendmood.plans import inputs
from trendmood.sources.outputs import OutputFolder, write_result
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.snapshots import read_legacy_files, read_snapshot, write_snapshot
from trendmood.sources.tables import read_table, repartition_small_scan, table_path
from trendmood.workspace import materialize, scratch_path

LEGACY_ZONE = "+08:00"


def read_legacy_snapshots(
    spark: SparkSession, path: str, quarantine: Quarantine = DROP_INVALID
) -> DataFrame:
    """Read the valid records of legacy CSV snapshots from files or a table of files."""
    records = parse_snapshots(repartition_small_scan(read_legacy_files(spark, path)))
    valid_records = quarantine.screen(records, "snapshot_records")
    return valid_records.select("file_id", "row_no", "written_at", "title", "avg_score")


def chart_legacy_snapshots(
    spark: SparkSession,
    snapshot_path: str,
    output_path: str,
    quarantine: Quarantine = DROP_INVALID,
) -> DataFrame:
    """Publish and return the bar chart series of each legacy snapshot."""
    averages = read_legacy_snapshots(spark, snapshot_path, quarantine)
    return write_result(build_file_charts(averages), output_path)


def chart_current_snapshot(
    spark: SparkSession, snapshot_path: str, output_path: str
) -> DataFrame:
    """Publish and return the bar chart series of the latest snapshot written by a consumer."""
    return write_result(
        build_window_charts(read_snapshot(spark, snapshot_path)), output_path
    )


def export_averages(scores: DataFrame, output_path: str) -> None:
    """Publish all window averages as the current CSV snapshot of an output folder."""
    sums = batch_window_sums(filter_valid_scores(scores), "scored_at")
    write_snapshot(with_average(sums), OutputFolder(scores.sparkSession, output_path))


def import_history(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    zone: str = LEGACY_ZONE,
    quarantine: Quarantine = DROP_INVALID,
) -> DataFrame:
    """Merge legacy snapshots, written in the time zone `zone`, into one history of averages.

    Keeps the latest record per window and title. The history is published as the current CSV
    snapshot of the output folder and returned with each row's `file_id` and `n_records`.
    """
    records = parse_timed_snapshots(
        repartition_small_scan(read_legacy_files(spark, archive_path)), zone
    )
    history = materialize(
        get_latest_averages(quarantine.screen(records, "history_records")), "history"
    )
    write_snapshot(history, OutputFolder(spark, output_path))
    return history


def snapshot_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy snapshot archive and return its history of averages."""
    archive_path = table_path(data_dir, "snapshot_files")
    output_path = scratch_path(spark, "history")
    return import_history(
        spark, archive_path, output_path, quarantine=Quarantine.in_scratch(spark)
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy CSV snapshot archive as typed rows."""
    archive_path = table_path(data_dir, "snapshot_files")
    return read_legacy_snapshots(spark, archive_path, Quarantine.in_scratch(spark))


def snapshot_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job on the archive and return each chart's bars, highest first."""
    series = chart_legacy_snapshots(
        spark,
        snapshot_path=table_path(data_dir, "snapshot_files"),
        output_path=scratch_path(spark, "charts"),
        quarantine=Quarantine.in_scratch(spark),
    )
    return explode_chart_bars(series)


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all window averages as CSV and read them back."""
    path = scratch_path(spark, "export")
    export_averages(read_table(spark, data_dir, "scores"), path)
    return read_snapshot(spark, path)


def window_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical window's bar chart as two JSON arrays, for dashboard replay."""
    sums = batch_window_sums(inputs.scores(spark, data_dir), "scored_at")
    series = build_window_charts(with_average(sums))
    return series.withColumns(
        {name: F.to_json(name) for name in ("titles", "score_texts")}
    )
