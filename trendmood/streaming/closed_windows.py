"""Final window averages, using a watermark that bounds state but drops very late scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.windows import (
    LIVE_WINDOWS,
    WindowConfig,
    filter_valid_scores,
    window_sums,
    with_average,
)
from trendmood.sources import files
from trendmood.sources.tables import split_into_batches, read_table, stream_path
from trendmood.streaming.batches import create_stream_writer, await_queries
from trendmood.workspace import scratch_path

WATERMARK_DELAY = "30 seconds"

_CLOSED_WINDOWS_SCHEMA = "window_start timestamp, window_end timestamp, title string, n bigint, avg_score double"


def start_closed_windows(
    spark: SparkSession,
    scores_path: str,
    folder: str,
    interval: str | None = None,
    watermark_delay: str = WATERMARK_DELAY,
    window_config: WindowConfig = LIVE_WINDOWS,
) -> StreamingQuery:
    """Append each window's averages once the watermark passes its end, then evict its state.

    Each batch reads all available files, and the watermark advances only between batches. A score
    can therefore be late only relative to an earlier batch, regardless of the backlog size.
    """
    scores = stream_path(spark, scores_path, "scores", whole_backlog=True)
    watermarked_df = filter_valid_scores(scores).withWatermark(
        "scored_at", watermark_delay
    )
    averages = with_average(window_sums(watermarked_df, "scored_at", window_config))
    return create_stream_writer(averages, folder, interval).start(
        f"{folder}/windows", "parquet", "append"
    )


def read_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the windows that have closed so far, with each title's `n` and `avg_score`."""
    return spark.read.schema(_CLOSED_WINDOWS_SCHEMA).parquet(f"{folder}/windows")


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scores in arrival order and return the windows that have closed."""
    input_dir = scratch_path(spark, "arrivals")
    folder = scratch_path(spark, "closed-windows")
    batches = split_into_batches(read_table(spark, data_dir, "scores"), "arrived_at")
    for batch_index, batch_df in enumerate(batches):
        files.publish(spark, input_dir, str(batch_index), batch_df.write.parquet)
        await_queries(start_closed_windows(spark, input_dir, folder))
    return read_closed_windows(spark, folder)
