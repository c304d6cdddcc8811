"""Alerts for topics that turn negative, emitted once per onset, not once per overlapping window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.functions.times import timestamp_literal, shift_time
from trendmood.operators.lookup import prefilter_history
from trendmood.operators.ordering import top_n_per_group
from trendmood.operators.windows import (
    LIVE_WINDOWS,
    WINDOW_KEY,
    add_window_sums,
    batch_window_sums,
    filter_valid_scores,
    with_average,
)
from trendmood.sources.store import Transaction, Store, Table
from trendmood.sources.tables import stream_table
from trendmood.streaming.batches import start_store_updates, await_queries
from trendmood.streaming.consumer import WINDOW_SUMS_TABLE
from trendmood.workspace import materialize, scratch_path

NEGATIVE_THRESHOLD = 0.3
MIN_SCORES = 5

_ALERT_KEY = ["window_start", "title"]


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return top_n_per_group(rows, _ALERT_KEY, [F.desc("revision")], 1).drop("position")


# A revision with null `n` and `avg_score` is a tombstone that retracts the alert.
_ALERTS_TABLE = Table(
    "alerts",
    "window_start timestamp, window_end timestamp, title string, n bigint, avg_score double, "
    "revision bigint",
    WINDOW_SUMS_TABLE.part,
    _get_latest_revisions,
)


def detect_negative_onsets(
    averages: DataFrame, below: float, min_scores: int
) -> DataFrame:
    """Return the negative windows whose title was not already negative one slide earlier."""
    negative_df = averages.filter(
        (F.col("n") >= min_scores) & (F.round("avg_score", 9) < below)
    )
    next_start = shift_time("window_start", LIVE_WINDOWS.slide).alias("window_start")
    return negative_df.join(negative_df.select(next_start, "title"), _ALERT_KEY, "anti")


def _shift_windows(windows: DataFrame, *slide_offsets: int) -> DataFrame:
    starts = F.array(
        *(shift_time("window_start", n * LIVE_WINDOWS.slide) for n in slide_offsets)
    )
    return windows.select(F.explode(starts).alias("window_start"), "title")


def _read_stored_window_sums(txn: Transaction, window_keys: DataFrame) -> DataFrame:
    """Read the stored sums for `window_keys`, pruning the scan by time range and key."""
    start_seconds = F.unix_seconds("window_start")
    min_start, max_start = window_keys.agg(
        F.min(start_seconds), F.max(start_seconds)
    ).first()
    in_range = F.col("window_start").between(
        timestamp_literal(min_start), timestamp_literal(max_start)
    )
    return prefilter_history(
        txn.read_beside(WINDOW_SUMS_TABLE, window_keys).filter(in_range),
        window_keys,
        _ALERT_KEY,
    )


def start_alerts(
    scores: DataFrame,
    folder: str,
    interval: str | None = None,
    below: float = NEGATIVE_THRESHOLD,
    min_scores: int = MIN_SCORES,
) -> StreamingQuery:
    """Maintain a table of alerts, updating or retracting them as late scores arrive.

    Each batch revises alerts only for the windows it changes and those one slide later.
    """

    def update_alerts(txn: Transaction, batch_df: DataFrame, _: str) -> None:
        batch_sums = materialize(
            batch_window_sums(filter_valid_scores(batch_df), "scored_at"), "sums"
        )
        stored_sums = materialize(
            _read_stored_window_sums(txn, _shift_windows(batch_sums, -1, 0, 1)),
            "known-sums",
        )
        txn.append(WINDOW_SUMS_TABLE, batch_sums)
        old_alerts, new_alerts = (
            detect_negative_onsets(with_average(sums), below, min_scores)
            for sums in (
                stored_sums,
                add_window_sums(stored_sums.unionByName(batch_sums)),
            )
        )
        all_alerts = new_alerts.join(
            old_alerts.select(*WINDOW_KEY), list(WINDOW_KEY), "full"
        )
        revised_alerts = all_alerts.join(
            _shift_windows(batch_sums, 0, 1), _ALERT_KEY, "semi"
        )
        txn.append(
            _ALERTS_TABLE, revised_alerts.withColumn("revision", F.lit(txn.number))
        )

    return start_store_updates(
        scores, Store(scores.sparkSession, folder), update_alerts, interval
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active alerts, each with its window, title, `n` and `avg_score`."""
    return (
        Store(spark, folder)
        .latest()
        .read(_ALERTS_TABLE)
        .filter(F.isnotnull("n"))
        .drop("revision")
    )


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scores and return the alerts that are still active at the end."""
    folder = scratch_path(spark, "alerts")
    await_queries(start_alerts(stream_table(spark, data_dir, "scores"), folder))
    return read_alerts(spark, folder)
