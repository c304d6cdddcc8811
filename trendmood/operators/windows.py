"""Sliding-window sentiment averages and leaderboards per topic.

Averages are stored as a count `n` and a sum `total` until output, so that partial aggregates from
different tasks and batches can be merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.numbers import is_finite
from trendmood.functions.times import floor_time, timestamp_literal, shift_time
from trendmood.operators.ordering import rank_within_groups

WINDOW_KEY = ("window_start", "window_end", "title")


@dataclass(frozen=True)
class WindowConfig:
    """Half-open, epoch-aligned windows of `length` seconds that start every `slide` seconds."""

    length: int
    slide: int

    def __post_init__(self):
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "a window's length must be a positive multiple of its slide"
            )

    def of(self, time_col: Column | str) -> Column:
        return F.window(time_col, f"{self.length} seconds", f"{self.slide} seconds")

    def last_end(self, as_of: float) -> int:
        """Return the end of the latest closed window at `as_of`, both in epoch seconds."""
        return int(as_of // self.slide) * self.slide


LIVE_WINDOWS = WindowConfig(30, 10)


def topic_title() -> Column:
    """Return the `title` column with nulls replaced by an empty string."""
    return F.coalesce("title", F.lit("")).alias("title")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a non-null event time and a finite score, and fill null titles."""
    is_valid = F.isnotnull("scored_at") & is_finite(F.col("sentiment_score"))
    return scores.filter(is_valid).withColumn("title", topic_title())


def score_sum_aggs() -> list[Column]:
    """Return aggregates for the row count `n` and the `sentiment_score` sum `total`."""
    return [F.count("*").alias("n"), F.sum("sentiment_score").alias("total")]


def merge_sum_aggs() -> list[Column]:
    """Return aggregates that merge partial `n` and `total` values."""
    return [F.sum("n").alias("n"), F.sum("total").alias("total")]


def with_average(sums: DataFrame) -> DataFrame:
    """Replace `total` with `avg_score`."""
    average = F.col("total") / F.col("n")
    return sums.withColumn("total", average).withColumnRenamed("total", "avg_score")


def _aggregate_by_window(
    df: DataFrame, time_col: str, windows: WindowConfig, sums: list[Column]
) -> DataFrame:
    aggregated = df.groupBy(windows.of(time_col), topic_title()).agg(*sums)
    return aggregated.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *aggregated.columns[1:],
    )


def window_sums(
    scores: DataFrame,
    time_col: str,
    windows: WindowConfig = LIVE_WINDOWS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute `n`, `total` and any `extra` aggregates per window and title (batch or streaming)."""
    return _aggregate_by_window(scores, time_col, windows, [*score_sum_aggs(), *extra])


def period_sums(scores: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Compute `n` and `total` per title and tumbling window, keyed by `period_start`."""
    period = floor_time(time_col, seconds).alias("period_start")
    return scores.groupBy(topic_title(), period).agg(*score_sum_aggs())


def batch_window_sums(
    scores: DataFrame, time_col: str, windows: WindowConfig = LIVE_WINDOWS
) -> DataFrame:
    """Compute `window_sums` in batch, using panes to aggregate each row once, not once per window."""
    panes = period_sums(scores, time_col, windows.slide)
    return _aggregate_by_window(panes, "period_start", windows, merge_sum_aggs())


def add_window_sums(sums: DataFrame) -> DataFrame:
    """Merge partial aggregates that have the same window and title."""
    return sums.groupBy(*WINDOW_KEY).agg(*merge_sum_aggs())


def multi_resolution_sums(
    scores: DataFrame, time_col: str, resolutions: Sequence[WindowConfig]
) -> DataFrame:
    """Compute `window_sums` for several window sizes in a single scan, labelled by `length_s`."""
    panes = period_sums(
        scores, time_col, math.gcd(*(windows.slide for windows in resolutions))
    )
    results = (
        _aggregate_by_window(panes, "period_start", windows, merge_sum_aggs()).select(
            F.lit(windows.length).alias("length_s"), "*"
        )
        for windows in resolutions
    )
    return reduce(DataFrame.unionByName, results)


def filter_last_closed_window(
    averages: DataFrame, as_of: float, windows: WindowConfig = LIVE_WINDOWS
) -> DataFrame:
    """Return the rows of the latest closed window at `as_of`, or no rows if it had no data."""
    return averages.filter(
        F.col("window_end") == timestamp_literal(windows.last_end(as_of))
    )


def build_leaderboard(averages: DataFrame) -> DataFrame:
    """Add each title's `position` in its window, by descending average and then by title.

    Averages are rounded to nine decimals so that summation order does not affect the ranking.
    """
    return rank_within_groups(
        averages, "window_start", [F.round("avg_score", 9).desc(), "title"]
    )


def with_previous_position(
    ranked: DataFrame, windows: WindowConfig = LIVE_WINDOWS
) -> DataFrame:
    """Add `prev_position`, the title's rank one slide earlier, or null if it was unranked."""
    previous_ranks = ranked.select(
        shift_time("window_start", windows.slide).alias("window_start"),
        "title",
        F.col("position").alias("prev_position"),
    )
    joined = ranked.join(previous_ranks, ["window_start", "title"], "left")
    return joined.select(*ranked.columns, "prev_position")
