"""Trend aggregations over the score feed, as returned by `filter_valid_scores`.

Rows are always pre-aggregated per period before any per-title sort. This limits skew: a title's
partition size is bounded by the number of periods, regardless of its popularity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmood.functions.times import DAY, HOUR, MICROS_PER_SECOND, floor_time, utc_date
from trendmood.operators.ordering import running_max, top_n_per_group
from trendmood.operators.windows import (
    merge_sum_aggs,
    period_sums,
    score_sum_aggs,
    with_average,
)

CRAWL_PERIOD = 600
ALLOWED_LATENESS_SECONDS = (0, 10, 30, 60, 600, 3600)


def rollup(scores: DataFrame) -> DataFrame:
    """Return counts and mean, min and max scores per title-hour, title-day, title and overall."""
    score = F.col("sentiment_score")
    hourly = scores.groupBy("title", floor_time("scored_at", HOUR).alias("hour")).agg(
        *score_sum_aggs(),
        F.count_if(score > 0.5).alias("n_positive"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )
    level = F.get(F.lit(["hour", "day", "title", "all"]), F.bit_count(F.grouping_id()))
    rolled_up = (
        hourly.withColumn("day", floor_time("hour", DAY))
        .rollup("title", "day", "hour")
        .agg(
            level.alias("level"),
            *merge_sum_aggs(),
            F.sum("n_positive").alias("n_positive"),
            F.min("min_score").alias("min_score"),
            F.max("max_score").alias("max_score"),
        )
    )
    period_start = F.coalesce("hour", "day").alias("period_start")
    return with_average(rolled_up).select(
        "level",
        "title",
        period_start,
        "n",
        "n_positive",
        "avg_score",
        "min_score",
        "max_score",
    )


def find_largest_swings(
    scores: DataFrame, period: int = CRAWL_PERIOD, min_rows: int = 5, top_n: int = 50
) -> DataFrame:
    """Return each day's largest changes in a title's mean, skipping periods below `min_rows`."""
    title_window = Window.partitionBy("title").orderBy("period_start")
    changes = (
        with_average(period_sums(scores, "scored_at", period))
        .filter(F.col("n") >= min_rows)
        .select(
            utc_date("period_start").alias("day"),
            "title",
            "period_start",
            F.lag("period_start").over(title_window).alias("prev_period_start"),
            "avg_score",
            F.lag("avg_score").over(title_window).alias("prev_avg_score"),
        )
        .filter(F.isnotnull("prev_period_start"))
    )
    abs_change = F.round(F.abs(F.col("avg_score") - F.col("prev_avg_score")), 9)
    top_changes = top_n_per_group(
        changes, ["day"], [abs_change.desc(), "period_start", "title"], top_n
    )
    return top_changes.select("day", "position", *changes.columns[1:])


def compute_mood_ewma(
    scores: DataFrame, period: int = CRAWL_PERIOD, weight: float = 0.3
) -> DataFrame:
    """Return each title's mean per period and its exponentially weighted moving average, `smoothed`.

    The recurrence is unrolled into a cumulative sum of means scaled by inverse powers of the decay.
    To avoid overflow, the sum is reset in fixed-size blocks. The final values of all preceding
    blocks are carried forward, so the result covers the full history.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    decay = 1 - weight
    block_size = math.ceil(math.log(1e-40, decay))
    title_window = Window.partitionBy("title").orderBy("period_start")
    cumulative_window = title_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = title_window.rowsBetween(Window.unboundedPreceding, -1)
    index, mean = F.col("index"), F.col("avg_score")
    offset = index % block_size
    block_window = Window.partitionBy("title", index - offset).orderBy("period_start")

    contribution = F.when(index == 0, mean).otherwise(weight * mean)
    block_ewma = F.pow(decay, offset) * F.sum(contribution / F.pow(decay, offset)).over(
        block_window
    )
    block_ends = F.collect_list(
        F.when(offset == block_size - 1, F.col("own_block"))
    ).over(preceding_window)
    carryover = F.aggregate(
        block_ends, F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    smoothed = F.col("own_block") + carryover * F.pow(decay, offset + 1)
    # Clamp to the running min and max, which floating-point error could otherwise exceed.
    clamped = F.least(
        F.greatest(smoothed, F.min(mean).over(cumulative_window)),
        F.max(mean).over(cumulative_window),
    )
    return (
        with_average(period_sums(scores, "scored_at", period))
        .withColumn("index", F.row_number().over(title_window) - 1)
        .withColumn("own_block", block_ewma)
        .select("title", "period_start", "n", "avg_score", clamped.alias("smoothed"))
    )


def score_quantiles(scores: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return approximate `p10`, `p50` and `p90` per title, with a rank error of 1 / `accuracy`."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "sentiment_score", [p / 100 for p in percentiles], accuracy
    )
    return scores.groupBy("title").agg(
        F.count("*").alias("n"),
        *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
    )


def lateness(
    scores: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count rows that lag the maximum event time seen so far by more than each threshold."""
    events = scores.groupBy(
        "arrived_at", F.unix_micros("scored_at").alias("time")
    ).count()
    # Break arrival-time ties by event time so that simultaneous rows do not make each other late.
    with_max_time = running_max(events, ["arrived_at", "time"], "time", "newest")
    delay = F.col("newest") - F.col("time")
    threshold_stats = []
    for seconds in thresholds:
        n_late = F.zeroifnull(
            F.sum(F.when(delay > seconds * MICROS_PER_SECOND, F.col("count")))
        )
        late_share = F.try_divide(n_late, F.sum("count"))
        threshold_stats.append(F.struct(F.lit(seconds), n_late, late_share))
    totals = with_max_time.agg(F.array(*threshold_stats).alias("rows"))
    return totals.select(F.inline("rows").alias("allowance_s", "n_late", "late_share"))
