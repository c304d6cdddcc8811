"""Batch reports over the full history of the score feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmood.functions.times import HOUR
from trendmood.operators import trends
from trendmood.operators.trends import CRAWL_PERIOD
from trendmood.operators.windows import (
    LIVE_WINDOWS,
    WindowConfig,
    build_leaderboard,
    multi_resolution_sums,
    batch_window_sums,
    with_average,
    with_previous_position,
)
from trendmood.plans import inputs

RESOLUTIONS = (
    LIVE_WINDOWS,
    WindowConfig(CRAWL_PERIOD, CRAWL_PERIOD),
    WindowConfig(HOUR, CRAWL_PERIOD),
)


def topic_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per topic over live, crawl-period and sliding one-hour windows."""
    return with_average(
        multi_resolution_sums(inputs.scores(spark, data_dir), "scored_at", RESOLUTIONS)
    )


def window_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical window's leaderboard, with each topic's rank ten seconds earlier."""
    averages = with_average(
        batch_window_sums(inputs.scores(spark, data_dir), "scored_at")
    )
    return with_previous_position(build_leaderboard(averages))


def topic_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate score counts, mean and range per topic by hour, by day and overall."""
    return trends.rollup(inputs.scores(spark, data_dir))


def topic_sentiment_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 50 largest changes in topic sentiment between crawl periods."""
    return trends.find_largest_swings(inputs.scores(spark, data_dir))


def topic_smoothed_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic sentiment per crawl period with its exponentially weighted moving average."""
    return trends.compute_mood_ewma(inputs.scores(spark, data_dir))


def topic_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score quantiles per topic, to distinguish polarized topics from neutral ones."""
    return trends.score_quantiles(inputs.scores(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scores that would be late under each candidate watermark delay."""
    return trends.lateness(inputs.scores(spark, data_dir))
