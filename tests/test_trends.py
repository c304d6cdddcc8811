"""Test score aggregations that have no SQL reference or need more data than the samples hold."""

import math
import random
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    timestamp_at,
    for_reports,
    make_df,
    collect_rows,
    read_table_rows,
)
from trendmood.operators import trends, windows
from trendmood.plans.trends import topic_score_quantiles

SCORES_SCHEMA = "title string, sentiment_score double, scored_at timestamp"


def assert_quantiles_close(estimates, scores):
    scores_by_title = {}
    for title, score in scores:
        scores_by_title.setdefault(title, []).append(score)
    assert sorted(row[0] for row in estimates) == sorted(scores_by_title)
    for title, n, *quantiles in estimates:
        sorted_scores = sorted(scores_by_title[title])
        assert n == len(sorted_scores) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect_left(sorted_scores, value) + 1,
                bisect_right(sorted_scores, value) + 1,
            )
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1


@for_reports(topic_score_quantiles)
def test_quantiles_are_within_tolerance(result, data_dir):
    valid_scores = [
        (title or "", score)
        for _, title, score, scored_at, _ in read_table_rows(data_dir, "scores")
        if scored_at and score is not None and math.isfinite(score)
    ]
    assert_quantiles_close(collect_rows(result), valid_scores)


def test_quantiles_for_title_spanning_many_partitions(spark):
    score = F.pow(F.sin("id"), 4).alias("sentiment_score")
    scores_df = spark.range(200_000, numPartitions=32).select(
        F.lit("hot").alias("title"), score
    )
    assert_quantiles_close(
        collect_rows(trends.score_quantiles(scores_df)), collect_rows(scores_df)
    )


@pytest.mark.parametrize("weight", [0.3, 0.999, 0.001])
def test_ewma_matches_recurrence_over_long_history(spark, weight):
    rng = random.Random(0)
    means = [rng.uniform(-0.5, 1.5) for _ in range(3000)]
    scores_df = make_df(
        spark,
        [("a", mean, timestamp_at(1800 * n)) for n, mean in enumerate(means)],
        SCORES_SCHEMA,
    )
    ewma_df = trends.compute_mood_ewma(scores_df, weight=weight).orderBy("period_start")
    expected = accumulate(means, lambda acc, mean: weight * mean + (1 - weight) * acc)
    assert [row[-1] for row in collect_rows(ewma_df)] == pytest.approx(
        list(expected), abs=1e-12
    )


@pytest.mark.parametrize(
    "kind",
    [windows.LIVE_WINDOWS, windows.WindowConfig(60, 60), windows.WindowConfig(35, 7)],
)
def test_preaggregating_by_slide_matches_direct_window_sums(spark, kind):
    seconds = [None, -2e9 - 0.5, 0, 9.999999, 10, 29.999999, 30, 60]
    rows = [
        (title, 0.25, timestamp_at(second))
        for title in ("a", "", None)
        for second in seconds
    ]
    scores_df = make_df(spark, rows, SCORES_SCHEMA)
    direct_sums = collect_rows(windows.window_sums(scores_df, "scored_at", kind))
    assert sum(n for *_, n, _ in direct_sums) == 21 * kind.length // kind.slide
    assert_same_rows(
        windows.batch_window_sums(scores_df, "scored_at", kind), direct_sums
    )


@pytest.mark.parametrize(("length", "slide"), [(30, 0), (10, 30), (25, 10)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError):
        windows.WindowConfig(length, slide)
