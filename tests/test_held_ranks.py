"""Test the as-of join of scores to ranks against a brute-force reference, and its input size."""

import random
from statistics import fmean

import pytest

from tests.support import assert_same_rows, timestamp_at, make_df
from trendmood.operators import held_ranks

SCORES_SCHEMA = "title string, scored_at timestamp, sentiment_score double"
RANK_OBSERVATIONS_SCHEMA = "title string, fetched_at timestamp, rank int"


def reference_rank_stats(scores, observations, max_age):
    scores_by_rank = {}
    for title, scored_at, score in scores:
        candidates = [
            ((scored_at - fetched_at).total_seconds(), rank is None, rank)
            for observed_title, fetched_at, rank in observations
            if observed_title == title and scored_at and fetched_at
        ]
        *_, rank = min(
            (row for row in candidates if 0 <= row[0] <= max_age), default=[None]
        )
        scores_by_rank.setdefault(rank, []).append((title, score))
    return [
        (rank, len(rows), len(dict(rows)), fmean(score for _, score in rows))
        for rank, rows in scores_by_rank.items()
    ]


@pytest.mark.parametrize("max_age", [3, 25, 3600])
def test_handles_ties_nulls_duplicates_and_rank_changes_within_a_pane(spark, max_age):
    rng = random.Random(max_age)
    titles = ["a", "b", "", None]
    times = [
        timestamp_at(start + n / 2) for start in (0, 3600) for n in range(-120, 120)
    ] + [None] * 9
    scores = [
        (rng.choice(titles), rng.choice(times), rng.random()) for _ in range(1500)
    ]
    scores += [*scores[:99], ("never ranked", timestamp_at(0), 0.5)]
    fetches = [
        (rng.choice(titles), time) for time in [*rng.sample(times[:240], 20), None]
    ]
    observations = [
        (*fetch, rng.choice([None, None, 1, 2, 3, 4])) for fetch in fetches * 2
    ]
    result = held_ranks.average_by_board_rank(
        make_df(spark, scores, SCORES_SCHEMA),
        make_df(spark, observations, RANK_OBSERVATIONS_SCHEMA),
        max_age,
    )
    assert_same_rows(result, reference_rank_stats(scores, observations, max_age))


def test_scores_are_preaggregated_except_where_rank_changes(spark, monkeypatch):
    row_counts = []
    original_join = held_ranks._with_latest_sighting

    def join_spy(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(held_ranks, "_with_latest_sighting", join_spy)
    scores = [("steady", timestamp_at(1 + n / 1000), 0.5) for n in range(2000)]
    scores += [("moving", timestamp_at(n), 0.5) for n in range(4)]
    observations = [("steady", timestamp_at(1), 1), ("moving", timestamp_at(2), 2)]
    result = held_ranks.average_by_board_rank(
        make_df(spark, scores, SCORES_SCHEMA),
        make_df(spark, observations, RANK_OBSERVATIONS_SCHEMA),
    )
    assert_same_rows(result, reference_rank_stats(scores, observations, 3600))
    assert sum(row_counts) < 20


def test_empty_inputs_return_empty_result(spark):
    assert held_ranks.average_by_board_rank(
        make_df(spark, [], SCORES_SCHEMA), make_df(spark, [], RANK_OBSERVATIONS_SCHEMA)
    ).isEmpty()
