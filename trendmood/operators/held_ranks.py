"""As-of join of each score with its title's board rank at the time of scoring."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmood.functions.times import HOUR, MICROS_PER_SECOND, floor_time, period_number
from trendmood.operators.lookup import join_ids
from trendmood.operators.windows import merge_sum_aggs, score_sum_aggs, with_average
from trendmood.workspace import materialize

# Scores are pre-aggregated per title into panes (tumbling windows) of this length.
_PANE_SECONDS = 10
# Panes are hashed into this many buckets, so any set of them fits in 262,144 bitmasks.
_N_HASH_BUCKETS = 2**24


def _aggregate_panes(scores: DataFrame) -> DataFrame:
    """Aggregate scores per pane, keeping its `title`, first `time` and `last_time`."""
    panes = scores.groupBy(
        "title", floor_time("scored_at", _PANE_SECONDS).alias("pane")
    )
    time_bounds = F.min("scored_at").alias("time"), F.max("scored_at").alias(
        "last_time"
    )
    return panes.agg(*time_bounds, *score_sum_aggs()).drop("pane")


def _with_latest_sighting(rows: DataFrame) -> DataFrame:
    """Add the `latest` and `next` sighting (rank observation) to each score row.

    `rows` is a union of score rows and sightings, windowed by title and `period`. Only the score
    rows are returned. Among sightings with the same timestamp, the smallest rank is the latest.
    """
    window = Window.partitionBy("title", "period").orderBy(
        "time", F.desc_nulls_last("sighting")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    neighbors = {
        "latest": F.last("sighting", ignorenulls=True).over(running_window),
        "next": F.expr("lead(sighting) IGNORE NULLS").over(window),
    }
    return rows.withColumns(neighbors).filter(F.isnull("sighting"))


def _rank_at(time: str, max_age: int) -> Column:
    age = F.unix_micros(time) - F.unix_micros("latest.time")
    return F.when(age <= max_age * MICROS_PER_SECOND, F.col("latest.rank")).alias(
        "rank"
    )


def _pane_hash_bucket() -> Column:
    return F.pmod(
        F.xxhash64("title", period_number("time", _PANE_SECONDS)),
        F.lit(_N_HASH_BUCKETS),
    )


def _join_latest_sightings(
    scores: DataFrame, sightings: DataFrame, max_age: int
) -> DataFrame:
    """Join each pane with the `latest` sighting as of its first score.

    `is_mixed` flags panes within which the rank may change. A period is at least `max_age` long,
    so a sighting only has to be replicated to its own period and the next.
    """
    period = period_number(
        "time", _PANE_SECONDS * max(math.ceil(max_age / _PANE_SECONDS), 1)
    )
    replicated = sightings.withColumn(
        "period", F.explode(F.sequence(period, period + 1))
    )
    pane_sums = _aggregate_panes(scores).withColumn("period", period)
    panes = _with_latest_sighting(
        pane_sums.unionByName(replicated, allowMissingColumns=True)
    )
    rank_expires = ~_rank_at("time", max_age).eqNullSafe(_rank_at("last_time", max_age))
    is_mixed = rank_expires | (F.col("next.time") <= F.col("last_time"))
    return panes.select(
        "title", "time", "n", "total", "latest", is_mixed.alias("is_mixed")
    )


def _split_mixed_panes(
    panes: DataFrame, scores: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Replace mixed panes with their individual scores, each with its own `latest` sighting.

    A pane whose hash bucket collides with a mixed pane's is also split, which is harmless.
    """
    mixed = panes.filter("is_mixed").select(_pane_hash_bucket().alias("cell"))
    unsplit = join_ids(
        panes.withColumn("cell", _pane_hash_bucket()), mixed, "cell", "anti"
    ).drop("is_mixed")
    score_rows = scores.selectExpr(
        "title", "scored_at AS time", "1L AS n", "sentiment_score AS total"
    )
    # Carry the sighting in effect at the start of each pane forward to its first score.
    carried = panes.filter(F.isnotnull("latest")).select("title", "time", "latest")
    rows = score_rows.unionByName(sightings.union(carried), allowMissingColumns=True)
    rows = rows.withColumns(
        {"cell": _pane_hash_bucket(), "period": period_number("time", _PANE_SECONDS)}
    )
    split = _with_latest_sighting(join_ids(rows, mixed, "cell", "semi"))
    return unsplit.unionByName(split.select(unsplit.columns))


def average_by_board_rank(
    scores: DataFrame, rankings: DataFrame, max_age: int = HOUR
) -> DataFrame:
    """Average scores by their title's latest rank, looking back at most `max_age` seconds.

    Scores are pre-aggregated before the shuffle, and shuffled individually only for panes within
    which the rank may change. This requires reading `scores` twice.
    """
    ranks = materialize(
        rankings.selectExpr("title", "fetched_at AS time", "rank"), "sightings"
    )
    sighting = F.struct("time", F.isnull("rank").alias("has_no_rank"), "rank")
    sightings = ranks.select("title", "time", sighting.alias("sighting"))
    panes = materialize(_join_latest_sightings(scores, sightings, max_age), "panes")
    per_rank = (
        _split_mixed_panes(panes, scores, sightings)
        .groupBy(_rank_at("time", max_age), "title")
        .agg(*merge_sum_aggs())
        .groupBy("rank")
        .agg(*merge_sum_aggs(), F.count("*").alias("n_titles"))
    )
    return with_average(per_rank).select("rank", "n", "n_titles", "avg_score")
