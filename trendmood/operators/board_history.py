"""Track topic rankings on trending boards over time.

A board is identified by its URL, and an edition is a fetch of it with at least one ranked topic.
The input is the output of `ranked_rows`, including the pages' `url`, `page_id` and `fetched_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.operators.ordering import add_row_index
from trendmood.operators.spans import merge_spans


def _group_by_edition(ranked: DataFrame) -> DataFrame:
    """Return one row per edition with its `topics`, numbered consecutively within each board."""
    topics = F.collect_list(F.struct("title", "rank", "heat")).alias("topics")
    pages = ranked.groupBy("url", "fetched_at", "page_id").agg(topics)
    return add_row_index(pages, ["url", "fetched_at", "page_id"], "edition")


def compute_rank_changes(ranked: DataFrame) -> DataFrame:
    """Compute each title's `rank`, `prev_rank` and `move` relative to the previous edition."""
    editions = _group_by_edition(ranked)
    previous = editions.select(
        "url",
        (F.col("edition") + 1).alias("edition"),
        F.col("topics").alias("prev_topics"),
    )
    listings = editions.join(previous, ["url", "edition"], "left").select(
        "url",
        "page_id",
        F.size("topics").alias("n_current"),
        F.posexplode(F.concat("topics", F.coalesce("prev_topics", F.array()))).alias(
            "at", "topic"
        ),
    )
    is_current = F.col("at") < F.col("n_current")
    ranks = listings.groupBy("url", "page_id", "topic.title").agg(
        F.min(F.when(is_current, F.col("topic.rank"))).alias("rank"),
        F.min(F.when(~is_current, F.col("topic.rank"))).alias("prev_rank"),
    )
    move = (
        F.when(F.isnull("prev_rank"), "entered")
        .when(F.isnull("rank"), "left")
        .when(F.col("rank") < F.col("prev_rank"), "up")
        .when(F.col("rank") > F.col("prev_rank"), "down")
        .otherwise("same")
    )
    return ranks.withColumn("move", move)


def find_board_streaks(ranked: DataFrame, block_size: int = 4096) -> DataFrame:
    """Return one row per streak of consecutive editions in which a board ranks a title.

    Streaks are first found within blocks of editions, and only those touching a block boundary are
    then merged per title. This avoids skew from titles that never leave a frequently fetched board.
    """
    listings = _group_by_edition(ranked).select("*", F.inline("topics"))
    spans = listings.select(
        "url",
        "title",
        F.col("page_id").alias("first_page_id"),
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.col("edition").alias("first"),
        F.col("edition").alias("last"),
        F.col("rank").alias("best_rank"),
        F.col("heat").alias("peak_heat"),
    )
    first, last = F.col("first"), F.col("last")
    aggregates = [
        F.min_by("first_page_id", first).alias("first_page_id"),
        *(F.min(name).alias(name) for name in ("first", "first_seen", "best_rank")),
        *(F.max(name).alias(name) for name in ("last", "last_seen", "peak_heat")),
    ]
    is_interior = (first % block_size > 0) & (last % block_size < block_size - 1)
    for group_key in (F.floor(first / block_size), F.when(is_interior, first)):
        grouped = spans.withColumn("group", group_key)
        spans = merge_spans(
            grouped, ["url", "title", "group"], first, last, 1, aggregates
        )
    return spans.select(
        "url",
        "title",
        "first_page_id",
        "first_seen",
        "last_seen",
        (last - first + 1).alias("n_editions"),
        "best_rank",
        "peak_heat",
    )
