"""Incremental batch loads into stored tables.

Each table has a companion table of processed keys, committed in the same transaction. Loads are
therefore idempotent, even if the same rows are replayed with different batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators.boards import ranked_rows
from trendmood.operators.lookup import prefilter_history
from trendmood.operators.windows import (
    WINDOW_KEY,
    merge_sum_aggs,
    filter_valid_scores,
    window_sums,
    with_average,
)
from trendmood.sources import parts
from trendmood.sources.store import Store, Table
from trendmood.sources.tables import (
    split_into_batches,
    read_table,
    repartition_small_scan,
)
from trendmood.workspace import materialize, scratch_path, scratch_scope


def _merge_topics(rows: DataFrame, *keys: str) -> DataFrame:
    # Take the latest row, breaking ties by best rank. Bitwise NOT reverses the rank order and,
    # unlike arithmetic negation, cannot overflow.
    sort_key = F.struct("last_seen", F.bitwise_not("last_rank"))
    return rows.groupBy("title", *keys).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_crawls").alias("n_crawls"),
        F.min("best_rank").alias("best_rank"),
        F.max("peak_heat").alias("peak_heat"),
        F.max_by("last_rank", sort_key).alias("last_rank"),
    )


def _merge_windows(rows: DataFrame) -> DataFrame:
    last_arrival = F.max("last_arrived_at").alias("last_arrived_at")
    return rows.groupBy(*WINDOW_KEY).agg(*merge_sum_aggs(), last_arrival)


_TOPICS_TABLE = Table(
    "topics",
    "title string, first_seen timestamp, last_seen timestamp, n_crawls bigint, best_rank int, "
    "peak_heat bigint, last_rank int",
    parts.partition_by_date("last_seen"),
    _merge_topics,
)
_PROCESSED_CRAWLS_TABLE = Table(
    "counted_crawls", "title string, crawl_id bigint", parts.by_crawl
)

_WINDOWS_TABLE = Table(
    "windows",
    "window_start timestamp, window_end timestamp, title string, n bigint, total double, "
    "last_arrived_at timestamp",
    parts.partition_by_period("window_start"),
    _merge_windows,
)
_PROCESSED_EVENTS_TABLE = Table(
    "counted_events",
    "event_id bigint, scored_at timestamp",
    parts.partition_by_period("scored_at"),
)


def load_board_pages(store: Store, pages: DataFrame) -> None:
    """Upsert the topics ranked on these pages. Late-arriving pages never overwrite newer values."""
    observations = ranked_rows(pages.select("crawl_id", "fetched_at", "html")).select(
        "title",
        "crawl_id",
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.lit(0).alias("n_crawls"),
        F.col("rank").alias("best_rank"),
        F.col("heat").alias("peak_heat"),
        F.col("rank").alias("last_rank"),
    )
    with scratch_scope(store.spark), store.change() as txn:
        per_crawl = materialize(_merge_topics(observations, "crawl_id"), "sightings")
        processed = txn.read_beside(_PROCESSED_CRAWLS_TABLE, per_crawl)
        processed = prefilter_history(processed, per_crawl, processed.columns)
        new_crawls = txn.append(
            _PROCESSED_CRAWLS_TABLE,
            per_crawl.join(processed, processed.columns, "anti"),
        )
        increments = new_crawls.withColumn("n_crawls", F.lit(1))
        changes = _merge_topics(
            per_crawl.unionByName(increments, allowMissingColumns=True)
        )
        txn.append(_TOPICS_TABLE, changes)


def read_topic_history(store: Store) -> DataFrame:
    """Return one row per topic ever ranked, merging its rows across `last_seen` date partitions."""
    return _merge_topics(store.latest().read(_TOPICS_TABLE))


def load_scores(store: Store, scores: DataFrame) -> None:
    """Merge unprocessed events into the window averages, regardless of how late they arrive."""
    valid_scores = filter_valid_scores(scores)
    with scratch_scope(store.spark), store.change() as txn:
        # Duplicates of an event are identical in every column, so they land in the same partition.
        processed = prefilter_history(
            txn.read_beside(_PROCESSED_EVENTS_TABLE, valid_scores),
            valid_scores,
            ["event_id"],
        )
        new_events = materialize(
            valid_scores.distinct().join(processed, "event_id", "anti"), "new-events"
        )
        txn.append(_PROCESSED_EVENTS_TABLE, new_events)
        last_arrival = F.max("arrived_at").alias("last_arrived_at")
        txn.upsert(
            _WINDOWS_TABLE, window_sums(new_events, "scored_at", extra=[last_arrival])
        )


def read_window_averages(store: Store) -> DataFrame:
    """Return `n`, `avg_score` and `last_arrived_at` for each window and title."""
    return with_average(store.latest().read(_WINDOWS_TABLE))


def topic_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the board pages in batches, in storage order, and return the table of all topics."""
    store = Store(spark, scratch_path(spark, "topic-history"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "board_pages"), "page_id"
    ):
        load_board_pages(store, repartition_small_scan(batch))
    return read_topic_history(store)


def window_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scores in batches, in arrival order, and return the table of window averages."""
    store = Store(spark, scratch_path(spark, "window-averages"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "scores"), "arrived_at"
    ):
        load_scores(store, batch)
    return read_window_averages(store)
