"""Average sentiment per burst. A crawl delivers each topic in a burst that fixed windows split.

Session windows would need a watermark and therefore drop late scores. Instead, bursts are stored
per period, and a late score extends or merges the bursts in its own period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.functions.times import MICROS_PER_SECOND, period_number
from trendmood.operators.spans import merge_spans
from trendmood.operators.windows import (
    merge_sum_aggs,
    score_sum_aggs,
    filter_valid_scores,
    with_average,
)
from trendmood.sources import parts
from trendmood.sources.store import Transaction, Store, Table
from trendmood.sources.tables import stream_table
from trendmood.streaming.batches import start_store_updates, await_queries
from trendmood.workspace import scratch_path

MAX_GAP_SECONDS = 60

_period_partition = parts.partition_by_period("first_at")


def _merge(pieces: DataFrame, *keys: str) -> DataFrame:
    aggregates = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    start = F.unix_micros("first_at")
    end = F.unix_micros("last_at")
    max_gap_micros = MAX_GAP_SECONDS * MICROS_PER_SECOND
    return merge_spans(
        pieces,
        ["title", *keys],
        start,
        end,
        max_gap_micros,
        aggregates + merge_sum_aggs(),
    )


def _merge_within_periods(pieces: DataFrame) -> DataFrame:
    return _merge(pieces.withColumn("period", _period_partition()), "period").drop(
        "period"
    )


_BURSTS_TABLE = Table(
    "bursts",
    "title string, first_at timestamp, last_at timestamp, n bigint, total double",
    _period_partition,
    _merge_within_periods,
)


def _append_bursts(draft: Transaction, scores: DataFrame, _: str) -> None:
    # Pre-aggregate into buckets of `MAX_GAP_SECONDS`, as scores in a bucket always share a burst.
    buckets = filter_valid_scores(scores).groupBy(
        "title", period_number("scored_at", MAX_GAP_SECONDS)
    )
    partial_bursts = buckets.agg(
        F.min("scored_at").alias("first_at"),
        F.max("scored_at").alias("last_at"),
        *score_sum_aggs(),
    )
    draft.append(_BURSTS_TABLE, _merge_within_periods(partial_bursts))


def start_bursts(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each title's bursts: sessions of scores with no gap longer than a minute."""
    return start_store_updates(
        scores, Store(scores.sparkSession, folder), _append_bursts, interval
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all bursts, merging those that cross period boundaries."""
    return with_average(_merge(Store(spark, folder).latest().read(_BURSTS_TABLE)))


def stream_topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scores and return each topic's bursts with their mean sentiment."""
    folder = scratch_path(spark, "bursts")
    await_queries(start_bursts(stream_table(spark, data_dir, "scores"), folder))
    return read_bursts(spark, folder)
