"""Running totals per topic and per partition of the message log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.messages import decode
from trendmood.operators.ordering import top_n_per_group
from trendmood.operators.windows import (
    score_sum_aggs,
    filter_valid_scores,
    with_average,
)
from trendmood.plans import inputs
from trendmood.sources import parts
from trendmood.sources.records import Subscription, Transport
from trendmood.sources.store import Transaction, Store, Table
from trendmood.sources.tables import stream_table
from trendmood.streaming.batches import start_store_updates, await_queries
from trendmood.workspace import scratch_path

MONITORED_SUBSCRIPTIONS = {
    "subscribe": Subscription("subscribe", "mood_live,trial_mood_live"),
    "pattern": Subscription("subscribePattern", "mood_.*"),
    "assign": Subscription("assign", '{"mood_live": [0, 1]}'),
}


def _get_latest_totals(rows: DataFrame) -> DataFrame:
    return top_n_per_group(rows, ["title"], [F.desc("n")], 1).drop("position")


_TOPIC_TOTALS_TABLE = Table(
    "topic_totals",
    "title string, n bigint, avg_score double, first_at timestamp, last_at timestamp, "
    "last_score double",
    parts.partition_by_date("last_at"),
    _get_latest_totals,
)
_SUBSCRIPTION_TOTALS_TABLE = Table(
    "subscription_totals",
    "mode string, topic string, partition_no int, n_records bigint, n_errors bigint, "
    "first_offset bigint, last_offset bigint",
)


def start_topic_totals(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each title's count, mean and latest score into a serving table (one state row each)."""
    totals = (
        filter_valid_scores(scores)
        .groupBy("title")
        .agg(
            *score_sum_aggs(),
            F.min("scored_at").alias("first_at"),
            F.max("scored_at").alias("last_at"),
            F.max_by("sentiment_score", F.struct("scored_at", "event_id")).alias(
                "last_score"
            ),
        )
    )

    def upsert_totals(txn: Transaction, updated_totals: DataFrame, _: str) -> None:
        txn.append(_TOPIC_TOTALS_TABLE, updated_totals)

    store = Store(scores.sparkSession, folder)
    return start_store_updates(
        with_average(totals), store, upsert_totals, interval, "update"
    )


def read_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the serving table, keeping only the latest row per title since batches append updates."""
    return _get_latest_totals(Store(spark, folder).latest().read(_TOPIC_TOTALS_TABLE))


def start_subscription_totals(
    spark: SparkSession,
    transport: Transport,
    subscriptions: Mapping[str, Subscription],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts records and decode errors per named subscription and partition."""
    streams = (
        transport.stream(spark, subscription).withColumn("mode", F.lit(name))
        for name, subscription in subscriptions.items()
    )
    totals = (
        decode(reduce(DataFrame.unionByName, streams))
        .groupBy("mode", "topic", "partition_no")
        .agg(
            F.count("*").alias("n_records"),
            F.count("error").alias("n_errors"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
        )
    )

    def overwrite_totals(txn: Transaction, all_totals: DataFrame, _: str) -> None:
        txn.replace(_SUBSCRIPTION_TOTALS_TABLE, all_totals)

    return start_store_updates(
        totals, Store(spark, folder), overwrite_totals, interval, "complete"
    )


def read_subscription_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return record counts, error counts and offset ranges per subscription, topic and partition."""
    return Store(spark, folder).latest().read(_SUBSCRIPTION_TOTALS_TABLE)


def stream_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scores and return the serving table of each topic's running sentiment."""
    folder = scratch_path(spark, "topic-totals")
    await_queries(start_topic_totals(stream_table(spark, data_dir, "scores"), folder))
    return read_topic_totals(spark, folder)


def stream_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the record log by topic list, pattern and assigned partitions; return totals for each."""
    folder = scratch_path(spark, "subscriptions")
    log = inputs.record_log(data_dir)
    await_queries(
        start_subscription_totals(spark, log, MONITORED_SUBSCRIPTIONS, folder)
    )
    return read_subscription_totals(spark, folder)
