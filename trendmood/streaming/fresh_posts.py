"""Hourly sentiment of newly seen posts, deduplicated across crawls."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trendmood.functions.times import HOUR, period_number
from trendmood.operators.bayes import SentimentModel
from trendmood.operators.saved_model import load_model
from trendmood.operators.windows import topic_title
from trendmood.plans import inputs
from trendmood.sources import parts
from trendmood.sources.store import Transaction, Store, Table
from trendmood.sources.tables import stream_table
from trendmood.streaming.batches import start_store_updates, await_queries
from trendmood.workspace import scratch_path

# Binary layout of a post's state: digest, first-seen hour and occurrence count.
_POST_STATE_FORMAT = "<32sqq"
_N_SHARDS = 2**15


def _sum_by_hour(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_posts", "n_sightings", "total")
    )
    return rows.groupBy("title", "hour_start").agg(*sum_exprs)


_HOURLY_TOTALS_TABLE = Table(
    "hours",
    "title string, hour_start timestamp, n_posts bigint, n_sightings bigint, total double",
    parts.partition_by_period("hour_start"),
    _sum_by_hour,
)


def _preaggregate_posts(posts: DataFrame) -> DataFrame:
    """Compute each post's `digest`, earliest `hour` and count `n` within each Arrow batch.

    Aggregating before the shuffle avoids skew from heavily duplicated posts.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_post = pa.table(batch).group_by(
                ["digest", "title", "text"], use_threads=False
            )
            aggregated = by_post.aggregate([("hour", "min"), ("hour", "count")])
            yield from aggregated.rename_columns(
                {"hour_min": "hour", "hour_count": "n"}
            ).to_batches()

    hour = period_number("seen_at", HOUR).alias("hour")
    return (
        posts.dropna(subset=["text", "seen_at"])
        .select(topic_title(), "text", hour)
        .withColumn(
            "digest", F.unhex(F.sha2(F.to_json(F.struct("title", "text")), 256))
        )
        .mapInArrow(
            aggregate_batches,
            "digest binary, title string, text string, hour bigint, n bigint",
        )
    )


def _compute_hourly_deltas(post_counts: DataFrame) -> DataFrame:
    """Emit each batch's additions and retractions per `hour`, tracking each post's hour and count.

    The Python call for one state row costs as much as updating hundreds of posts. Posts are
    therefore hash-sharded into shared state rows, which bounds the calls per batch at any size.
    """
    output_columns = ["digest", "title", "text", "hour", "n_posts", "n_sightings"]

    def update_shard_state(_: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        (packed_state,) = state.getOption or (b"",)
        post_states = {
            digest: (hour, n)
            for digest, hour, n in struct.iter_unpack(_POST_STATE_FORMAT, packed_state)
        }
        batch_posts, deltas = {}, []
        for pdf in pdfs:
            for digest, title, text, seen_hour, n_seen, _ in pdf.to_numpy().tolist():
                batch_posts.setdefault(digest, (title, text, post_states.get(digest)))
                hour, n = post_states.get(digest, (seen_hour, 0))
                post_states[digest] = min(hour, seen_hour), n + n_seen
        for digest, (title, text, previous_state) in batch_posts.items():
            hour, n = post_states[digest]
            deltas.append((digest, title, text, hour, 1, n))
            if previous_state:
                deltas.append(
                    (digest, title, text, previous_state[0], -1, -previous_state[1])
                )
        packed_posts = (
            struct.pack(_POST_STATE_FORMAT, digest, hour, n)
            for digest, (hour, n) in post_states.items()
        )
        state.update((b"".join(packed_posts),))
        yield pd.DataFrame(deltas, columns=output_columns)

    sharded = post_counts.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(_N_SHARDS))
    )
    return sharded.groupBy("shard").applyInPandasWithState(
        update_shard_state,
        "digest binary, title string, text string, hour bigint, n_posts bigint, n_sightings bigint",
        "posts binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def start_fresh_posts(
    posts: DataFrame, model: SentimentModel, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the mean post score per title and first-seen hour.

    A late-arriving duplicate can move a post to an earlier hour, so each batch retracts its posts'
    previous contributions and adds the current ones. Only the state of those posts is needed.
    """

    def apply_deltas(txn: Transaction, deltas: DataFrame, _: str) -> None:
        hour_start = F.timestamp_seconds(F.col("hour") * HOUR)
        total = F.col("n_posts") * F.col("sentiment_score")
        scored = model.score(deltas).withColumns(
            {"hour_start": hour_start, "total": total}
        )
        txn.append(_HOURLY_TOTALS_TABLE, _sum_by_hour(scored))

    store = Store(posts.sparkSession, folder)
    return start_store_updates(
        _compute_hourly_deltas(_preaggregate_posts(posts)),
        store,
        apply_deltas,
        interval,
        "update",
    )


def read_fresh_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return `n_posts`, `n_sightings` and `avg_score` per `title` and `hour_start`."""
    hourly_totals = (
        Store(spark, folder)
        .latest()
        .read(_HOURLY_TOTALS_TABLE)
        .where(F.col("n_posts") > 0)
    )
    return hourly_totals.withColumn(
        "avg_score", F.col("total") / F.col("n_posts")
    ).drop("total")


def stream_fresh_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the posts and return the hourly sentiment of newly seen posts per topic."""
    model = load_model(spark, inputs.fit_and_save_model(spark, data_dir))
    folder = scratch_path(spark, "fresh-posts")
    await_queries(
        start_fresh_posts(stream_table(spark, data_dir, "posts"), model, folder)
    )
    return read_fresh_posts(spark, folder)
