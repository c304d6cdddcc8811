"""Streaming producers that score incoming posts or stored pages and publish a message per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.bayes import SentimentModel
from trendmood.operators.boards import SEARCH_URL
from trendmood.operators.crawls import SEARCH_KEY
from trendmood.operators.lookup import prefilter_history
from trendmood.operators.messages import Publisher
from trendmood.operators.saved_model import load_model
from trendmood.plans import inputs
from trendmood.plans.messages import (
    build_page_messages,
    score_page_posts,
    extract_page_topics,
    read_messages,
)
from trendmood.sources import parts
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.records import RecordFolder
from trendmood.sources.store import Transaction, Store, Table
from trendmood.sources.tables import repartition_small_scan, stream_table
from trendmood.streaming.batches import (
    start_foreach_batch,
    start_store_updates,
    await_queries,
)
from trendmood.workspace import scratch_path

_TOPICS_TABLE = Table(
    "topics",
    "crawl_id bigint, search_url string, board_page_id bigint, board_pos int, title string",
    parts.by_crawl,
)
_POSTS_TABLE = Table(
    "posts",
    "crawl_id bigint, search_url string, page_id bigint, pos int, fetched_at timestamp, "
    "sentiment_score double",
    parts.by_crawl,
)


def start_post_producer(
    posts: DataFrame,
    model: SentimentModel,
    publisher: Publisher,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores each incoming post and publishes the score."""

    def publish_batch(batch: DataFrame, load_id: str) -> None:
        scored = model.score(repartition_small_scan(batch))
        messages = scored.select("post_id", "title", "seen_at", "sentiment_score")
        publisher.send(messages, "seen_at", load_id)

    return start_foreach_batch(posts, folder, publish_batch, interval)


def start_page_producer(
    board_pages: DataFrame,
    search_pages: DataFrame,
    model: SentimentModel,
    publisher: Publisher,
    folder: str,
    interval: str | None = None,
    quarantine: Quarantine = DROP_INVALID,
    url_template: str = SEARCH_URL,
) -> StreamingQuery:
    """Join ranked topics to posts and publish a message per match once both pages have arrived.

    Pages can arrive in either order with unbounded delay, so topics and scores are persisted to
    tables rather than stream-stream join state. Each batch reads only its own crawls' partitions.
    """
    is_board = F.col("is_board")

    def process_batch(txn: Transaction, pages: DataFrame, load_id: str) -> None:
        batch_quarantine = quarantine.for_load(load_id)
        board_batch = repartition_small_scan(pages.filter(is_board).drop(is_board))
        search_batch = repartition_small_scan(pages.filter(~is_board).drop(is_board))
        new_posts = txn.append(
            _POSTS_TABLE, score_page_posts(search_batch, model, batch_quarantine)
        )
        existing_topics = prefilter_history(
            txn.read_beside(_TOPICS_TABLE, new_posts), new_posts, SEARCH_KEY
        )
        new_topics = txn.append(
            _TOPICS_TABLE,
            extract_page_topics(board_batch, batch_quarantine, url_template),
        )
        all_posts = prefilter_history(
            txn.read_beside(_POSTS_TABLE, new_topics), new_topics, SEARCH_KEY
        )
        messages = build_page_messages(existing_topics, new_posts).union(
            build_page_messages(new_topics, all_posts)
        )
        publisher.send(messages, "fetched_at", load_id)

    pages = board_pages.withColumn("is_board", F.lit(True)).unionByName(
        search_pages.withColumn("is_board", F.lit(False))
    )
    return start_store_updates(
        pages, Store(pages.sparkSession, folder), process_batch, interval
    )


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the post stream with a saved model and read back the published messages."""
    model = load_model(spark, inputs.fit_and_save_model(spark, data_dir))
    record_folder = RecordFolder(scratch_path(spark, "records"))
    posts = stream_table(spark, data_dir, "posts")
    await_queries(
        start_post_producer(
            posts, model, Publisher(record_folder), scratch_path(spark, "producer")
        )
    )
    return read_messages(spark, record_folder, {"post_id": "bigint"})
