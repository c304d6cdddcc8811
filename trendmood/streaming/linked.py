"""End-to-end pipeline in one application: stored pages to score messages to window leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmood.functions.word_splits import Splitter
from trendmood.operators.boards import SEARCH_URL
from trendmood.operators.messages import Publisher
from trendmood.operators.saved_model import load_model
from trendmood.operators.windows import build_leaderboard
from trendmood.plans import inputs
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.records import RecordFolder, Subscription
from trendmood.sources.tables import stream_path, table_path
from trendmood.streaming.batches import await_queries
from trendmood.streaming.consumer import WindowConsumer
from trendmood.streaming.producer import start_page_producer
from trendmood.workspace import scratch_path


def run_streaming_pipeline(
    spark: SparkSession,
    board_path: str,
    search_path: str,
    model_path: str,
    folder: str,
    publisher: Publisher | None = None,
    interval: str | None = None,
    quarantine: Quarantine = DROP_INVALID,
    url_template: str = SEARCH_URL,
    segmenter: Splitter | None = None,
) -> DataFrame:
    """Run the page producer and the consumer, and return all window averages once they finish.

    The stages communicate only through messages, by default in `folder`/records, and resume
    independently. Snapshots of the last closed window are written to `folder`/snapshots. Even over
    a broker, a message's event time is its page's fetch time, and redeliveries are deduplicated.
    """
    publisher = publisher or Publisher(RecordFolder(f"{folder}/records"))
    records = publisher.transport.stream_as_sent(
        spark, Subscription("subscribe", publisher.topic)
    )
    consumer = WindowConsumer(
        spark, f"{folder}/consumer", snapshot_path=f"{folder}/snapshots", history=True
    )
    producer_query = start_page_producer(
        stream_path(spark, board_path, "board_pages"),
        stream_path(spark, search_path, "search_pages"),
        load_model(spark, model_path, segmenter),
        publisher,
        f"{folder}/producer",
        interval,
        quarantine,
        url_template,
    )
    if interval is None:
        await_queries(producer_query)
    await_queries(producer_query, consumer.start(records, interval))
    return consumer.result()


def stream_pages_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored pages through both stages and return the leaderboard for each window."""
    averages = run_streaming_pipeline(
        spark,
        board_path=table_path(data_dir, "board_pages"),
        search_path=table_path(data_dir, "search_pages"),
        model_path=inputs.fit_and_save_model(spark, data_dir),
        folder=scratch_path(spark, "linked"),
        quarantine=Quarantine.in_scratch(spark),
    )
    return build_leaderboard(averages)
