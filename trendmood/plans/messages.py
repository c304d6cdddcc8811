"""The producer job and reports on score messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.json_text import encode_json_string
from trendmood.functions.word_splits import Splitter
from trendmood.operators import crawls
from trendmood.operators.bayes import SentimentModel
from trendmood.operators.boards import SEARCH_URL, ranked_rows
from trendmood.operators.log_audit import audit_partitions
from trendmood.operators.lookup import join_ids
from trendmood.operators.messages import Publisher, decode, compute_hourly_delays
from trendmood.operators.saved_model import load_model
from trendmood.operators.search_results import page_posts
from trendmood.operators.windows import filter_valid_scores
from trendmood.plans import inputs
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.records import RecordFolder
from trendmood.sources.tables import (
    read_path,
    read_repartitioned,
    read_table,
    repartition_small_scan,
    table_path,
)
from trendmood.workspace import materialize, scratch_path

PAGE_ORIGIN = {
    "board_page_id": "bigint",
    "board_pos": "int",
    "page_id": "bigint",
    "pos": "int",
}


def extract_page_topics(
    board_pages: DataFrame, quarantine: Quarantine, url_template: str
) -> DataFrame:
    """Extract the ranked topics from board pages, keeping the columns needed to build messages."""
    pages = board_pages.select("page_id", "crawl_id", "html")
    return crawls.rename_topic_columns(
        ranked_rows(pages, quarantine, url_template)
    ).drop("rank", "heat")


def score_page_posts(
    search_pages: DataFrame, model: SentimentModel, quarantine: Quarantine
) -> DataFrame:
    """Score the posts on search pages, keeping the columns needed to build messages.

    Scoring before the join with topics keeps the post text out of the shuffle.
    """
    scored = model.score(
        crawls.rename_search_columns(page_posts(search_pages, quarantine))
    )
    return scored.select(
        *crawls.SEARCH_KEY, "page_id", "pos", "fetched_at", "sentiment_score"
    )


def build_page_messages(topics: DataFrame, scores: DataFrame) -> DataFrame:
    """Join the outputs of `extract_page_topics` and `score_page_posts` into one row per message."""
    joined = crawls.join_topics_with_posts(topics, scores)
    return joined.select(*PAGE_ORIGIN, "title", "fetched_at", "sentiment_score")


def publish_page_scores(
    spark: SparkSession,
    board_path: str,
    search_path: str,
    model_path: str,
    publisher: Publisher,
    quarantine: Quarantine = DROP_INVALID,
    url_template: str = SEARCH_URL,
    segmenter: Splitter | None = None,
) -> None:
    """Score every post of every ranked topic in the stored pages and publish a message for each.

    Publishing to a folder is idempotent: only missing messages are written, so the job can be rerun
    after an interruption or when new pages arrive. Fully published search pages are not reparsed.
    """
    model = load_model(spark, model_path, segmenter)
    boards = repartition_small_scan(read_path(spark, board_path, "board_pages"))
    topics = materialize(
        extract_page_topics(boards, quarantine, url_template), "topics"
    )
    searches = read_path(spark, search_path, "search_pages")
    sent_keys = publisher.sent(spark, PAGE_ORIGIN)
    if sent_keys is not None:
        searches = join_ids(
            searches,
            _find_published_pages(searches, topics, sent_keys),
            "page_id",
            "anti",
        )
    messages = build_page_messages(
        topics, score_page_posts(repartition_small_scan(searches), model, quarantine)
    )
    if sent_keys is not None:
        messages = messages.join(sent_keys, list(PAGE_ORIGIN), "anti")
    publisher.send(messages, "fetched_at")


def _find_published_pages(
    searches: DataFrame, topics: DataFrame, sent_keys: DataFrame
) -> DataFrame:
    """Return the IDs of search pages that match at least one topic and are published for every match.

    Writes are atomic, so one message for a (page, topic) pair implies that all of the pair's
    messages were published.
    """
    join_keys = ["board_page_id", "board_pos", "page_id"]
    pages = crawls.rename_search_columns(searches).select(*crawls.SEARCH_KEY, "page_id")
    published = sent_keys.select(*join_keys, F.lit(True).alias("is_sent")).distinct()
    return (
        crawls.join_topics_with_posts(topics, pages)
        .join(published, join_keys, "left")
        .groupBy("page_id")
        .agg(F.every(F.isnotnull("is_sent")).alias("is_finished"))
        .filter("is_finished")
        .select("page_id")
    )


def publish_scores(scores: DataFrame, publisher: Publisher) -> None:
    """Publish each valid row of a score feed, with its `event_id` alongside the message."""
    publisher.send(
        repartition_small_scan(filter_valid_scores(scores)).drop("arrived_at"),
        "scored_at",
    )


def decode_log(records: DataFrame, quarantine: Quarantine = DROP_INVALID) -> DataFrame:
    """Decode each record into its log metadata, `title`, `sentiment_score` and `is_error` flag."""
    decoded = materialize(decode(records).drop("time"), "messages")
    quarantine.hold(decoded, "records")
    metadata_cols = ["topic", "partition_no", "record_offset", "record_ts"]
    is_error = F.isnotnull("error").alias("is_error")
    return decoded.select(*metadata_cols, "title", "sentiment_score", is_error)


def read_messages(
    spark: SparkSession, folder: RecordFolder, origin: dict[str, str]
) -> DataFrame:
    """Read the origin columns and decoded payload of each message in a folder."""
    return decode(folder.read(spark, origin)).select(
        *origin, "title", "time", "sentiment_score"
    )


def publish_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer job on the stored pages and read back the published messages."""
    folder = RecordFolder(scratch_path(spark, "records"))
    publish_page_scores(
        spark,
        board_path=table_path(data_dir, "board_pages"),
        search_path=table_path(data_dir, "search_pages"),
        model_path=inputs.fit_and_save_model(spark, data_dir),
        publisher=Publisher(folder),
        quarantine=Quarantine.in_scratch(spark),
    )
    return read_messages(spark, folder, PAGE_ORIGIN)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the score feed and return each record with its payload and legacy double encoding."""
    folder = RecordFolder(scratch_path(spark, "records"))
    publish_scores(read_table(spark, data_dir, "scores"), Publisher(folder))
    value = F.col("record_value").cast("string")
    payload = F.from_json(value, "title string, time string, sentiment_score double")
    return folder.read(spark, {"event_id": "bigint"}).select(
        "event_id",
        F.inline(F.array(payload)),
        F.col("record_key").cast("string"),
        value.alias("value_once"),
        encode_json_string(value).alias("value_twice"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the title and score of every broker record, flagging and quarantining invalid ones."""
    return decode_log(
        read_repartitioned(spark, data_dir, "score_records"),
        Quarantine.in_scratch(spark),
    )


def message_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly delay from send time to record time, to find slow producers and clock skew."""
    decoded = decode(read_repartitioned(spark, data_dir, "score_records"))
    return compute_hourly_delays(DROP_INVALID.screen(decoded, "records"))


def record_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicate messages and the most frequent key's share per log partition."""
    return audit_partitions(read_table(spark, data_dir, "score_records"))
