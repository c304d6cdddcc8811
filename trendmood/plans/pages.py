"""Topic and post extraction from stored pages, and reports on boards and crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmood.operators import board_history, crawls
from trendmood.operators.boards import board_rows, parse_linked_rows, ranked_rows
from trendmood.operators.held_ranks import average_by_board_rank
from trendmood.operators.search_results import compute_hourly_health, page_posts
from trendmood.plans import inputs
from trendmood.sources.quarantine import Quarantine
from trendmood.sources.tables import read_repartitioned, read_table
from trendmood.workspace import materialize


def _read_board_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "board_pages").select(*columns, "html")


def _read_search_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "search_pages").select(*columns, "html")


def board_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw rank, title and heat of every board row."""
    return board_rows(
        _read_board_pages(spark, data_dir, "page_id"), Quarantine.in_scratch(spark)
    )


def ranked_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's ranked topics with numeric heat and the search URL to fetch."""
    pages = _read_board_pages(spark, data_dir, "page_id", "crawl_id")
    ranked = ranked_rows(pages, Quarantine.in_scratch(spark))
    return ranked.select(
        "page_id", "pos", "crawl_id", "rank", "title", "heat", "search_url"
    )


def board_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board rows that have a heat value, parsed by position and numbered, with their links."""
    return parse_linked_rows(_read_board_pages(spark, data_dir, "page_id"))


def post_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every post on every search page."""
    return page_posts(
        _read_search_pages(spark, data_dir, "page_id"), Quarantine.in_scratch(spark)
    )


def topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ranked topic to the posts found for it in the same crawl."""
    topics = crawls.rename_topic_columns(
        ranked_rows(_read_board_pages(spark, data_dir, "page_id", "crawl_id"))
    )
    posts = crawls.rename_search_columns(
        page_posts(read_repartitioned(spark, data_dir, "search_pages"))
    )
    key_cols = ["board_page_id", "board_pos", "page_id", "pos"]
    joined = crawls.join_topics_with_posts(materialize(topics, "topics"), posts)
    return joined.select(*key_cols, "crawl_id", "rank", "title", "text", "fetched_at")


def search_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search pages, posts and failures per hour and layout."""
    return compute_hourly_health(_read_search_pages(spark, data_dir, "fetched_at"))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's fetched topics, topics with posts, and search pages that match no topic."""
    return crawls.compute_crawl_coverage(
        read_table(spark, data_dir, "board_pages"),
        ranked_rows(_read_board_pages(spark, data_dir, "crawl_id")),
        _read_search_pages(spark, data_dir, "crawl_id", "url"),
    )


def crawl_mood_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mood index of each board fetch, with topics weighted equally and by heat."""
    posts = crawls.rename_search_columns(
        page_posts(_read_search_pages(spark, data_dir, "page_id", "crawl_id", "url"))
    )
    ranked = ranked_rows(read_repartitioned(spark, data_dir, "board_pages"))
    return crawls.compute_mood_index(ranked, inputs.model(spark, data_dir).score(posts))


def board_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which topics entered, left, rose or fell between consecutive fetches of a board."""
    pages = _read_board_pages(spark, data_dir, "url", "page_id", "fetched_at")
    return board_history.compute_rank_changes(ranked_rows(pages))


def topic_board_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's streaks of consecutive appearances on a board."""
    pages = _read_board_pages(spark, data_dir, "url", "page_id", "fetched_at")
    return board_history.find_board_streaks(ranked_rows(pages))


def sentiment_by_board_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment by the topic's board rank as of each score's timestamp."""
    ranked = ranked_rows(_read_board_pages(spark, data_dir, "fetched_at"))
    return average_by_board_rank(inputs.scores(spark, data_dir), ranked)
