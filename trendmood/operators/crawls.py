"""Join a board's topics with the search pages fetched in the same crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.operators.lookup import join_skewed
from trendmood.operators.search_results import summarize_pages
from trendmood.workspace import materialize

SEARCH_KEY = ["crawl_id", "search_url"]

_TOPICS_PER_SALT_BUCKET = 16


def rename_topic_columns(board_rows: DataFrame) -> DataFrame:
    """Prefix `page_id` and `pos` with `board_` to avoid collisions with the post columns."""
    return board_rows.withColumnsRenamed(
        {"page_id": "board_page_id", "pos": "board_pos"}
    )


def rename_search_columns(search_rows: DataFrame) -> DataFrame:
    """Rename `url` to `search_url` to match the topics' join key."""
    return search_rows.withColumnRenamed("url", "search_url")


def join_topics_with_posts(topics: DataFrame, posts: DataFrame) -> DataFrame:
    """Join topics to posts on crawl and search URL, preserving duplicates.

    `topics` should be materialized, as it is counted first. Join keys shared by many topics are
    salted, and their posts are replicated to every salt bucket. This keeps a task's output
    proportional to its input size, which is what Spark uses to split skewed partitions.

    Neither side is broadcast, because Spark would estimate their sizes from the compressed pages.
    """
    key_hash = F.xxhash64(*SEARCH_KEY).alias("_address")
    n_buckets = F.ceil(F.count("*") / _TOPICS_PER_SALT_BUCKET).alias("_n_pieces")
    hot_keys = topics.groupBy(key_hash).agg(n_buckets).filter(F.col("_n_pieces") > 1)
    if hot_keys.isEmpty():
        return topics.join(posts.hint("merge"), SEARCH_KEY)
    hot_keys, n_buckets = materialize(hot_keys, "crowded"), F.coalesce(
        "_n_pieces", F.lit(1)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = join_skewed(
            df.select("*", key_hash), hot_keys, ["_address"], "left"
        )
        return with_bucket_counts.select(*df.columns, salt.alias("_piece"))

    salted_topics = add_salt(topics, F.pmod(F.xxhash64(*topics.columns), n_buckets))
    replicated_posts = add_salt(posts, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_topics.join(
        replicated_posts.hint("merge"), [*SEARCH_KEY, "_piece"]
    ).drop("_piece")


def compute_crawl_coverage(
    board_pages: DataFrame, ranked: DataFrame, search_pages: DataFrame
) -> DataFrame:
    """Count each crawl's topics, fetched topics, topics with posts, and unmatched search pages."""
    page_summaries = summarize_pages(
        rename_search_columns(search_pages).select(*SEARCH_KEY, "html")
    )
    combined = (
        ranked.select(*SEARCH_KEY, F.lit(True).alias("is_topic"))
        .unionByName(
            page_summaries.select(*SEARCH_KEY, "n_posts"), allowMissingColumns=True
        )
        .unionByName(board_pages.select("crawl_id"), allowMissingColumns=True)
    )
    url_stats = combined.groupBy(*SEARCH_KEY).agg(
        (F.count("is_topic") > 0).alias("is_topic"),
        F.count("n_posts").alias("n_pages"),
        F.sum("n_posts").alias("n_posts"),
    )
    is_topic = F.col("is_topic")
    return url_stats.groupBy("crawl_id").agg(
        F.count_if(is_topic).alias("n_topics"),
        F.count_if(is_topic & (F.col("n_pages") > 0)).alias("n_fetched"),
        F.count_if(is_topic & (F.col("n_posts") > 0)).alias("n_with_posts"),
        F.sum(F.when(is_topic, 0).otherwise(F.col("n_pages"))).alias("n_stray_pages"),
    )


def compute_mood_index(ranked: DataFrame, scored_posts: DataFrame) -> DataFrame:
    """Compute the unweighted and heat-weighted mean sentiment of each board page's topics.

    Only topics with posts are included. Posts are aggregated before the join, so repeated fetches
    do not cause fan-out.
    """
    topic_sentiment = scored_posts.groupBy(*SEARCH_KEY).agg(
        F.count("*").alias("n_posts"), F.avg("sentiment_score").alias("mood")
    )
    weight = F.when(F.col("heat") > 0, F.col("heat").cast("double"))
    return (
        rename_topic_columns(ranked)
        .join(topic_sentiment.hint("merge"), SEARCH_KEY)
        .groupBy("board_page_id", "url", "fetched_at")
        .agg(
            F.count("*").alias("n_topics"),
            F.sum("n_posts").alias("n_posts"),
            F.avg("mood").alias("plain_mood"),
            (F.sum(weight * F.col("mood")) / F.sum(weight)).alias("weighted_mood"),
        )
    )
