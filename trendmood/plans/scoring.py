"""Batch scoring of collected posts, and topic reports built on the scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.times import timestamp_literal
from trendmood.operators import explain
from trendmood.operators.bayes import SentimentModel, self_train
from trendmood.operators.saved_model import load_model
from trendmood.operators.terms import Tokenizer
from trendmood.operators.windows import (
    LIVE_WINDOWS,
    WINDOW_KEY,
    WindowConfig,
    build_leaderboard,
    score_sum_aggs,
    topic_title,
    with_average,
)
from trendmood.plans import inputs
from trendmood.sources.outputs import write_result
from trendmood.sources.tables import (
    read_path,
    read_table,
    repartition_small_scan,
    table_path,
)
from trendmood.workspace import materialize, scratch_path


def score_archive(
    spark: SparkSession, posts_path: str, model: SentimentModel, output_path: str
) -> DataFrame:
    """Score a table of posts, write the scores to `output_path`, and return the written table."""
    posts = repartition_small_scan(read_path(spark, posts_path, "posts")).select(
        "post_id", "text"
    )
    scores = model.score(posts).select("post_id", "sentiment_score", "prediction")
    return write_result(scores, output_path)


def filter_last_window_posts(
    posts: DataFrame,
    as_of: datetime | None = None,
    windows: WindowConfig = LIVE_WINDOWS,
) -> DataFrame:
    """Return the posts in the last closed window at `as_of`, which defaults to the latest post time.

    The window bounds are added as columns. They are literals, so the filter is pushed down to the scan.
    """
    if as_of is None:
        now = posts.agg(F.unix_seconds(F.max("seen_at"))).first()[0] or 0
    else:
        now = as_of.timestamp()
    start = timestamp_literal(windows.last_end(now) - windows.length)
    end = timestamp_literal(windows.last_end(now))
    recent_posts = posts.filter((F.col("seen_at") >= start) & (F.col("seen_at") < end))
    return recent_posts.withColumns({"window_start": start, "window_end": end})


def rank_recent_topics(
    spark: SparkSession,
    posts_path: str,
    model: SentimentModel,
    as_of: datetime | None = None,
    windows: WindowConfig = LIVE_WINDOWS,
) -> DataFrame:
    """Rank topics by mean sentiment in the last closed window, scoring only that window's posts."""
    recent_posts = filter_last_window_posts(
        read_path(spark, posts_path, "posts"), as_of, windows
    )
    # A single window spans only a few input files, so repartition to parallelize scoring.
    recent_posts = recent_posts.repartition(
        spark.sparkContext.defaultParallelism, "post_id"
    )
    scored = model.score(
        recent_posts.withColumn("title", topic_title()).drop("seen_at")
    )
    return build_leaderboard(
        with_average(scored.groupBy(*WINDOW_KEY).agg(*score_sum_aggs()))
    )


def latest_post_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and rank the topics of the last closed 30-second window by sentiment."""
    return rank_recent_topics(
        spark, table_path(data_dir, "posts"), inputs.model(spark, data_dir)
    )


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each post is positive, using the saved model."""
    model = load_model(spark, inputs.fit_and_save_model(spark, data_dir))
    return score_archive(
        spark, table_path(data_dir, "posts"), model, scratch_path(spark, "scores")
    )


def word_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post with a saved model that uses lexicon words instead of single characters."""
    tokenizer = Tokenizer(
        mode="best_path", lexicon=read_table(spark, data_dir, "lexicon")
    )
    model = load_model(spark, inputs.fit_and_save_model(spark, data_dir, tokenizer))
    scored = model.score(inputs.posts(spark, data_dir))
    return scored.select("post_id", F.col("n_known").cast("int"), "sentiment_score")


def nb_self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's score before and after self-training on the unlabelled posts."""
    initial_model = inputs.model(spark, data_dir)
    docs = materialize(
        initial_model.tokenizer.terms(inputs.posts(spark, data_dir)), "terms"
    )
    initial_scores, final_scores = (
        model.score_terms(docs).select(
            "post_id", F.col("sentiment_score").alias(col_name)
        )
        for col_name, model in (
            ("initial_score", initial_model),
            ("final_score", self_train(initial_model, docs)),
        )
    )
    return initial_scores.join(final_scores, "post_id")


def topic_positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of posts classified as positive and its mean sentiment score."""
    scored = inputs.model(spark, data_dir).score(inputs.posts(spark, data_dir, "title"))
    return explain.positive_share(scored, "title")


def topic_extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's three most positive and three most negative posts."""
    posts = inputs.posts(spark, data_dir, "title")
    return explain.extreme_posts(inputs.model(spark, data_dir), posts)


def topic_term_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms with the largest absolute contribution to each topic's scores."""
    posts = inputs.posts(spark, data_dir, "title")
    return explain.term_contributions(inputs.model(spark, data_dir), posts)
