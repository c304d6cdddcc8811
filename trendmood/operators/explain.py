"""Explain sentiment scores through the terms and posts that make a topic positive or negative."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import explode_literals
from trendmood.operators.bayes import SentimentModel, term_occurrences
from trendmood.operators.lookup import join_terms, prefilter_history
from trendmood.operators.ordering import top_n_per_group
from trendmood.workspace import materialize

_POSTS_PER_TASK = 10_000
_MAX_SALTED_TITLES = 4096


def _top_and_bottom_rows(
    rows: DataFrame, group_cols: list[str], polarity: Column, tie_break: str, limit: int
) -> DataFrame:
    """Return each group's top and bottom `limit` rows by polarity, with `side` and `position`."""
    with_side = rows.withColumn("side", explode_literals(["positive", "negative"]))
    sort_key = F.when(F.col("side") == "positive", -polarity).otherwise(polarity)
    return top_n_per_group(
        with_side, [*group_cols, "side"], [sort_key, tie_break], limit
    )


def strongest_terms(model: SentimentModel, limit: int = 100) -> DataFrame:
    """Return the most predictive terms for each sentiment."""
    odds = (F.col("n1") + model.alpha) / (F.col("n0") + model.alpha)
    return _top_and_bottom_rows(model.vocabulary, [], odds, "term", limit).select(
        "side",
        "position",
        "term",
        F.col("n1").alias("n_positive"),
        F.col("n0").alias("n_negative"),
        "log_ratio",
    )


def stopword_sentiment(model: SentimentModel) -> DataFrame:
    """Estimate the sentiment each stop `word` in the training text would carry if it were kept.

    `influence` is the absolute log-odds contribution of all its occurrences. Words with high
    influence, such as negations, are best removed from the stop word list.
    """
    log_ratio = model.totals.log_ratio(model.alpha)
    return model.counts.filter("is_stop").select(
        F.col("term").alias("word"),
        F.col("n1").alias("n_positive"),
        F.col("n0").alias("n_negative"),
        log_ratio.alias("log_ratio"),
        (term_occurrences() * F.abs(log_ratio)).alias("influence"),
    )


def extreme_posts(model: SentimentModel, posts: DataFrame, limit: int = 3) -> DataFrame:
    """Return each title's most positive and most negative posts.

    Posts are ranked by log odds, which still differ when probabilities saturate at 0 or 1. Text is
    joined back only for the selected posts.
    """
    with_text = posts.filter(F.isnotnull("text")).select("post_id", "title", "text")
    selected = _top_and_bottom_rows(
        model.score(with_text), ["title"], F.round("log_odds", 6), "post_id", limit
    )
    selected = materialize(selected, "extreme-posts")
    texts = prefilter_history(with_text.drop("title"), selected, ["post_id"])
    return selected.join(texts, "post_id").select(
        "title", "side", "position", "post_id", "text", "sentiment_score"
    )


def _repartition_by_title(posts: DataFrame) -> DataFrame:
    """Repartition post texts by title, salting large titles with a `piece` column.

    `piece` is null for unsalted titles. Fewer than 4096 titles are salted, whatever the input size.
    """
    title_hash = F.xxhash64("title").alias("_key")
    title_sizes = materialize(
        posts.groupBy(title_hash).agg(F.count("*").alias("_size")), "title-sizes"
    )
    n_posts = title_sizes.agg(F.zeroifnull(F.sum("_size"))).first()[0]
    bucket_size = max(_POSTS_PER_TASK / 2, n_posts / _MAX_SALTED_TITLES)
    hot_keys = F.broadcast(title_sizes.filter(F.col("_size") > bucket_size))
    # Include `post_id` in the hash, if present, so duplicate texts also spread across buckets.
    post_hash = F.xxhash64("text", *{"post_id"}.intersection(posts.columns))
    salt = F.pmod(post_hash, F.ceil(F.col("_size") / bucket_size)).alias("piece")
    salted = (
        posts.withColumn("_key", title_hash)
        .join(hot_keys, "_key", "left")
        .select("title", salt, "text")
    )
    parallelism = posts.sparkSession.sparkContext.defaultParallelism
    return salted.repartition(
        max(math.ceil(n_posts / _POSTS_PER_TASK), parallelism), "title", "piece"
    )


def term_contributions(
    model: SentimentModel, posts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the terms with the largest absolute contribution to each title's log odds.

    Texts are far smaller than their exploded term counts, so the texts are shuffled and terms are
    counted and ranked within each partition. Only salted titles shuffle all their partial counts.
    """

    def select_top_terms(term_counts: DataFrame, group_cols: list[str]) -> DataFrame:
        weighted = term_counts.withColumn(
            "contribution", F.col("n") * F.col("log_ratio")
        )
        return top_n_per_group(
            weighted,
            group_cols,
            [F.round(F.abs("contribution"), 6).desc(), "term"],
            limit,
        )

    counts = (
        model.tokenizer.terms(_repartition_by_title(posts))
        .select("title", "piece", F.explode("terms").alias("term"))
        .groupBy("title", "piece", "term")
        .agg(F.count("*").alias("n"))
    )
    vocab_counts = join_terms(
        counts, model.vocabulary.select("term", "log_ratio"), model.totals.size
    )
    # Salted titles only have partial counts here, so put each in its own group to survive the top-N.
    vocab_counts = vocab_counts.withColumn(
        "open_term", F.when(F.isnotnull("piece"), F.col("term"))
    )
    totals = (
        select_top_terms(vocab_counts, ["title", "piece", "open_term"])
        .groupBy("title", "term")
        .agg(F.sum("n").alias("n"), F.first("log_ratio").alias("log_ratio"))
    )
    return select_top_terms(totals, ["title"]).select(
        "title", "position", "term", "n", "contribution"
    )


def positive_share(scored: DataFrame, by: str) -> DataFrame:
    """Compute each group's share of posts classified as positive and its mean sentiment score."""
    return scored.groupBy(by).agg(
        F.count("*").alias("n_posts"),
        F.sum("prediction").alias("n_positive"),
        F.avg("prediction").alias("positive_share"),
        F.avg("sentiment_score").alias("avg_score"),
    )
