"""Text cleaning, tokenization, word segmentation and term statistics for posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.text import join_tokens
from trendmood.functions.word_splits import character_pairs
from trendmood.operators.noise import remove_noise, measure_rule_effects
from trendmood.operators.segmentation import find_new_words, audit_lexicon
from trendmood.operators.terms import DEFAULT_TOKENIZER, Tokenizer, drop_stopwords
from trendmood.operators.vocabulary import (
    Vocabulary,
    estimate_distinct_counts,
    find_frequent_terms,
)
from trendmood.plans import inputs
from trendmood.sources.lexicons import read_lexicon
from trendmood.sources.tables import read_table, table_path


def _words(spark: SparkSession, data_dir: str, tokenizer: Tokenizer) -> DataFrame:
    return tokenizer.tokens(inputs.posts(spark, data_dir)).select(
        "post_id",
        join_tokens("tokens").alias("words"),
        F.size("tokens").alias("n_tokens"),
    )


def _load_timestamped_terms(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    posts = inputs.posts(spark, data_dir, "seen_at", *columns).filter(
        F.isnotnull("seen_at")
    )
    return drop_stopwords(
        DEFAULT_TOKENIZER.terms(posts), inputs.stopwords(spark, data_dir)
    )


def strip_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links, mentions, tags, headlines, zero-width spaces and line breaks from posts."""
    return remove_noise(inputs.posts(spark, data_dir)).withColumnRenamed(
        "text", "stripped"
    )


def strip_noise_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts with each of the two legacy cleaning profiles."""
    posts = inputs.posts(spark, data_dir)
    for profile in ("service", "notebook"):
        column = f"{profile}_text"
        posts = remove_noise(
            posts.withColumn(column, F.col("text")), profile, column=column
        )
    return posts.drop("text")


def noise_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that each cleaning rule changes or leaves with no letters, per profile."""
    return measure_rule_effects(inputs.posts(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post as space-separated alphabetic tokens, with one token per Han character."""
    return _words(spark, data_dir, DEFAULT_TOKENIZER)


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input for each post: lowercased tokens with stop words removed."""
    docs = DEFAULT_TOKENIZER.terms(inputs.posts(spark, data_dir))
    return drop_stopwords(docs, inputs.stopwords(spark, data_dir)).select(
        "post_id", join_tokens("terms").alias("terms"), F.size("terms").alias("n_terms")
    )


def lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct lexicon words, their weights and whether segmentation keeps them intact."""
    return audit_lexicon(read_lexicon(spark, table_path(data_dir, "lexicon")))


def segment_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each post into lexicon words using forward maximum matching."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return _words(spark, data_dir, Tokenizer(mode="longest_match", lexicon=lexicon))


def segment_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each post into its most probable sequence of lexicon words."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return _words(spark, data_dir, Tokenizer(mode="best_path", lexicon=lexicon))


def segment_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each post into its most probable words, including out-of-vocabulary words."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return _words(spark, data_dir, Tokenizer(mode="unknown_words", lexicon=lexicon))


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary words used in multiple posts, as candidates for the lexicon."""
    lexicon = read_table(spark, data_dir, "lexicon")
    tokenized = Tokenizer(mode="unknown_words", lexicon=lexicon).tokens(
        inputs.posts(spark, data_dir)
    )
    return find_new_words(tokenized, lexicon)


def segment_with_user_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each post with a custom segmenter, in this case overlapping character bigrams."""
    return _words(spark, data_dir, Tokenizer(mode="custom", segmenter=character_pairs))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of terms outside the training vocabulary; a rise indicates drift."""
    train = DEFAULT_TOKENIZER.terms(inputs.examples(spark, data_dir, "train"))
    vocabulary = Vocabulary(train, inputs.stopwords(spark, data_dir))
    return vocabulary.hourly_coverage(_load_timestamped_terms(spark, data_dir))


def distinct_topics_and_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct topic and term counts per hour and day, for sizing jobs."""
    return estimate_distinct_counts(_load_timestamped_terms(spark, data_dir, "title"))


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most frequent terms, as stop word candidates."""
    return find_frequent_terms(_load_timestamped_terms(spark, data_dir))
