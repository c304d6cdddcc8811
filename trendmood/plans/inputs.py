"""Loaders for the shared report inputs in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmood.operators.bayes import SentimentModel, fit
from trendmood.operators.saved_model import save_model
from trendmood.operators.terms import DEFAULT_TOKENIZER, Tokenizer
from trendmood.operators.windows import topic_title, filter_valid_scores
from trendmood.sources.corpus import read_examples, read_stopwords
from trendmood.sources.records import RecordFolder
from trendmood.sources.tables import read_repartitioned, read_table, table_path
from trendmood.workspace import scratch_path


def examples(spark: SparkSession, data_dir: str, corpus: str) -> DataFrame:
    """Read the valid lines of one corpus."""
    return read_examples(spark, table_path(data_dir, "corpus_lines"), corpus)


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stopwords(spark, table_path(data_dir, "stopword_lines"))


def posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read each post's id and text, plus any additional `columns`."""
    posts_df = read_repartitioned(spark, data_dir, "posts").withColumn(
        "title", topic_title()
    )
    return posts_df.select("post_id", *columns, "text")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the score feed."""
    return filter_valid_scores(read_table(spark, data_dir, "scores"))


def record_log(data_dir: str) -> RecordFolder:
    return RecordFolder(table_path(data_dir, "score_records"))


def model(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> SentimentModel:
    """Fit a new model on the training corpus."""
    return fit(
        examples(spark, data_dir, "train"), stopwords(spark, data_dir), tokenizer
    )


def fit_and_save_model(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> str:
    """Fit a model on the training corpus, save it to the scratch directory and return its path."""
    path = scratch_path(spark, "model")
    save_model(model(spark, data_dir, tokenizer), path)
    return path
