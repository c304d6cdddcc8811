"""Readers for labelled corpora and stop word lists, from UTF-8 text files or tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.columns import evaluate_once
from trendmood.functions.text import strip_whitespace
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.tables import is_parquet_path, read_path, repartition_small_scan


def read_lines(spark: SparkSession, path: str, corpus: str) -> DataFrame:
    """Read the lines of one corpus as `line_id`, `corpus` and `line`.

    A path ending in `.parquet` is read as a table of lines and filtered by `corpus`. Any other
    path is read as a headerless text file or a folder of such files.
    """
    if is_parquet_path(path):
        return read_path(spark, path, "corpus_lines").filter(F.col("corpus") == corpus)
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(corpus).alias("corpus"),
        F.col("value").alias("line"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split `id,label,content` into `source_id`, `label` and `content`, or give an `error`.

    Only the first two commas separate, so content keeps its commas and quotes.
    """
    split_lines = lines.withColumn("fields", evaluate_once(F.split("line", ",", 3)))
    source_id, label, content = (F.get("fields", index) for index in range(3))
    label = strip_whitespace(label)
    error = F.when(content.isNull(), "fields").when(~label.isin("0", "1"), "label")
    return split_lines.select(
        "line_id",
        "corpus",
        "line",
        F.when(error.isNull(), source_id).alias("source_id"),
        F.when(error.isNull(), label).cast("int").alias("label"),
        F.when(error.isNull(), content).alias("content"),
        error.alias("error"),
    )


def _quarantine_invalid_lines(parsed: DataFrame, quarantine: Quarantine) -> None:
    # Re-parsing is cheaper than materializing, so invalid lines are found in a separate scan.
    quarantine.hold(parsed.select("line_id", "corpus", "line", "error"), "corpus_lines")


def parse_valid_examples(
    lines: DataFrame, quarantine: Quarantine = DROP_INVALID
) -> DataFrame:
    """Parse lines and return the valid ones as `line_id`, `corpus`, `label` and `text`."""
    parsed = parse_lines(lines)
    _quarantine_invalid_lines(parsed, quarantine)
    valid = parsed.filter(F.isnull("error"))
    return valid.select("line_id", "corpus", "label", F.col("content").alias("text"))


def read_examples(
    spark: SparkSession, path: str, corpus: str, quarantine: Quarantine = DROP_INVALID
) -> DataFrame:
    """Read the valid examples of one corpus as `line_id`, `label` and `text`."""
    return repartition_small_scan(
        parse_valid_examples(read_lines(spark, path, corpus), quarantine).drop("corpus")
    )


def read_corpora(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    quarantine: Quarantine = DROP_INVALID,
) -> tuple[DataFrame, DataFrame]:
    """Read the train and test examples, quarantining invalid lines from both corpora together."""
    if train_path == test_path and is_parquet_path(train_path):
        lines = read_path(spark, train_path, "corpus_lines")
        lines = lines.filter(F.col("corpus").isin("train", "test"))
    else:
        lines = read_lines(spark, train_path, "train").union(
            read_lines(spark, test_path, "test")
        )
    _quarantine_invalid_lines(parse_lines(lines), quarantine)
    return read_examples(spark, train_path, "train"), read_examples(
        spark, test_path, "test"
    )


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct, trimmed stop words from a text file or table into a `word` column."""
    if is_parquet_path(path):
        lines = read_path(spark, path, "stopword_lines")
    else:
        lines = spark.read.text(path).toDF("line")
    words = lines.select(strip_whitespace("line").alias("word"))
    return words.filter(F.col("word") != "").distinct()
