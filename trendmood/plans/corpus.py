"""Reports for inspecting the labelled corpora and the stop word list before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmood.functions.text import join_tokens
from trendmood.operators.ordering import top_n_per_group
from trendmood.operators.terms import DEFAULT_TOKENIZER
from trendmood.operators.vocabulary import (
    Vocabulary,
    emoticon_sentiment,
    numeric_token_sentiment,
)
from trendmood.plans import inputs
from trendmood.sources.corpus import parse_lines, read_lines, parse_valid_examples
from trendmood.sources.quarantine import Quarantine
from trendmood.sources.tables import read_repartitioned, read_table

PREVIEW_LINES = 5


def _build_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    train = DEFAULT_TOKENIZER.terms(inputs.examples(spark, data_dir, "train"))
    return Vocabulary(train, inputs.stopwords(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = parse_valid_examples(read_repartitioned(spark, data_dir, "corpus_lines"))
    return DEFAULT_TOKENIZER.terms(examples.drop("label"))


def validate_corpus_lines(
    spark: SparkSession, path: str, corpus: str, strict: bool = False
) -> DataFrame:
    """Parse one corpus from text files or a table. If `strict`, fail on any invalid line."""
    parsed = parse_lines(read_lines(spark, path, corpus))
    Quarantine(strict=strict).hold(parsed, "corpus_lines")
    return parsed


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each corpus line into its id, label and content, or a validation error."""
    return parse_lines(read_table(spark, data_dir, "corpus_lines")).drop("line")


def stopword_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, deduplicated stop words."""
    return inputs.stopwords(spark, data_dir)


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few valid lines of each corpus, cleaning only those lines."""
    examples = parse_valid_examples(read_table(spark, data_dir, "corpus_lines"))
    first_lines = top_n_per_group(examples, ["corpus"], ["line_id"], PREVIEW_LINES)
    words = join_tokens("tokens").alias("words")
    return DEFAULT_TOKENIZER.tokens(first_lines).select(
        "corpus", "line_id", "label", words
    )


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training vocabulary, with each term's index in sorted order."""
    return _build_vocabulary(spark, data_dir).indexed()


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus's document-term matrix over the training vocabulary, in long format."""
    matrix = _build_vocabulary(spark, data_dir).term_counts(
        _load_documents(spark, data_dir)
    )
    return matrix.select("line_id", "corpus", "term", "term_id", "tf")


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and sparsity of each corpus's document-term matrix."""
    return _build_vocabulary(spark, data_dir).matrix_shape(
        _load_documents(spark, data_dir), "corpus"
    )


def emoticon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training-set sentiment per bracketed emoticon, a signal lost in tokenization."""
    return emoticon_sentiment(inputs.examples(spark, data_dir, "train"))


def numeric_token_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training-set sentiment per token that the tokenizer drops for containing digits."""
    return numeric_token_sentiment(inputs.examples(spark, data_dir, "train"))
