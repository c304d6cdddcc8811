"""Multinomial naive Bayes for the labels 0 (negative) and 1 (positive), built from aggregates.

The model is a table of term counts plus a few totals, so the vocabulary has no size limit and two
models can be merged by adding their counts. Unlike in MLlib, the class priors are not smoothed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import columns_except
from trendmood.operators.lookup import TableSize, sum_term_weights, table_size
from trendmood.operators.terms import DEFAULT_TOKENIZER, Tokenizer
from trendmood.workspace import materialize

LABELS = (0, 1)

_TIE_TOLERANCE = 1e-9
# Sentinel term appended once to every document, so a single pass counts both terms and documents.
_DOC_COUNT_TERM = ""


def count_terms(
    docs: DataFrame, stopwords: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the `terms` of labelled documents, returning `n0` and `n1` per `by` and `term`.

    A soft `label` between 0 and 1 contributes fractionally to each class. Stop words are counted
    too and flagged with `is_stop`, which is far cheaper than removing them from every document.
    """
    terms_with_sentinel = F.concat("terms", F.array(F.lit(_DOC_COUNT_TERM)))
    counts = (
        docs.select(*by, "label", F.explode(terms_with_sentinel).alias("term"))
        .groupBy(*by, "term")
        .agg(F.sum(1 - F.col("label")).alias("n0"), F.sum("label").alias("n1"))
    )
    distinct_stopwords = stopwords.select("word").distinct()
    joined = counts.join(distinct_stopwords, F.col("term") == F.col("word"), "left")
    return joined.withColumn("is_stop", F.isnotnull("word")).drop("word")


def merge_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the per-label counts, grouped by the `by` columns and term."""
    sums = (F.sum(f"n{label}").alias(f"n{label}") for label in LABELS)
    return counts.groupBy(*by, "term", "is_stop").agg(*sums)


def in_vocabulary() -> Column:
    """Return a counts table predicate that excludes stop words and the sentinel term."""
    return (F.col("term") != _DOC_COUNT_TERM) & ~F.col("is_stop")


def term_occurrences() -> Column:
    """Return a term's total count across both labels."""
    return (F.col("n0") + F.col("n1")).alias("uses")


def predict(log_odds: Column) -> Column:
    """Return the more probable label. Ties within floating-point tolerance resolve to 0."""
    return (log_odds > _TIE_TOLERANCE).cast("int")


def probability(log_odds: Column) -> Column:
    """Convert log odds to the probability of label 1. Overflow yields 0, never NaN."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class CountTotals:
    """Totals used to normalise counts into probabilities. Sequences are indexed by label."""

    n_docs: Sequence[float]
    n_tokens: Sequence[float]
    n_terms: int
    size: TableSize

    def __post_init__(self):
        if not all(self.n_docs):
            raise ValueError("training needs at least one document of each label")

    def log_prior(self, label: int) -> float:
        return math.log(self.n_docs[label] / sum(self.n_docs))

    @property
    def prior_log_odds(self) -> float:
        return self.log_prior(1) - self.log_prior(0)

    def log_prob(self, label: int, alpha: float) -> Column:
        """Return the smoothed log probability of a term given `label`."""
        smoothed_total = self.n_tokens[label] + alpha * self.n_terms
        return F.log(F.try_divide(F.col(f"n{label}") + alpha, F.lit(smoothed_total)))

    def log_ratio(self, alpha: float) -> Column:
        """Return a term's log-likelihood ratio: what each occurrence adds to label 1's log odds."""
        return self.log_prob(1, alpha) - self.log_prob(0, alpha)


def compute_totals(
    counts: DataFrame, by: Sequence[str] = ()
) -> dict[tuple, CountTotals]:
    """Collect the totals for each model in `counts`, keyed by the low-cardinality `by` columns."""

    def sum_by_label(condition: Column) -> Column:
        return F.array(
            *(F.sum(F.when(condition, F.col(f"n{c}")).otherwise(0)) for c in LABELS)
        )

    summaries = counts.groupBy(*by).agg(
        sum_by_label(F.col("term") == _DOC_COUNT_TERM),
        sum_by_label(in_vocabulary()),
        F.count_if(in_vocabulary()),
        table_size(term_occurrences()),
    )
    return {
        tuple(key): CountTotals(n_docs, n_tokens, n_terms, TableSize(*size))
        for *key, n_docs, n_tokens, n_terms, size in summaries.collect()
    }


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A fitted naive Bayes sentiment model.

    The scoring methods treat all columns other than `text` (or `terms`) as the document key. They
    return the key columns along with the results, and drop the text.
    """

    counts: DataFrame
    totals: CountTotals
    stopwords: DataFrame
    tokenizer: Tokenizer = DEFAULT_TOKENIZER
    alpha: float = 1.0

    @property
    def vocabulary(self) -> DataFrame:
        """Each `term` with its counts `n0` and `n1` and its `log_ratio`."""
        log_ratio = self.totals.log_ratio(self.alpha).alias("log_ratio")
        return self.counts.filter(in_vocabulary()).select("term", "n0", "n1", log_ratio)

    def parameters(self) -> DataFrame:
        """Return `n`, `log_prob` and the label's `n_docs` and `log_prior` per term and label."""
        per_label = [
            F.struct(
                F.lit(label).alias("label"),
                F.col(f"n{label}").alias("n"),
                self.totals.log_prob(label, self.alpha).alias("log_prob"),
                F.lit(self.totals.n_docs[label]).cast(self.count_type).alias("n_docs"),
                F.lit(self.totals.log_prior(label)).alias("log_prior"),
            )
            for label in LABELS
        ]
        return self.vocabulary.select("term", F.inline(F.array(*per_label)))

    @property
    def count_type(self) -> str:
        """The SQL type of the counts: `bigint`, or `double` after training on unlabelled text."""
        return dict(self.counts.dtypes)["n0"]

    def log_joints(self, docs: DataFrame) -> DataFrame:
        """Compute the joint log-likelihoods `log_joint_0` and `log_joint_1`, and `prediction`."""
        names = [f"log_joint_{label}" for label in LABELS]
        weights = {names[c]: self.totals.log_prob(c, self.alpha) for c in LABELS}
        joints = self._sum(self.tokenizer.terms(docs), weights).withColumns(
            {names[c]: F.col(names[c]) + self.totals.log_prior(c) for c in LABELS}
        )
        return joints.withColumn(
            "prediction", predict(F.col(names[1]) - F.col(names[0]))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute `n_known`, `log_odds`, the probability `sentiment_score`, and `prediction`.

        `n_known` counts in-vocabulary terms. A text with none scores the positive class prior.
        """
        return self.score_terms(self.tokenizer.terms(docs))

    def score_terms(self, docs: DataFrame) -> DataFrame:
        """Like `score`, for documents that are already tokenized into `terms`."""
        weights = {"n_known": F.lit(1), "log_odds": self.totals.log_ratio(self.alpha)}
        log_odds = F.col("log_odds") + self.totals.prior_log_odds
        return self._sum(docs, weights).withColumns(
            {
                "log_odds": log_odds,
                "sentiment_score": probability(log_odds),
                "prediction": predict(log_odds),
            }
        )

    def learn(self, docs: DataFrame) -> SentimentModel:
        """Return a new model incrementally updated with `docs`, which have `terms` and `label`."""
        merged = merge_counts(
            self.counts.unionByName(count_terms(docs, self.stopwords))
        )
        counts = materialize(merged, "counts")
        return replace(self, counts=counts, totals=compute_totals(counts)[()])

    def _sum(self, docs: DataFrame, weights: dict[str, Column]) -> DataFrame:
        # Keep stop words in the table with null weights: they are hot keys and must not be shuffled.
        columns = (
            F.when(in_vocabulary(), weight).alias(name)
            for name, weight in weights.items()
        )
        table = self.counts.select("term", term_occurrences(), *columns)
        return sum_term_weights(docs, table, self.totals.size)


def fit(
    examples: DataFrame,
    stopwords: DataFrame,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    alpha: float = 1.0,
) -> SentimentModel:
    """Fit a model in a single pass over rows with `text` and `label` columns."""
    if alpha <= 0:
        raise ValueError("alpha must be positive")
    docs = tokenizer.terms(examples)
    counts = materialize(count_terms(docs, stopwords), "counts")
    return SentimentModel(
        counts, compute_totals(counts)[()], stopwords, tokenizer, alpha
    )


def self_train(
    model: SentimentModel, unlabelled: DataFrame, iterations: int = 3
) -> SentimentModel:
    """Adapt a model to unlabelled documents with a `terms` column, using expectation maximisation.

    Each iteration adds the documents to the labelled counts, using the previous iteration's
    probabilities as soft labels (Nigam et al., Machine Learning 39, 2000). The documents are
    repartitioned by key once, so joining them to their labels needs no further shuffle.
    """
    keys = columns_except(unlabelled, "terms")
    n_partitions = int(unlabelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = unlabelled.repartition(n_partitions, *keys).persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only sees the partitioning of a cached DataFrame once it is materialized.
        docs.count()
        adapted = model
        for _ in range(iterations):
            soft_labels = adapted.score_terms(docs).withColumnRenamed(
                "sentiment_score", "label"
            )
            adapted = model.learn(docs.join(soft_labels.hint("shuffle_hash"), keys))
        return adapted
    finally:
        docs.unpersist()
