"""Logistic regression on binary term features, as a challenger model to naive Bayes.

The objective is the mean logistic loss plus `l2` times the sum of squared weights; the intercept is
not penalised. Documents have `terms` and `label` columns, and all other columns form their key.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.operators.bayes import probability
from trendmood.operators.lookup import BROADCAST_SETTING, TableSize, sum_term_weights
from trendmood.operators.vocabulary import Vocabulary
from trendmood.workspace import materialize

_MAX_ITERATIONS = 2000
# Sentinel term added to every document; its weight is the intercept.
_INTERCEPT_TERM = ""
# MLlib broadcasts each term's weight, mean and scale.
_VALUES_PER_TERM = 3


def _features() -> Column:
    return F.array_union("terms", F.array(F.lit(_INTERCEPT_TERM)))


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted model: a table of `term` and `weight`, and the solver's iteration count."""

    weights: DataFrame
    size: TableSize
    n_iterations: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace `terms` with the probability `sentiment_score` and the `prediction`."""
        margins = sum_term_weights(
            docs.withColumn("terms", _features()), self.weights, self.size
        )
        score = probability(F.col("weight"))
        output_columns = {
            "sentiment_score": score,
            "prediction": (score > 0.5).cast("int"),
        }
        return margins.withColumns(output_columns).drop("weight")


def fit_logistic(
    docs: DataFrame, stopwords: DataFrame, l2: float = 0.005, tolerance: float = 1e-4
) -> LogisticModel:
    """Fit a model on the full vocabulary using MLlib's L-BFGS solver.

    Training stops when the relative change in loss falls below `tolerance`. The vocabulary is
    broadcast, so a `ValueError` is raised if it exceeds the broadcast limit.
    """
    spark = docs.sparkSession
    docs = materialize(docs.withColumn("terms", _features()), "documents")
    vocabulary = Vocabulary(docs, stopwords)
    size, terms = vocabulary.size, vocabulary.terms
    if not size.fits_broadcast(spark, _VALUES_PER_TERM):
        raise ValueError(f"{size.n_rows} terms need a higher {BROADCAST_SETTING}")

    estimator = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=size.n_rows
    )
    vectorizer = estimator.fit(terms.select(F.array("term").alias("terms")))
    feature_names = vectorizer.vocabulary
    train_df = vectorizer.transform(docs).select(
        "label", "features", F.lit(1.0).alias("weight")
    )
    # MLlib scales each feature to unit variance while solving, which costs hundreds of iterations
    # for rare terms. A synthetic row, weighted too low to affect the loss, equalises the variances.
    synthetic_row = spark.range(1, numPartitions=1).select(
        F.lit(1).alias("label"),
        array_to_vector(F.array_repeat(F.lit(1e12), len(feature_names))).alias(
            "features"
        ),
        F.lit(docs.count() * 1e-25).alias("weight"),
    )
    model = LogisticRegression(
        regParam=2 * l2,
        standardization=False,
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
        tol=tolerance,
    ).fit(train_df.union(synthetic_row))

    weights = model.coefficients.toArray().copy()
    weights[feature_names.index(_INTERCEPT_TERM)] += model.intercept
    weights_df = spark.createDataFrame(
        pa.table({"term": feature_names, "weight": weights})
    )
    return LogisticModel(weights_df, size, model.summary.totalIterations)
