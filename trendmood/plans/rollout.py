"""Roll out a retrained model and replace the scores produced by the previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.word_splits import Splitter
from trendmood.operators.bayes import fit
from trendmood.operators.saved_model import load_model, save_model
from trendmood.operators.windows import topic_title
from trendmood.plans import inputs
from trendmood.sources.corpus import read_corpora, read_stopwords
from trendmood.sources.outputs import OutputFolder, read_result, write_result
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.tables import read_path, repartition_small_scan, table_path
from trendmood.workspace import scratch_path


def roll_out_model(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    stopword_path: str,
    posts_path: str,
    model_path: str,
    scores_path: str,
    quarantine: Quarantine = DROP_INVALID,
    segmenter: Splitter | None = None,
) -> DataFrame:
    """Retrain on the train and test corpora, rescore all posts, and report score changes per title.

    The new model reuses the old model's settings and is saved as a new version. The new scores are
    tagged with `model_version` and atomically overwrite the stored ones. The old model is the
    version that produced the stored scores, so an interrupted run can safely be retried.
    """
    old_model = load_model(
        spark, model_path, segmenter, _get_scoring_model_version(spark, scores_path)
    )
    train, test = read_corpora(spark, train_path, test_path, quarantine)
    new_model = fit(
        train.union(test),
        read_stopwords(spark, stopword_path),
        old_model.tokenizer,
        old_model.alpha,
    )
    version = save_model(new_model, model_path)

    posts = repartition_small_scan(read_path(spark, posts_path, "posts")).select(
        "post_id", topic_title(), "text"
    )
    old_scores, new_scores = (
        model.score(posts).select("post_id", "title", "sentiment_score", "prediction")
        for model in (old_model, load_model(spark, model_path, segmenter, version))
    )
    versioned_scores = new_scores.drop("title").withColumn(
        "model_version", F.lit(version)
    )
    new_scores = write_result(versioned_scores, scores_path)
    prediction_delta = F.col("new.prediction") - F.col("old.prediction")
    return (
        old_scores.alias("old")
        .join(new_scores.alias("new"), "post_id")
        .groupBy("title")
        .agg(
            F.count("*").alias("n_posts"),
            F.avg("old.sentiment_score").alias("old_avg_score"),
            F.avg("new.sentiment_score").alias("new_avg_score"),
            F.count_if(prediction_delta > 0).alias("n_turned_positive"),
            F.count_if(prediction_delta < 0).alias("n_turned_negative"),
        )
    )


def _get_scoring_model_version(spark: SparkSession, scores_path: str) -> int | None:
    """Return the model version recorded in the stored scores, or None if there is none."""
    if OutputFolder(spark, scores_path).is_empty():
        return None
    first_row = read_result(spark, scores_path).first()
    return first_row.asDict().get("model_version") if first_row else None


def rescore_after_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each topic's sentiment changes after retraining with the test corpus included."""
    corpus_path = table_path(data_dir, "corpus_lines")
    return roll_out_model(
        spark,
        train_path=corpus_path,
        test_path=corpus_path,
        stopword_path=table_path(data_dir, "stopword_lines"),
        posts_path=table_path(data_dir, "posts"),
        model_path=inputs.fit_and_save_model(spark, data_dir),
        scores_path=scratch_path(spark, "scores"),
        quarantine=Quarantine.in_scratch(spark),
    )
