"""Training job and reports for model inspection and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.word_splits import character_pairs
from trendmood.operators import metrics, tuning
from trendmood.operators.bayes import fit
from trendmood.operators.explain import stopword_sentiment, strongest_terms
from trendmood.operators.logistic import fit_logistic
from trendmood.operators.saved_model import load_model, save_model
from trendmood.operators.terms import DEFAULT_TOKENIZER, Tokenizer
from trendmood.plans import inputs
from trendmood.sources.corpus import read_corpora, read_stopwords
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.tables import read_table, table_path
from trendmood.workspace import materialize, scratch_path


def train_model(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    stopword_path: str,
    model_path: str,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    alpha: float = 1.0,
    quarantine: Quarantine = DROP_INVALID,
) -> DataFrame:
    """Fit and save a model, replacing any existing one, and return the scored test set.

    The inputs are text files or tables of lines. Both corpora are validated before anything is
    saved, and scoring uses the reloaded model. Pass the result to `metrics` for a report.
    """
    train, test = read_corpora(spark, train_path, test_path, quarantine)
    save_model(
        fit(train, read_stopwords(spark, stopword_path), tokenizer, alpha), model_path
    )
    return load_model(spark, model_path, tokenizer.segmenter).score(test)


def _score_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.model(spark, data_dir).score(inputs.examples(spark, data_dir, "test"))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and report precision, recall, F1 and accuracy on the test set."""
    corpus_path = table_path(data_dir, "corpus_lines")
    scored = train_model(
        spark,
        train_path=corpus_path,
        test_path=corpus_path,
        stopword_path=table_path(data_dir, "stopword_lines"),
        model_path=scratch_path(spark, "model"),
        quarantine=Quarantine.in_scratch(spark),
    )
    return metrics.classification_report(scored)


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all model parameters after a save/load round trip."""
    return load_model(spark, inputs.fit_and_save_model(spark, data_dir)).parameters()


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test example's predicted label and per-class joint log-likelihoods."""
    return inputs.model(spark, data_dir).log_joints(
        inputs.examples(spark, data_dir, "test")
    )


def polar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's 100 most positive and 100 most negative terms."""
    return strongest_terms(inputs.model(spark, data_dir))


def stopword_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment of removed stop words, to identify those worth keeping."""
    return stopword_sentiment(inputs.model(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out ROC AUC from both hard labels and probabilities."""
    scored = _score_held_out(spark, data_dir).select(
        "label", "prediction", "sentiment_score"
    )
    scored = materialize(scored, "held-out")
    return metrics.area_under_roc(scored).select(
        "n_positive",
        "n_negative",
        metrics.confusion_matrix(scored).select("auc_hard").scalar().alias("auc_hard"),
        F.col("auc").alias("auc_score"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out precision and recall at each decision threshold, for choosing a cut-off."""
    return metrics.sweep_thresholds(_score_held_out(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out predicted probabilities with the observed positive rate."""
    return metrics.calibration(_score_held_out(spark, data_dir))


def smoothing_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation accuracy on the training set per smoothing value."""
    train = inputs.examples(spark, data_dir, "train")
    return tuning.cross_validate(train, inputs.stopwords(spark, data_dir))


def text_settings_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how cleaning profiles and stop word removal affect the model and its predictions."""
    train, test = (
        inputs.examples(spark, data_dir, corpus) for corpus in ("train", "test")
    )
    return tuning.compare_text_settings(train, test, inputs.stopwords(spark, data_dir))


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how Han text segmentation strategies affect the model and its predictions."""
    lexicon = read_table(spark, data_dir, "lexicon")
    tokenizers = {
        "characters": DEFAULT_TOKENIZER,
        "character_pairs": Tokenizer(mode="custom", segmenter=character_pairs),
        "longest_match": Tokenizer(mode="longest_match", lexicon=lexicon),
        "best_path": Tokenizer(mode="best_path", lexicon=lexicon),
        "spaced": Tokenizer(mode="spaced"),
    }
    train, test = (
        inputs.examples(spark, data_dir, corpus) for corpus in ("train", "test")
    )
    return tuning.compare_tokenizers(
        train, test, inputs.stopwords(spark, data_dir), tokenizers
    )


def logistic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a logistic regression on the same terms as the naive Bayes model."""
    train, test = (
        inputs.examples(spark, data_dir, corpus) for corpus in ("train", "test")
    )
    model = fit_logistic(
        DEFAULT_TOKENIZER.terms(train), inputs.stopwords(spark, data_dir)
    )
    return model.score(DEFAULT_TOKENIZER.terms(test))
