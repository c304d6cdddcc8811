"""Test model training, persistence, scoring and evaluation."""

from operator import eq, ne
from statistics import fmean

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer

from tests import by_hand
from tests.support import (
    assert_same_rows,
    timestamp_at,
    for_reports,
    make_df,
    collect_rows,
    get_sample_dir,
    read_table_rows,
    write_parquet_file,
)
from trendmood.functions.word_splits import character_pairs
from trendmood.operators import metrics
from trendmood.operators.bayes import fit, self_train
from trendmood.operators.logistic import fit_logistic
from trendmood.operators.lookup import BROADCAST_SETTING
from trendmood.operators.saved_model import load_model, save_model
from trendmood.operators.terms import DEFAULT_TOKENIZER, Tokenizer
from trendmood.plans import inputs, scoring, training
from trendmood.sources.quarantine import InvalidInput, Quarantine

TRAIN_ROWS = [(1, "good good day"), (1, "good film"), (1, "fine day"), (0, "bad film")]
EXPECTED_SCORES = {
    "good": 7 / 8,
    "bad": 7 / 15,
    "bad bad film": 343 / 2647,
    "new": 0.75,
    None: 0.75,
}


def fit_small_model(spark, rows=TRAIN_ROWS, stopwords=(), **options):
    stopwords_df = make_df(spark, [(word,) for word in stopwords], "word string")
    return fit(make_df(spark, rows, "label int, text string"), stopwords_df, **options)


def collect_scores(spark, model, texts):
    scored_df = model.score(
        make_df(spark, list(enumerate(texts)), "id int, text string")
    )
    return [
        score
        for _, score in sorted(collect_rows(scored_df.select("id", "sentiment_score")))
    ]


def test_scores_match_hand_computed_values(spark):
    texts, expected = zip(*EXPECTED_SCORES.items())
    assert collect_scores(spark, fit_small_model(spark), texts) == pytest.approx(
        expected
    )


def test_scores_saturate_for_very_long_texts(spark):
    assert collect_scores(
        spark, fit_small_model(spark), ["good " * 9000, "bad " * 9000]
    ) == [1.0, 0.0]


def test_term_probabilities_match_mllib(spark):
    docs_df = DEFAULT_TOKENIZER.terms(
        make_df(spark, TRAIN_ROWS, "label int, text string")
    )
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(docs_df)
    theta = NaiveBayes(smoothing=0.5).fit(vectorizer.transform(docs_df)).theta
    expected = [
        (term, label, float(theta[label, index]))
        for index, term in enumerate(vectorizer.vocabulary)
        for label in (0, 1)
    ]
    parameters_df = fit_small_model(spark, alpha=0.5).parameters()
    assert_same_rows(parameters_df.select("term", "label", "log_prob"), expected)


def test_model_with_empty_vocabulary_returns_prior(spark):
    model = fit_small_model(spark, [(1, "the"), (0, ""), (0, None), (0, "1")], ["the"])
    assert model.parameters().isEmpty()
    assert collect_scores(spark, model, ["the day"]) == pytest.approx([0.25])


@pytest.mark.parametrize("rows", [[], TRAIN_ROWS[:3]])
def test_training_requires_both_labels(spark, rows):
    with pytest.raises(ValueError, match="each label"):
        fit_small_model(spark, rows)


def test_reloaded_model_preserves_text_settings(spark, tmp_path):
    rows = [(1, "今天天气好 fine"), (0, "天气不好 https://t.co/bad"), (0, "的")]
    lexicon_df = make_df(spark, [("今天", 5), ("天气", 5), ("不好", 2)], "lexicon")
    texts = ["今天不好", "fi e co", "天天 的"]
    for tokenizer in (
        Tokenizer("notebook", "unknown_words", lexicon_df),
        Tokenizer("service", "custom", segmenter=character_pairs),
    ):
        model = fit_small_model(spark, rows, ["的"], tokenizer=tokenizer, alpha=0.3)
        save_model(model, str(tmp_path))
        reloaded = load_model(spark, str(tmp_path), tokenizer.segmenter)
        assert collect_scores(spark, reloaded, texts) == collect_scores(
            spark, model, texts
        )
        assert collect_rows(reloaded.stopwords) == [("的",)]


def test_self_trained_model_save_load_round_trip(spark, tmp_path):
    unlabelled_df = make_df(
        spark, [(1, ["bad", "awful"]), (2, [])], "id int, terms array<string>"
    )
    model = self_train(fit_small_model(spark), unlabelled_df, iterations=1)
    save_model(model, str(tmp_path))
    assert_same_rows(load_model(spark, str(tmp_path)).parameters(), model.parameters())


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_training_from_text_files(spark, tmp_path, awkward_dir, text_files):
    quarantine = Quarantine(str(tmp_path / "rejects"))
    model_path = str(tmp_path / "model")
    held_out_df = training.train_model(
        spark, *text_files, model_path, quarantine=quarantine
    )
    report_df = metrics.classification_report(held_out_df)
    assert_same_rows(report_df, training.train_sentiment_model(spark, awkward_dir))
    parameters_df = load_model(spark, model_path).parameters()
    assert_same_rows(parameters_df, training.nb_fit(spark, awkward_dir))
    rejected_rows = set(
        collect_rows(
            quarantine.read(spark, "corpus_lines").select("corpus", "line", "error")
        )
    )
    assert {("train", "1,1", "fields"), ("test", "2,x,a", "label")} < rejected_rows

    with pytest.raises(InvalidInput):
        training.train_model(
            spark, *text_files, model_path, alpha=2, quarantine=Quarantine(strict=True)
        )
    assert load_model(spark, model_path).alpha == 1


def make_predictions_df(spark, tp, fn, tn, fp):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 0)] * tn + [(0, 1)] * fp
    return make_df(spark, rows, "label int, prediction int")


def test_metrics_match_hand_computed_values(spark):
    predictions_df = make_predictions_df(spark, tp=3, fn=2, tn=2, fp=1)
    expected = [
        ("0", 0.5, 2 / 3, 4 / 7, 3, 0.625),
        ("1", 0.75, 0.6, 2 / 3, 5, 0.625),
        ("macro", 0.625, 19 / 30, 13 / 21, 8, 0.625),
        ("weighted", 0.65625, 0.625, 53 / 84, 8, 0.625),
    ]
    assert_same_rows(metrics.classification_report(predictions_df), expected)
    assert_same_rows(
        metrics.confusion_matrix(predictions_df), [(3, 1, 2, 2, 0.625, 19 / 30)]
    )
    assert_same_rows(
        metrics.area_under_roc(predictions_df, "prediction"), [(5, 3, 19 / 30)]
    )


def test_metrics_with_missing_classes(spark):
    report_df = metrics.classification_report(
        make_predictions_df(spark, tp=0, fn=2, tn=0, fp=0)
    )
    supports = {"0": 0, "1": 2, "macro": 2, "weighted": 2}
    expected = [
        (row_label, 0.0, 0.0, 0.0, support, 0.0)
        for row_label, support in supports.items()
    ]
    assert_same_rows(report_df, expected)
    assert (
        metrics.classification_report(make_predictions_df(spark, 2, 0, 0, 0)).count()
        == 3
    )
    assert metrics.classification_report(
        make_predictions_df(spark, 0, 0, 0, 0)
    ).isEmpty()
    positive_only_df = make_predictions_df(spark, 1, 1, 0, 0)
    assert collect_rows(metrics.area_under_roc(positive_only_df, "prediction")) == [
        (2, 0, None)
    ]


def test_held_out_auc_matches_mllib_and_exceeds_threshold(spark):
    data_dir = get_sample_dir("sf0.01")
    scored_df = inputs.model(spark, data_dir).score(
        inputs.examples(spark, data_dir, "test")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="sentiment_score", numBins=0
    )
    auc = metrics.area_under_roc(scored_df).first().auc
    assert auc == pytest.approx(evaluator.evaluate(scored_df), abs=1e-4)
    assert auc > 0.7


@for_reports(scoring.word_model_scores)
def test_word_model_scores_match_reference(result, data_dir):
    segmenter = by_hand.best_path(read_table_rows(data_dir, "lexicon"))
    model = by_hand.NaiveBayesReference(data_dir, split_run=segmenter)
    expected = [
        (post_id, len(model.known(text)), model.score(text))
        for post_id, _, text, _ in read_table_rows(data_dir, "posts")
    ]
    assert_same_rows(result, expected)


@for_reports(training.tokenizer_comparison)
def test_tokenizer_comparison_matches_reference(result, data_dir):
    lexicon = read_table_rows(data_dir, "lexicon")
    models = {
        "characters": by_hand.NaiveBayesReference(data_dir),
        "character_pairs": by_hand.NaiveBayesReference(
            data_dir, split_run=by_hand.character_pairs
        ),
        "longest_match": by_hand.NaiveBayesReference(
            data_dir, split_run=by_hand.longest_match(lexicon)
        ),
        "best_path": by_hand.NaiveBayesReference(
            data_dir, split_run=by_hand.best_path(lexicon)
        ),
        "spaced": by_hand.NaiveBayesReference(data_dir, split=by_hand.spaced_tokens),
    }
    _, labels, texts = zip(*by_hand.examples(data_dir, "test"))
    predictions_by_tokenizer = {
        name: [model.score(text) > 0.5 for text in texts]
        for name, model in models.items()
    }
    expected = [
        (
            name,
            len(models[name].weights),
            fmean(map(eq, predictions, labels)),
            sum(map(ne, predictions, baseline)),
        )
        for baseline in [predictions_by_tokenizer["characters"]]
        for name, predictions in predictions_by_tokenizer.items()
    ]
    assert_same_rows(result, expected)


def assert_scores_near_optimum(scored_df, data_dir):
    rows = collect_rows(scored_df)
    expected = by_hand.compute_logistic_scores(data_dir)
    assert {row[0]: row[2] for row in rows} == pytest.approx(expected, abs=0.005)
    assert all(prediction == (score > 0.5) for _, _, score, prediction in rows)


@for_reports(training.logistic_sentiment)
def test_logistic_regression_matches_reference(result, data_dir):
    assert_scores_near_optimum(result, data_dir)


def test_rare_terms_do_not_slow_logistic_convergence(spark):
    data_dir = get_sample_dir("sf0.01")
    docs_df = DEFAULT_TOKENIZER.terms(inputs.examples(spark, data_dir, "train"))
    assert fit_logistic(docs_df, inputs.stopwords(spark, data_dir)).n_iterations <= 40


def test_vocabulary_over_broadcast_limit_is_rejected(spark, awkward_dir, as_if_large):
    with pytest.raises(ValueError, match=BROADCAST_SETTING):
        training.logistic_sentiment(spark, awkward_dir)


def test_leaderboard_uses_as_of_timestamp(spark, tmp_path):
    posts = [
        (1, "a", "bad", timestamp_at(9.9)),
        (2, "a", "good", timestamp_at(10)),
        (3, None, None, timestamp_at(39.9)),
    ]
    write_parquet_file(
        tmp_path / "posts", "posts", [*posts, (4, "late", "good", timestamp_at(40))]
    )
    model = fit_small_model(spark)
    path = str(tmp_path / "posts")
    assert_same_rows(
        scoring.rank_recent_topics(spark, path, model, as_of=timestamp_at(47)),
        [
            (timestamp_at(10), timestamp_at(40), "a", 1, 7 / 8, 1),
            (timestamp_at(10), timestamp_at(40), "", 1, 0.75, 2),
        ],
    )
    assert scoring.rank_recent_topics(
        spark, path, model, as_of=timestamp_at(85)
    ).isEmpty()
