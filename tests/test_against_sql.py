"""Compare every report that can be expressed in SQL with its DuckDB reference query."""

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from trendmood.plans import (
    corpus,
    corpus_sql,
    loads,
    messages,
    messages_sql,
    scoring,
    scoring_sql,
    snapshots,
    text,
    text_sql,
    training,
    training_sql,
    trends,
    trends_sql,
)
from trendmood.streaming import (
    alerts,
    archive,
    bursts,
    consumer,
    fresh_posts,
    learning,
    live,
    producer,
    results_sql,
    totals,
)

REPORTS = [
    (corpus.corpus_preview, corpus_sql.FIRST_CLEANED_LINES),
    (corpus.corpus_scan, corpus_sql.PARSED_LINES),
    (corpus.emoticon_polarity, corpus_sql.EMOTICON_SENTIMENT),
    (corpus.matrix_shape, corpus_sql.MATRIX_SHAPES),
    (corpus.numeric_token_polarity, corpus_sql.NUMERIC_TOKEN_SENTIMENT),
    (corpus.stopword_scan, corpus_sql.DISTINCT_STOPWORDS),
    (corpus.term_counts, corpus_sql.DOCUMENT_TERM_COUNTS),
    (corpus.vocabulary_fit, corpus_sql.INDEXED_VOCABULARY),
    (loads.window_backfill_merge, trends_sql.DEDUPLICATED_AVERAGES),
    (messages.decode_messages, messages_sql.DECODED_RECORDS),
    (messages.message_delay, messages_sql.HOURLY_DELAYS),
    (messages.record_log_audit, messages_sql.PARTITION_AUDIT),
    (scoring.latest_post_leaderboard, scoring_sql.LATEST_LEADERBOARD),
    (scoring.nb_self_training, scoring_sql.SELF_TRAINED_SCORES),
    (scoring.score_posts, scoring_sql.POST_SCORES),
    (scoring.topic_extreme_posts, scoring_sql.EXTREME_POSTS),
    (scoring.topic_positive_share, scoring_sql.POSITIVE_SHARES),
    (scoring.topic_term_drivers, scoring_sql.TERM_CONTRIBUTIONS),
    (snapshots.snapshot_export, trends_sql.EXPORTED_AVERAGES),
    (text.clean_text, text_sql.CLEANED_POSTS),
    (text.post_terms, text_sql.TERMS_PER_POST),
    (text.strip_noise, text_sql.STRIPPED_POSTS),
    (text.strip_noise_as_written, text_sql.LEGACY_STRIPPED_POSTS),
    (text.vocabulary_coverage, text_sql.HOURLY_VOCABULARY_COVERAGE),
    (training.nb_fit, training_sql.MODEL_PARAMETERS),
    (training.nb_predict, training_sql.HELD_OUT_PREDICTIONS),
    (training.polar_terms, training_sql.STRONGEST_TERMS),
    (training.roc_auc, training_sql.AREAS_UNDER_ROC),
    (training.score_calibration, training_sql.CALIBRATION_BINS),
    (training.smoothing_cross_validation, training_sql.ACCURACY_BY_ALPHA_AND_FOLD),
    (training.stopword_polarity, training_sql.STOPWORD_SENTIMENT),
    (training.text_settings_comparison, training_sql.ACCURACY_BY_TEXT_SETTINGS),
    (training.threshold_sweep, training_sql.CONFUSION_BY_THRESHOLD),
    (training.train_sentiment_model, training_sql.CLASSIFICATION_REPORT),
    (trends.lateness_profile, trends_sql.LATENESS_BY_ALLOWANCE),
    (trends.topic_sentiment_rollup, trends_sql.SENTIMENT_ROLLUP),
    (trends.topic_sentiment_swings, trends_sql.LARGEST_SWINGS),
    (trends.topic_smoothed_mood, trends_sql.SMOOTHED_MOOD),
    (trends.topic_window_avg, trends_sql.AVERAGES_BY_RESOLUTION),
    (trends.window_leaderboard, trends_sql.WINDOW_LEADERBOARDS),
    (alerts.stream_negative_alerts, results_sql.NEGATIVE_ALERTS),
    (archive.stream_archive_messages, results_sql.ARCHIVED_MESSAGES),
    (bursts.stream_topic_bursts, results_sql.TOPIC_BURSTS),
    (consumer.stream_topic_sentiment, results_sql.LAST_CLOSED_WINDOW),
    (consumer.stream_window_avg, results_sql.MESSAGE_WINDOW_AVERAGES),
    (fresh_posts.stream_fresh_post_sentiment, results_sql.FRESH_POST_HOURS),
    (learning.stream_model_update, results_sql.UPDATED_MODEL_PARAMETERS),
    (live.stream_wall_clock_snapshot, results_sql.WINDOW_OF_NEWEST_RECORD),
    (producer.stream_score_posts, results_sql.POST_MESSAGES),
    (totals.stream_subscriptions, results_sql.SUBSCRIPTION_TOTALS),
    (totals.stream_topic_totals, results_sql.TOPIC_TOTALS),
]


@pytest.mark.parametrize(
    ("report", "sql"), REPORTS, ids=[pair[0].__name__ for pair in REPORTS]
)
def test_report_matches_reference_sql(result, data_dir, sql):
    columns, expected = run_duckdb_query(data_dir, sql)
    assert result.columns == columns
    assert expected
    assert_same_rows(result, expected)
