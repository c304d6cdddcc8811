"""DuckDB queries for the expected result of each stream after it has processed all its input."""

from trendmood.plans.inputs_sql import (
    FEED,
    FEED_WINDOWS,
    LINE_TERMS,
    MESSAGES,
    SCORED_POSTS,
    MICROS_PER_SECOND,
    fit_model_sql,
    floor_to_period,
    sliding_windows_sql,
)
from trendmood.plans.training_sql import PARAMETER_ROWS

MESSAGE_WINDOW_AVERAGES = f"""
WITH {MESSAGES}
SELECT window_start, window_end, title, count(*) AS n, avg(sentiment_score) AS avg_score
FROM ({sliding_windows_sql("messages WHERE NOT is_error", "record_us")}) GROUP BY ALL"""

LAST_CLOSED_WINDOW = f"""
SELECT * FROM ({MESSAGE_WINDOW_AVERAGES})
WHERE epoch_us(window_end)
    = (SELECT {floor_to_period("epoch_us(max(record_ts))", 10)} FROM score_records)"""

WINDOW_OF_NEWEST_RECORD = f"{LAST_CLOSED_WINDOW} + 10 * {MICROS_PER_SECOND}"

POST_MESSAGES = f"""
WITH {SCORED_POSTS}
SELECT post_id, title, strftime(make_timestamp(seen_us), '%Y-%m-%d %H:%M:%S') AS time,
       sentiment_score
FROM scored_posts"""

_TRAIN_TEST_FILTER = "WHERE corpus IN ('train', 'test')"

UPDATED_MODEL_PARAMETERS = f"""
WITH {LINE_TERMS}, {fit_model_sql("model", f"examples {_TRAIN_TEST_FILTER}", f"line_terms {_TRAIN_TEST_FILTER}")}
{PARAMETER_ROWS}"""

TOPIC_TOTALS = f"""
WITH {FEED}
SELECT title, count(*) AS n, avg(sentiment_score) AS avg_score,
       make_timestamp(min(scored_us)) AS first_at, make_timestamp(max(scored_us)) AS last_at,
       last(sentiment_score ORDER BY scored_us, event_id) AS last_score
FROM feed GROUP BY title"""

SUBSCRIPTION_TOTALS = f"""
WITH {MESSAGES},
delivered AS (
    SELECT 'subscribe' AS mode, * FROM messages WHERE topic IN ('mood_live', 'trial_mood_live')
    UNION ALL SELECT 'pattern', * FROM messages WHERE regexp_full_match(topic, 'mood_.*')
    UNION ALL SELECT 'assign', * FROM messages WHERE topic = 'mood_live' AND partition_no IN (0, 1))
SELECT mode, topic, partition_no, count(*) AS n_records, count(*) FILTER (is_error) AS n_errors,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM delivered GROUP BY ALL"""

ARCHIVED_MESSAGES = f"""
WITH {MESSAGES}
SELECT DISTINCT topic, partition_no, record_offset, make_timestamp(record_us) AS record_ts,
       make_timestamp(record_us)::DATE AS record_date, title, sentiment_score
FROM messages WHERE NOT is_error"""

TOPIC_BURSTS = f"""
WITH {FEED},
gaps AS (
    SELECT *, scored_us - lag(scored_us) OVER (PARTITION BY title ORDER BY scored_us) AS gap
    FROM feed),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60 * {MICROS_PER_SECOND}) OVER (PARTITION BY title ORDER BY scored_us)
               AS burst
    FROM gaps)
SELECT title, make_timestamp(min(scored_us)) AS first_at, make_timestamp(max(scored_us)) AS last_at,
       count(*) AS n, avg(sentiment_score) AS avg_score
FROM numbered GROUP BY title, burst"""

NEGATIVE_ALERTS = f"""
WITH {FEED_WINDOWS},
negative AS (FROM feed_windows WHERE n >= 5 AND round(avg_score, 9) < 0.3)
SELECT * FROM negative
QUALIFY lag(window_start) OVER (PARTITION BY title ORDER BY window_start)
    IS DISTINCT FROM window_start - INTERVAL 10 SECOND"""

FRESH_POST_HOURS = f"""
WITH {SCORED_POSTS},
distinct_posts AS (
    SELECT title, min(seen_us) AS first_us, count(*) AS n, any_value(sentiment_score) AS score
    FROM scored_posts WHERE text IS NOT NULL AND seen_us IS NOT NULL GROUP BY title, text)
SELECT title, make_timestamp({floor_to_period("first_us", 3600)}) AS hour_start, count(*) AS n_posts,
       sum(n)::BIGINT AS n_sightings, avg(score) AS avg_score
FROM distinct_posts GROUP BY title, hour_start"""
