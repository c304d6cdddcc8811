"""DuckDB reference queries for the message reports."""

from trendmood.plans.inputs_sql import MESSAGES, MICROS_PER_SECOND, floor_to_period

DECODED_RECORDS = f"""
WITH {MESSAGES}
SELECT topic, partition_no, record_offset, make_timestamp(record_us) AS record_ts, title,
       sentiment_score, is_error
FROM messages"""

HOURLY_DELAYS = rf"""
WITH {MESSAGES},
delays AS (
    SELECT topic, record_us,
           if(regexp_full_match(sent, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d'),
              try_strptime(sent, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR, NULL) AS sent_at,
           ({floor_to_period("record_us", 1)} - epoch_us(sent_at)) // {MICROS_PER_SECOND} AS delay
    FROM messages WHERE NOT is_error)
SELECT topic, make_timestamp({floor_to_period("record_us", 3600)}) AS hour_start, count(*) AS n_records,
       count(delay) AS n_timed, min(delay) AS min_delay_s, avg(delay) AS avg_delay_s,
       max(delay) AS max_delay_s
FROM delays GROUP BY topic, hour_start"""

PARTITION_AUDIT = """
WITH records AS (SELECT *, count(*) AS n_rows FROM score_records GROUP BY ALL),
compared AS (
    SELECT *,
           record_offset - 1 - lag(record_offset) OVER (
               PARTITION BY topic, partition_no ORDER BY record_offset) AS n_skipped,
           record_value IS NOT NULL AND record_offset > min(record_offset) OVER (
               PARTITION BY topic, partition_no, record_key, record_value, record_ts) AS is_retry,
           count(record_key) OVER (PARTITION BY topic, partition_no, record_key) AS n_with_key
    FROM records)
SELECT topic, partition_no, count(*) AS n_records, sum(n_rows - 1)::BIGINT AS n_redelivered,
       count(*) FILTER (n_skipped > 0) AS n_gaps, coalesce(sum(n_skipped), 0)::BIGINT AS n_missing,
       count(*) FILTER (is_retry) AS n_retries, max(n_with_key) / count(*) AS top_key_share
FROM compared GROUP BY ALL
"""
