"""DuckDB reference queries for the reports and stored tables derived from the score feed."""

from trendmood.plans.inputs_sql import (
    FEED,
    FEED_WINDOWS,
    MICROS_PER_SECOND,
    floor_to_period,
    sliding_windows_sql,
)

_PERIODS = f"""{FEED},
periods AS (
    SELECT title, make_timestamp({floor_to_period("scored_us", 600)}) AS period_start, count(*) AS n,
           avg(sentiment_score) AS avg_score
    FROM feed GROUP BY title, period_start)"""

AVERAGES_BY_RESOLUTION = f"WITH {FEED}" + " UNION ALL ".join(
    f"""
SELECT {length} AS length_s, window_start, window_end, title, count(*) AS n,
       avg(sentiment_score) AS avg_score
FROM ({sliding_windows_sql("feed", "scored_us", length, slide)}) GROUP BY ALL"""
    for length, slide in ((30, 10), (600, 600), (3600, 600))
)

EXPORTED_AVERAGES = f"WITH {FEED_WINDOWS} SELECT * EXCLUDE (n) FROM feed_windows"

DEDUPLICATED_AVERAGES = f"""
WITH {FEED}
SELECT window_start, window_end, title, count(*) AS n, avg(sentiment_score) AS avg_score,
       make_timestamp(max(arrived_us)) AS last_arrived_at
FROM ({sliding_windows_sql("(SELECT DISTINCT ON (event_id) * FROM feed)", "scored_us")}) GROUP BY ALL"""

WINDOW_LEADERBOARDS = f"""
WITH {FEED_WINDOWS},
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY window_start
                                  ORDER BY round(avg_score, 9) DESC, title))::INT AS position
    FROM feed_windows)
SELECT ranked.*, earlier.position AS prev_position
FROM ranked LEFT JOIN ranked AS earlier
ON earlier.title = ranked.title
    AND earlier.window_start = ranked.window_start - INTERVAL 10 SECOND"""

SENTIMENT_ROLLUP = f"WITH {FEED}" + " UNION ALL ".join(
    f"""
SELECT '{level}' AS level, {title} AS title, make_timestamp({start}) AS period_start, count(*) AS n,
       count(*) FILTER (sentiment_score > 0.5) AS n_positive, avg(sentiment_score) AS avg_score,
       min(sentiment_score) AS min_score, max(sentiment_score) AS max_score
FROM feed GROUP BY ALL HAVING n > 0"""
    for level, title, start in (
        ("hour", "title", floor_to_period("scored_us", 3600)),
        ("day", "title", floor_to_period("scored_us", 86400)),
        ("title", "title", "NULL::BIGINT"),
        ("all", "NULL::VARCHAR", "NULL::BIGINT"),
    )
)

LARGEST_SWINGS = f"""
WITH {_PERIODS},
changes AS (
    SELECT *, lag(period_start) OVER in_order AS prev_period_start,
           lag(avg_score) OVER in_order AS prev_avg_score
    FROM periods WHERE n >= 5 WINDOW in_order AS (PARTITION BY title ORDER BY period_start))
SELECT period_start::DATE AS day,
       (row_number() OVER (
           PARTITION BY period_start::DATE
           ORDER BY round(abs(avg_score - prev_avg_score), 9) DESC, period_start, title
       ))::INT AS position,
       title, period_start, prev_period_start, avg_score, prev_avg_score
FROM changes WHERE prev_period_start IS NOT NULL QUALIFY position <= 50"""

SMOOTHED_MOOD = f"""
WITH {_PERIODS}
SELECT *, list_reduce(list(avg_score) OVER (PARTITION BY title ORDER BY period_start),
                      lambda so_far, mean: 0.3::DOUBLE * mean + 0.7::DOUBLE * so_far) AS smoothed
FROM periods"""

LATENESS_BY_ALLOWANCE = f"""
WITH {FEED},
delays AS (
    SELECT max(scored_us) OVER (
               ORDER BY arrived_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - scored_us AS delay
    FROM feed)
SELECT allowance_s, n_late, n_late / nullif((SELECT count(*) FROM feed), 0) AS late_share
FROM (SELECT allowance_s,
             (SELECT count(*) FROM delays WHERE delay > allowance_s * {MICROS_PER_SECOND}) AS n_late
      FROM unnest([0, 10, 30, 60, 600, 3600]) AS allowances(allowance_s))"""
