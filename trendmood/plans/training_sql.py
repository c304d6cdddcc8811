"""DuckDB reference queries for the model reports."""

from trendmood.functions.text import NOISE_RULES
from trendmood.plans.inputs_sql import (
    EXAMPLES,
    HELD_OUT,
    LINE_TERMS,
    MODEL,
    STOPWORDS,
    explode_terms_sql,
)

PARAMETER_ROWS = " UNION ALL ".join(f"""
SELECT term, {label} AS label, n{label}::BIGINT AS n, log_prob{label} AS log_prob,
       (SELECT docs{label}::BIGINT FROM model_priors) AS n_docs,
       (SELECT prior{label} FROM model_priors) AS log_prior
FROM model_terms""" for label in (0, 1))

MODEL_PARAMETERS = f"WITH {MODEL} {PARAMETER_ROWS}"

HELD_OUT_PREDICTIONS = f"""
WITH {HELD_OUT} SELECT line_id, label, log_joint_0, log_joint_1, prediction FROM held_out"""

CLASSIFICATION_REPORT = f"""
WITH {HELD_OUT},
classes AS (
    SELECT class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = prediction) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM held_out)
    GROUP BY class),
report(report_row, "precision", recall, f1, support) AS (
    SELECT class::VARCHAR, p, r, f, support FROM classes
    UNION ALL
    SELECT 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), sum(support)::BIGINT FROM classes)
SELECT *, (SELECT avg((label = prediction)::INT) FROM held_out) AS accuracy
FROM report WHERE support IS NOT NULL"""

STRONGEST_TERMS = f"""
WITH {MODEL},
sided AS (
    SELECT *, (n1 + 1) / (n0 + 1) AS odds, unnest(['positive', 'negative']) AS side
    FROM model_terms)
SELECT side,
       (row_number() OVER (PARTITION BY side
                           ORDER BY if(side = 'positive', -odds, odds), term))::INT AS position,
       term, n1::BIGINT AS n_positive, n0::BIGINT AS n_negative, log_prob1 - log_prob0 AS log_ratio
FROM sided QUALIFY position <= 100"""

STOPWORD_SENTIMENT = f"""
WITH {MODEL},
removed AS (
    SELECT term AS word, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative
    FROM ({explode_terms_sql("examples")})
    WHERE corpus = 'train' AND term IN (FROM stopwords) GROUP BY term),
weighed AS (
    SELECT *, ln((n_positive + 1) / (SELECT sum(n1 + 1) FROM model_terms))
               - ln((n_negative + 1) / (SELECT sum(n0 + 1) FROM model_terms)) AS log_ratio
    FROM removed)
SELECT *, (n_positive + n_negative) * abs(log_ratio) AS influence FROM weighed"""

AREAS_UNDER_ROC = f"""
WITH {HELD_OUT},
ranked AS (
    SELECT label, prediction,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM (SELECT *, round(sentiment_score, 9) AS score FROM held_out))
SELECT count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2
           AS auc_hard,
       (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc_score
FROM ranked"""

CONFUSION_BY_THRESHOLD = f"""
WITH {HELD_OUT},
decisions AS (
    SELECT threshold_pct, label, round(sentiment_score, 9) > threshold_pct / 100 AS positive
    FROM (SELECT *, unnest(range(1, 100)) AS threshold_pct FROM held_out))
SELECT threshold_pct::INT AS threshold_pct,
       count(*) FILTER (positive AND label = 1) AS tp,
       count(*) FILTER (positive AND label = 0) AS fp,
       count(*) FILTER (NOT positive AND label = 1) AS fn,
       count(*) FILTER (NOT positive AND label = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM range(1, 100) AS thresholds(threshold_pct) LEFT JOIN decisions USING (threshold_pct)
GROUP BY threshold_pct"""

CALIBRATION_BINS = f"""
WITH {HELD_OUT}
SELECT least(round(sentiment_score * 1e9)::BIGINT // 100000000, 9)::INT AS bin, count(*) AS n,
       avg(sentiment_score) AS avg_score, avg(label) AS positive_rate,
       avg((sentiment_score - label) ** 2) AS brier
FROM held_out GROUP BY bin"""

ACCURACY_BY_ALPHA_AND_FOLD = f"""
WITH {LINE_TERMS},
docs AS (SELECT line_id, label, (line_id % 5 + 5) % 5 AS own FROM examples WHERE corpus = 'train'),
placed AS (SELECT *, unnest(range(5)) AS fold FROM docs),
priors AS (
    SELECT fold, ln(sum(label) / sum(1 - label)) AS prior
    FROM placed WHERE fold <> own GROUP BY fold),
counts AS (
    SELECT fold, term, sum(1 - label) AS n0, sum(label) AS n1
    FROM placed JOIN line_terms USING (line_id, label) WHERE fold <> own GROUP BY ALL),
weights AS (
    SELECT alpha, fold, term,
           ln((n1 + alpha) / sum(n1 + alpha) OVER model)
               - ln((n0 + alpha) / sum(n0 + alpha) OVER model) AS weight
    FROM (SELECT *, unnest([0.25, 0.5, 1, 2, 4]::DOUBLE[]) AS alpha FROM counts)
    WINDOW model AS (PARTITION BY alpha, fold)),
outcomes AS (
    SELECT alpha, fold, (prior + coalesce(sum(weight), 0) > 1e-9)::INT = label AS is_correct
    FROM (SELECT *, unnest([0.25, 0.5, 1, 2, 4]::DOUBLE[]) AS alpha FROM placed WHERE fold = own)
    JOIN priors USING (fold)
    LEFT JOIN line_terms USING (line_id, label)
    LEFT JOIN weights USING (alpha, fold, term)
    GROUP BY alpha, fold, line_id, label, prior)
SELECT alpha, fold::INT AS fold, count(*) AS n_lines, count(*) FILTER (is_correct) AS n_correct,
       n_correct / n_lines AS accuracy,
       alpha = (SELECT alpha FROM outcomes GROUP BY alpha
                ORDER BY count(*) FILTER (is_correct) DESC, alpha LIMIT 1) AS is_best
FROM outcomes GROUP BY alpha, fold"""

_TERMS_BY_PROFILE = " UNION ALL ".join(
    f"SELECT '{profile}' AS profile, * FROM ({explode_terms_sql('examples', profile)})"
    for profile in NOISE_RULES
)

ACCURACY_BY_TEXT_SETTINGS = f"""
WITH {STOPWORDS}, {EXAMPLES},
settings AS (
    SELECT profile, unnest([true, false]) AS use_stopwords
    FROM unnest({list(NOISE_RULES)}) AS profiles(profile)),
occurrences AS (
    FROM ({_TERMS_BY_PROFILE}) JOIN settings USING (profile)
    WHERE NOT (use_stopwords AND term IN (FROM stopwords))),
weights AS (
    SELECT profile, use_stopwords, term,
           ln((n1 + 1) / sum(n1 + 1) OVER model) - ln((n0 + 1) / sum(n0 + 1) OVER model) AS weight
    FROM (SELECT profile, use_stopwords, term, sum(1 - label) AS n0, sum(label) AS n1
          FROM occurrences WHERE corpus = 'train' GROUP BY ALL)
    WINDOW model AS (PARTITION BY profile, use_stopwords)),
sums AS (
    SELECT profile, use_stopwords, line_id, sum(weight) AS weight
    FROM occurrences JOIN weights USING (profile, use_stopwords, term) GROUP BY ALL),
predictions AS (
    SELECT profile, use_stopwords, line_id, label,
           ((SELECT ln(sum(label) / sum(1 - label)) FROM examples WHERE corpus = 'train')
               + coalesce(weight, 0) > 1e-9)::INT AS prediction
    FROM (SELECT line_id, label, unnest((SELECT list(settings) FROM settings), recursive := true)
          FROM examples WHERE corpus = 'test')
    LEFT JOIN sums USING (profile, use_stopwords, line_id)),
defaults AS (
    SELECT line_id, prediction AS default_prediction
    FROM predictions WHERE profile = 'standard' AND use_stopwords),
sizes AS (SELECT profile, use_stopwords, count(*) AS size FROM weights GROUP BY ALL)
SELECT profile, use_stopwords, coalesce(size, 0) AS n_terms,
       avg((label = prediction)::INT) AS accuracy,
       count(*) FILTER (prediction <> default_prediction) AS n_changed
FROM settings
LEFT JOIN sizes USING (profile, use_stopwords)
LEFT JOIN predictions USING (profile, use_stopwords)
LEFT JOIN defaults USING (line_id)
GROUP BY profile, use_stopwords, size"""
