"""DuckDB reference queries for the reports on scored posts."""

from trendmood.plans.inputs_sql import (
    MODEL,
    POST_TERMS,
    SCORED_POSTS,
    MICROS_PER_SECOND,
    fit_model_sql,
    floor_to_period,
    score_docs_sql,
)

POST_SCORES = (
    f"WITH {SCORED_POSTS} SELECT post_id, sentiment_score, prediction FROM scored_posts"
)

LATEST_LEADERBOARD = f"""
WITH {SCORED_POSTS},
timed AS (SELECT *, {floor_to_period("max(seen_us) OVER ()", 10)} AS end_us FROM scored_posts)
SELECT make_timestamp(end_us - 30 * {MICROS_PER_SECOND}) AS window_start, make_timestamp(end_us) AS window_end,
       title, count(*) AS n, avg(sentiment_score) AS avg_score,
       (row_number() OVER (ORDER BY round(avg_score, 9) DESC, title))::INT AS position
FROM timed WHERE seen_us >= end_us - 30 * {MICROS_PER_SECOND} AND seen_us < end_us GROUP BY end_us, title"""

POSITIVE_SHARES = f"""
WITH {SCORED_POSTS}
SELECT title, count(*) AS n_posts, sum(prediction)::BIGINT AS n_positive,
       avg(prediction) AS positive_share, avg(sentiment_score) AS avg_score
FROM scored_posts GROUP BY title"""

EXTREME_POSTS = f"""
WITH {SCORED_POSTS},
sided AS (
    SELECT *, unnest(['positive', 'negative']) AS side, unnest([-1, 1]) AS direction
    FROM scored_posts WHERE text IS NOT NULL)
SELECT title, side,
       (row_number() OVER (PARTITION BY title, side
                           ORDER BY direction * round(log_odds, 6), post_id))::INT AS position,
       post_id, text, sentiment_score
FROM sided QUALIFY position <= 3"""

TERM_CONTRIBUTIONS = f"""
WITH {MODEL}, {POST_TERMS},
contributions AS (
    SELECT title, term, count(*) AS n, n * any_value(log_prob1 - log_prob0) AS contribution
    FROM post_terms JOIN model_terms USING (term) GROUP BY title, term)
SELECT title,
       (row_number() OVER (PARTITION BY title
                           ORDER BY round(abs(contribution), 6) DESC, term))::INT AS position,
       term, n, contribution
FROM contributions QUALIFY position <= 10"""


def _refit_sql(name: str, previous_scores: str) -> str:
    soft_labels = f"(SELECT post_id, sentiment_score AS label FROM {previous_scores})"
    docs = f"(SELECT label FROM examples WHERE corpus = 'train' UNION ALL SELECT label FROM {soft_labels})"
    occurrences = f"""(
        SELECT term, label FROM line_terms WHERE corpus = 'train'
        UNION ALL SELECT term, label FROM post_terms JOIN {soft_labels} USING (post_id))"""
    scores = score_docs_sql(name, "titled_posts", "post_terms", "post_id")
    return (
        f"{fit_model_sql(name, docs, occurrences)}, {name} AS MATERIALIZED ({scores})"
    )


SELF_TRAINED_SCORES = f"""
WITH {SCORED_POSTS},
{_refit_sql("once", "scored_posts")}, {_refit_sql("twice", "once")}, {_refit_sql("thrice", "twice")}
SELECT post_id, scored_posts.sentiment_score AS initial_score, thrice.sentiment_score AS final_score
FROM scored_posts JOIN thrice USING (post_id)"""
