"""DuckDB reference queries for the text reports."""

from trendmood.plans.inputs_sql import (
    LINE_TERMS,
    POST_TERMS,
    STOPWORDS,
    floor_to_period,
    tokenize_sql,
    remove_noise_sql,
)

STRIPPED_POSTS = f"SELECT post_id, {remove_noise_sql('text')} AS stripped FROM posts"

LEGACY_STRIPPED_POSTS = f"""
SELECT post_id, {remove_noise_sql("text", "service")} AS service_text,
       {remove_noise_sql("text", "notebook")} AS notebook_text
FROM posts"""

CLEANED_POSTS = f"""
SELECT post_id, coalesce(array_to_string(tokens, ' '), '') AS words, len(tokens)::INT AS n_tokens
FROM (SELECT post_id, {tokenize_sql("text")} AS tokens FROM posts)"""

TERMS_PER_POST = f"""
WITH {STOPWORDS},
occurrences AS (
    SELECT post_id, lower(unnest(tokens)) AS term, generate_subscripts(tokens, 1) AS place
    FROM (SELECT post_id, {tokenize_sql("text")} AS tokens FROM posts))
SELECT post_id, coalesce(string_agg(term, ' ' ORDER BY place), '') AS terms,
       count(term)::INT AS n_terms
FROM posts LEFT JOIN (FROM occurrences WHERE term NOT IN (FROM stopwords)) USING (post_id)
GROUP BY post_id"""

HOURLY_VOCABULARY_COVERAGE = f"""
WITH {LINE_TERMS}, {POST_TERMS},
per_post AS (
    SELECT post_id, titled_posts.seen_us, count(term) AS n_all, count(term_id) AS n_known
    FROM titled_posts LEFT JOIN post_terms USING (post_id) LEFT JOIN vocabulary USING (term)
    GROUP BY ALL)
SELECT make_timestamp({floor_to_period("seen_us", 3600)}) AS hour_start, count(*) AS n_posts,
       sum(n_all)::BIGINT AS n_terms, sum(n_all - n_known)::BIGINT AS n_unknown,
       n_unknown / nullif(n_terms, 0) AS unknown_share,
       count(*) FILTER (n_known = 0) AS n_prior_only
FROM per_post WHERE seen_us IS NOT NULL GROUP BY hour_start"""
