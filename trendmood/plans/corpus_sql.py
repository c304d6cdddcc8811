"""DuckDB reference queries for the corpus reports."""

from trendmood.plans.inputs_sql import (
    EXAMPLES,
    LINE_TERMS,
    STOPWORDS,
    tokenize_sql,
    remove_noise_sql,
)

PARSED_LINES = f"""
WITH {EXAMPLES}
SELECT line_id, corpus, if(error IS NULL, source_id, NULL) AS source_id, label, text AS content,
       error
FROM split_lines LEFT JOIN examples USING (line_id, corpus)"""

DISTINCT_STOPWORDS = f"WITH {STOPWORDS} SELECT word FROM stopwords"

FIRST_CLEANED_LINES = f"""
WITH {EXAMPLES}
SELECT corpus, line_id, label, coalesce(array_to_string({tokenize_sql("text")}, ' '), '') AS words
FROM examples QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY line_id) <= 5"""

INDEXED_VOCABULARY = f"WITH {LINE_TERMS} SELECT term, term_id FROM vocabulary"

DOCUMENT_TERM_COUNTS = f"""
WITH {LINE_TERMS}
SELECT line_id, corpus, term, term_id, count(*) AS tf
FROM line_terms JOIN vocabulary USING (term) GROUP BY ALL"""

MATRIX_SHAPES = f"""
WITH {LINE_TERMS},
cells AS (SELECT DISTINCT line_id, term FROM line_terms JOIN vocabulary USING (term))
SELECT corpus, count(DISTINCT line_id) AS n_docs, (SELECT count(*) FROM vocabulary) AS n_terms,
       count(term) AS n_nonzero, count(*) FILTER (term IS NULL) AS n_empty_docs
FROM examples LEFT JOIN cells USING (line_id) GROUP BY corpus"""

EMOTICON_SENTIMENT = rf"""
WITH {EXAMPLES},
uses AS (
    SELECT line_id, label,
           unnest(regexp_extract_all(lower({remove_noise_sql("text")}), '\[[\pL\pN_]+\]')) AS emoticon
    FROM examples WHERE corpus = 'train')
SELECT emoticon, count(*) AS n_uses, count(DISTINCT line_id) AS n_lines,
       count(DISTINCT line_id) FILTER (label = 1) / n_lines AS positive_share
FROM uses GROUP BY emoticon"""

NUMERIC_TOKEN_SENTIMENT = rf"""
WITH {EXAMPLES},
without_han AS (
    SELECT line_id, label, regexp_replace({remove_noise_sql("text")}, '\p{{Han}}', ' ', 'g') AS rest
    FROM examples WHERE corpus = 'train'),
runs AS (SELECT *, unnest(regexp_extract_all(rest, '[\pL\pN]+')) AS run FROM without_han)
SELECT lower(run) AS token, count(*) AS n_uses, count(DISTINCT line_id) AS n_lines,
       count(DISTINCT line_id) FILTER (label = 1) / n_lines AS positive_share
FROM runs WHERE regexp_matches(run, '\pN') GROUP BY token"""
