"""Building blocks for the DuckDB reference queries that define each report's expected output.

The queries favour readability over speed, and the tests compare the Spark jobs against them. The
blocks are common table expressions over views named after the input tables. Times are handled as
microseconds since the epoch and returned as UTC timestamps.
"""

from __future__ import annotations

from trendmood.functions.text import NOISE_RULES

MICROS_PER_SECOND = "1000000::BIGINT"


def floor_to_period(micros: str, seconds: int | str) -> str:
    """Return SQL that floors epoch microseconds to the start of a period of the given length."""
    return f"(floor({micros} / ({seconds} * {MICROS_PER_SECOND}))::BIGINT * {seconds} * {MICROS_PER_SECOND})"


def trim_sql(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def remove_noise_sql(text: str, profile: str = "standard") -> str:
    """Return SQL that replaces matches of the profile's noise patterns with spaces.

    DuckDB's `$` does not match before a trailing newline, so the newline is stripped first and
    restored afterwards (as a space in the standard profile).
    """
    cleaned = rf"regexp_replace({text}, '\n$', '')"
    for pattern in NOISE_RULES[profile].values():
        cleaned = f"regexp_replace({cleaned}, '{pattern}', ' ', 'g')"
    line_end = "' '" if profile == "standard" else "chr(10)"
    return f"{cleaned} || if(ends_with({text}, chr(10)), {line_end}, '')"


def tokenize_sql(text: str, profile: str = "standard") -> str:
    """Return SQL that removes noise from a text and splits it into a list of alphabetic tokens."""
    spaced_text = rf"regexp_replace({remove_noise_sql(text, profile)}, '(\p{{Han}})', ' \1 ', 'g')"
    tokens = rf"regexp_extract_all(coalesce({spaced_text}, ''), '[\p{{L}}\p{{N}}]+')"
    return rf"[token FOR token IN {tokens} IF regexp_full_match(token, '\p{{L}}+')]"


def explode_terms_sql(source: str, profile: str = "standard") -> str:
    """Return SQL that explodes `text` into one row per `term` occurrence, including stop words.

    All source columns except `text` are kept.
    """
    tokens = tokenize_sql("text", profile)
    return f"SELECT * EXCLUDE (text), lower(unnest({tokens})) AS term FROM {source}"


def sliding_windows_sql(
    source: str, micros: str, length: int = 30, slide: int = 10
) -> str:
    """Return SQL that emits each row of `source` once per sliding window that contains it."""
    start = f"{floor_to_period(micros, slide)} - unnest(range(0, {length}, {slide})) * {MICROS_PER_SECOND}"
    return f"""
        SELECT *, make_timestamp(start_us) AS window_start,
               make_timestamp(start_us + {length} * {MICROS_PER_SECOND}) AS window_end
        FROM (SELECT *, {start} AS start_us FROM {source})"""


STOPWORDS = f"""
stopwords AS (SELECT DISTINCT {trim_sql("line")} AS word FROM stopword_lines WHERE word <> '')"""

EXAMPLES = f"""
split_lines AS (
    SELECT line_id, corpus, split_part(line, ',', 1) AS source_id,
           {trim_sql("split_part(line, ',', 2)")} AS label_text,
           array_to_string(string_split(line, ',')[3:], ',') AS content,
           CASE WHEN len(string_split(line, ',')) < 3 THEN 'fields'
                WHEN label_text NOT IN ('0', '1') THEN 'label' END AS error
    FROM corpus_lines),
examples AS (
    SELECT line_id, corpus, try_cast(label_text AS INT) AS label, content AS text
    FROM split_lines WHERE error IS NULL)"""

LINE_TERMS = f"""{STOPWORDS}, {EXAMPLES},
line_terms AS (FROM ({explode_terms_sql("examples")}) WHERE term NOT IN (FROM stopwords)),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id
    FROM (SELECT DISTINCT term FROM line_terms WHERE corpus = 'train'))"""

POST_TERMS = f"""
titled_posts AS (
    SELECT post_id, coalesce(title, '') AS title, text, epoch_us(seen_at) AS seen_us FROM posts),
post_terms AS (FROM ({explode_terms_sql("titled_posts")}) WHERE term NOT IN (FROM stopwords))"""


def fit_model_sql(name: str, docs: str, occurrences: str) -> str:
    """Return the `{name}_priors` and `{name}_terms` CTEs that fit a naive Bayes model.

    `label` may be a soft label between 0 and 1.
    """
    return f"""
{name}_priors AS (
    SELECT sum(1 - label) AS docs0, sum(label) AS docs1,
           ln(docs0 / count(*)) AS prior0, ln(docs1 / count(*)) AS prior1
    FROM {docs}),
{name}_terms AS (
    SELECT *, ln((n0 + 1) / (sum(n0) OVER () + count(*) OVER ())) AS log_prob0,
           ln((n1 + 1) / (sum(n1) OVER () + count(*) OVER ())) AS log_prob1
    FROM (SELECT term, sum(1 - label) AS n0, sum(label) AS n1 FROM {occurrences} GROUP BY term))"""


def score_docs_sql(model: str, docs: str, occurrences: str, join_key: str) -> str:
    """Return SQL that scores each row of `docs` with a model defined earlier by `fit_model_sql`."""
    return f"""
    SELECT *, log_joint_1 - log_joint_0 AS log_odds, 1 / (1 + exp(-log_odds)) AS sentiment_score,
           (log_odds > 1e-9)::INT AS prediction
    FROM (
        SELECT docs.*,
               (SELECT prior0 FROM {model}_priors) + coalesce(sum0, 0) AS log_joint_0,
               (SELECT prior1 FROM {model}_priors) + coalesce(sum1, 0) AS log_joint_1
        FROM {docs} AS docs
        LEFT JOIN (
            SELECT {join_key}, fsum(log_prob0) AS sum0, fsum(log_prob1) AS sum1
            FROM {occurrences} JOIN {model}_terms USING (term) GROUP BY {join_key}) USING ({join_key}))"""


MODEL = (
    LINE_TERMS
    + ","
    + fit_model_sql(
        "model", "examples WHERE corpus = 'train'", "line_terms WHERE corpus = 'train'"
    )
)

HELD_OUT = f"""{MODEL},
held_out AS ({score_docs_sql("model", "(FROM examples WHERE corpus = 'test')", "line_terms", "line_id")})"""

SCORED_POSTS = f"""{MODEL}, {POST_TERMS},
scored_posts AS ({score_docs_sql("model", "titled_posts", "post_terms", "post_id")})"""

FEED = """
feed AS (
    SELECT event_id, coalesce(title, '') AS title, sentiment_score,
           epoch_us(scored_at) AS scored_us, epoch_us(arrived_at) AS arrived_us
    FROM scores WHERE scored_at IS NOT NULL AND isfinite(sentiment_score))"""

FEED_WINDOWS = f"""{FEED},
feed_windows AS (
    SELECT window_start, window_end, title, count(*) AS n, avg(sentiment_score) AS avg_score
    FROM ({sliding_windows_sql("feed", "scored_us")}) GROUP BY ALL)"""

MESSAGES = r"""
payloads AS (
    SELECT topic, partition_no, record_offset, epoch_us(record_ts) AS record_us,
           try_cast(try_cast(try(decode(record_value)) AS JSON) ->> '$' AS JSON) AS payload
    FROM score_records),
numbers AS (
    SELECT *, trim(payload ->> 'sentiment_score') AS score_text,
           CASE WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN NULL
                WHEN NOT list_contains(json_keys(payload), 'sentiment_score') THEN 0.5
                WHEN regexp_full_match(score_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(score_text AS DOUBLE) END AS number
    FROM payloads),
messages AS (
    SELECT topic, partition_no, record_offset, record_us,
           NOT coalesce(isfinite(number), false) AS is_error,
           if(is_error, NULL, coalesce(payload ->> 'title', '')) AS title,
           if(is_error, NULL, number) AS sentiment_score, payload ->> 'time' AS sent
    FROM numbers)"""
