"""DuckDB queries for the parts of the reports that can be expressed in SQL."""

# Computes the first four columns of `source_mix`. Assuming the wrong set of capped sources always
# underestimates the words per unit of weight, so the maximum `level` is the correct one.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 3 * sum(size) AS cap,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - sum(cap) OVER sooner_full + cap)
           / (sum(weight) OVER () - sum(weight) OVER sooner_full + weight) AS level
    FROM sources WINDOW sooner_full AS (ORDER BY cap / weight, source))
SELECT doc_id, size, source_size,
       least(cap, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
