"""Training vocabulary, document-term matrices and term statistics.

Input documents have a `terms` column. The remaining columns form the document key.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import columns_except
from trendmood.functions.text import extract_emoticons, lower_tokens, numeric_tokens
from trendmood.functions.times import DAY, HOUR, floor_time, utc_date
from trendmood.operators.lookup import (
    TableSize,
    join_terms,
    sum_term_weights,
    table_size,
)
from trendmood.operators.noise import remove_noise
from trendmood.operators.ordering import add_row_index
from trendmood.workspace import materialize

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def term_frequencies(docs: DataFrame) -> DataFrame:
    """Explode `terms` into one row per distinct `term` with its count `tf`, without a shuffle."""
    terms = F.col("terms")
    # Run-length encode the sorted terms: each count is the difference between consecutive run ends.
    run_ends = F.transform(
        terms, lambda term, pos: F.when(~term.eqNullSafe(F.get(terms, pos + 1)), pos)
    )
    counts = F.transform(
        "_last",
        lambda run_end, index: F.struct(
            terms[run_end].alias("term"),
            (run_end - F.coalesce(F.get("_last", index - 1), F.lit(-1)))
            .cast("bigint")
            .alias("tf"),
        ),
    )
    return (
        docs.withColumn("terms", F.sort_array(terms))
        .withColumn("_last", F.array_compact(run_ends))
        .select(*columns_except(docs, "terms"), F.inline(counts))
    )


class Vocabulary:
    """The distinct terms in the training documents, excluding stop words."""

    def __init__(self, docs: DataFrame, stopwords: DataFrame):
        occurrences = docs.select(F.explode("terms").alias("term"))
        counts = occurrences.groupBy("term").agg(F.count("*").alias("uses"))
        filtered_counts = counts.join(stopwords, F.col("term") == F.col("word"), "anti")
        self.terms = materialize(filtered_counts, "vocabulary")

    @cached_property
    def size(self) -> TableSize:
        return TableSize(*self.terms.agg(table_size("uses")).first()[0])

    def indexed(self) -> DataFrame:
        """Return each `term` with `term_id`, its index in code point order."""
        return add_row_index(self.terms.select("term"), ["term"], "term_id")

    def term_counts(self, docs: DataFrame) -> DataFrame:
        """Return the sparse matrix: `term`, `term_id` and `tf` per document and vocabulary term."""
        return join_terms(term_frequencies(docs), self.indexed(), self.size)

    def count_known(self, docs: DataFrame) -> DataFrame:
        """Replace `terms` with `n_known`, the number of in-vocabulary terms."""
        return sum_term_weights(
            docs, self.terms.withColumn("n_known", F.lit(1)), self.size
        )

    def matrix_shape(self, docs: DataFrame, by: str) -> DataFrame:
        """Return the shape and sparsity of the document-term matrix for each `by` group."""
        doc_counts = self.count_known(
            docs.withColumn("terms", F.array_distinct("terms"))
        )
        return doc_counts.groupBy(by).agg(
            F.count("*").alias("n_docs"),
            F.lit(self.size.n_rows).cast("bigint").alias("n_terms"),
            F.sum("n_known").alias("n_nonzero"),
            F.count_if(F.col("n_known") == 0).alias("n_empty_docs"),
        )

    def hourly_coverage(self, posts: DataFrame) -> DataFrame:
        """Return out-of-vocabulary term counts and rates per hour of `seen_at`."""
        post_counts = self.count_known(posts.withColumn("n_terms", F.size("terms")))
        n_unknown = F.sum(F.col("n_terms") - F.col("n_known"))
        return post_counts.groupBy(floor_time("seen_at", HOUR).alias("hour_start")).agg(
            F.count("*").alias("n_posts"),
            F.sum("n_terms").alias("n_terms"),
            n_unknown.alias("n_unknown"),
            F.try_divide(n_unknown, F.sum("n_terms")).alias("unknown_share"),
            F.count_if(F.col("n_known") == 0).alias("n_prior_only"),
        )


def estimate_distinct_counts(posts: DataFrame) -> DataFrame:
    """Estimate the number of distinct titles and terms per hour and per day of `seen_at`.

    Only HyperLogLog sketches are shuffled. Daily estimates come from merging the hourly sketches.
    """
    occurrences = posts.select(
        floor_time("seen_at", HOUR).alias("hour"),
        # Sketches ignore empty strings, so hash the title to make sure empty titles are counted.
        F.xxhash64("title").alias("title"),
        F.posexplode_outer("terms").alias("index", "term"),
    )
    is_first_row = F.zeroifnull("index") == 0
    hourly = occurrences.groupBy("hour").agg(
        F.count_if(is_first_row).alias("n_posts"),
        F.hll_sketch_agg(F.when(is_first_row, F.col("title")), _SKETCH_BITS).alias(
            "titles"
        ),
        F.hll_sketch_agg("term", _SKETCH_BITS).alias("terms"),
    )
    return (
        hourly.withColumn("day", floor_time("hour", DAY))
        .selectExpr("*", "stack(2, 'hour', hour, 'day', day) AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("n_titles"),
            F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("n_terms"),
        )
    )


def find_frequent_terms(posts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return each day's heavy hitters: all terms with at least `min_share` of the occurrences.

    Terms below half of `min_share` are never returned. Only one frequent-items sketch per task and
    day is shuffled, sized to keep the count error below a quarter of the threshold.
    """
    top_k = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col("term"), F.lit(top_k), F.lit(10 * top_k)
    )
    return (
        posts.select(utc_date("seen_at").alias("day"), F.explode("terms").alias("term"))
        .groupBy("day")
        .agg(sketch.alias("top"), F.count("*").alias("n_total"))
        .select("day", F.inline("top").alias("term", "n_estimate"), "n_total")
        .filter(F.col("n_estimate") >= 0.75 * min_share * F.col("n_total"))
    )


def _aggregate_token_sentiment(
    examples: DataFrame, tokens: Column, output_col: str
) -> DataFrame:
    line_term_counts = term_frequencies(examples.select("label", tokens.alias("terms")))
    return line_term_counts.groupBy(F.col("term").alias(output_col)).agg(
        F.sum("tf").alias("n_uses"),
        F.count("*").alias("n_lines"),
        F.avg("label").alias("positive_share"),
    )


def emoticon_sentiment(examples: DataFrame, profile: str = "standard") -> DataFrame:
    """Return usage counts and the share of positive lines per `emoticon` in labelled `text`."""
    cleaned = remove_noise(examples.filter(F.col("text").contains("[")), profile)
    return _aggregate_token_sentiment(cleaned, extract_emoticons("text"), "emoticon")


def numeric_token_sentiment(
    examples: DataFrame, profile: str = "standard"
) -> DataFrame:
    """Return usage counts and the positive share per `token` with digits, e.g. `666` ("great")."""
    tokens = lower_tokens(numeric_tokens("text"))
    return _aggregate_token_sentiment(remove_noise(examples, profile), tokens, "token")
