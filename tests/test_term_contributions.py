"""Test top terms per title against a pure-Python reference, and check shuffle behavior."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_rows
from trendmood.operators import bayes, explain

POSTS_SCHEMA = "post_id bigint, title string, text string"
WORDS = [first + second for first in "abcde" for second in "uvwxyz"]


def generate_text(rng):
    return " ".join(rng.choices(WORDS, k=12))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    lines = [(generate_text(rng), n % 2) for n in range(40)]
    stopwords_df = make_df(spark, [("au",)], "word string")
    return bayes.fit(make_df(spark, lines, "text string, label int"), stopwords_df)


def test_salted_and_unsalted_titles_with_nulls_and_duplicates(
    spark, model, monkeypatch
):
    rng = random.Random(1)
    titles = ["large"] * 200 + [None] * 50 + ["", "small", "small"]
    posts = [(n // 2, title, generate_text(rng)) for n, title in enumerate(titles)]
    posts += [
        *posts[::9],
        (None, "large", "av"),
        (1, "large", None),
        (2, "none", "au unknown"),
    ]
    posts += [(3, "blank", "")]
    log_ratios = dict(collect_rows(model.vocabulary.select("term", "log_ratio")))
    expected = []
    for title in set(titles):
        counts = Counter(
            " ".join(
                text or "" for _, post_title, text in posts if post_title == title
            ).split()
        )
        contributions = [
            (term, n, n * log_ratios[term])
            for term, n in counts.items()
            if term in log_ratios
        ]
        contributions.sort(key=lambda row: (-round(abs(row[2]), 6), row[0]))
        expected += [
            (title, rank, *row) for rank, row in enumerate(contributions[:3], 1)
        ]

    monkeypatch.setattr(explain, "_POSTS_PER_TASK", 40)
    assert_same_rows(
        explain.term_contributions(model, make_df(spark, posts, POSTS_SCHEMA), 3),
        expected,
    )
    assert explain.term_contributions(
        model, make_df(spark, [], POSTS_SCHEMA).drop("post_id")
    ).isEmpty()


def test_term_counts_are_ranked_before_shuffle(spark, model):
    top_terms_df = explain.term_contributions(
        model, make_df(spark, [(1, "title", "av")], POSTS_SCHEMA)
    )
    plan = top_terms_df._jdf.queryExecution().executedPlan().toString()
    plan_nodes = re.findall(r"Exchange hash|WindowGroupLimit|partial_count", plan)
    assert plan_nodes[plan_nodes.index("partial_count") - 1] == "WindowGroupLimit"


def test_skewed_title_with_identical_texts_is_spread_across_partitions(spark):
    title = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    posts_df = spark.range(200_000).withColumns({"title": title, "text": F.lit("av")})
    repartitioned_df = explain._repartition_by_title(
        posts_df.withColumnRenamed("id", "post_id")
    )
    partition_sizes = [
        n
        for _, n in collect_rows(
            repartitioned_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 200_000
        and len(partition_sizes) >= 20
        and max(partition_sizes) < 40_000
    )
