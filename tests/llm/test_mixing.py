"""Test that a source mix meets its target proportions overall and in every stream prefix."""

import random
from collections import Counter

import duckdb

from tests.llm.corpora import CONFLICTING_COLUMNS, documents, generate_text, split_words
from tests.support import assert_same_rows, make_df, collect_rows, get_sample_dir
from trendmood.llm.mixing import assign_cyclic_weights, mix_sources
from trendmood.llm.queries import source_mix
from trendmood.llm.queries_sql import SOURCE_TARGETS
from trendmood.sources.tables import table_path

SCHEMA = "doc_id bigint, text string, source string"


def make_weights_df(spark, *weights):
    return make_df(spark, weights, "source string, weight double")


def test_sample_corpus_meets_source_targets(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = collect_rows(source_mix(spark, data_dir))
    table = duckdb.read_parquet(table_path(data_dir, "documents"))
    assert_same_rows(
        [row[:4] for row in rows], table.query("documents", SOURCE_TARGETS).fetchall()
    )

    words_by_source = Counter()
    max_doc_size = max(row[1] for row in rows)
    for _, doc_size, source_size, target, sampled_words, n_draws in rows:
        assert sampled_words == doc_size * n_draws <= 3 * doc_size
        words_by_source[source_size, target] += sampled_words
    assert all(
        abs(n - target) < max_doc_size for (_, target), n in words_by_source.items()
    )
    assert 0 <= words_by_source.total() - sum(row[1] for row in rows) < max_doc_size


def test_redistributes_capped_budget_and_keeps_every_prefix_proportional(
    spark, as_if_large
):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["mid"] * 330 + ["few"] * 60 + [None] * 10
    rows = [(n, generate_text(rng, 10), source) for n, source in enumerate(sources)]
    weights = make_weights_df(
        spark, ("hot", 1.0), ("mid", 3.0), ("few", 1.0), (None, 5.0)
    )
    mix = mix_sources(documents(spark, rows, SCHEMA), weights)
    stream = sorted(
        collect_rows(mix.documents().select("stream_end", "source", "epoch", "doc_id"))
    )

    # The null source is capped first; redistributing its excess pushes "few" over its cap too.
    targets = {None: 300, "few": 1800, "hot": 1975, "mid": 5925}
    running_totals = Counter()
    for stream_end, source, epoch, _ in stream:
        assert epoch == running_totals[source] // (10 * sources.count(source))
        running_totals[source] += 10
        assert stream_end == running_totals.total()
        assert all(
            abs(running_totals[s] - targets[s] * stream_end / 10_000) <= 25
            for s in targets
        )
    assert running_totals.total() == 10_000
    hot_ids = [doc_id for _, source, _, doc_id in stream if source == "hot"]
    assert hot_ids != sorted(hot_ids) and max(hot_ids) > 500

    rerun_df = mix_sources(
        documents(spark, rows[::-1], SCHEMA).repartition(3), weights
    ).documents()
    assert (
        sorted(collect_rows(rerun_df.select("stream_end", "source", "epoch", "doc_id")))
        == stream
    )


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 100_000)
    sampled = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d\ve", ""),
        (2, long_text, None),
    ]
    excluded = [
        (3, None, "x"),
        (4, " ", "blank"),
        (5, "f", "unweighted"),
        (6, "g", "negative"),
    ]
    docs = documents(spark, sampled + excluded, SCHEMA)
    weights = [
        ("x", 1.0),
        ("x", None),
        ("", 2.0),
        (None, 1.0),
        ("blank", 1.0),
        ("negative", -1.0),
    ]
    mix = mix_sources(
        docs, make_weights_df(spark, *weights, ("absent", 9.0)), 10**9, max_epochs=2
    )
    assert mix.sample().columns == docs.columns
    assert_same_rows(
        mix.sample(), [row + ("own",) * len(CONFLICTING_COLUMNS) for row in sampled * 2]
    )
    expected = [
        (row[0], 2 * len(split_words(row[1])) * (row in sampled))
        for row in sampled + excluded
    ]
    assert_same_rows(mix.report().select("doc_id", "taken"), expected)


def test_weights_are_assigned_in_code_point_order(spark):
    names = ["B", "a", "￿", "😀", None]
    docs = make_df(spark, [(name,) for name in names * 2], "source string")
    assert_same_rows(
        assign_cyclic_weights(docs, (1, 2, 3)),
        list(zip(names, [1.0, 2.0, 3.0, 1.0, 2.0])),
    )


def test_empty_input(spark):
    docs = documents(spark, [], SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).report().isEmpty()
