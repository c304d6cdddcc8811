"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    components,
    documents,
    get_executed_plan,
    generate_text,
    collect_operator_row_counts,
    split_words,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    get_sample_dir,
    read_table_rows,
)
from trendmood.llm import linking
from trendmood.llm.jaccard_join import JaccardJoin, choose_size_boundary
from trendmood.llm.queries import jaccard_components
from trendmood.operators import lookup
from trendmood.workspace import materialize

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, n_words):
    words = split_words((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - n_words + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def brute_force_links(shingle_sets, threshold):
    return [
        (right_id, left_id)
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingle_sets.items()), 2
        )
        if min(len(left), len(right)) * 2 > max(len(left), len(right))
        and not left.isdisjoint(right)
        and len(left & right) >= Fraction(threshold) * len(left | right)
    ]


def reference_jaccard_components(rows, n_words, threshold):
    shingle_sets = {doc_id: shingles(text, n_words) for doc_id, text, *_ in rows}
    component_ids = components(
        list(shingle_sets), brute_force_links(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def generate_revisions(seed):
    """Generate texts of varied sizes by word-level edits, so many pairs lie near the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, size, 60)
        for size in (1, 2, 3, 4, 5, 6, 8, 12, 15, 17, 30, 60, 150)
    ]
    for _ in range(350):
        words = rng.choice(texts).split()
        position = rng.choice([0, len(words), rng.randint(0, len(words))])
        new_words = generate_text(rng, rng.randint(0, 2), 60).split()
        words[position : position + rng.randint(0, 1)] = new_words
        texts.append(rng.choice([" ", "\t\n"]).join(words))
    texts += [None, "", " \n", "É x", "é x", "é X"]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


def select_component_columns(groups):
    return groups.select("doc_id", "n_shingles", "component_id")


def test_sample_corpus_matches_reference(spark):
    data_dir = get_sample_dir("sf0.01")
    expected = reference_jaccard_components(
        read_table_rows(data_dir, "documents"), 4, "0.85"
    )
    assert_same_rows(
        select_component_columns(jaccard_components(spark, data_dir)), expected
    )


def test_groups_revision_chains_without_broadcast_joins(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(linking, "_NODES_PER_PIECE", 3)
    rows = generate_revisions(0)
    groups = JaccardJoin(2, 0.8, boundary=16).groups(documents(spark, rows))
    assert_same_rows(
        select_component_columns(groups), reference_jaccard_components(rows, 2, "0.8")
    )


@pytest.mark.parametrize("boundary", [1, 14, 10**6])
def test_finds_all_links_for_any_size_boundary(spark, boundary):
    rows = generate_revisions(boundary)
    first_id_by_shingles = {}
    canonical_ids = {
        i: first_id_by_shingles.setdefault(shingles(text, 2) or i, i)
        for i, text in rows
    }
    distinct_sets = {i: shingles(text, 2) for i, text in rows if canonical_ids[i] == i}
    links, members = JaccardJoin(2, 0.7, boundary).links(documents(spark, rows))
    assert_same_rows(links, brute_force_links(distinct_sets, "0.7"))
    assert_same_rows(members, list(canonical_ids.items()))


def test_large_group_needs_about_one_comparison_per_member(spark, monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    original_verify = linking.Linker._verified

    def counting_verify(linker, pairs):
        pair_counts.append(pairs.count())
        return original_verify(linker, pairs)

    monkeypatch.setattr(linking.Linker, "_verified", counting_verify)
    base = generate_text(rng, 200).split()
    positions = [rng.randrange(200) for _ in range(1500)]
    texts = [
        " ".join([*base[:pos], f"w{n}", *base[pos + 1 :]])
        for n, pos in enumerate(positions)
    ]
    groups = JaccardJoin().groups(documents(spark, enumerate(texts)))
    assert set(collect_rows(groups.select("component_id", "group_size"))) == {(0, 1500)}
    assert sum(pair_counts) < 2 * 1500


def test_skewed_duplicate_group_is_spread_across_partitions(spark, as_if_large):
    members = spark.range(30_000).selectExpr(
        "id AS row_id", "id AS doc_id", "if(id % 2 = 0, 0, id % 3000) AS digest"
    )
    empty_components = spark.range(0).selectExpr("id AS node", "id AS component")
    groups = linking.add_group_columns(
        members, linking.group_exact_duplicates(members), empty_components
    )
    rows = collect_rows(
        groups.select("component_id", "group_size", F.spark_partition_id())
    )
    assert {row[:2] for row in rows} == {
        (0, 15_000),
        *((n, 10) for n in range(1, 3000, 2)),
    }
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < 0.2 * 30_000
    )


def test_shingle_counts_are_exact_without_sort_merge_join(spark, as_if_large):
    shingle_sets = {
        n: [-1, -2 - n % 3, n // 2, 10**4 + n // 5, 10**5 + n] for n in range(3000)
    }
    frequencies = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    shingles_df = make_df(
        spark, list(shingle_sets.items()), "node bigint, shingles array<bigint>"
    )
    prefixes = JaccardJoin(threshold=0.6)._prefixes(shingles_df)
    assert "SortMergeJoin" not in get_executed_plan(prefixes)
    expected = [
        (n, 4, sorted(map(frequencies.get, shingle_set))[1:4])
        for n, shingle_set in shingle_sets.items()
    ]
    assert_same_rows(prefixes.select("node", "n_shared", "prefix.uses"), expected)


@pytest.mark.parametrize("n_copies", [1000, 4000])
def test_frequent_shingles_are_counted_without_a_row_per_occurrence(
    spark, monkeypatch, n_copies
):
    session = spark.newSession()
    operator_row_counts = []
    session.conf.set("spark.sql.adaptive.enabled", False)

    def materialize_spy(df, label):
        if df.sparkSession is session and label == "hot-keys":
            operator_row_counts.extend(collect_operator_row_counts(df))
        return materialize(df, label)

    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    near_duplicates = session.range(n_copies, numPartitions=4).selectExpr(
        "id AS node", "array_append(sequence(-50L, -1L), id) AS shingles"
    )
    prefixes = JaccardJoin()._prefixes(near_duplicates)
    expected = [(n, 50, [n_copies] * 11) for n in range(n_copies)]
    assert_same_rows(prefixes.select("node", "n_shared", "prefix.uses"), expected)
    assert max(n_rows for _, n_rows in operator_row_counts) <= n_copies, str(
        operator_row_counts
    )


def test_small_sets_with_frequent_shingles_use_subset_enumeration(spark):
    def get_boundary(*set_specs):
        rows = [
            (size, [{"uses": frequency}] * length)
            for size, length, frequency in set_specs * 500
        ]
        return choose_size_boundary(
            make_df(spark, rows, "size int, prefix array<struct<uses: bigint>>")
        )

    assert get_boundary((500, 100, 2)) == 1
    assert get_boundary((20, 6, 2), (500, 100, 2)) == 1
    assert get_boundary((20, 6, 100), (500, 100, 2)) == 32


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 100_000)
    retained_rows = [
        (1, None),
        (1, None),
        (2, ""),
        (3, "twice"),
        (4, long_text),
        (None, "alone"),
    ]
    docs = documents(
        spark, [*retained_rows, (3, "twice"), (None, "Twice"), (5, f"{long_text} more")]
    )
    result = JaccardJoin().drop_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result, [row + ("own",) * len(CONFLICTING_COLUMNS) for row in retained_rows]
    )


def test_empty_input(spark):
    assert JaccardJoin().groups(documents(spark, [])).isEmpty()
