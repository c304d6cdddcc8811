"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from itertools import combinations
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    levenshtein,
    get_executed_plan,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sample_dir,
    read_table_rows,
)
from trendmood.llm.kernels.edits import deletion_variants, edit_distance
from trendmood.llm.line_dedup import dedup_lines
from trendmood.llm.queries import deduplicated_lines

SHORT_TEXTS = st.text("ab😀", max_size=9)


@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 9))
def test_bounded_edit_distance(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@given(SHORT_TEXTS, st.integers(1, 3))
def test_deletion_variant_hashes_match_shortened_line_hashes(line, max_edits):
    expected = []
    for n_deleted in range(max_edits + 1):
        for deleted in combinations(range(len(line)), n_deleted):
            variant = "".join(
                char for position, char in enumerate(line) if position not in deleted
            )
            gaps = [position - index for index, position in enumerate(deleted)] + [
                -1
            ] * (max_edits - n_deleted)
            expected.append((next(deletion_variants(variant, 0))[0][0], gaps))
    chunks = deletion_variants(line, max_edits)
    actual = [
        pair for keys, gaps in chunks for pair in zip(keys, gaps.tolist(), strict=True)
    ]
    assert sorted(actual) == sorted(expected)


def is_within_edit_distance(left, right, max_edits):
    """Skip the common prefix, then recursively try insertion, deletion and substitution."""
    if left == right or not max_edits:
        return left == right
    start = len(commonprefix([left, right]))
    suffix_pairs = (
        (left[start + a :], right[start + b :]) for a, b in [(0, 1), (1, 0), (1, 1)]
    )
    return any(
        is_within_edit_distance(*suffixes, max_edits - 1) for suffixes in suffix_pairs
    )


def reference_dedup_lines(texts, max_edits):
    seen = set()
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip()
            candidates = (
                other for other in seen if abs(len(other) - len(stripped)) <= max_edits
            )
            if not stripped or not any(
                is_within_edit_distance(stripped, other, max_edits)
                for other in candidates
            ):
                retained_lines.append(line)
            seen |= {stripped} - {""}
        yield "\n".join(retained_lines), text.count("\n") + 1 - len(retained_lines)


def generate_near_duplicate_texts(seed):
    rng = random.Random(seed)
    lines = ["", " ", "a", "ab", "ba", "aab"]
    for _ in range(240):
        near_duplicate = apply_random_edits(rng, rng.choice(lines), rng.randint(0, 3))
        lines.append(
            rng.choice(
                [
                    generate_text(rng, 3),
                    near_duplicate,
                    near_duplicate,
                    f" {near_duplicate}\r",
                ]
            )
        )
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


def assert_matches_brute_force(spark, max_edits):
    texts = generate_near_duplicate_texts(max_edits)
    result = dedup_lines(documents(spark, enumerate(texts)), max_edits)
    expected = [
        (doc_id, *row)
        for doc_id, row in enumerate(reference_dedup_lines(texts, max_edits))
    ]
    assert_same_rows(result.select("doc_id", "text", "n_removed"), expected)


@pytest.mark.parametrize("max_edits", [0, 1])
def test_removes_near_duplicates_of_earlier_lines(spark, max_edits):
    assert_matches_brute_force(spark, max_edits)


def test_larger_edit_limit_without_broadcast_joins(spark, as_if_large):
    assert_matches_brute_force(spark, 2)


def test_sample_corpus_matches_reference(spark):
    data_dir = get_sample_dir("sf0.01")
    ids, texts, *_ = zip(*sorted(read_table_rows(data_dir, "documents")))
    expected = [
        (doc_id, *row) for doc_id, row in zip(ids, reference_dedup_lines(texts, 1))
    ]
    result = deduplicated_lines(spark, data_dir)
    assert_same_rows(result.select("doc_id", "text", "n_removed"), expected)


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 40_000)
    rows = [
        (None, "twice\nlast", 10),
        (1, None, None),
        (2, "", 0),
        (3, "twice", 5),
        (3, "twice", 5),
        (4, long_text, None),
        (5, f"{long_text[:70_000]}#{long_text[70_000:]}\n\nown", None),
    ]
    result = dedup_lines(
        documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    assert result.columns == [
        "doc_id",
        "text",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_removed",
    ]
    actual = collect_rows(result)
    assert {row[3:-2] for row in actual} == {("own",) * len(CONFLICTING_COLUMNS)}
    expected = [(None, "last", 4), *rows[1:4], (3, "", 0), rows[5], (5, "\nown", 4)]
    assert_same_rows([row[:3] for row in actual], expected)


def test_downstream_filter_does_not_recompute_text(spark):
    docs = documents(spark, [(1, "same"), (2, "same"), (3, "same\nown"), (4, None)])
    non_empty_df = (
        dedup_lines(docs, max_edits=0).filter("text != ''").select("doc_id", "text")
    )
    assert get_executed_plan(non_empty_df).count("split(") == 1
    assert_same_rows(non_empty_df, [(1, "same"), (3, "own")])


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
