"""Test edit fingerprints against a reference walk and grouping against injected near-duplicates."""

import hashlib
import random
import tracemalloc
from itertools import product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    levenshtein,
    generate_text,
)
from tests.support import assert_same_rows, make_df, collect_rows
from trendmood.llm import crowds, fingerprints, linking
from trendmood.llm.fingerprints import (
    add_fingerprint,
    fingerprint_similarity,
    find_near_duplicate_groups,
)
from trendmood.llm.kernels import edits
from trendmood.llm.kernels.anchors import AnchorHasher
from trendmood.llm.kernels.edits import edit_distance, pairs_within_edit_distance
from trendmood.llm.kernels.texts import code_points
from trendmood.llm.kernels.walks import N_SAMPLES, N_WALKS, RandomWalks

WALKS = RandomWalks(0)


def agreement(one, other):
    return mean(a == b for a, b in zip(*WALKS.fingerprints([one, other])))


def test_batched_walks_match_sequential_reference():
    rng = random.Random(0)
    texts = ["", "a", "😀é", *(generate_text(rng, size) for size in (1, 9, 9, 200)), ""]
    counts_by_text = dict(WALKS.walk(list(map(code_points, texts))))
    assert sorted(counts_by_text) == [index for index, text in enumerate(texts) if text]
    for index, visit_counts in counts_by_text.items():
        for walk in range(N_WALKS):
            visited, position = [], 0
            while position < len(texts[index]):
                should_advance = WALKS.coins[
                    walk, ord(texts[index][position]) % 256, len(visited) % 256
                ]
                visited.append(position)
                position += int(should_advance)
            assert visit_counts[:, walk].tolist() == list(
                map(visited.count, range(position))
            )


def test_fingerprint_depends_only_on_text_and_seed():
    rng = random.Random(0)
    texts = ["", *(generate_text(rng, size) for size in (1, 30, 30, 2000))]
    batched = WALKS.fingerprints(texts)
    assert batched == [RandomWalks(0).fingerprints([text])[0] for text in texts]
    assert {len(digits) for digits in batched} == {N_SAMPLES} and len(
        set(batched)
    ) == len(texts)
    assert RandomWalks(1).fingerprints(texts[2:3]) != batched[2:3]


def generate_varied_length_texts():
    """Generate empty, repeated and very long texts, plus every length around a block boundary."""
    text = generate_text(random.Random(0), 30_000).replace("e", "é").replace("k", "😀")
    return ["", *(text[n : 2 * n] for n in range(330)), text, "a" * 640, "a" * 640, ""]


def checksum(values):
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def test_fingerprints_are_backward_compatible():
    assert (
        checksum(WALKS.fingerprints(generate_varied_length_texts()))
        == "8f47fd434ec0b48d"
    )
    assert WALKS.fingerprints([]) == []


@pytest.mark.parametrize(
    "share, expected", [(0.1, "604c5b7019ce5d8f"), (0.6, "753d1669d7d138f1")]
)
def test_batched_anchor_hashes_match_per_text_hashes(share, expected):
    hasher = AnchorHasher(share, 0)
    texts = generate_varied_length_texts()
    results = []
    for hash_fn in (hasher.bands, hasher.sketch):
        results.append([hashes.tolist() for hashes in hash_fn(texts)])
        assert results[-1] == [hash_fn([text])[0].tolist() for text in texts]
    assert checksum(results) == expected


def test_sampling_does_not_allocate_per_character_cumulative_sums():
    text = "long text " * 10_000
    tracemalloc.start()
    try:
        WALKS.fingerprints([text])
        assert tracemalloc.get_traced_memory()[1] < 40 * len(text)
    finally:
        tracemalloc.stop()


def test_agreement_decreases_with_edits_and_reflects_whole_text():
    rng = random.Random(0)
    texts = [generate_text(rng, 500) for _ in range(20)]
    scores = [
        mean(agreement(text, apply_random_edits(rng, text, n)) for text in texts)
        for n in (1, 16, 256)
    ]
    unrelated_score = mean(map(agreement, texts, texts[1:]))
    assert scores[0] > 0.9 > scores[1] > scores[2] > unrelated_score
    for prefix_length in (500, 1000, 1500):
        spliced = [
            text[:prefix_length] + text[prefix_length:].upper().replace(" ", "_")
            for text in texts
        ]
        prefix_fraction = prefix_length / mean(map(len, texts))
        expected = prefix_fraction + (1 - prefix_fraction) / 16
        assert mean(map(agreement, texts, spliced)) == pytest.approx(expected, abs=0.1)


def test_similarity_counts_matching_digits(spark):
    rng, pairs = random.Random(0), []
    for n_equal in (0, 8, 9, 64, 127, 128):
        left, equal_positions = rng.choices(range(16), k=128), rng.sample(
            range(128), n_equal
        )
        right = [
            d if i in equal_positions else d ^ rng.randint(1, 15)
            for i, d in enumerate(left)
        ]
        hex_strings = (
            "".join(f"{digit:x}" for digit in side) for side in (left, right)
        )
        pairs.append((*hex_strings, max((n_equal - 8) / 120, 0.0)))
    df = make_df(spark, pairs, "one string, other string, expected double")
    assert_same_rows(
        df.withColumn("expected", fingerprint_similarity("one", "other")), pairs
    )


def test_finds_injected_near_duplicates_without_false_positives(spark):
    rng = random.Random(0)
    originals = [generate_text(rng, 300) for _ in range(60)]
    near_duplicates = [apply_random_edits(rng, text, 3) for text in originals]
    # These share most of their fingerprint with the original but exceed the edit distance limit.
    hard_negatives = [text[:-12] + "#" * 12 for text in originals]
    docs = documents(spark, enumerate(originals + near_duplicates + hard_negatives))
    groups = dict(
        collect_rows(
            find_near_duplicate_groups(docs, max_edits=6).select(
                "doc_id", "component_id"
            )
        )
    )
    assert all(groups[n] == n and groups[n + 120] == n + 120 for n in range(60))
    assert all(groups[n + 60] in (n, n + 60) for n in range(60))
    assert sum(groups[n + 60] == n for n in range(60)) >= 57


def test_large_edit_distances_are_exact():
    rng = random.Random(0)
    for _ in range(150):
        left = generate_text(rng, rng.randint(0, 70), rng.choice([3, 5000]))
        right = apply_random_edits(rng, left, rng.randint(0, 80))[
            rng.choice([0, 0, 30, 90]) :
        ]
        distance = levenshtein(left, right)
        for pair in ((left, right), (right, left)):
            assert (
                edit_distance(*pair, distance)
                == edit_distance(*pair, distance + 99)
                == distance
            )
            assert edit_distance(*pair, distance - 1) is None


def test_alignment_fast_path_agrees_with_levenshtein():
    rng = random.Random(0)
    for _ in range(150):
        left = generate_text(rng, rng.randint(0, 70), rng.choice([1, 3, 5000]))
        right = apply_random_edits(rng, left, rng.randint(0, 40))[
            rng.choice([0, 0, 30, 900]) :
        ]
        distance = levenshtein(left, right)
        for pair, slack in product(((left, right), (right, left)), (-9, -1, 0, 1, 30)):
            assert edits.is_within(*pair, distance + slack) == (slack >= 0)


def test_simple_near_duplicates_skip_full_edit_distance(monkeypatch):
    rng = random.Random(0)
    text = generate_text(rng, 2000)
    monkeypatch.setattr(
        edits, "edit_distance", lambda *_: pytest.fail("searched the whole table")
    )
    # An exact copy and two deliberately corrupted ones.
    for copy in (
        text,
        apply_random_edits(rng, text, len(text) // 25),
        text[:900] + text[1200:],
    ):
        assert edits.is_within(text, copy, len(text) // 10)
        assert edits.is_within(copy, text, len(text) // 10)


@pytest.mark.parametrize("n_words", [0, 3, 16, 70, 250])
def test_batched_edit_distance_checks_are_exact(n_words):
    rng = random.Random(n_words)
    base = generate_text(rng, n_words, rng.choice([3, 5000]))
    offsets = [0, 0, 0, 30, 90, 150] * 4
    texts = [
        "",
        *(
            apply_random_edits(rng, base, rng.randint(0, 40))[offset:]
            for offset in offsets
        ),
    ]
    pairs = list(product(range(len(texts)), repeat=2))
    distances = np.array([edit_distance(texts[i], texts[j], 9999) for i, j in pairs])
    for slack in (-1, 0, np.array(rng.choices([-20, -1, 0, 1, 20], k=len(pairs)))):
        within = pairs_within_edit_distance(
            texts, *np.array(pairs).T, distances + slack
        )
        assert within.tolist() == (distances <= distances + slack).tolist()


def test_tiled_comparison_gives_same_groups_without_materializing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = []
    pair_counts = []
    original_verify = linking.Linker._verified

    def counting_verify(linker, pairs):
        pair_counts.append(pairs.count())
        return original_verify(linker, pairs)

    # Synthetic groups, edited so that many texts narrowly miss the limit or match only a few members.
    for length in (120, 400):
        revisions = [generate_text(rng, length)[:length]]
        for _ in range(400):
            parent = rng.choice([revisions[0], rng.choice(revisions)])
            revisions.append(
                apply_random_edits(rng, parent, rng.randint(1, length // 6))
            )
        texts += revisions
    docs = documents(spark, enumerate(texts))
    monkeypatch.setattr(linking.Linker, "_verified", counting_verify)
    monkeypatch.setattr(crowds, "_NODES_PER_SIDE", 50)
    tiled_groups = find_near_duplicate_groups(docs, max_edits=36)
    n_pairs_outside_tiles = sum(pair_counts)

    monkeypatch.setattr(fingerprints, "_CROWD_SIZE", 10**6)
    assert_same_rows(tiled_groups, find_near_duplicate_groups(docs, max_edits=36))
    assert n_pairs_outside_tiles < 15 * len(texts) < pair_counts[-1]


def test_edit_limit_scales_with_text_length(spark):
    text = generate_text(random.Random(0), 30_000)[:100_000]
    docs = documents(spark, [(1, text), (2, text[:-65] + "#" * 65)])
    assert_same_rows(
        find_near_duplicate_groups(docs).select("doc_id", "component_id"),
        [(1, 1), (2, 1)],
    )


def test_finds_near_duplicates_at_edit_limit_and_with_replaced_words(spark):
    rng, pairs = random.Random(0), []
    # Synthetic texts paired with deliberately corrupted copies.
    for length in (20, 60, 280, 320, 1500):
        texts = [generate_text(rng, length)[:length] for _ in range(80)]
        pairs += [
            (length, text, apply_random_edits(rng, text, length // 10))
            for text in texts
        ]
    for n_words, replace_rate in (
        (2000, 0.01),
        (2000, 0.02),
        (20_000, 0.01),
        (20_000, 0.02),
    ):
        text = generate_text(rng, n_words)
        edited_words = (
            generate_text(rng, 1) if rng.random() < replace_rate else word
            for word in text.split()
        )
        pairs.append(("words", text, " ".join(edited_words)))
    for kind, n_changed in (("on", 200), ("beyond", 201)):
        text = generate_text(rng, 2000)[:2000]
        pairs.append((kind, text, "#" * n_changed + text[n_changed:]))

    docs = documents(spark, enumerate(text for _, *texts in pairs for text in texts))
    groups = dict(
        collect_rows(find_near_duplicate_groups(docs).select("doc_id", "component_id"))
    )
    detected = {}
    for n, (kind, *_) in enumerate(pairs):
        assert groups[2 * n] == 2 * n and groups[2 * n + 1] >= 2 * n
        detected.setdefault(kind, []).append(groups[2 * n + 1] == 2 * n)
    assert all(detected.pop("words") + detected.pop("on")) and not any(
        detected.pop("beyond")
    )
    assert min(map(mean, detected.values())) >= 0.9


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "twice"),
        (4, long_text),
    ]
    docs = documents(spark, [*rows, (5, long_text[:-9] + "#" + long_text[-8:])])
    expected = [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (3, 3, False),
        (None, 3, False),
    ]
    groups = find_near_duplicate_groups(docs).select(
        "doc_id", "component_id", "is_first"
    )
    assert_same_rows(groups, [*expected, (4, 4, True), (5, 4, False)])

    fingerprinted_df = add_fingerprint(docs.withColumn("fingerprint", F.lit(0)))
    assert fingerprinted_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "fingerprint",
    ]
    blank_fingerprints = collect_rows(
        fingerprinted_df.filter("doc_id < 3").select("fingerprint")
    )
    assert blank_fingerprints == [tuple(WALKS.fingerprints([""]))] * 2


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
