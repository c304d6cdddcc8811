"""Test text cleaning, tokenization, word segmentation and term statistics."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import (
    assert_same_rows,
    for_reports,
    evaluate,
    make_df,
    collect_rows,
    get_sample_dir,
    read_table_rows,
)
from trendmood.functions import text as expressions
from trendmood.functions import word_splits
from trendmood.operators.noise import remove_noise
from trendmood.operators.terms import Tokenizer
from trendmood.plans import text

# Input, then expected output for the service, notebook and standard profiles; None means unchanged.
CLEANING_CASES = [
    ("a http://t.co/x1 b", "a   b", "a  .co/x1 b", "a   b"),
    ("a https://t.co/x1 b", None, "a  .co/x1 b", "a   b"),
    ("http://t.co/?a=1&b=2", " b=2", " .co/?a=1&b=2", " "),
    ("hi @bob ok", "hi  ok", "hi  ok", "hi  ok"),
    ("好@小明:真棒", "好 ", "好 ", "好 "),
    ("@a\nb @c\n", "@a\nb  \n", "@a\nb  \n", "@a b   "),
    ("@a\rb c", " c", " c", " c"),
    ("x{%loc%}y", "x y", "x y", "x y"),
    ("x{#tag#}y", None, "x y", "x y"),
    ("x{#tag%}y", "x y", None, None),
    ("#tag#", None, None, None),
    ("【快讯】好【图】", " 好 ", " 好 ", " 好 "),
    ("a\u200bb", "a b", "a b", "a b"),
    ("Nine men", "Ni e me ", None, None),
]


@pytest.mark.parametrize(
    ("column", "profile"), [(1, "service"), (2, "notebook"), (3, "standard")]
)
def test_cleaning_profiles(spark, column, profile):
    cleaned_df = remove_noise(make_df(spark, CLEANING_CASES, "text string"), profile)
    assert collect_rows(cleaned_df) == [
        (case[column] or case[0],) for case in CLEANING_CASES
    ]


def test_remove_noise_applies_only_selected_rules(spark):
    docs_df = make_df(spark, [("【a】@b",)], "text string")
    assert collect_rows(remove_noise(docs_df, rules=["headlines"])) == [(" @b",)]


@for_reports(text.noise_rule_effects)
def test_noise_rule_effects(result, data_dir):
    posts = [row[2] for row in read_table_rows(data_dir, "posts") if row[2] is not None]
    expected = []
    for profile, rules in expressions.NOISE_RULES.items():
        texts = posts
        for step, (rule, pattern) in enumerate(rules.items(), 1):
            before, texts = texts, [re.sub(pattern, " ", value) for value in texts]
            changes = [pair for pair in zip(before, texts) if pair[0] != pair[1]]
            has_letters = [
                [any(map(str.isalpha, value)) for value in pair] for pair in changes
            ]
            n_chars_removed = sum(len(old) - len(new) for old, new in changes)
            n_blanked = has_letters.count([True, False])
            expected.append(
                (profile, step, rule, len(changes), n_blanked, n_chars_removed)
            )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("expression", "value", "expected"),
    [
        (
            expressions.letter_tokens,
            "天气ok été a1,好〇",
            ["天", "气", "ok", "été", "好"],
        ),
        (expressions.numeric_tokens, "天气ok été a1,好666", ["a1", "666"]),
        (expressions.spaced_tokens, "[LOL] 天气 a_1]", ["[LOL]", "天气", "a_1]"]),
        (expressions.strip_whitespace, "\u3000\n\u200ba b\xa0\t", "\u200ba b"),
        (expressions.percent_encode, "a b+*~%7E", "a%20b%2B%2A~%257E"),
    ],
)
def test_text_column_expressions(spark, expression, value, expected):
    assert evaluate(spark, expression, [value]) == [expected]


@pytest.mark.parametrize("language", ["tr", "lt"])
def test_terms_are_locale_independent(spark, language):
    jvm_locale = spark._jvm.java.util.Locale
    original_locale = jvm_locale.getDefault()
    jvm_locale.setDefault(jvm_locale.forLanguageTag(language))
    try:
        terms = evaluate(spark, expressions.letter_terms, ["LIKE 好 Ì", "İI"])
    finally:
        jvm_locale.setDefault(original_locale)
    assert terms == [["like", "好", "ì"], ["i\u0307i"]]


def test_non_letter_han_character_does_not_split_run(spark):
    tokenizer = Tokenizer(mode="custom", segmenter=word_splits.character_pairs)
    assert collect_rows(
        tokenizer.tokens(make_df(spark, [("二〇二四年",)], "text string"))
    ) == [(["二四", "四年"],)]


TEXT_FRAGMENTS = [
    *"天𠀀〇々aZİΣ𝐀1²_ \n\r@.\u0301\u2028😀【】",
    "{%",
    "%}",
    "{#",
    "#}",
    "http://",
]


@settings(max_examples=8, deadline=None)
@given(st.randoms(use_true_random=True))
def test_tokenization_matches_reference_on_random_text(spark, rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(300)
    ]
    terms_df = Tokenizer().terms(
        make_df(spark, list(enumerate(texts)), "id int, text string")
    )
    expected = [[token.lower() for token in by_hand.tokens(value)] for value in texts]
    assert [terms for _, terms in sorted(collect_rows(terms_df))] == expected

    tokenized = [by_hand.tokenize_text(value) for value in texts]
    expected_letters = [
        [token for token in tokens if token.isalpha()] for tokens in tokenized
    ]
    assert evaluate(spark, expressions.letter_tokens, texts) == expected_letters
    expected_numeric = [
        [t for t in tokens if not t.isalpha() and t != "〇"] for tokens in tokenized
    ]
    assert evaluate(spark, expressions.numeric_tokens, texts) == expected_numeric


@pytest.mark.parametrize(
    "options",
    [{"profile": "x"}, {"mode": "x"}, {"mode": "best_path"}, {"segmenter": list}],
)
def test_tokenizer_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Tokenizer(**options)


SEGMENTERS = [
    (text.segment_longest_match, by_hand.longest_match),
    (text.segment_best_path, by_hand.best_path),
    (text.segment_with_user_rule, lambda _: by_hand.character_pairs),
]


@pytest.mark.parametrize(("report", "make_rule"), SEGMENTERS)
def test_segmentation_matches_reference(result, data_dir, make_rule):
    reference_segmenter = make_rule(read_table_rows(data_dir, "lexicon"))
    tokenized = (
        (row[0], by_hand.tokens(row[2], reference_segmenter))
        for row in read_table_rows(data_dir, "posts")
    )
    expected = [
        (post_id, " ".join(tokens), len(tokens)) for post_id, tokens in tokenized
    ]
    assert_same_rows(result, expected)


@given(
    st.dictionaries(
        st.text("甲乙", min_size=1, max_size=4), st.integers(1, 4), min_size=1
    ),
    st.lists(st.text("甲乙丙", min_size=1, max_size=12), max_size=4),
)
def test_segmentation_tie_breaking_matches_reference(weights, runs):
    total = sum(weights.values())
    log_probs = [math.log(weight / total) for weight in weights.values()]
    dictionary = word_splits.build_dictionary(
        list(weights), log_probs, -math.log(total)
    )
    for segment, make_rule in (
        (word_splits.best_path, by_hand.best_path),
        (word_splits.longest_match, by_hand.longest_match),
    ):
        reference_segmenter = make_rule(weights.items())
        assert segment(dictionary, runs) == [
            " ".join(reference_segmenter(run)) for run in runs
        ]


def test_unknown_words_mode_recognises_held_out_words(spark):
    rng = random.Random(0)
    lexicon = [
        (word, freq)
        for word, freq in read_table_rows(get_sample_dir("sf0.001"), "lexicon")
        if freq and not any(map(str.isascii, word))
    ]
    held_out = {word for word, _ in lexicon if len(word) > 1 and rng.random() < 0.1}
    words, freqs = zip(*lexicon)
    sentences = [rng.choices(words, freqs, k=12) for _ in range(300)]
    docs_df = make_df(
        spark, list(enumerate(map("".join, sentences))), "id int, text string"
    )
    reduced_lexicon_df = make_df(
        spark, [row for row in lexicon if row[0] not in held_out], "lexicon"
    )

    def get_token_spans(rows):
        return {
            (doc_id, end, word)
            for doc_id, tokens in rows
            for end, word in zip(accumulate(map(len, tokens)), tokens)
        }

    true_spans = get_token_spans(enumerate(sentences))
    held_out_spans = {span for span in true_spans if span[2] in held_out}
    best_path_spans, unknown_mode_spans = (
        get_token_spans(
            collect_rows(
                Tokenizer(mode=mode, lexicon=reduced_lexicon_df).tokens(docs_df)
            )
        )
        for mode in ("best_path", "unknown_words")
    )
    assert not best_path_spans & held_out_spans
    assert len(unknown_mode_spans & held_out_spans) > 0.6 * len(held_out_spans)
    assert len(unknown_mode_spans - true_spans) < len(best_path_spans - true_spans) / 2


def test_unknown_words_have_no_length_limit(spark):
    similar_words = ["甲乙丁", "甲丙丁", "甲乙丙丁", "戊丙乙己", "戊己"]
    lexicon_df = make_df(
        spark, [("的", 900), *((word, 20) for word in similar_words)], "lexicon"
    )
    words = ["的", "甲丙乙丙己", "戊己", "戊" + "乙丙" * 20 + "丁", "的"]
    docs_df = make_df(spark, [("".join(words),)], "text string")
    assert collect_rows(
        Tokenizer(mode="unknown_words", lexicon=lexicon_df).tokens(docs_df)
    ) == [(words,)]


@for_reports(text.segment_unknown_words)
def test_unknown_word_segmentation_preserves_all_characters(result, data_dir):
    expected = [
        (row[0], "".join(by_hand.tokens(row[2])))
        for row in read_table_rows(data_dir, "posts")
    ]
    assert_same_rows(result.select("post_id", F.replace("words", F.lit(" "))), expected)


def test_new_word_candidates_are_recurring_unknown_words(spark):
    data_dir = get_sample_dir("sf0.01")
    known_words = {word for word, _ in read_table_rows(data_dir, "lexicon")}
    doc_freq, term_freq = Counter(), Counter()
    for words in {
        row[1] for row in collect_rows(text.segment_unknown_words(spark, data_dir))
    }:
        unknown_words = [
            word
            for word in words.split()
            if word not in known_words and by_hand.tokens(word)[1:]
        ]
        doc_freq.update(set(unknown_words))
        term_freq.update(unknown_words)
    expected = [(word, n, term_freq[word]) for word, n in doc_freq.items() if n >= 3]
    assert expected
    assert_same_rows(text.new_word_candidates(spark, data_dir), expected)


def get_timestamped_posts(data_dir):
    extract_terms = by_hand.make_term_extractor(data_dir)
    rows = read_table_rows(data_dir, "posts")
    return [
        (seen_at, title or "", extract_terms(content))
        for _, title, content, seen_at in rows
        if seen_at
    ]


@for_reports(text.distinct_topics_and_terms)
def test_approximate_distinct_counts_are_within_tolerance(result, data_dir):
    posts_by_period = {}
    for seen_at, title, terms in get_timestamped_posts(data_dir):
        hour = seen_at.replace(minute=0, second=0, microsecond=0)
        for key in (("hour", hour), ("day", hour.replace(hour=0))):
            posts_by_period.setdefault(key, []).append((title, terms))
    rows = collect_rows(result)
    assert sorted(row[:2] for row in rows) == sorted(posts_by_period)
    for grain, start, n_posts, n_titles, n_terms in rows:
        titles, terms = zip(*posts_by_period[grain, start])
        assert n_posts == len(titles)
        assert n_titles == pytest.approx(len(set(titles)), rel=0.03)
        assert n_terms == pytest.approx(len(set().union(*terms)), rel=0.03)


@for_reports(text.frequent_terms)
def test_frequent_term_estimates_are_within_error_bounds(result, data_dir):
    counts = Counter(
        (t.date(), term)
        for t, _, terms in get_timestamped_posts(data_dir)
        for term in terms
    )
    daily_totals = Counter(day for day, _ in counts.elements())
    rows = collect_rows(result)
    heavy_hitters = {
        key for key, n in counts.items() if n >= 0.002 * daily_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in rows}
    for day, term, estimate, total in rows:
        assert total == daily_totals[day]
        assert abs(estimate - counts[day, term]) <= 0.001 * total <= counts[day, term]
