"""Word segmentation of unspaced Han text in DataFrames.

Input documents have a `pieces` column of Han runs and non-Han words, which is replaced by `tokens`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions import word_splits
from trendmood.functions.shipping import register_pickle_by_value
from trendmood.functions.text import HAN_CHARACTER, HAN_LETTER, split_tokens
from trendmood.functions.word_splits import (
    Dictionary,
    Spelling,
    Splitter,
    build_dictionary,
)
from trendmood.operators.lookup import ROW_OVERHEAD_BYTES, broadcast_limit, salted_join
from trendmood.workspace import materialize

register_pickle_by_value(__name__, word_splits.__name__)

SegmentationMethod = Callable[[Dictionary, Sequence[str]], list[str]]


def is_han(piece: Column) -> Column:
    return piece.rlike(rf"\A{HAN_CHARACTER}")


def split_with_rule(docs: DataFrame, split: Splitter) -> DataFrame:
    """Segment each Han run with the `split` function, keeping only its alphabetic tokens."""

    def segment_row(pieces: list[str], han_mask: list[bool]) -> list[str]:
        tokens: list[str] = []
        for piece, needs_split in zip(pieces, han_mask):
            tokens.extend(
                filter(str.isalpha, split(piece)) if needs_split else (piece,)
            )
        return tokens

    @F.arrow_udf("array<string>")
    def segment_udf(pieces: pa.Array, han_mask: pa.Array) -> pa.Array:
        rows = map(segment_row, pieces.to_pylist(), han_mask.to_pylist())
        return pa.array(rows, pa.list_(pa.string()))

    return docs.withColumn(
        "tokens", segment_udf("pieces", F.transform("pieces", is_han))
    ).drop("pieces")


def compute_word_weights(lexicon: DataFrame, by_frequency: bool = True) -> DataFrame:
    """Return a `weight` per `word`: its summed positive frequencies if `by_frequency`, else 1."""
    if not by_frequency:
        return lexicon.select("word", F.lit(1.0).alias("weight")).distinct()
    weight = F.sum(F.col("freq").cast("double")).alias("weight")
    return lexicon.filter(F.col("freq") > 0).groupBy("word").agg(weight)


def fit_spelling_model(lexicon: DataFrame, unknown_share: float = 0.05) -> Spelling:
    """Fit a model of Han word lengths and character positions (begin, middle, end) on a lexicon.

    Frequencies are ignored because out-of-vocabulary (OOV) words resemble rare words.
    `unknown_share` is the expected OOV rate in running text. The model has at most one entry per
    Han character.
    """
    is_han_word = F.col("word").rlike(rf"\A{HAN_LETTER}{{2,}}+\z")
    chars = (
        lexicon.filter(is_han_word)
        .select("word")
        .distinct()
        .select(F.length("word").alias("length"), F.posexplode(F.split("word", "")))
    )
    is_first = F.col("pos") == 0
    is_last = F.col("pos") == F.col("length") - 1
    positions = [is_first, ~is_first & ~is_last, is_last]
    starts_two_char_word = is_first & (F.col("length") == 2)
    by_char = chars.groupBy(F.ascii("col").alias("code"))
    counts = (
        by_char.agg(*map(F.count_if, [*positions, starts_two_char_word]))
        .toArrow()
        .sort_by("code")
    )

    position_counts, two_char_counts = np.split(
        np.column_stack(counts.columns[1:]), [len(positions)], axis=1
    )
    # Smooth with each character's mean count across positions. The last row is for unseen characters.
    weights = (
        np.vstack(
            [
                position_counts + position_counts.mean(axis=1, keepdims=True),
                np.zeros(len(positions)),
            ]
        )
        + 0.5
    )
    n_words, n_middle, _ = position_counts.sum(axis=0)
    n_longer = n_words - two_char_counts.sum()
    end_counts, continue_counts = (
        np.array([[two_char_counts.sum(), n_longer], [n_longer, n_middle - n_longer]])
        + 0.5
    )
    return Spelling(
        letters=counts["code"].to_numpy(),
        roles=np.log(weights / weights.sum(axis=0)),
        starts=math.log(unknown_share),
        ends=np.log(end_counts / (end_counts + continue_counts)),
        goes_on=np.log(continue_counts / (end_counts + continue_counts)),
    )


def find_new_words(
    docs: DataFrame, lexicon: DataFrame, min_texts: int = 3
) -> DataFrame:
    """Return out-of-vocabulary Han words in `tokens` as candidates for the lexicon.

    Segmentation errors rarely repeat, so a `word` must appear in at least `min_texts` distinct
    texts. `n_texts` is its document frequency and `n_uses` its occurrence count, both computed
    over deduplicated texts.
    """
    occurrences = docs.select(
        F.xxhash64("tokens").alias("text"), F.posexplode("tokens")
    )
    counts = (
        occurrences.withColumnRenamed("col", "word")
        .filter((F.length("word") > 1) & is_han(F.col("word")))
        .groupBy("word", "text")
        .agg(F.count_distinct("pos").alias("n_uses"))
        .groupBy("word")
        .agg(F.count("*").alias("n_texts"), F.sum("n_uses").alias("n_uses"))
    )
    return counts.filter(F.col("n_texts") >= min_texts).join(lexicon, "word", "anti")


def audit_lexicon(lexicon: DataFrame) -> DataFrame:
    """Return each `word` with its `n_entries`, `weight` and `status` under best-path segmentation.

    `status` is `not_han`, `no_weight`, `outweighed` (the word in isolation is split into more
    probable tokens) or `usable`.
    """
    weight = F.sum(F.greatest("freq", F.lit(0))).alias("weight")
    words = lexicon.groupBy("word").agg(F.count("*").alias("n_entries"), weight)
    is_han_word = F.col("word").rlike(rf"\A{HAN_LETTER}++\z")
    word_docs = words.withColumn(
        "pieces", F.array_compact(F.array(F.when(is_han_word, F.col("word"))))
    )
    status = (
        F.when(~is_han_word, "not_han")
        .when(F.col("weight") == 0, "no_weight")
        .when(F.size("tokens") > 1, "outweighed")
        .otherwise("usable")
    )
    segmented = LexiconSegmenter(compute_word_weights(lexicon), word_splits.best_path)(
        word_docs
    )
    return segmented.select(*words.columns, status.alias("status"))


def _segment_batch(
    method: SegmentationMethod,
    dictionary: Dictionary,
    pieces: pa.Array,
    han_mask: pa.Array,
) -> pa.Array:
    """Segment an Arrow batch, returning one space-delimited string of tokens per row."""
    flat_pieces = pieces.flatten()
    flat_mask = han_mask.flatten()
    segmented = pa.array(
        method(dictionary, flat_pieces.filter(flat_mask).to_pylist()), flat_pieces.type
    )
    offsets = pc.subtract(pieces.offsets, pieces.offsets[0])
    rows = pa.ListArray.from_arrays(
        offsets, pc.replace_with_mask(flat_pieces, flat_mask, segmented)
    )
    return pc.binary_join(rows, pa.scalar(" ", flat_pieces.type))


class LexiconSegmenter:
    """Segments Han runs using a weighted lexicon.

    A lexicon within the broadcast limit is broadcast to avoid a shuffle. A larger one is joined
    with the substrings of the texts, so each text receives only the words it contains.
    """

    def __init__(self, words: DataFrame, method: SegmentationMethod):
        spark = words.sparkSession
        total_weight, n_bytes, lengths = words.agg(
            F.sum("weight"),
            F.sum(F.octet_length("word") + ROW_OVERHEAD_BYTES),
            F.collect_set(F.length("word")),
        ).first()
        self._method = method
        self._lengths = sorted(length for length in lengths if length)
        self._unknown = -math.log(total_weight or 1)
        log_prob = (F.log("weight") + self._unknown).alias("log_prob")
        self._words = words.filter(F.col("word") != "").select("word", log_prob)
        self._shared = None
        if (n_bytes or 0) <= broadcast_limit(spark):
            known_words, log_probs = self._words.toArrow().columns
            dictionary = build_dictionary(
                known_words.to_pylist(), log_probs.to_numpy(), self._unknown
            )
            # Broadcast a plain tuple so that executors can unpickle it without this package.
            self._shared = spark.sparkContext.broadcast(tuple(dictionary))

    def __call__(self, docs: DataFrame) -> DataFrame:
        segment = (
            self._split_by_join if self._shared is None else self._split_by_broadcast
        )
        return segment(docs).withColumn("tokens", split_tokens("tokens")).drop("pieces")

    def _split_by_broadcast(self, docs: DataFrame) -> DataFrame:
        method = self._method
        broadcast_dictionary = self._shared

        @F.arrow_udf("string")
        def segment_udf(pieces: pa.Array, han_mask: pa.Array) -> pa.Array:
            return _segment_batch(method, broadcast_dictionary.value, pieces, han_mask)

        return docs.withColumn(
            "tokens", segment_udf("pieces", F.transform("pieces", is_han))
        )

    def _split_by_join(self, docs: DataFrame) -> DataFrame:
        method = self._method
        unknown_log_prob = self._unknown

        @F.arrow_udf("string")
        def segment_udf(
            pieces: pa.Array, han_mask: pa.Array, words: pa.Array
        ) -> pa.Array:
            known_words, log_probs = words.flatten().flatten()
            dictionary = build_dictionary(
                known_words.to_pylist(), log_probs.to_numpy(), unknown_log_prob
            )
            return _segment_batch(method, dictionary, pieces, han_mask)

        # Hash collisions on the join key are harmless: they only add unused dictionary entries.
        keyed_docs = materialize(
            docs.withColumn("_text", F.xxhash64("pieces")), "pieces"
        )
        with_words = salted_join(
            keyed_docs, self._words_per_text(keyed_docs), ["_text"], "left"
        )
        tokens = segment_udf("pieces", F.transform("pieces", is_han), "_words")
        return with_words.withColumn("tokens", tokens).drop("_text", "_words")

    def _words_per_text(self, keyed_docs: DataFrame) -> DataFrame:
        substrings = F.transform(
            F.lit(self._lengths).cast("array<int>"),
            lambda length: F.regexp_extract_all(
                "run", F.format_string("(?=(.{%d})).", length), 1
            ),
        )
        candidates = (
            keyed_docs.select("_text", F.explode("pieces").alias("run"))
            .filter(is_han(F.col("run")))
            .select("_text", F.explode(F.flatten(substrings)).alias("word"))
            .distinct()
        )
        matches = salted_join(candidates, self._words, ["word"], "inner")
        entries = F.collect_list(F.struct("word", "log_prob"))
        return matches.groupBy("_text").agg(entries.alias("_words"))
