"""Text preprocessing: cleaning, tokenization and stop word removal."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions import word_splits
from trendmood.functions.columns import evaluate_once, columns_except
from trendmood.functions.text import (
    HAN_CHARACTER,
    HAN_LETTER,
    NOISE_RULES,
    letter_terms,
    letter_tokens,
    lower_tokens,
    spaced_tokens,
)
from trendmood.operators.lookup import ROW_OVERHEAD_BYTES, broadcast_limit, salted_join
from trendmood.operators.noise import remove_noise
from trendmood.operators.segmentation import (
    LexiconSegmenter,
    fit_spelling_model,
    split_with_rule,
    compute_word_weights,
)

LEXICON_MODES = ("longest_match", "best_path", "unknown_words")
MODES = ("characters", *LEXICON_MODES, "custom", "spaced")

_PATTERN_MODES = {"characters": letter_tokens, "spaced": spaced_tokens}
_MAX_INLINED_STOPWORDS = 10_000
# These rules only replace one separator with another, so they do not affect tokenization.
_SEPARATOR_RULES = ("zero_width", "line_breaks")


@dataclass(frozen=True, eq=False)
class Tokenizer:
    """Cleans and tokenizes text. A model stores the tokenizer it was trained with.

    `mode` controls how runs of Han characters are segmented:

    - `characters`: one token per character;
    - `longest_match`: forward maximum matching against `lexicon`;
    - `best_path`: the most probable sequence of `lexicon` words;
    - `unknown_words`: `best_path` plus out-of-vocabulary words, scored by a spelling model;
    - `custom`: the tokens returned by `segmenter`;
    - `spaced`: one token per run, for pre-segmented text. Also keeps numbers and emoticons.
    """

    profile: str = "standard"
    mode: str = "characters"
    lexicon: DataFrame | None = None
    segmenter: word_splits.Splitter | None = None

    def __post_init__(self):
        if self.profile not in NOISE_RULES:
            raise ValueError(
                f"profile must be one of {list(NOISE_RULES)}, not {self.profile!r}"
            )
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {list(MODES)}, not {self.mode!r}")
        if (self.mode in LEXICON_MODES) != (self.lexicon is not None):
            raise ValueError(
                f"the modes {list(LEXICON_MODES)}, and only these, take a lexicon"
            )
        if (self.mode == "custom") != (self.segmenter is not None):
            raise ValueError("the mode 'custom', and only that, takes a segmenter")

    def tokens(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with an ordered `tokens` array. Null text yields no tokens."""
        cleaned = self._cleaned(docs)
        if self.mode in _PATTERN_MODES:
            return cleaned.withColumn("tokens", _PATTERN_MODES[self.mode]("text")).drop(
                "text"
            )
        # Lexicon modes end runs at symbols, since a word containing one would be dropped entirely.
        run_pattern = HAN_CHARACTER if self.mode == "custom" else HAN_LETTER
        pieces = evaluate_once(letter_tokens("text", run_pattern))
        return self._split_runs(cleaned.withColumn("pieces", pieces).drop("text"))

    def terms(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `terms`, its lowercased tokens."""
        if self.mode == "characters":
            source = self._cleaned(docs)
            terms = letter_terms(F.col("text"))
        else:
            source = self.tokens(docs)
            terms = lower_tokens("tokens")
        return source.select(
            *columns_except(docs, "text"), evaluate_once(terms).alias("terms")
        )

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        rules = [
            rule for rule in NOISE_RULES[self.profile] if rule not in _SEPARATOR_RULES
        ]
        return remove_noise(docs.fillna({"text": ""}), self.profile, rules)

    @cached_property
    def _split_runs(self) -> Callable[[DataFrame], DataFrame]:
        if self.mode == "longest_match":
            words = compute_word_weights(self.lexicon, by_frequency=False)
            return LexiconSegmenter(words, word_splits.longest_match)
        if self.mode == "best_path":
            return LexiconSegmenter(
                compute_word_weights(self.lexicon), word_splits.best_path
            )
        if self.mode == "unknown_words":
            method = partial(
                word_splits.best_path, spelling=fit_spelling_model(self.lexicon)
            )
            return LexiconSegmenter(compute_word_weights(self.lexicon), method)
        return partial(split_with_rule, split=self.segmenter)


DEFAULT_TOKENIZER = Tokenizer()


def drop_stopwords(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove exact stop `word` matches from `terms`, preserving order and duplicates.

    A small stop word list is inlined as an `isin` filter. A larger one is joined, in which case the
    other columns of `docs` must uniquely identify each document.
    """
    words = [
        word for (word,) in stopwords.select("word").take(_MAX_INLINED_STOPWORDS + 1)
    ]
    n_bytes = sum(len(word.encode()) + ROW_OVERHEAD_BYTES for word in words)
    if len(words) <= _MAX_INLINED_STOPWORDS and n_bytes <= broadcast_limit(
        docs.sparkSession
    ):
        filtered_terms = F.filter("terms", lambda term: ~term.isin(words))
        return docs.withColumn("terms", evaluate_once(filtered_terms))

    keys = columns_except(docs, "terms")
    occurrences = docs.select(
        *keys, F.posexplode_outer("terms").alias("_index", "word")
    )
    flagged = salted_join(
        occurrences, stopwords.withColumn("_stop", F.lit(True)), ["word"], "left"
    )
    filtered_terms = F.collect_list(
        F.when(F.isnull("_stop"), F.struct("_index", "word"))
    )
    return flagged.groupBy(*keys).agg(
        F.array_compact(F.sort_array(filtered_terms)["word"]).alias("terms")
    )
