"""Puts spaces between the words of Han runs, a batch of runs at a time. Runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

Splitter = Callable[[str], Iterable[str]]
# A length, the positions at which a piece of that length may start, and its log probabilities.
_WordMatches = tuple[int, np.ndarray, np.ndarray]

_N_CODE_POINTS = 0x110000
_TIE_TOLERANCE = 1e-9


class Dictionary(NamedTuple):
    """A trie of words, and the log probability of a character which is not a word.

    An edge is its parent node and a character in one number. Edge i leads to node i + 1, and
    `log_probs[i]` belongs to the word that ends there, or is minus infinity.
    """

    edges: np.ndarray
    log_probs: np.ndarray
    unknown: float


class Spelling(NamedTuple):
    """How probable a word outside the dictionary is, as logarithms that add up.

    `roles` gives each of the sorted code points in `letters` its probability as a word's first,
    inner and last character, and has a last row for all others. `starts` is the probability that
    such a word begins. After its first and after an inner character, the next one `ends` it or it
    `goes_on`, so it may have any length.
    """

    letters: np.ndarray
    roles: np.ndarray
    starts: float
    ends: np.ndarray
    goes_on: np.ndarray


class _PackedTexts:
    """Texts that are not empty, laid end to end as code points."""

    def __init__(self, texts: Sequence[str]):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self.positions = np.arange(len(self.codes))
        self.starts = sizes.cumsum() - sizes
        self.remaining = np.repeat(self.starts + sizes, sizes) - self.positions

    def spaced(self, word_length: np.ndarray) -> list[str]:
        """Cut each text from the left, into words of the length given for where they start."""
        separators = np.zeros_like(self.codes)
        at, separator = self.starts, "\n"
        while at.size:
            separators[at], separator = ord(separator), " "
            at = (at + word_length[at])[word_length[at] < self.remaining[at]]
        codes = np.column_stack([separators, self.codes]).ravel()
        return codes[codes > 0].tobytes().decode("utf-32-le").split("\n")[1:]


def build_dictionary(
    words: Sequence[str], log_probs: np.ndarray, unknown: float
) -> Dictionary:
    """Build the trie of words that are not empty, one level at a time."""
    texts = _PackedTexts(words)
    edges, nodes = [], np.zeros(len(words), np.int64)
    unfinished = np.arange(len(words))
    at = texts.starts
    while at.size:
        keys = nodes[unfinished] * _N_CODE_POINTS + texts.codes[at]
        level, index = np.unique(keys, return_inverse=True)
        nodes[unfinished] = sum(map(len, edges)) + index + 1
        edges.append(level)
        goes_on = texts.remaining[at] > 1
        unfinished = unfinished[goes_on]
        at = at[goes_on] + 1
    # A last edge above all others keeps every search within the array.
    edges = np.concatenate([*edges, [np.iinfo(np.int64).max]])
    by_edge = np.full(len(edges), -np.inf)
    by_edge[nodes - 1] = log_probs
    return Dictionary(edges, by_edge, unknown)


def _find_dictionary_words(
    dictionary: Dictionary, runs: _PackedTexts
) -> Iterator[_WordMatches]:
    edges, log_probs, _ = dictionary
    at = runs.positions
    nodes = np.zeros_like(runs.positions)
    length = 1
    while at.size:
        keys = nodes * _N_CODE_POINTS + runs.codes[at + length - 1]
        edge = np.searchsorted(edges, keys)
        is_prefix = edges[edge] == keys
        is_word = is_prefix & np.isfinite(log_probs[edge])
        yield length, at[is_word], log_probs[edge[is_word]]
        goes_on = is_prefix & (runs.remaining[at] > length)
        at = at[goes_on]
        nodes = edge[goes_on] + 1
        length = length + 1


class _UnknownWordSplits:
    """For each position, the best split of the rest of its run that opens with a guessed word."""

    def __init__(self, spelling: Spelling, runs: _PackedTexts):
        row_of = np.full(_N_CODE_POINTS, len(spelling.letters), np.int32)
        row_of[spelling.letters] = np.arange(len(spelling.letters))
        self._spelling = spelling
        self._roles = spelling.roles[row_of[runs.codes]]
        self._following = np.where(runs.remaining > 1, runs.positions + 1, -1)
        # For a word that is open after its first or an inner character: the best sum from a
        # position on, and how many more characters the word then has.
        self._rest = np.full((len(runs.codes) + 1, 2), -np.inf)
        self._rest_length = np.zeros(self._rest.shape, np.int64)

    def advance(self, at: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The sums at some positions, once all positions after them have been seen."""
        following, (_, as_inner, as_last) = self._following[at], self._roles[at].T
        ending = (as_last + best[following])[:, None] + self._spelling.ends
        going_on = (as_inner + self._rest[following, 1])[
            :, None
        ] + self._spelling.goes_on
        self._rest[at] = np.maximum(ending, going_on)
        self._rest_length[at] = (
            1 + (going_on > ending) * self._rest_length[following, 1:]
        )
        return self.sums(at)

    def sums(self, at: np.ndarray) -> np.ndarray:
        return (
            self._spelling.starts
            + self._roles[at, 0]
            + self._rest[self._following[at], 0]
        )

    def lengths(self, at: np.ndarray) -> np.ndarray:
        return 1 + self._rest_length[self._following[at], 0]


def _group_by_remaining_length(remaining: np.ndarray) -> list[np.ndarray]:
    """The indices of all entries with 0, 1, 2, ... characters up to the end of their run."""
    return np.split(np.argsort(remaining), np.bincount(remaining).cumsum())


def longest_match(dictionary: Dictionary, runs: Sequence[str]) -> list[str]:
    """From the left, take the longest word that starts here, or else one character."""
    texts = _PackedTexts(runs)
    word_length = np.ones_like(texts.positions)
    for length, at, _ in _find_dictionary_words(dictionary, texts):
        word_length[at] = length
    return texts.spaced(word_length)


def best_path(
    dictionary: Dictionary, runs: Sequence[str], spelling: Spelling | None = None
) -> list[str]:
    """The most probable sequence of words and single characters; longer ones first on a tie.

    With `spelling`, words outside the dictionary compete as well.
    """
    texts, (_, _, unknown) = _PackedTexts(runs), dictionary
    pieces = [
        (1, texts.positions, np.full(len(texts.codes), unknown)),
        *_find_dictionary_words(dictionary, texts),
    ]
    lengths, starts, log_probs = zip(*pieces)
    length = np.repeat(lengths, list(map(len, starts)))
    start = np.concatenate(starts)
    log_prob = np.concatenate(log_probs)
    remaining = texts.remaining[start]

    # `best` is the greatest sum from a position to its run's end, for which the last entry stands.
    # It is filled in from the right, for all runs at once.
    best = np.append(np.full(len(texts.codes), -np.inf), 0.0)
    end = np.where(length < remaining, start + length, -1)
    guesses = _UnknownWordSplits(spelling, texts) if spelling else None
    places = _group_by_remaining_length(texts.remaining) if guesses else ()
    for number, step in enumerate(_group_by_remaining_length(remaining)):
        if guesses:
            best[places[number]] = guesses.advance(places[number], best)
        np.maximum.at(best, start[step], log_prob[step] + best[end[step]])

    is_best = log_prob + best[end] >= best[start] - _TIE_TOLERANCE
    word_length = np.ones_like(texts.positions)
    if guesses:
        guessed = texts.positions[
            guesses.sums(texts.positions) >= best[:-1] - _TIE_TOLERANCE
        ]
        word_length[guessed] = guesses.lengths(guessed)
    np.maximum.at(word_length, start[is_best], length[is_best])
    return texts.spaced(word_length)


def character_pairs(run: str) -> list[str]:
    """Every two neighbouring characters: a common stand-in for words that needs no lexicon."""
    return [run[start : start + 2] for start in range(max(len(run) - 1, 1))]
