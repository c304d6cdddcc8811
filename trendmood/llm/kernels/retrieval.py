"""Term counting, and exact cosine similarity search over a block-max inverted index."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendmood.functions.shipping import register_pickle_by_value
from trendmood.llm.kernels.texts import split_words, to_python_strings

register_pickle_by_value(__name__)

_TERM_SEPARATOR = r"[^\pL\pN\pM]+"
_BLOCK_SIZE = 32
_N_INITIAL_BLOCKS = 8


class TermCounts(NamedTuple):
    """Sparse document-term counts, sorted by document and then by term.

    Document `owners[i]` contains the term `vocabulary[terms[i]]` `counts[i]` times.
    """

    vocabulary: pa.Array
    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count lowercased alphanumeric terms, restricted to `vocabulary` if one is given.

    Texts are split on whitespace first, so the expensive steps run only once per distinct word.
    """
    doc_ids, words = split_words(texts)
    distinct_words = pa.array(to_python_strings(words.dictionary), pa.string())
    word_terms = pc.split_pattern_regex(pc.utf8_lower(distinct_words), _TERM_SEPARATOR)
    if vocabulary is None:
        vocabulary = word_terms.flatten().unique()
        vocabulary = vocabulary.filter(pc.not_equal(vocabulary, ""))
    vocab_ids = pc.index_in(word_terms.flatten(), vocabulary)
    n_in_vocab = np.bincount(
        pc.list_parent_indices(word_terms).filter(vocab_ids.is_valid()),
        minlength=len(word_terms),
    )
    ends = np.cumsum(n_in_vocab)
    words = words.indices.to_numpy()
    terms = vocab_ids.drop_null().to_numpy()[
        concat_ranges(ends[words] - n_in_vocab[words], ends[words])
    ]
    pairs, counts = np.unique(
        doc_ids.repeat(n_in_vocab[words]) << 32 | terms, return_counts=True
    )
    return TermCounts(
        vocabulary, pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)
    )


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[starts[i], ends[i])`."""
    lengths = ends - starts
    return (ends - lengths.cumsum()).repeat(lengths) + np.arange(lengths.sum())


def compute_normalized_tfidf(
    doc_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return TF-IDF weights with sublinear term frequency, L2-normalized per document."""
    weights = (1 + np.log(counts)) * idf
    return weights / np.sqrt(np.bincount(doc_ids, weights * weights))[doc_ids]


class BlockMaxIndex(NamedTuple):
    """Inverted index with postings sorted by term and example.

    A run is one term's postings within one block of examples. Each run stores its maximum weight,
    which gives an upper bound on a block's score without reading its postings.
    """

    first_run: np.ndarray
    run_block: np.ndarray
    run_max: np.ndarray
    first_posting: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ) -> BlockMaxIndex:
        order = np.lexsort((examples, terms))
        examples = examples[order].astype(np.int32)
        terms = terms[order]
        weights = weights[order]
        blocks = examples // _BLOCK_SIZE
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        first_run = terms[starts].searchsorted(np.arange(n_terms + 1))
        first_posting = np.append(starts, len(terms)).astype(np.int32)
        run_max = np.maximum.reduceat(weights, starts)
        return cls(first_run, blocks[starts], run_max, first_posting, examples, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` examples with positive cosine similarity, and their scores.

        Earlier examples win ties. Blocks are scored in descending order of their upper bound, until
        no remaining bound reaches the k-th best score.
        """
        starts = self.first_run[terms]
        ends = self.first_run[terms + 1]
        runs = concat_ranges(starts, ends)
        query_weights = weights.repeat(ends - starts)
        blocks = self.run_block[runs]
        upper_bounds = np.bincount(blocks, query_weights * self.run_max[runs])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        n_blocks = _N_INITIAL_BLOCKS
        while len(pending):
            batch = pending[:n_blocks]
            pending = pending[n_blocks:]
            n_blocks = 4 * n_blocks
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[batch] = True
            run_mask = block_mask[blocks]
            starts = self.first_posting[runs[run_mask]]
            ends = self.first_posting[runs[run_mask] + 1]
            postings = concat_ranges(starts, ends)
            candidates, inverse = np.unique(
                self.examples[postings], return_inverse=True
            )
            products = (
                query_weights[run_mask].repeat(ends - starts) * self.weights[postings]
            )
            scores = np.bincount(inverse, products)
            top_ids = np.append(top_ids, candidates)
            top_scores = np.append(top_scores, scores)
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= top_scores[-1]]
        return top_ids, top_scores
