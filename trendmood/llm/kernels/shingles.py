"""Converts texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from trendmood.functions.shipping import register_pickle_by_value
from trendmood.llm.kernels.texts import mix64, split_words

register_pickle_by_value(__name__)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `shingle_size` produces a single shingle.
    """
    doc_ids, words = split_words(texts)
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    word_hashes = word_hashes[words.indices.to_numpy()]

    # Hash the shingle starting at each word, truncating it at the end of its text.
    shingle_hashes = word_hashes.copy()
    for offset in range(1, shingle_size):
        extended = shingle_hashes[:-offset] * _HASH_BASE + word_hashes[offset:]
        np.copyto(
            shingle_hashes[:-offset],
            extended,
            where=doc_ids[:-offset] == doc_ids[offset:],
        )
    shingle_hashes = mix64(shingle_hashes).view(np.int64)

    starts = np.searchsorted(doc_ids, np.arange(len(texts) + 1)).tolist()
    shingle_sets = []
    for start, end in zip(starts, starts[1:]):
        shingles = np.sort(
            shingle_hashes[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        is_duplicate = shingles[1:] == shingles[:-1]
        shingle_sets.append(
            np.delete(shingles, is_duplicate.nonzero()[0])
            if is_duplicate.any()
            else shingles
        )
    return shingle_sets
