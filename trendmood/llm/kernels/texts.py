"""Helpers for decoding, batching, splitting and hashing texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendmood.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_CHARS_PER_BATCH = 2**16
_TEXTS_PER_BATCH = 256


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings.

    Nulls become empty strings. Invalid UTF-8, which Spark does not reject, becomes U+FFFD.
    """
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in raw]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_batch_slices(texts: Sequence[Sized]) -> Iterator[slice]:
    """Yield batch slices sized to fit the CPU cache. An oversized text gets its own batch."""
    start = n_chars = 0
    for index, text in enumerate(texts):
        n_chars += len(text)
        if (
            index > start
            and n_chars > _CHARS_PER_BATCH
            or index - start == _TEXTS_PER_BATCH
        ):
            yield slice(start, index)
            start, n_chars = index, len(text)
    if texts:
        yield slice(start, len(texts))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lowercase A-Z and split on ASCII whitespace. Return each word's text index, and the words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    doc_ids = pc.list_parent_indices(word_lists).filter(is_word)
    return doc_ids.to_numpy(), words.dictionary_encode().filter(is_word)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(lengths, values) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
