"""LSH bands that match near-duplicates even when many edits are spread across the text.

A sequential scan needs a long unedited span to resynchronize. An anchor does not: it is the
character n-gram with the minimum hash in one segment of the text, wherever edits have shifted it.
Each band combines an anchor from each half, so a line shared by unrelated texts rarely causes a
collision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from trendmood.functions.shipping import register_pickle_by_value
from trendmood.llm.kernels.texts import code_points, mix64, iter_batch_slices

register_pickle_by_value(__name__)

N_SKETCH_WORDS = 8

_SKETCH_DIGITS = 16 * N_SKETCH_WORDS
_SKETCH_PARTS = 8
_SKETCH_NGRAM_WIDTH = 6
_SKETCH_MIN_LENGTH = 200
_MISS_PROBABILITY = 0.03
# Each entry is (min text length, exclusive max text length, n-gram width, segments per half).
_BAND_CONFIGS = ((0, 24, 3, 1), (24, 64, 5, 1), (64, 300, 7, 1), (300, math.inf, 9, 2))
# Above this edit ratio, the n-gram width shrinks proportionally so that as many stay unedited.
_TYPICAL_EDIT_SHARE = 0.1
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class AnchorHasher:
    """Computes LSH bands and sketches for near-duplicate detection.

    Uses enough bands that two texts are likely to share one when `edit_ratio` of the longer text is
    edited at random. Their sketches rarely differ in more than `max_different` hexadecimal digits.
    """

    def __init__(self, edit_ratio: float, seed: int):
        self._share = edit_ratio
        band_match_prob = self._agreement(_BAND_CONFIGS[-1][2]) ** 2
        n_bands = 2 * math.ceil(-math.log(_MISS_PROBABILITY) / band_match_prob / 2)
        seed_hash = mix64(np.array([(seed + 1) % 2**64], np.uint64))
        salts = mix64(np.arange(n_bands + _SKETCH_DIGITS, dtype=np.uint64) + seed_hash)
        self._band_salts = salts[:n_bands]
        self._sketch_salts = salts[n_bands::_SKETCH_PARTS]
        self.max_different = (
            _SKETCH_DIGITS * 15 / 16 * (1 - self._agreement(_SKETCH_NGRAM_WIDTH) / 2)
        )

    def bands(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's band hashes for its own length and that of a longer near-duplicate."""
        lengths = np.array(list(map(len, texts)), np.int64)
        allows_edits = (lengths > 0) & ((lengths + 1) * self._share >= 1)
        text_bands = [np.empty(0, np.int64)] * len(texts)
        for min_length, max_length, width, n_segments in _BAND_CONFIGS:
            in_range = (
                allows_edits
                & (min_length - min_length * self._share <= lengths)
                & (lengths < max_length)
            )
            for indices, batch in _iter_selected_batches(texts, in_range):
                anchors = self._anchors(
                    batch, width, 2 * n_segments, self._band_salts[::n_segments]
                )
                first_half, second_half = np.hsplit(anchors, 2)
                band_hashes = (self._band_salts + first_half) * _HASH_BASE + second_half
                for index, bands in zip(indices, band_hashes.view(np.int64)):
                    text_bands[index] = np.concatenate([text_bands[index], bands])
        return text_bands

    def sketch(self, texts: list[str]) -> list[np.ndarray]:
        """Return a 4-bit MinHash sketch of each text, built from a separate set of anchors.

        Short texts are cheap to compare directly, so their sketch is empty.
        """
        sketches = [np.empty(0, np.int64)] * len(texts)
        for indices, batch in _iter_selected_batches(
            texts, [len(text) >= _SKETCH_MIN_LENGTH for text in texts]
        ):
            anchors = self._anchors(
                batch, _SKETCH_NGRAM_WIDTH, _SKETCH_PARTS, self._sketch_salts
            )
            nibbles = (mix64(anchors.astype(np.uint64)) >> np.uint64(60)).astype(
                np.uint8
            )
            for index, sketch in zip(indices, nibbles[:, ::2] << 4 | nibbles[:, 1::2]):
                sketches[index] = sketch.view(np.int64)
        return sketches

    def _narrowed(self, width: int) -> int:
        return max(int(width / max(self._share / _TYPICAL_EDIT_SHARE, 1)), 1)

    def _agreement(self, width: int) -> float:
        """Return the probability that two texts at the maximum edit ratio share an anchor."""
        unedited_prob = math.exp(-self._narrowed(width) * self._share)
        return unedited_prob / (2 - unedited_prob)

    def _anchors(
        self, texts: list[str], width: int, n_segments: int, salts: np.ndarray
    ) -> np.ndarray:
        """Return one row per text with the minimum n-gram hash, by segment and then by salt.

        The texts are concatenated for hashing. N-grams that cross into the next text fall in an
        extra segment, which is discarded.
        """
        width = self._narrowed(width)
        lengths = np.array(list(map(len, texts)))[:, None]
        codes = code_points("".join([*texts, " " * width]))
        hashes = mix64(
            _rolling_hashes(codes, width) + np.power(_HASH_BASE, np.uint64(width))
        )
        hashes = hashes.astype(np.uint32)
        segment_offsets = (
            np.arange(n_segments + 1) * (lengths - width + 1) // n_segments
        )
        starts = (np.cumsum(lengths, axis=0) - lengths + segment_offsets).ravel()
        multipliers = salts.astype(np.uint32) | np.uint32(1)
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(multiplier * hashes, starts)
                for multiplier in multipliers
            ]
        )
        return min_hashes.reshape(len(texts), -1)[:, : n_segments * len(salts)]


def _rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each n-gram of `width` characters by combining its halves."""
    if width == 1:
        return codes.astype(np.uint64)
    half = width // 2
    half_hashes = _rolling_hashes(codes, half)
    hashes = (
        half_hashes[:-half] * np.power(_HASH_BASE, np.uint64(half)) + half_hashes[half:]
    )
    return hashes[:-1] * _HASH_BASE + codes[width - 1 :] if width % 2 else hashes


def _iter_selected_batches(
    texts: list[str], mask: Sequence[bool]
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield small batches of the texts selected by `mask`, as (indices, texts)."""
    indices = np.flatnonzero(mask).tolist()
    selected = [texts[index] for index in indices]
    return ((indices[batch], selected[batch]) for batch in iter_batch_slices(selected))
