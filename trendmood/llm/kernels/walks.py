"""Embed edit distance into Hamming distance using random walks shared by all texts.

At each step, a walk emits its current character, and a random bit indexed by step and character
decides whether it advances. Walks over two similar texts diverge at an edit, realign by chance,
and then stay aligned (Chakraborty, Goldenberg and Koucký, 2016). A fingerprint is a sample of the
output of several walks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from trendmood.functions.shipping import register_pickle_by_value
from trendmood.llm.kernels.texts import code_points, mix64, iter_batch_slices

register_pickle_by_value(__name__)

N_WALKS = 8
SAMPLES_PER_WALK = 16
N_SAMPLES = N_WALKS * SAMPLES_PER_WALK

_MAX_STEPS = 2**34
_N_JUMPS = 96
_CHARS_PER_BLOCK = 64
_CHARS_PER_SUM = 16
_ONE_PER_BYTE = np.uint64(0x0101010101010101)


class RandomWalks:
    """Seeded random walks and the steps at which they are sampled.

    `coins` holds the random bits, indexed by walk, character and step. The character and step
    indices are taken modulo 256.
    """

    def __init__(self, seed: int):
        n_coins = N_WALKS * 256 * 256
        n_jumps = N_SAMPLES * _N_JUMPS
        seed_hash = mix64(np.array([(seed + 1) % 2**64], np.uint64))
        random_bits = mix64(np.arange(n_coins + n_jumps, dtype=np.uint64) + seed_hash)
        self.coins = (
            (random_bits[:n_coins] >> np.uint64(63))
            .astype(bool)
            .reshape(N_WALKS, 256, 256)
        )
        dwell_times = _compute_dwell_times(self.coins.reshape(-1, 256))
        self._next_steps = (dwell_times + np.arange(256, dtype=np.uint8)).ravel()
        self._jumps = _jumps(
            (random_bits[n_coins:] + 1.0).reshape(N_SAMPLES, _N_JUMPS) / 2**64
        )

    def fingerprints(self, texts: list[str]) -> list[str]:
        """Return a hex fingerprint per text, with a 4-bit hash of each sampled (step, character)."""
        dwell_times_by_index = dict(
            self.walk([code_points(text).astype(np.uint8) for text in texts])
        )
        indices = list(dwell_times_by_index)
        dwell_times = list(dwell_times_by_index.values())
        fingerprints = ["0" * N_SAMPLES] * len(texts)
        for batch in iter_batch_slices(dwell_times):
            codes = [code_points(texts[index]) for index in indices[batch]]
            samples = self._samples(codes, dwell_times[batch])
            digits = (mix64(samples.view(np.uint64)) >> np.uint64(60)).astype(np.uint8)
            for index, row in zip(
                indices[batch], digits[:, ::2] << 4 | digits[:, 1::2]
            ):
                fingerprints[index] = row.tobytes().hex()
        return fingerprints

    def walk(self, codes: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty text's index and dwell times (steps spent per character and walk).

        All walks over all texts advance in lockstep, one 64-character block at a time. Each block
        is laid out by character position, longest text first, with one byte per walk.
        """
        lengths = np.array([len(text) for text in codes], np.int64)
        n_blocks = -(-lengths // _CHARS_PER_BLOCK)
        first_blocks = np.cumsum(n_blocks) - n_blocks
        starts = (first_blocks * _CHARS_PER_BLOCK).tolist()
        symbols = np.zeros((n_blocks.sum(), _CHARS_PER_BLOCK), np.uint8)
        for start, text in zip(starts, codes):
            symbols.ravel()[start : start + len(text)] = text
        dwell_times = np.empty(symbols.shape, np.uint64)

        # Each lookup key packs one byte each for the step (modulo 256), symbol and walk index.
        keys = np.tile(np.arange(N_WALKS, dtype="<i8") << 16, len(codes))
        key_bytes = keys.view(np.uint8)
        lookup_next_step = self._next_steps.take
        first_blocks_by_length = first_blocks[np.argsort(-lengths)]
        for block_offset, n_texts in enumerate(
            len(codes) - np.cumsum(np.bincount(n_blocks))[:-1]
        ):
            width = n_texts * N_WALKS
            block_indices = first_blocks_by_length[:n_texts] + block_offset
            key = keys[:width]
            step = key_bytes[::8][:width]
            symbol = key_bytes[1::8][:width]
            steps = np.multiply(
                symbols[block_indices].T, _ONE_PER_BYTE, order="C"
            ).view(np.uint8)
            initial_step = step.copy()
            for row in steps:
                symbol[...] = row
                step[...] = lookup_next_step(key, None, row, "wrap")
            steps[1:] -= steps[:-1]
            steps[0] -= initial_step
            dwell_times[block_indices] = steps.view(np.uint64).T
        dwell_times_by_char = dwell_times.view(np.uint8).reshape(-1, N_WALKS)
        for index in np.flatnonzero(lengths).tolist():
            yield index, dwell_times_by_char[
                starts[index] : starts[index] + len(codes[index])
            ]

    def _samples(
        self, codes: list[np.ndarray], dwell_times: list[np.ndarray]
    ) -> np.ndarray:
        """Return each sampled step packed with the walk's character there, by text and sample.

        Prefix sums over character blocks locate a step's block, so only that block is scanned.
        """
        blocks = totals = _to_padded_blocks(dwell_times)
        while half := totals.shape[1] // 2:
            totals = np.add(totals[:, :half], totals[:, half:], dtype=np.int16)
        prefix_sums = np.append(0, np.cumsum(totals.T, dtype=np.int64))

        walks = np.arange(N_SAMPLES) // SAMPLES_PER_WALK
        sample_offsets = np.arange(N_SAMPLES) * _MAX_STEPS
        first_blocks = np.cumsum(
            [0, *(-(-len(text) // _CHARS_PER_SUM) for text in codes)]
        )
        bounds = prefix_sums[first_blocks[:, None] + walks * len(blocks)]
        steps = self._jumps[
            self._jumps.searchsorted(sample_offsets + np.diff(bounds, axis=0)) - 1
        ]
        targets = bounds[:-1] + steps - sample_offsets
        block_indices = prefix_sums.searchsorted(targets, "right") - 1

        positions = (block_indices - walks * len(blocks)) * _CHARS_PER_SUM
        remaining = targets - prefix_sums[block_indices]
        flat_indices = positions * N_WALKS + walks
        flat_dwell_times = blocks.ravel()
        for offset in range(_CHARS_PER_SUM - 1):
            remaining -= flat_dwell_times[offset * N_WALKS :].take(flat_indices)
            positions += remaining >= 0
        return (steps << 21) + _to_padded_blocks(codes).take(positions) + 1


def _to_padded_blocks(arrays: list[np.ndarray]) -> np.ndarray:
    """Split per-character arrays into fixed-size blocks, zero-padding the last block of each."""
    zeros = np.zeros((_CHARS_PER_SUM, *arrays[0].shape[1:]), arrays[0].dtype)
    padded = [
        part
        for array in arrays
        for part in (array, zeros[: -len(array) % _CHARS_PER_SUM])
    ]
    return np.concatenate(padded).reshape(-1, *zeros.shape)


def _compute_dwell_times(advance_mask: np.ndarray) -> np.ndarray:
    """Count the steps until the walk advances, for each row and starting step. Rows are cyclic."""
    dwell_times = np.empty(advance_mask.shape, np.uint8)
    count = np.zeros(len(advance_mask), np.uint8)
    for step in [*range(255, -1, -1)] * 2:
        count = dwell_times[:, step] = np.where(advance_mask[:, step], 1, count + 1)
    return dwell_times


def _jumps(uniform: np.ndarray) -> np.ndarray:
    """Return the replacement steps of a size-1 reservoir sampler, concatenated across samples.

    The last replacement within a walk is uniformly distributed over its steps, and walks of similar
    length are likely to share it. Fingerprints therefore cover the whole text while remaining
    comparable across text lengths.
    """
    steps = np.zeros(uniform.shape)
    for jump in range(1, _N_JUMPS):
        steps[:, jump] = np.minimum(
            (steps[:, jump - 1] + 1) // uniform[:, jump], _MAX_STEPS - 1
        )
    return (steps.astype(np.int64) + np.arange(N_SAMPLES)[:, None] * _MAX_STEPS).ravel()
