"""Bounded edit distance, and deletion variants used as join keys for near-duplicate texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmood.functions.shipping import register_pickle_by_value
from trendmood.llm.kernels.texts import code_points, mix64, to_python_strings

register_pickle_by_value(__name__)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_STRIPE_ROWS = 64
_PAIRS_PER_BATCH = 4096
_CELLS_PER_BATCH = 2**19
# Number of consecutive matching characters needed to treat two texts as realigned.
_MATCH_CHARS = 8


def is_within(left: str, right: str, limit: int) -> bool:
    """Return whether two texts are at most `limit` edits apart. The result is exact.

    Any alignment within the limit suffices, so the optimal one is only computed if greedy fails.
    """
    if limit > _MATCH_CHARS and _has_greedy_alignment(left, right, limit):
        return True
    return edit_distance(left, right, limit) is not None


def _has_greedy_alignment(left: str, right: str, limit: int) -> bool:
    """Return whether a greedy alignment needs at most `limit` edits. False is inconclusive."""
    gaps, replace_cost, n_edits = [], 0, 0
    for gap in _iter_unmatched_segments(left, right):
        gaps.append(gap)
        replace_cost += max(map(len, gap))
        if replace_cost > 3 * limit:
            return False
    # Replacing whole gaps is often within the limit already. Otherwise use their edit distances.
    while n_edits <= limit < n_edits + replace_cost:
        gap = gaps.pop()
        size = max(map(len, gap))
        replace_cost -= size
        n_edits += size if min(map(len, gap)) <= 1 else _myers_edit_distance(*gap, size)
    return n_edits <= limit


def _iter_unmatched_segments(left: str, right: str) -> Iterator[tuple[str, str]]:
    """Yield the pairs of segments between consecutive common substrings, each segment reversed."""
    row = column = 0
    while row < len(left) or column < len(right):
        diagonal = column - row
        start = _extend_match(
            left, right, row, diagonal, min(len(left), len(right) - diagonal)
        )
        row, column = _find_next_match(left, right, start, start + diagonal)
        left_gap = left[start:row][::-1]
        right_gap = right[start + diagonal : column][::-1]
        n_equal = _extend_match(
            left_gap, right_gap, 0, 0, min(len(left_gap), len(right_gap))
        )
        yield left_gap[n_equal:], right_gap[n_equal:]


def _find_next_match(left: str, right: str, row: int, column: int) -> tuple[int, int]:
    """Find positions where the texts match again by galloping search, or return their lengths."""
    lookahead = 1
    while row + lookahead + _MATCH_CHARS <= len(left):
        ngram = left[row + lookahead : row + lookahead + _MATCH_CHARS]
        if (
            match_pos := right.find(
                ngram, column, column + 2 * lookahead + 3 * _MATCH_CHARS
            )
        ) >= 0:
            return row + lookahead, match_pos
        lookahead += lookahead // 2 + 1
    return len(left), len(right)


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `limit`.

    Both algorithms are exact. The diagonal one is faster for distances well below the square root
    of the length.
    """
    length_diff = abs(len(left) - len(right))
    diagonal_limit = min(limit, isqrt(len(left)) // 2 + 1)
    distance = (
        _diagonal_edit_distance(left, right, diagonal_limit)
        if length_diff <= diagonal_limit
        else None
    )
    if distance is None and diagonal_limit < limit and length_diff <= limit:
        return _myers_edit_distance(left, right, limit)
    return distance


def _diagonal_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Compute the distance by tracking the furthest row on each DP diagonal per edit count.

    Run time is quadratic in the distance and nearly independent of the length.
    """
    n_left, n_right = len(left), len(right)
    target_diag, furthest = n_right - n_left, {0: -1}
    for n_edits in range(limit + 1):
        slack = limit - n_edits
        get_prev = furthest.get
        furthest = {}
        min_diag = max(-n_edits, target_diag - slack, -n_left)
        max_diag = min(n_edits, target_diag + slack, n_right)
        for diag in range(min_diag, max_diag + 1):
            end = min(n_left, n_right - diag)
            row = max(
                get_prev(diag, -2) + 1,
                get_prev(diag + 1, -2) + 1,
                get_prev(diag - 1, -1),
            )
            if row < end and left[row] == right[row + diag]:
                row = _extend_match(left, right, row, diag, end)
            furthest[diag] = min(row, end)
        if furthest.get(target_diag) == n_left:
            return n_edits
    return None


def _extend_match(left: str, right: str, row: int, diagonal: int, end: int) -> int:
    stride = 1
    while stride:
        stop = row + stride
        if stop <= end and left[row:stop] == right[row + diagonal : stop + diagonal]:
            row, stride = stop, stride * 2
        else:
            stride //= 2
    return row


def _myers_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Compute the distance with a banded version of the bit-parallel algorithm (Myers, 1999).

    Each DP column is stored as bit vectors of its positive and negative vertical deltas, `vp` and
    `vn`. It covers only the rows, `top` to `bottom`, that a path within the limit can cross. These
    lie between `max_diag` and `min_diag`, a band that narrows as edits are used up. Values on the
    target diagonal never decrease, which allows an early exit for unrelated texts.
    """
    target_diag = len(right) - len(left)
    slack = (limit - abs(target_diag)) // 2
    stride = max(limit // 8, 64)
    max_diag = max(target_diag, 0) + slack
    min_diag = min(target_diag, 0) - slack
    top = bottom = top_distance = vp = vn = 0
    distance, char_masks = abs(target_diag), {}

    def distance_at(row: int) -> int:
        above_mask = (1 << (row - top)) - 1
        return (
            top_distance + (vp & above_mask).bit_count() - (vn & above_mask).bit_count()
        )

    def count_prunable(column: int, diagonal: int) -> int:
        """Count the diagonals to prune at this band edge. Each step in saves at most two edits."""
        if not top <= column - diagonal <= bottom:
            return 0
        return (
            max(
                distance_at(column - diagonal)
                + abs(target_diag - diagonal)
                - limit
                + 1,
                0,
            )
            // 2
        )

    for start in range(0, len(right), stride):
        stop = min(start + stride, len(right))
        max_diag = max_diag - count_prunable(start, max_diag)
        min_diag = min_diag + count_prunable(start, min_diag)
        new_top = max(start - max_diag, 0)
        new_bottom = max(min(stop - min_diag, len(left)), bottom)
        n_dropped, n_kept = new_top - top, bottom - new_top
        kept_mask = (1 << n_kept) - 1
        new_mask = (1 << (new_bottom - new_top)) - (1 << n_kept)
        top_distance = distance_at(new_top) + stop - start
        vp, vn = (vp >> n_dropped) & kept_mask | new_mask, (vn >> n_dropped) & kept_mask
        char_masks = {
            char: shifted
            for char, bits in char_masks.items()
            if (shifted := bits >> n_dropped)
        }
        for position, char in enumerate(left[bottom:new_bottom], n_kept):
            char_masks[char] = char_masks.get(char, 0) | (1 << position)
        top, bottom = new_top, new_bottom
        # Bits past `bottom` never affect the rows above it, so they are only cleared afterwards.
        for eq in map(char_masks.get, right[start:stop], repeat(0)):
            eq_vp = eq & vp
            hn = (eq_vp + vp) ^ vp ^ eq_vp
            d0 = eq | hn | vn
            not_hp = ((d0 | vp) ^ vn) << 1
            d0_not_hp = d0 & not_hp
            vp, vn = hn | (not_hp ^ d0_not_hp), d0 ^ d0_not_hp
        if (
            stop - target_diag >= top
            and (distance := distance_at(stop - target_diag)) > limit
        ):
            return None
    return distance


def pairs_within_edit_distance(
    texts: list[str], lefts: np.ndarray, rights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return an exact mask of the index pairs into `texts` that are within their edit limits.

    Pairs with similar limits are batched, and a batch is vectorized if it is large enough to benefit.
    """
    lengths = np.array(list(map(len, texts)), np.int64)
    length_diffs = lengths[rights] - lengths[lefts]
    within = np.zeros(len(lefts), bool)
    candidates = np.flatnonzero(np.abs(length_diffs) <= limits)
    candidates = candidates[np.argsort(length_diffs[candidates], kind="stable")]
    exponents = np.frexp(limits[candidates] + _STRIPE_ROWS)[1]
    for exponent in np.unique(exponents):
        group = candidates[exponents == exponent]
        width = int(limits[group].max()) + _STRIPE_ROWS
        batch_size = min(_PAIRS_PER_BATCH, _CELLS_PER_BATCH // width + 1)
        for batch in np.array_split(group, -(-len(group) // batch_size)):
            compare = (
                _compare_pairs_vectorized
                if 4 * len(batch) >= width
                else _compare_pairs_sequential
            )
            within[batch] = compare(texts, lefts[batch], rights[batch], limits[batch])
    return within


def _compare_pairs_sequential(
    texts: list[str], lefts: np.ndarray, rights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    pairs = zip(lefts.tolist(), rights.tolist(), limits.tolist())
    distances = (
        edit_distance(texts[left], texts[right], limit) for left, right, limit in pairs
    )
    return np.array([distance is not None for distance in distances])


def _compare_pairs_vectorized(
    texts: list[str], lefts: np.ndarray, rights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compare all pairs at once by filling their DP matrices in stripes of 64 rows.

    All texts are padded with the same symbol, since a common suffix does not change the distance.
    After each stripe, pairs and diagonals that cannot finish within the limit are pruned.
    """
    text_ids, inverse = np.unique(np.concatenate([lefts, rights]), return_inverse=True)
    lengths = np.array([len(texts[index]) for index in text_ids])
    codes = code_points("".join(texts[index] for index in text_ids))
    symbol_ids = np.cumsum(np.bincount(codes, minlength=1) > 0, dtype=np.int32)
    n_symbols = int(symbol_ids[-1]) + 1
    if len(text_ids) * n_symbols > 8 * _CELLS_PER_BATCH:
        return _compare_pairs_sequential(texts, lefts, rights, limits)
    symbols = np.zeros(
        (lengths.max() + limits.max() + _STRIPE_ROWS, len(text_ids)), np.int32
    )
    symbols.T[np.arange(len(symbols)) < lengths[:, None]] = symbol_ids[codes]

    lefts, rights = inverse.reshape(2, -1)
    target_diags = (lengths[rights] - lengths[lefts]).astype(np.int32)
    max_diag = ((limits + target_diags) // 2).max()
    within = np.zeros(len(lefts), bool)
    pending = np.arange(len(lefts))
    top = 0
    first_col = 0
    row = np.zeros((1, len(lefts)), np.int32)
    while True:
        masks = np.zeros(len(text_ids) * n_symbols, np.uint64)
        offsets = np.arange(len(text_ids)) * n_symbols
        for bit in range(_STRIPE_ROWS):
            masks[offsets + symbols[top + bit]] |= np.uint64(1 << bit)
        top += _STRIPE_ROWS
        right_symbols = symbols[first_col : top + max_diag].take(
            rights[pending], axis=1
        )
        row = _compute_stripe_last_row(
            row, masks.take(right_symbols + offsets[lefts[pending]])
        )

        diagonals = np.arange(
            first_col - top, first_col - top + len(row), dtype=np.int32
        )
        is_feasible = (
            row + np.abs(target_diags[pending] - diagonals[:, None]) <= limits[pending]
        )
        any_feasible = is_feasible.any(axis=0)
        is_finished = lengths[lefts[pending]] <= top
        within[pending[any_feasible & is_finished]] = True
        is_active = any_feasible & ~is_finished
        if not is_active.any():
            return within
        start, stop = np.flatnonzero((is_feasible & is_active).any(axis=1))[[0, -1]]
        first_col = first_col + start
        max_diag = diagonals[stop]
        pending = pending[is_active]
        row = row[start : stop + 1].compress(is_active, axis=1)


def _compute_stripe_last_row(
    prev_row: np.ndarray, match_masks: np.ndarray
) -> np.ndarray:
    """Return a stripe's last DP row, by column and pair, given a prefix of the row above it.

    For each column after the first, `match_masks` has a bit set for each row matching its symbol.
    """
    one = np.uint64(1)
    last_row_bit = np.uint64(1 << (_STRIPE_ROWS - 1))
    not_hp_carries, hn_carries = np.zeros((2, *match_masks.shape), bool)
    not_hp_carries[: len(prev_row) - 1] = prev_row[1:] <= prev_row[:-1]
    hn_carries[: len(prev_row) - 1] = prev_row[1:] < prev_row[:-1]
    vn = np.zeros(prev_row.shape[1], np.uint64)
    vp = ~vn
    # Each column overwrites the previous row's horizontal delta with that of the stripe's last row.
    for eq, not_hp_carry, hn_carry in zip(match_masks, not_hp_carries, hn_carries):
        hn_in = hn_carry.astype(np.uint64)
        eq |= hn_in
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        not_hp, hn = (d0 | vp) ^ vn, vp & d0
        not_hp_shifted = not_hp << one | not_hp_carry
        d0_not_hp = d0 & not_hp_shifted
        vp = hn << one | hn_in | (not_hp_shifted ^ d0_not_hp)
        vn = d0 ^ d0_not_hp
        np.greater_equal(not_hp, last_row_bit, out=not_hp_carry)
        np.greater_equal(hn, last_row_bit, out=hn_carry)
    last_row = np.vstack(
        [prev_row[0] + _STRIPE_ROWS, np.int8(1) - not_hp_carries - hn_carries]
    )
    for previous, delta in pairwise(last_row):
        delta += previous
    return last_row


def within_edit_distance(
    left: Column | str, right: Column | str, limit: Column
) -> Column:
    """Return a boolean column that is true where two texts are at most `limit` edits apart.

    Spark's built-in `levenshtein` takes time quadratic in the length, even with a threshold.
    """

    @F.arrow_udf("boolean")
    def are_within(lefts: pa.Array, rights: pa.Array, limits: pa.Array) -> pa.Array:
        results = map(
            is_within,
            to_python_strings(lefts),
            to_python_strings(rights),
            limits.to_pylist(),
        )
        return pa.array(results, pa.bool_())

    return are_within(left, right, limit)


def deletion_variants(
    line: str, max_deletions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, gaps) chunks for all variants with up to `max_deletions` characters deleted.

    A variant's gaps are the positions in it where a character was deleted, padded with -1.
    """
    symbols = mix64(code_points(line).astype(np.uint64) + np.uint64(1))
    powers = np.cumprod(np.full(len(symbols), _HASH_BASE))
    yield (symbols * powers).sum(keepdims=True), np.full(
        (1, max_deletions), -1, np.int32
    )
    for n_fixed in range(max_deletions):
        for fixed in combinations(range(len(symbols) - 1), n_fixed):
            # Use prefix sums to vectorize the last deletion over all positions after the fixed ones.
            remaining = np.delete(symbols, fixed)
            unshifted = remaining * powers[: len(remaining)]
            shifted = np.append(
                remaining[1:] * powers[: len(remaining) - 1], np.uint64(0)
            )
            hashes = np.cumsum(unshifted) - unshifted + np.cumsum(shifted[::-1])[::-1]
            fixed_gaps = [
                position - n_earlier for n_earlier, position in enumerate(fixed)
            ]
            start = fixed_gaps[-1] if fixed else 0
            gaps = np.full((len(remaining) - start, max_deletions), -1, np.int32)
            gaps[:, :n_fixed] = fixed_gaps
            gaps[:, n_fixed] = np.arange(start, len(remaining))
            yield hashes[start:], gaps
