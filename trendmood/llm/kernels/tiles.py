"""Compares two bounded sets of texts pairwise without materializing a row for each pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendmood.functions.shipping import register_pickle_by_value
from trendmood.llm.kernels.anchors import N_SKETCH_WORDS
from trendmood.llm.kernels.edits import pairs_within_edit_distance
from trendmood.llm.kernels.texts import to_list_array, to_python_strings

register_pickle_by_value(__name__)

_LOWEST_BIT_MASK = np.uint64(0x1111111111111111)
_LOW_NIBBLE_MASK = np.uint64(0x0F0F0F0F0F0F0F0F)
_ONE_PER_BYTE = np.uint64(0x0101010101010101)


class TileMatcher:
    """Finds near-duplicate pairs between the probe rows and the build rows of a tile.

    A tile is a table with the columns `node`, `component`, `length`, `sketch` and `is_guest`, which
    is true for probe rows.
    """

    def __init__(
        self, max_edits: int | None, max_edit_ratio: float, max_sketch_distance: float
    ):
        self._max_edits = max_edits
        self._share = max_edit_ratio
        self.max_different = max_sketch_distance

    def visits(self, tile: pa.Table) -> pa.Table:
        """Return each `node` in a candidate pair, with the `blocks` its text must be sent to.

        In each pair, the node with the lower priority (`standing`) is sent to the other's `block`.
        """
        probe_rows, build_rows = self._candidates(tile)
        ranks = _compute_priority_ranks(tile)
        swap = ranks[probe_rows] > ranks[build_rows]
        probe_rows, build_rows = np.where(swap, build_rows, probe_rows), np.where(
            swap, probe_rows, build_rows
        )
        blocks, block_indices = np.unique(tile["block"].to_numpy(), return_inverse=True)
        routing_mask = np.zeros((len(tile), len(blocks)), bool)
        routing_mask[probe_rows, block_indices[build_rows]] = True
        is_candidate = routing_mask.any(axis=1)
        is_candidate[build_rows] = True
        target_blocks = to_list_array(
            routing_mask.sum(axis=1), blocks[routing_mask.nonzero()[1]]
        )
        return pa.table({"node": tile["node"], "blocks": target_blocks}).filter(
            is_candidate
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the tile's matches, as (`node`, `other`) edges.

        Also requires the `standing`, `buckets` and `text` columns.
        """
        probe_rows, build_rows = self._candidates(tile)
        ranks = _compute_priority_ranks(tile)
        lengths = tile["length"].to_numpy()
        is_ordered = ranks[probe_rows] < ranks[build_rows]
        probe_rows = probe_rows[is_ordered]
        build_rows = build_rows[is_ordered]
        limits = self._limits(np.maximum(lengths[probe_rows], lengths[build_rows]))
        is_match = pairs_within_edit_distance(
            to_python_strings(tile["text"]), probe_rows, build_rows, limits
        )

        components = tile["component"].to_numpy().copy()
        buckets = tile["buckets"].to_numpy()
        edges = []
        for probe_row, build_row in zip(probe_rows[is_match], build_rows[is_match]):
            probe_component = components[probe_row]
            build_component = components[build_row]
            if probe_component != build_component and not set(
                buckets[probe_row]
            ).isdisjoint(buckets[build_row]):
                components[components == probe_component] = build_component
                edges.append((probe_row, build_row))
        nodes = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"node": nodes[:, 0], "other": nodes[:, 1]})

    def _limits(self, lengths: np.ndarray) -> np.ndarray:
        limits = np.floor(lengths * self._share).astype(np.int64)
        return (
            limits if self._max_edits is None else np.minimum(limits, self._max_edits)
        )

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, build) rows in different components that pass length and sketch filters."""
        is_probe, components, lengths = (
            tile[name].to_numpy() for name in ("is_guest", "component", "length")
        )
        probe_rows, build_rows = np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
        min_lengths = lengths - self._limits(lengths)
        is_candidate = components[probe_rows, None] != components[build_rows]
        is_candidate &= lengths[probe_rows, None] >= min_lengths[build_rows]
        is_candidate &= min_lengths[probe_rows, None] <= lengths[build_rows]
        probe_rows, build_rows = (
            rows[idx]
            for rows, idx in zip((probe_rows, build_rows), is_candidate.nonzero())
        )

        has_sketch = pc.list_value_length(tile["sketch"]).to_numpy() > 0
        sketches = np.zeros((N_SKETCH_WORDS, len(tile)), np.uint64)
        sketch_words = pc.list_flatten(tile["sketch"]).to_numpy().view(np.uint64)
        sketches.T[has_sketch] = sketch_words.reshape(-1, N_SKETCH_WORDS)
        n_different = np.zeros(len(probe_rows), np.uint64)
        for word in sketches:
            diff_bits = word[probe_rows] ^ word[build_rows]
            for n_bits in (1, 2):
                diff_bits |= diff_bits >> np.uint64(n_bits)
            n_different += diff_bits & _LOWEST_BIT_MASK
        # Each nibble holds its own mismatch count. The multiplication sums them into the top byte.
        byte_counts = (n_different & _LOW_NIBBLE_MASK) + (
            n_different >> np.uint64(4) & _LOW_NIBBLE_MASK
        )
        n_different = byte_counts * _ONE_PER_BYTE >> np.uint64(56)
        is_similar = (n_different <= self.max_different) | ~(
            has_sketch[probe_rows] & has_sketch[build_rows]
        )
        return probe_rows[is_similar], build_rows[is_similar]


def _compute_priority_ranks(tile: pa.Table) -> np.ndarray:
    """Rank rows by `standing` and then `node`, an ordering that is consistent across tiles."""
    return np.lexsort((tile["node"].to_numpy(), tile["standing"].to_numpy())).argsort()
