"""Random projection forest, and exact k-nearest-neighbour search within a batch of vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendmood.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_ELEMENTS_PER_BATCH = 2**22


class Forest(NamedTuple):
    """Complete binary trees of splitting hyperplanes. Node i has children 2i + 1 and 2i + 2.

    Leaf ids are numbered consecutively across all trees.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, n_trees: int, depth: int, seed: int) -> Forest:
        """Build the trees by median splits along the line through two random points of each node."""
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        normals = np.empty((n_trees, 2**depth - 1, dimension))
        offsets = np.empty(normals.shape[:2])
        for tree in range(n_trees):
            indices_by_node = [np.arange(len(sample))]
            for node in range(2**depth - 1):
                points = sample[indices_by_node[node]]
                normal = np.subtract(*points[rng.choice(len(points), 2, replace=False)])
                if not 0 < np.linalg.norm(normal) < np.inf:
                    normal = rng.standard_normal(dimension)
                normals[tree, node] = normal / np.linalg.norm(normal)
                projected = points @ normals[tree, node]
                offsets[tree, node] = np.median(projected)
                indices_by_node += np.array_split(
                    indices_by_node[node][projected.argsort(kind="stable")], 2
                )
        return cls(normals, offsets)

    @property
    def leaves_per_tree(self) -> int:
        return self.offsets.shape[1] + 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        n_trees, n_internal = self.offsets.shape
        leaf_ids = np.empty((len(vectors), n_trees), np.int32)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.zeros(len(vectors), np.int64)
            for _ in range(n_internal.bit_length()):
                is_above = (
                    np.einsum("ij,ij->i", vectors, normals[nodes]) > offsets[nodes]
                )
                nodes = 2 * nodes + 1 + is_above
            leaf_ids[:, tree] = tree * self.leaves_per_tree + nodes - n_internal
        return leaf_ids

    def search_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of squared distances to the hyperplanes crossed to reach it.
        """
        n_trees, n_internal = self.offsets.shape
        margins = (self.normals @ query - self.offsets).tolist()
        queue = [(0.0, tree, 0) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_internal:
                margin = margins[tree][node]
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + 2 - (margin > 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (n_internal + 1) + node - n_internal


class VectorBatch(NamedTuple):
    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dimension: int) -> VectorBatch:
        return cls(table["vec_id"].to_numpy(), to_matrix(table["embedding"], dimension))

    def part(self, selection) -> VectorBatch:
        return VectorBatch(self.ids[selection], self.points[selection])


def to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), dimension)


def nearest(
    queries: VectorBatch, corpus: VectorBatch, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's `k` nearest neighbours as chunks of (query ids, neighbour ids, distances).

    Self-matches are excluded. A matrix product with a tolerance for rounding error prunes most
    candidates, and exact distances are computed for the rest.
    """
    corpus_norms = np.einsum("ij,ij->i", corpus.points, corpus.points)
    kth = min(k, len(corpus.ids) - 1)
    batch_size = max(_ELEMENTS_PER_BATCH // max(corpus.points.size, 1), 1)
    for start in range(0, len(queries.ids) if len(corpus.ids) else 0, batch_size):
        ids, points = queries.part(slice(start, start + batch_size))
        norms = np.einsum("ij,ij->i", points, points)[:, None] + corpus_norms
        sq_distances = norms - 2 * points @ corpus.points.T
        tolerance = norms * 1e-12
        cutoff = np.partition(sq_distances + tolerance, kth, axis=1)[:, kth, None]
        query_idx, corpus_idx = np.nonzero(
            ~(sq_distances - tolerance > cutoff) & (ids[:, None] != corpus.ids)
        )
        distances = np.sqrt(
            np.square(points[query_idx] - corpus.points[corpus_idx]).sum(axis=1)
        )
        yield merge_top_k([(ids[query_idx], corpus.ids[corpus_idx], distances)], k)


def merge_top_k(chunks: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Merge and deduplicate matches, keeping the `k` nearest per query. Smaller ids win ties."""
    empty_chunk = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    query_ids, neighbour_ids, distances = map(np.concatenate, zip(empty_chunk, *chunks))
    order = np.lexsort((neighbour_ids, distances, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (
        np.diff(neighbour_ids[order]) == 0
    )
    order = np.delete(order, is_duplicate.nonzero()[0])
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[order], neighbour_ids[order], distances[order]
