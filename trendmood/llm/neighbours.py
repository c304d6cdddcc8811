"""Approximate nearest-neighbour search by Euclidean distance, using a random-projection forest.

The trees are built on a bounded sample, and every vector is then assigned to one leaf per tree. A
query probes leaves from a priority queue shared by all trees. Queries and vectors are joined on the
leaf, and the resulting candidates are ranked by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.llm.kernels.forest import (
    Forest,
    VectorBatch,
    to_matrix,
    merge_top_k,
    nearest,
)
from trendmood.llm.kernels.texts import to_list_array
from trendmood.llm.rows import nested_literal, hash_sample
from trendmood.operators.ordering import top_n_per_group
from trendmood.session import limit_arrow_batch_size
from trendmood.workspace import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MATCH_COLUMNS = ["query_id", "vec_id", "score"]

# Approximate limit on the values in each of the sample, the forest and a task's vectors (32 MiB).
_MAX_NUMBERS = 2**22
_SPLITS_PER_CELL = 64


@dataclass(frozen=True)
class ForestIndex:
    """A forest index. `vectors` is a materialized table of `vec_id`, `embedding` and `leaves`."""

    vectors: DataFrame
    planes: Broadcast
    leaf_sizes: np.ndarray

    @property
    def forest(self) -> Forest:
        return Forest(*self.planes.value)

    @property
    def dimension(self) -> int:
        return self.forest.normals.shape[2]

    def search(
        self, queries: DataFrame, k: int = 10, n_leaves: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact distance in double precision, and ties go to the smaller id. A query
        never matches the vector with its own id, and matches all others if there are fewer than
        `k`. It probes `n_leaves` leaves, which defaults to the estimate from `leaves_for_recall`.
        Invalid query vectors, as defined in `build_index`, produce no rows.
        """
        queries = _filter_valid_vectors(queries, self.dimension)
        if n_leaves is None:
            n_leaves = self.leaves_for_recall(queries, k)
        dimension = self.dimension

        def search_cell(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            tables = [table.sort_by("piece") for table in (query_table, vector_table)]
            sides = [
                (table["piece"].to_numpy(), VectorBatch.of(table, dimension))
                for table in tables
            ]
            chunks = []
            for piece in np.unique(sides[0][0]):
                query_batch, vector_batch = (
                    vectors.part(slice(*pieces.searchsorted([piece, piece + 1])))
                    for pieces, vectors in sides
                )
                chunks += nearest(query_batch, vector_batch, k)
            return pa.table(list(merge_top_k(chunks, k)), _MATCH_COLUMNS)

        probes = materialize(
            queries.withColumn("leaves", self._probed(k, n_leaves)), "probes"
        )
        probes, indexed = self._in_cells(probes)
        cogrouped = probes.groupBy("cell").cogroup(indexed.groupBy("cell"))
        return _rank_top_k(
            cogrouped.applyInArrow(search_cell, _MATCH_SCHEMA).distinct(), k
        )

    def leaves_for_recall(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95, n_trials: int = 256
    ) -> int:
        """Estimate the minimum number of leaves to probe per query to reach `recall` at `k`.

        Recall is measured on a sample of `n_trials` queries, by brute force against all vectors.
        """
        forest, dimension = self.forest, self.dimension
        query_sample = _sample_vectors(
            _filter_valid_vectors(queries, dimension), n_trials, dimension
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = merge_top_k([], k)
            for batch in batches:
                top_k = merge_top_k(
                    [
                        top_k,
                        *nearest(query_sample, VectorBatch.of(batch, dimension), k),
                    ],
                    k,
                )
            yield pa.record_batch(list(top_k), _MATCH_COLUMNS)

        ground_truth = _rank_top_k(
            self.vectors.drop("leaves").mapInArrow(brute_force_search, _MATCH_SCHEMA), k
        )
        true_leaves = self.vectors.join(F.broadcast(ground_truth), "vec_id").select(
            "query_id", "leaves"
        )
        leaf_ranks = {
            query_id: np.argsort(list(forest.search_order(point)))
            for query_id, point in zip(*query_sample)
        }
        probe_counts = sorted(
            leaf_ranks[query_id][leaves].min() + 1
            for query_id, leaves in true_leaves.collect()
        )
        min_leaves = (
            probe_counts[math.ceil(recall * len(probe_counts)) - 1]
            if probe_counts
            else 0
        )
        return max(int(min_leaves), len(forest.offsets))

    def _probed(self, k: int, n_leaves: int) -> Column:
        """Select `n_leaves` leaves to probe, or more until one tree yields over `k` candidates."""
        planes = self.planes
        leaf_sizes = self.leaf_sizes.tolist()
        dimension = self.dimension

        @F.arrow_udf("array<int>")
        def select_leaves(embeddings: pa.Array) -> pa.Array:
            forest, probes = Forest(*planes.value), []
            for point in to_matrix(embeddings, dimension):
                leaves = []
                candidates_per_tree = [0] * len(forest.offsets)
                for leaf in forest.search_order(point):
                    leaves.append(leaf)
                    candidates_per_tree[leaf // forest.leaves_per_tree] += leaf_sizes[
                        leaf
                    ]
                    if len(leaves) >= n_leaves and max(candidates_per_tree) > k:
                        break
                probes.append(leaves)
            return pa.array(probes, pa.list_(pa.int32()))

        return select_leaves("embedding")

    def _in_cells(self, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Replicate queries and vectors per work unit (`piece`) and partition them by `cell`.

        A leaf with many vectors or queries is salted on both sides into a grid of pieces. This
        bounds the number of each per task, even when a vector has many duplicates.
        """
        n_probes = _count_rows_per_leaf(probes, len(self.leaf_sizes))
        rows_per_cell = _MAX_NUMBERS // max(self.dimension, 16)
        rows_per_piece = max(rows_per_cell // _SPLITS_PER_CELL, 1)
        query_splits, vector_splits = (
            -(-counts // rows_per_piece) for counts in (n_probes, self.leaf_sizes)
        )
        n_rows = int((n_probes * vector_splits + self.leaf_sizes * query_splits).sum())
        n_cores = probes.sparkSession.sparkContext.defaultParallelism
        n_cells = max(n_rows // rows_per_cell + 1, 8 * n_cores)
        piece_offset, n_query_salts, n_vector_salts = (
            nested_literal(values.tolist(), "array<bigint>")[F.col("leaf")]
            for values in (
                np.cumsum(query_splits * vector_splits) - query_splits * vector_splits,
                query_splits,
                vector_splits,
            )
        )

        def hash_salt(n_salts: Column) -> Column:
            return F.pmod(F.xxhash64("vec_id"), n_salts)

        def explode_salts(n_salts: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_salts - 1))

        def partition_by_cell(
            df: DataFrame, query_salt: Column, vector_salt: Column
        ) -> DataFrame:
            piece = piece_offset + F.col("band") * n_vector_salts + F.col("stripe")
            return (
                df.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
                .filter(n_query_salts * n_vector_salts > 0)
                .withColumns({"band": query_salt, "stripe": vector_salt})
                .select("vec_id", "embedding", piece.alias("piece"))
                .withColumn("cell", (F.col("piece") % n_cells).cast("int"))
                .repartitionById(n_cells, "cell")
            )

        salted_queries = partition_by_cell(
            probes, hash_salt(n_query_salts), explode_salts(n_vector_salts)
        )
        return salted_queries, partition_by_cell(
            self.vectors, explode_salts(n_query_salts), hash_salt(n_vector_salts)
        )


def build_index(
    vectors: DataFrame,
    n_trees: int = 8,
    sample_size: int = 32_768,
    leaf_size: int = 128,
    seed: int = 0,
) -> ForestIndex:
    """Index a table with `vec_id` and `embedding`; other columns are ignored.

    The trees are built on a sample of at most `sample_size` vectors, capped at 32 MiB, and split
    until each leaf holds about `leaf_size` sampled vectors.

    Rows are dropped if the id or vector is null, or if the vector is all zeros, has null or
    non-finite components, or does not have the most common dimension. Rows with the same id are
    deduplicated by keeping the lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    length_counts = (
        _filter_well_formed(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimension = most_common.length if most_common else 1
    vectors = _filter_valid_vectors(vectors, dimension)

    sample = _sample_vectors(vectors, sample_size, dimension).points
    n_leaves = min(
        len(sample) // max(leaf_size, 1), _MAX_NUMBERS // (n_trees * dimension)
    )
    forest = Forest.grow(sample, n_trees, max(n_leaves.bit_length() - 1, 0), seed)
    planes = spark.sparkContext.broadcast(tuple(forest))

    @F.arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        leaves = Forest(*planes.value).leaves(to_matrix(embeddings, dimension))
        return to_list_array([n_trees] * len(leaves), leaves.ravel())

    indexed = materialize(
        vectors.withColumn("leaves", assign_leaves("embedding")), "vectors"
    )
    return ForestIndex(
        indexed, planes, _count_rows_per_leaf(indexed, n_trees * forest.leaves_per_tree)
    )


def _filter_well_formed(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector without null components.

    Spark orders NaN above all numbers, so the min and max show whether every component is finite.
    """
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    max_abs = F.greatest(
        F.abs(F.array_min("embedding")), F.abs(F.array_max("embedding"))
    )
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    return df.filter(
        F.isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_df = _filter_well_formed(vectors).filter(F.size("embedding") == dimension)
    if vectors.groupBy("vec_id").count().filter(F.col("count") > 1).count():
        return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return valid_df


def _sample_vectors(vectors: DataFrame, size: int, dimension: int) -> VectorBatch:
    sample = hash_sample(vectors, "vec_id", min(size, _MAX_NUMBERS // dimension))
    return VectorBatch.of(sample.toArrow(), dimension)


def _count_rows_per_leaf(df: DataFrame, n_leaves: int) -> np.ndarray:
    counts = dict(
        df.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect()
    )
    return np.array([counts.get(leaf, 0) for leaf in range(n_leaves)])


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(matches, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")
