"""An exact similarity join of documents by the Jaccard index of their word shingles.

Uses prefix filtering: with shingles sorted by ascending frequency, two sufficiently similar sets
share two shingles within their short prefixes. Such pairs are found by a size-aware join (Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018): small sets enumerate
every two-shingle subset of their prefix and use those as join keys, while large sets scan the
inverted lists of their prefix and count the hits. A cost model chooses the size boundary between
the two. Candidates are verified on their full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.llm.kernels.shingles import compute_shingle_sets
from trendmood.llm.kernels.texts import to_list_array
from trendmood.llm.linking import (
    ENTRY_COST,
    Linker,
    group_exact_duplicates,
    keep_first_per_group,
    add_group_columns,
)
from trendmood.llm.rows import pack_with_row_id, materialize_result
from trendmood.operators.lookup import join_ids, count_key_occurrences
from trendmood.session import limit_arrow_batch_size
from trendmood.workspace import materialize

_SUBSET_SIZE = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard index of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than `n_words` words is a single shingle. Null and blank texts have no
    shingles and never match. Rows with null or duplicate ids are treated as separate documents,
    with null ids ordered last. Sets with at least `boundary` shingles count as large; by default
    the cost model chooses it. The boundary affects performance only, not results.
    """

    n_words: int = 5
    threshold: float = 0.8
    boundary: int | None = None

    def __post_init__(self):
        if self.n_words < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 0.5 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id`, `group_size` and `is_first` per document.

        `component_id` is the smallest id in the connected component. Exactly one row per component
        has `is_first` set.
        """
        return self._groups(pack_with_row_id(docs)).drop("row_id")

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the first row of each group unchanged."""
        rows = pack_with_row_id(docs)
        return keep_first_per_group(rows, self._groups(rows))

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between equivalence classes of identical sets, and class membership.

        The first DataFrame has `class_id` and the smaller `other_id`. The second has `doc_id` and
        `class_id`, the smallest id with the same set. Unlike `groups`, this is quadratic in the
        number of near-duplicates of a text, because every pair is returned.
        """
        members, classes, linker = self._prepare(pack_with_row_id(docs))
        ids = classes.select("node", "first_id")
        links = (
            linker.links()
            .join(ids.toDF("node", "class_id"), "node")
            .join(ids.toDF("other", "other_id"), "other")
        )
        class_id = F.coalesce("first_id", "doc_id").alias("class_id")
        membership = members.join(classes, "digest", "left").select("doc_id", class_id)
        return links.select("class_id", "other_id"), membership

    def _groups(self, rows: DataFrame) -> DataFrame:
        def build_groups() -> DataFrame:
            members, classes, linker = self._prepare(rows)
            return add_group_columns(members, classes, linker.components())

        return materialize_result(rows.sparkSession, "jaccard-groups", build_groups)

    def _prepare(self, rows: DataFrame) -> tuple[DataFrame, DataFrame, Linker]:
        limit_arrow_batch_size(rows.sparkSession)
        sample_rate = min(1.5 * (1 - self.threshold), 1)
        sampled = rows.select(
            "row_id", "record.doc_id", self._shingled(sample_rate).alias("set")
        )
        sampled = materialize(
            sampled.select("row_id", "doc_id", "set.*"), "sampled-sets"
        )
        members = sampled.drop("shingles")
        classes = group_exact_duplicates(members, "n_shingles")

        sets = join_ids(
            rows, self._not_too_original(sampled, classes), "row_id", "semi"
        ).select(
            F.col("row_id").alias("node"), self._shingled(1).shingles.alias("shingles")
        )
        sets = materialize(sets, "sets")
        entries = self._entries(materialize(self._prefixes(sets), "prefixes"))
        return members, classes, Linker(entries, self._may_link, sets, self._is_link)

    def _shingled(self, sample_rate: float) -> Column:
        """Return a set's digest, size and shingles in the lowest `sample_rate` of hash space."""
        n_words = self.n_words
        max_hash = int(sample_rate * 2**64) - 2**63 - 1

        @F.arrow_udf("digest binary, n_shingles bigint, shingles array<bigint>")
        def shingle(texts: pa.Array) -> pa.Array:
            sets = compute_shingle_sets(texts, n_words)
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ]
            samples = [hashes[hashes <= max_hash] for hashes in sets]
            fields = {
                "digest": pa.array(digests, pa.binary()),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "shingles": to_list_array(
                    [len(hashes) for hashes in samples], np.concatenate(samples)
                ),
            }
            return pa.StructArray.from_arrays(fields.values(), names=list(fields))

        return shingle.asNondeterministic()("record.text")

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a matching set may be missing."""
        numer, denom = self._ratio
        return F.call_function(
            "div", size.cast("bigint") * (denom - numer), F.lit(denom)
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numer, denom = self._ratio
        return (
            overlap.cast("bigint") * (numer + denom)
            >= (size.cast("bigint") + other_size) * numer
        )

    def _not_too_original(self, sampled: DataFrame, classes: DataFrame) -> DataFrame:
        """Prune classes that cannot match, and return the first `row_id` of each remaining class.

        A set cannot match if more of its shingles are unique to it than `_spare` allows. For most
        sets the hash-based sample proves this, so their other shingles are never shuffled.
        """
        owner = F.xxhash64("digest").alias("owner")
        unique_counts = (
            sampled.select(owner, "shingles")
            .select("owner", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .filter(F.col("owner") == F.col("last_owner"))
            .groupBy("owner")
            .agg(F.count("*").alias("n_own"))
        )
        with_counts = classes.select("node", "n_shingles", owner).join(
            unique_counts, "owner", "left"
        )
        candidates = with_counts.filter(
            F.zeroifnull("n_own") <= self._spare(F.col("n_shingles"))
        )
        return candidates.select(F.col("node").alias("row_id"))

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return each set's `prefix`: its rarest shingles with their frequency (`uses`).

        Shingles unique to the set count toward the prefix length but are omitted.
        """
        with_size = sets.select("node", F.size("shingles").alias("size"), "shingles")
        by_frequency = F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias(
            "shared"
        )
        shared = count_key_occurrences(with_size, "shingles", "shingle").filter(
            F.col("uses") > 1
        )
        ordered = shared.groupBy("node", "size").agg(by_frequency)

        n_unique = F.col("size") - F.size("shared")
        prefix_length = (self._spare(F.col("size")) + _SUBSET_SIZE - n_unique).cast(
            "int"
        )
        return ordered.filter(prefix_length >= _SUBSET_SIZE).select(
            "node",
            "size",
            F.size("shared").alias("n_shared"),
            F.slice("shared", 1, prefix_length).alias("prefix"),
        )

    def _entries(self, prefixes: DataFrame) -> DataFrame:
        """Build bucket entries: subsets of small sets, and inverted lists for large-set matches."""
        boundary = (
            choose_size_boundary(prefixes) if self.boundary is None else self.boundary
        )
        size, prefix = F.col("size"), F.col("prefix")
        # Rank a group's most representative set first: the one with the most frequent prefix.
        rank = -_array_sum(prefix.uses) / (self._spare(size) + _SUBSET_SIZE)
        ranked = prefixes.withColumn("rank", rank)

        def to_entries(
            df: DataFrame, bucket: Column, weight: float, is_probe: Column
        ) -> DataFrame:
            # Positional filter: if a pair's first common shingles are here, overlap <= `reach`.
            n_skipped = F.greatest(F.col("place") - _SUBSET_SIZE + 1, F.lit(0))
            max_overlap = (F.col("n_shared") - n_skipped).alias("reach")
            traits = F.struct(size, max_overlap, is_probe.alias("is_probe")).alias(
                "traits"
            )
            return df.select(
                bucket.alias("bucket"),
                "node",
                "rank",
                F.lit(weight).alias("weight"),
                traits,
            )

        each_shingle = F.posexplode(prefix.shingle).alias("place", "shingle")
        small = ranked.filter(size < boundary).select("*", each_shingle)
        subsets = small.withColumn(
            "rarer", F.explode(F.slice(prefix.shingle, 1, F.col("place")))
        )
        indexed_sets = ranked.filter(size >= boundary - self._spare(F.lit(boundary)))
        postings = indexed_sets.select("*", each_shingle)
        subset_entries = to_entries(
            subsets, F.xxhash64("rarer", "shingle"), 1.0, F.lit(True)
        )
        posting_entries = to_entries(
            postings, F.col("shingle"), 1 / _SUBSET_SIZE, size >= boundary
        )
        return materialize(subset_entries.unionByName(posting_entries), "entries")

    def _may_link(self, left: Column, right: Column) -> Column:
        max_overlap = F.least(left.reach, right.reach)
        return (left.is_probe | right.is_probe) & self._is_enough(
            max_overlap, left["size"], right["size"]
        )

    def _is_link(self, left: Column, right: Column) -> Column:
        return self._is_enough(
            F.size(F.array_intersect(left, right)), F.size(left), F.size(right)
        )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the power-of-two set size at which inverted list scans beat subset enumeration.

    Under either strategy, a set's cost covers its own entries and the other sets in their buckets.
    An inverted list's length is bounded by its shingle's frequency, and subset frequencies are
    estimated by assuming that shingles are independent.
    """
    frequencies = F.col("prefix.uses")
    length = F.size("prefix").cast("double")
    n_subsets = length * (length - 1) / 2
    pair_product_sum = (
        _array_sum(frequencies) ** 2
        - _array_sum(F.transform(frequencies, lambda n: n**2))
    ) / 2
    subset_cost = n_subsets * ENTRY_COST + pair_product_sum / max(prefixes.count(), 1)
    scan_cost = length * ENTRY_COST + _array_sum(frequencies)
    n_bits = F.length(F.bin("size")).alias("n_bits")
    savings = prefixes.groupBy(n_bits).agg(F.sum(scan_cost - subset_cost)).collect()

    best_bits = 0
    best_saving = 0.0
    cumulative_saving = 0.0
    for bits, saving in sorted(savings):
        cumulative_saving += saving
        if cumulative_saving > best_saving:
            best_bits, best_saving = bits, cumulative_saving
    return 2**best_bits


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
