"""Finds connected components of near-duplicates without enumerating all pairs in a component.

The caller assigns each `node` to buckets such that linked nodes share at least one. Within a
bucket, nodes are first compared with a single leader, which connects most of a large component in
linear time. Only nodes still in different components are then compared pairwise. A pair is skipped
only if it is already connected, so the components match those of the full link graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.llm.rows import broadcast_if_small
from trendmood.operators.lookup import join_ids, join_skewed
from trendmood.workspace import materialize

_NODES_PER_PIECE = 256

# Approximate cost of shuffling one more entry, measured in pair comparisons inside a join.
ENTRY_COST = 16


@dataclass(frozen=True)
class Linker:
    """Generates candidate pairs by bucket and verifies which of them are links.

    `entries` is a materialized table of `bucket`, `node`, `rank`, `weight` and `traits`. Two nodes
    are a candidate pair if the weights of the shared buckets in which `may_link` accepts their
    traits sum to at least 1. The node with the lowest rank is the bucket's leader. `contents` is a
    materialized table of `node` and the value that `is_link` compares.
    """

    entries: DataFrame
    may_link: Callable[[Column, Column], Column]
    contents: DataFrame
    is_link: Callable[[Column, Column], Column]

    def components(self) -> DataFrame:
        """Return each `node` with its `component`, identified by the id of one of its nodes."""
        labels = self._unconnected()
        entries = self.entries.withColumn("is_main", F.lit(False))
        pair_budget = entries.count() * ENTRY_COST
        prev_n_pairs = math.inf
        while True:
            labels = _merge_components(
                labels, self._verified(self._leader_pairs(entries))
            )
            entries, n_pairs = _find_multi_component_buckets(entries, labels)
            if n_pairs <= pair_budget or n_pairs > 0.9 * prev_n_pairs:
                break
            prev_n_pairs = n_pairs
        return (
            _merge_components(labels, self._open_links(entries)) if n_pairs else labels
        )

    def links(self) -> DataFrame:
        """Return each link once, as `node` and `other`. n near-duplicates can yield n^2 / 2."""
        entries, _ = _find_multi_component_buckets(self.entries, self._unconnected())
        return self._verified(self._open_pairs(entries))

    def _unconnected(self) -> DataFrame:
        return self.contents.select("node", F.col("node").alias("component"))

    def _leader_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each node with its most frequent leader, chosen outside the main components."""
        leader = F.min(F.when(~F.col("is_main"), F.struct("rank", "node", "traits")))
        leaders = entries.groupBy("bucket").agg(
            leader.alias("leader"), F.count("*").alias("n")
        )
        leaders = leaders.select("bucket", "n", "leader.node", "leader.traits").dropna()
        leaders = materialize(
            leaders.toDF("bucket", "n", "other", "other_traits"), "leaders"
        )
        return (
            join_skewed(entries, leaders, ["bucket"], uses="n")
            .filter(F.col("node") != F.col("other"))
            .filter(self.may_link(F.col("traits"), F.col("other_traits")))
            .groupBy("node", "other")
            .count()
            .groupBy("node")
            .agg(F.min_by("other", F.struct(-F.col("count"), "other")).alias("other"))
        )

    def _open_links(self, entries: DataFrame) -> DataFrame:
        """Return enough cross-component links to merge all components that are linked."""
        return self._verified(self._open_pairs(entries))

    def _open_pairs(self, entries: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs. Large buckets are salted to avoid skew."""
        n_salts = F.ceil(F.col("bucket_size") / _NODES_PER_PIECE)
        members = entries.withColumn(
            "piece", F.pmod(F.xxhash64("node"), n_salts)
        ).alias("member")
        probes = entries.filter(~F.col("is_main"))
        probes = probes.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return (
            probes.alias("probe")
            .join(members, ["bucket", "piece"])
            .filter(F.col("probe.component") != F.col("member.component"))
            .filter(
                F.col("member.is_main") | (F.col("member.node") < F.col("probe.node"))
            )
            .filter(self.may_link(F.col("probe.traits"), F.col("member.traits")))
            .groupBy(
                F.greatest("probe.node", "member.node").alias("node"),
                F.least("probe.node", "member.node").alias("other"),
            )
            .agg(F.sum("probe.weight").alias("weight"))
            .filter(F.col("weight") >= 1)
            .drop("weight")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs that pass `is_link`. High-degree nodes are replicated to avoid skew."""
        pairs = materialize(pairs, "candidates")
        n_salts = F.ceil(F.count("*") / _NODES_PER_PIECE).alias("n_pieces")
        salt_counts = materialize(pairs.groupBy("other").agg(n_salts), "partners")
        others = self.contents.toDF("other", "other_content").join(
            broadcast_if_small(salt_counts), "other"
        )
        others = others.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
        )
        return (
            join_skewed(pairs, salt_counts, ["other"], uses="n_pieces")
            .select(
                "node",
                "other",
                F.pmod(F.xxhash64("node"), F.col("n_pieces")).alias("piece"),
            )
            .join(self.contents.toDF("node", "content"), "node")
            .join(others, ["other", "piece"])
            .filter(self.is_link(F.col("content"), F.col("other_content")))
            .select("node", "other")
        )


def _find_multi_component_buckets(
    entries: DataFrame, labels: DataFrame
) -> tuple[DataFrame, float]:
    """Return the entries of multi-component buckets and an upper bound on the pairs to compare.

    Adds `component`, `bucket_size`, `is_main` (whether the entry is in the bucket's largest
    component) and `n_outside` (the number of the bucket's entries outside that component).
    """
    base_entries = entries.drop("component", "bucket_size", "is_main", "n_outside")
    labelled = base_entries.join(broadcast_if_small(labels), "node")
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("bucket_size"),
            F.max("count").alias("main_size"),
            F.max_by("component", "count").alias("main"),
        )
    )
    mixed_buckets = materialize(
        bucket_stats.filter(F.col("main_size") < F.col("bucket_size")), "mixed-buckets"
    )
    n_outside = F.col("bucket_size") - F.col("main_size")
    n_probes = n_outside.cast("double")
    n_pairs = mixed_buckets.agg(
        F.zeroifnull(F.sum(n_probes * F.col("bucket_size")))
    ).first()[0]
    annotated = join_skewed(labelled, mixed_buckets, ["bucket"], uses="bucket_size")
    is_main = F.col("component") == F.col("main")
    annotated = annotated.withColumns({"is_main": is_main, "n_outside": n_outside})
    return materialize(annotated.drop("main", "main_size"), "open-entries"), n_pairs


def _merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by `links`.

    Each iteration relabels every component to the lowest among itself and its neighbours, then
    contracts the links. Ordering by hash shortens chains by a constant factor regardless of ids.
    """
    label_map = labels
    while True:
        left_relabelled = join_skewed(links, label_map.toDF("node", "left"), ["node"])
        contracted = (
            join_skewed(left_relabelled, label_map.toDF("other", "right"), ["other"])
            .filter(F.col("left") != F.col("right"))
            .select(F.col("left").alias("node"), F.col("right").alias("other"))
        )
        links = materialize(contracted, "links")
        if not links.count():
            return materialize(labels, "components")
        is_lower = F.xxhash64("node") < F.xxhash64("other")
        lower = F.when(is_lower, F.col("node")).otherwise(F.col("other")).alias("lower")
        endpoints = links.select(
            F.explode(F.array("node", "other")).alias("component"), lower
        )
        new_labels = endpoints.groupBy("component").agg(
            F.min_by("lower", F.xxhash64("lower")).alias("to")
        )
        label_map = materialize(new_labels, "moves")
        labels = join_skewed(labels, label_map, ["component"], "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )


def group_exact_duplicates(members: DataFrame, *shared_columns: str) -> DataFrame:
    """Materialize one row per non-null `digest`, with the `shared_columns` that it determines.

    `node` is the group's minimum `row_id`, `first_id` its minimum `doc_id` and `n_rows` its size.
    """
    exact_groups = members.groupBy("digest", *shared_columns).agg(
        F.min("row_id").alias("node"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n_rows"),
    )
    return materialize(exact_groups.filter(F.isnotnull("digest")), "classes")


def add_group_columns(
    members: DataFrame, exact_groups: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add `component_id` (the group's minimum `doc_id`), `group_size` and `is_first`."""
    labelled = (
        exact_groups.join(broadcast_if_small(labels), "node", "left")
        .filter(F.isnotnull("component") | (F.col("n_rows") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = labelled.groupBy("component").agg(
        F.min("node").alias("head"),
        F.min("first_id").alias("head_id"),
        F.sum("n_rows").alias("n"),
    )
    groups = join_skewed(
        labelled, materialize(group_stats, "group-heads"), ["component"], uses="n"
    )
    groups = materialize(
        groups.select("digest", "n_rows", "head", "head_id", "n"), "groups"
    )
    return join_skewed(members, groups, ["digest"], "left", uses="n_rows").select(
        *members.drop("digest").columns,
        F.coalesce("head_id", "doc_id").alias("component_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (F.coalesce("head", "row_id") == F.col("row_id")).alias("is_first"),
    )


def keep_first_per_group(packed_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `packed_df` to the first row of each group and return the unpacked records."""
    duplicate_ids = groups.filter(~F.col("is_first")).select("row_id")
    return join_ids(packed_df, duplicate_ids, "row_id", "anti").select("record.*")
