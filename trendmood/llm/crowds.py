"""Find near-duplicate links in skewed buckets by comparing texts in tiles of many pairs.

A text that narrowly fails to match a large group must be compared with every member, and shares
many buckets with each. Candidate pairs are therefore never materialized as rows. A first pass over
tiles of sketches finds the blocks in which each text has candidates. The text is then shuffled to
each of those blocks once, and only verified links are emitted. No candidate pair is missed.

In column names, "guest" is the probe side of a tile and "host" is the build side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.llm.kernels.tiles import TileMatcher
from trendmood.operators.lookup import join_ids, join_skewed
from trendmood.workspace import materialize

_NODES_PER_SIDE = 768
_CHARS_PER_TILE_SIDE = 2**18


def link_skewed_buckets(
    entries: DataFrame, sketches: DataFrame, texts: DataFrame, matcher: TileMatcher
) -> DataFrame:
    """Return (`node`, `other`) links with the same connectivity as all links within the buckets.

    `entries` has `bucket`, `bucket_size`, `node`, `length`, `component`, `is_main`, which flags one
    component per bucket, and `n_outside`, the number of the bucket's entries outside that
    component. `sketches` and `texts` hold each node's `sketch` and `text`.
    """
    nodes = materialize(_assign_blocks(entries).join(sketches, "node"), "crowded-nodes")
    if nodes.isEmpty():
        return nodes.select("node", F.col("node").alias("other"))
    bucket_members = entries.select(
        "bucket", "bucket_size", "n_outside", "node", "is_main"
    )
    candidate_blocks = (
        _build_bucket_tiles(bucket_members.join(nodes.drop("buckets"), "node"))
        .groupBy("bucket", "guest_piece", "host_piece")
        .applyInArrow(
            lambda tile: matcher.visits(tile), "node bigint, blocks array<bigint>"
        )
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks"))
    )
    candidates = materialize(nodes.join(candidate_blocks, "node"), "visits")
    return (
        _build_block_tiles(
            candidates, join_ids(texts, candidates.select("node"), "node", "semi")
        )
        .groupBy("block", "turn")
        .applyInArrow(lambda tile: matcher.links(tile), "node bigint, other bigint")
    )


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Collect each node's `buckets` and assign it a `block`, a salted slice of the largest one.

    `standing` counts the buckets in which the node belongs to the main component. It ensures that
    the few outliers near a large group are shuffled to the group, rather than the reverse.
    """
    nodes = entries.groupBy("node", "length", "component").agg(
        F.collect_list("bucket").alias("buckets"),
        F.count_if("is_main").alias("standing"),
        F.max(F.struct("bucket_size", "bucket")).alias("home"),
    )
    salt = _hash_salt(F.ceil(F.col("home.bucket_size") * _tile_side_fraction()))
    return nodes.withColumn("block", F.xxhash64("home.bucket", salt)).drop("home")


def _build_bucket_tiles(entries: DataFrame) -> DataFrame:
    """Tile each bucket so nodes outside its main component probe every node in it exactly once."""
    n_probe_salts, n_build_salts = (
        F.ceil(F.col(size_col) / _NODES_PER_SIDE)
        for size_col in ("n_outside", "bucket_size")
    )
    probe_side = entries.filter(~F.col("is_main")).select(
        "*",
        F.lit(True).alias("is_guest"),
        _hash_salt(n_probe_salts).alias("guest_piece"),
        _explode_salts(n_build_salts).alias("host_piece"),
    )
    build_side = entries.select(
        "*",
        F.lit(False).alias("is_guest"),
        _explode_salts(n_probe_salts).alias("guest_piece"),
        _hash_salt(n_build_salts).alias("host_piece"),
    )
    return probe_side.unionByName(build_side).drop(
        "bucket_size", "n_outside", "is_main"
    )


def _build_block_tiles(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Place each text on the build side of its `block` and the probe side of its `blocks`.

    Large probe sides are salted by `turn`, and the build side is replicated for every salt.
    """
    probes = nodes.select(F.explode("blocks").alias("block"), "length")
    salt_counts = probes.groupBy("block").agg(
        F.ceil(F.sum(_tile_side_fraction())).alias("n_turns")
    )
    each_block = F.posexplode(F.array_prepend("blocks", F.col("block"))).alias(
        "seat", "block"
    )
    exploded = nodes.join(texts, "node").select(
        *nodes.drop("block", "blocks").columns, "text", each_block
    )
    # Use a different hash than block assignment, or all nodes of a block would get the same salt.
    probe_salt = F.array(F.pmod(F.xxhash64("block", "node"), F.col("n_turns")))
    is_probe = F.col("seat") > 0
    all_salts = F.sequence(F.lit(0), F.col("n_turns") - 1)
    return (
        join_skewed(
            exploded, materialize(salt_counts, "turns"), ["block"], uses="n_turns"
        )
        .withColumn(
            "turn", F.explode(F.when(is_probe, probe_salt).otherwise(all_salts))
        )
        .withColumn("is_guest", is_probe)
        .drop("seat", "n_turns")
    )


def _tile_side_fraction() -> Column:
    """Return the fraction of one tile side's capacity that a text occupies."""
    return F.least(
        F.col("length") / _CHARS_PER_TILE_SIDE + 1 / _NODES_PER_SIDE, F.lit(1.0)
    )


def _hash_salt(n_salts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_salts)


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))
