"""Near-duplicate detection using fingerprints whose Hamming distance tracks edit distance.

A fingerprint has 128 hex digits, 16 from each of 8 random walks over the full text. Each walk's 64
bits form one LSH band. The walks desynchronize when there are many edits, so additional bands are
built from anchors. Texts that share a band are candidates, which are verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.llm.crowds import link_skewed_buckets
from trendmood.llm.kernels.anchors import N_SKETCH_WORDS, AnchorHasher
from trendmood.llm.kernels.edits import within_edit_distance
from trendmood.llm.kernels.texts import to_list_array, to_python_strings
from trendmood.llm.kernels.tiles import TileMatcher
from trendmood.llm.kernels.walks import N_SAMPLES, SAMPLES_PER_WALK, RandomWalks
from trendmood.llm.linking import Linker, group_exact_duplicates, add_group_columns
from trendmood.llm.rows import pack_with_row_id, materialize_result
from trendmood.operators.lookup import join_ids, join_skewed
from trendmood.session import limit_arrow_batch_size
from trendmood.workspace import materialize

_HEX_DIGITS_PER_LONG = 15
_LOW_BITS_MASK = int("7" * _HEX_DIGITS_PER_LONG, 16)
_HIGH_BIT_MASK = int("8" * _HEX_DIGITS_PER_LONG, 16)
_LOWEST_BIT_MASK = int("1" * 16, 16)
_SKETCH_COLUMNS = [f"sketch_{index}" for index in range(N_SKETCH_WORDS)]
# Larger buckets count as skewed and are compared in tiles. Affects performance only, not results.
_CROWD_SIZE = 16


def add_fingerprint(
    docs: DataFrame, text: str = "text", output_col: str = "fingerprint", seed: int = 0
) -> DataFrame:
    """Add or replace `output_col` with the fingerprint of the `text` column.

    Fingerprints are only comparable if they use the same `seed`. Each depends only on its text,
    with null treated as empty. There is no shuffle, so ids, duplicate rows and other columns have
    no effect. A task needs 50 bytes of memory per character of its longest text.
    """

    @F.arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        walks = RandomWalks(seed)
        for texts in batches:
            yield pa.array(walks.fingerprints(to_python_strings(texts)), pa.string())

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return docs.withColumn(output_col, fingerprint.asNondeterministic()(text))


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return a similarity from 1 (identical) to 0 (agreement no better than chance)."""
    n_different = F.lit(0)
    for start in range(1, N_SAMPLES + 1, _HEX_DIGITS_PER_LONG):
        left, right = (
            F.conv(F.substring(digits, start, _HEX_DIGITS_PER_LONG), 16, 10).cast(
                "bigint"
            )
            for digits in (fingerprint, other)
        )
        diff_bits = left.bitwiseXOR(right)
        # The addition carries into a hex digit's high bit if any of its three low bits is set.
        flagged = (diff_bits.bitwiseAND(_LOW_BITS_MASK) + _LOW_BITS_MASK).bitwiseOR(
            diff_bits
        )
        n_different += F.bit_count(flagged.bitwiseAND(_HIGH_BIT_MASK))
    return F.greatest(1 - n_different / (N_SAMPLES * 15 / 16), F.lit(0.0))


def find_near_duplicate_groups(
    docs: DataFrame,
    max_edits: int | None = None,
    max_edit_ratio: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `group_size` and `is_first` per document.

    Two documents are linked if they share a band and their edit distance is at most
    `max_edit_ratio` times the longer length, and at most `max_edits` if set. `component_id` is the
    smallest id in the connected component. There are no false positives, and identical texts are
    always linked. With randomly placed edits, recall exceeds 90% for pairs at the threshold and is
    nearly 100% for closer pairs.

    Null and empty texts are duplicates of each other. Rows with null or duplicate ids are treated
    as separate documents, with null ids ordered last. Other columns are ignored.
    """
    rows = pack_with_row_id(docs)
    text = F.coalesce("record.text", F.lit(""))
    hasher = AnchorHasher(max_edit_ratio, seed)

    def max_distance(left_length: Column, right_length: Column) -> Column:
        allowed = F.floor(F.greatest(left_length, right_length) * max_edit_ratio)
        return allowed if max_edits is None else F.least(allowed, F.lit(max_edits))

    def passes_length_filter(left_length: Column, right_length: Column) -> Column:
        return F.abs(left_length - right_length) <= max_distance(
            left_length, right_length
        )

    def is_match(left: Column, right: Column) -> Column:
        return within_edit_distance(
            left, right, max_distance(F.length(left), F.length(right))
        )

    def build_groups() -> DataFrame:
        members = add_fingerprint(rows, "record.text", seed=seed).select(
            "row_id",
            "record.doc_id",
            "fingerprint",
            F.unhex(F.md5(text)).alias("digest"),
            F.length(text).alias("length"),
        )
        members = materialize(members, "fingerprints")
        classes = group_exact_duplicates(members, "fingerprint", "length")
        texts = rows.select(F.col("row_id").alias("node"), text.alias("text"))
        signatures = _compute_anchor_signatures(
            join_ids(texts, classes.select("node"), "node", "semi"), hasher
        )
        entries = _build_band_entries(classes, signatures)
        texts, signatures = (
            join_ids(df, entries.select("node"), "node", "semi")
            for df in (texts, signatures)
        )
        sketch_cols = (
            F.get("sketch", index).alias(name)
            for index, name in enumerate(_SKETCH_COLUMNS)
        )
        sketches = materialize(signatures.select("node", *sketch_cols), "sketches")
        matcher = TileMatcher(max_edits, max_edit_ratio, hasher.max_different)
        linker = _EditDistanceLinker(
            entries, passes_length_filter, texts, is_match, sketches, matcher
        )
        return add_group_columns(
            members.drop("length"), classes, linker.components()
        ).drop("row_id")

    return materialize_result(docs.sparkSession, "near-copies", build_groups)


@dataclass(frozen=True)
class _EditDistanceLinker(Linker):
    """A linker that uses `sketches` to filter out chance collisions before reading any text."""

    sketches: DataFrame
    tiles: TileMatcher

    def _open_links(self, entries: DataFrame) -> DataFrame:
        is_skewed = F.col("bucket_size") > _CROWD_SIZE
        skewed_entries = entries.filter(is_skewed).withColumnRenamed("traits", "length")
        sketches = self.sketches.select(
            "node", F.array_compact(F.array(*_SKETCH_COLUMNS)).alias("sketch")
        )
        links = link_skewed_buckets(skewed_entries, sketches, self.contents, self.tiles)
        return super()._open_links(entries.filter(~is_skewed)).unionByName(links)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        other_sketches = self.sketches.toDF(
            "other", *(f"other_{name}" for name in _SKETCH_COLUMNS)
        )
        with_sketches = join_skewed(
            join_skewed(pairs, self.sketches, ["node"]), other_sketches, ["other"]
        )
        n_different = F.lit(0)
        for name in _SKETCH_COLUMNS:
            diff_bits = F.col(name).bitwiseXOR(F.col(f"other_{name}"))
            for n_bits in (1, 2):
                diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, n_bits))
            n_different += F.bit_count(diff_bits.bitwiseAND(_LOWEST_BIT_MASK))
        candidates = with_sketches.filter(
            F.zeroifnull(n_different) <= self.tiles.max_different
        )
        candidates = materialize(candidates.select("node", "other"), "alike")
        node_ids = candidates.select(F.explode(F.array("node", "other")).alias("node"))
        texts = materialize(
            join_ids(self.contents, node_ids, "node", "semi"), "suspects"
        )
        return Linker._verified(replace(self, contents=texts), candidates)


def _compute_anchor_signatures(texts: DataFrame, hasher: AnchorHasher) -> DataFrame:
    """Compute and materialize the `length`, anchor `bands` and `sketch` of each `node`."""

    @F.arrow_udf("length int, bands array<bigint>, sketch array<bigint>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        batch = to_python_strings(batch)
        fields = [pa.array(map(len, batch), pa.int32())]
        for hash_fn in (hasher.bands, hasher.sketch):
            hashes = hash_fn(batch)
            fields.append(to_list_array(list(map(len, hashes)), np.concatenate(hashes)))
        return pa.StructArray.from_arrays(fields, ["length", "bands", "sketch"])

    signatures = texts.select(
        "node", compute_signatures.asNondeterministic()("text").alias("anchors")
    )
    return materialize(signatures.select("node", "anchors.*"), "anchors")


def _build_band_entries(classes: DataFrame, signatures: DataFrame) -> DataFrame:
    bands = [
        F.xxhash64(F.lit(start), F.substring("fingerprint", start, SAMPLES_PER_WALK))
        for start in range(1, N_SAMPLES, SAMPLES_PER_WALK)
    ]
    banded = classes.select(
        "node", "length", F.explode(F.array(*bands)).alias("bucket")
    )
    banded = banded.union(signatures.select("node", "length", F.explode("bands")))
    shared_buckets = materialize(
        banded.groupBy("bucket").count().filter(F.col("count") > 1), "bands"
    )
    with_counts = join_skewed(banded, shared_buckets, ["bucket"], uses="count")
    by_node = with_counts.groupBy("node", F.col("length").alias("traits"))
    # Rank by collision count: the text with the most is likely the original of the others.
    ranked = by_node.agg(
        (-F.sum("count")).alias("rank"), F.collect_list("bucket").alias("buckets")
    )
    entries = ranked.withColumns({"bucket": F.explode("buckets"), "weight": F.lit(1.0)})
    return materialize(entries.drop("buckets"), "entries")
