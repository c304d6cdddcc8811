"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Two lines are within edit distance k only if deleting at most k characters from each makes them
equal. These deletion variants are hashed into join keys, and the resulting candidate pairs are
verified. Two lossless filters keep the join small: no variants are generated for exact duplicates
of an earlier line, or for lines that share no long segment with any other line.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import evaluate_once
from trendmood.functions.text import strip_whitespace
from trendmood.llm.kernels.edits import deletion_variants, within_edit_distance
from trendmood.llm.kernels.texts import to_python_strings
from trendmood.llm.rows import (
    pack_with_row_id,
    materialize_result,
    broadcast_if_small,
    unpack_records,
)
from trendmood.operators.lookup import broadcast_if_fits, join_skewed
from trendmood.session import limit_arrow_batch_size
from trendmood.workspace import materialize

_LINE_KEY_COLUMNS = ["row_id", "line_no"]
_VARIANTS_PER_BATCH = 2**17
_CHARACTERS_PER_TASK = 2**20


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line of `text` that is within `max_edits` edits of an earlier line.

    Text is split on line feeds, and lines are compared by code point, ignoring leading and trailing
    whitespace. Lines are ordered by `doc_id`, then by position in the document; an earlier line
    counts even if it is itself removed. A line of n characters has about n ** max_edits variants,
    so values above 1 are only practical for short lines. The `n_lines` and `n_removed` columns are
    added or overwritten, and `n_chars`, if present, is updated for rows whose text changed.

    Blank lines are always kept, and null and empty texts are unchanged. A document that loses all
    its lines is kept with empty text. Null ids sort last. Among duplicate rows, only one keeps its
    lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    rows = pack_with_row_id(docs)
    removed = materialize_result(
        docs.sparkSession, "removed", lambda: _find_removed_lines(rows, max_edits)
    )
    n_removed = removed.agg(F.zeroifnull(F.sum(F.size("removed")))).first()[0]
    rows_with_removals = rows.join(
        broadcast_if_fits(removed, n_removed), "row_id", "left"
    )

    lines = F.col("lines")
    is_changed = F.isnotnull("removed")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
    # If inlined into a downstream filter, this expression would re-split the text for every line.
    cleaned = rows_with_removals.withColumn(
        "lines", F.split("record.text", "\n")
    ).withColumn(
        "text",
        evaluate_once(F.when(is_changed, deduped_text).otherwise(F.col("record.text"))),
    )
    output_columns = {
        "text": F.col("text"),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)),
    }
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_columns["n_chars"] = F.when(is_changed, length).otherwise(
            F.col("record.n_chars")
        )
    return unpack_records(cleaned, **output_columns)


def _find_removed_lines(rows: DataFrame, max_edits: int) -> DataFrame:
    """Return each `row_id` that has lines to remove, with their line numbers in `removed`."""
    lines = (
        rows.select(
            "row_id",
            F.posexplode(F.split("record.text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", strip_whitespace("line"))
        .filter(F.col("line") != "")
    )
    hash_columns = {"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")}
    hashed = lines.withColumn("length", F.length("line")).withColumns(
        {
            **hash_columns,
            "segments": _segment_keys(F.col("line"), F.col("length"), max_edits),
        }
    )
    hashed = materialize(hashed.drop("line", "length"), "lines")

    first_occurrence = F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("first")
    duplicate_groups = hashed.groupBy(*hash_columns).agg(
        first_occurrence, F.count("*").alias("n")
    )
    duplicate_groups = materialize(
        duplicate_groups.filter(F.col("n") > 1), "repeated-lines"
    )
    occurrences = join_skewed(
        hashed.drop("segments"), duplicate_groups, list(hash_columns), uses="n"
    )
    exact_duplicates = occurrences.filter(
        F.struct(*_LINE_KEY_COLUMNS) != F.col("first")
    )
    removed = materialize(exact_duplicates.select(*_LINE_KEY_COLUMNS), "copies")
    if max_edits:
        candidates = _find_candidate_lines(
            hashed.join(broadcast_if_small(removed), _LINE_KEY_COLUMNS, "anti")
        )
        candidates = materialize(
            lines.join(broadcast_if_small(candidates), _LINE_KEY_COLUMNS, "semi"),
            "suspect-lines",
        )
        removed = removed.unionByName(_find_near_duplicate_lines(candidates, max_edits))
    return removed.groupBy("row_id").agg(F.collect_set("line_no").alias("removed"))


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within `max_edits` edits share at least one.

    If the shorter line is split into `max_edits + 1` segments, one of them also occurs in the longer
    line, with a shift bounded by the edits before and after it (Li et al., "Pass-Join", 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = (length - length_diff).cast("bigint")
        for index in range(max_edits + 1):
            start, end = (
                F.floor(shorter_length * boundary / (max_edits + 1))
                for boundary in (index, index + 1)
            )
            n_after = max_edits - index
            for shift in range(
                max(-index, length_diff - n_after),
                min(index, length_diff + n_after) + 1,
            ):
                segment = line.substr(
                    (start + shift + 1).cast("int"), (end - start).cast("int")
                )
                keys.append(F.xxhash64(shorter_length, F.lit(index), segment))
    return F.array_distinct(F.array(*keys))


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    segments = distinct_lines.select(
        *_LINE_KEY_COLUMNS, F.explode("segments").alias("key")
    )
    shared_segments = join_skewed(
        segments, _find_shared_keys(segments), ["key"], "semi", uses="count"
    )
    return materialize(
        shared_segments.select(*_LINE_KEY_COLUMNS).distinct(), "suspects"
    )


def _find_shared_keys(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("key").count().filter(F.col("count") > 1), "shared-keys"
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return `row_id` and `line_no` of the distinct `lines` within `max_edits` of an earlier line.

    A gap (deletion position) shared by two equal variants counts as one substitution, and every
    other gap as one edit. Lines with the same variant, common gaps and gap count can therefore be
    represented by the earliest one, so a line joins to at most `max_edits + 1` others per join key.
    """
    variants = _explode_deletion_variants(lines, max_edits)
    gaps = [F.col(f"gap_{index}") for index in range(max_edits)]
    gap_subsets = (
        subset for size in range(max_edits + 1) for subset in combinations(gaps, size)
    )
    unpadded_subsets = [
        F.array_remove(F.array(F.lit(-1), *subset), -1) for subset in gap_subsets
    ]
    shared_keys = _find_shared_keys(variants.filter("is_new"))
    matched_variants = join_skewed(
        variants, shared_keys, ["key"], "semi", uses="count"
    ).select(
        F.struct(*_LINE_KEY_COLUMNS).alias("place"),
        "key",
        F.size(unpadded_subsets[-1]).alias("n_gaps"),
        F.explode(F.array_distinct(F.array(*unpadded_subsets))).alias("common"),
    )
    matched_variants = materialize(matched_variants, "meetings")
    earliest = matched_variants.groupBy(
        "key", "common", F.col("n_gaps").alias("n_other_gaps")
    ).agg(F.min("place").alias("earlier"), F.count("*").alias("n"))
    n_edits = F.col("n_gaps") + F.col("n_other_gaps") - F.size("common")
    candidate_pairs = (
        join_skewed(
            matched_variants,
            materialize(earliest, "earliest"),
            ["key", "common"],
            uses="n",
        )
        .filter((F.col("earlier") < F.col("place")) & (n_edits <= max_edits))
        .select("place", "earlier")
        .distinct()
    )
    line_texts = lines.select(F.struct(*_LINE_KEY_COLUMNS), "line")
    return (
        candidate_pairs.join(line_texts.toDF("place", "line"), "place")
        .join(line_texts.toDF("earlier", "earlier_line"), "earlier")
        .filter(within_edit_distance("line", "earlier_line", F.lit(max_edits)))
        .select("place.*")
    )


def _explode_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per deletion variant of each line.

    `is_new` is false if a variant equals the line's previous one in the batch, as happens within a
    run of repeated characters.
    """
    gap_columns = [f"gap_{index}" for index in range(max_edits)]
    column_names = [*_LINE_KEY_COLUMNS, "key", "is_new", *gap_columns]

    def to_record_batch(
        line_keys: pa.RecordBatch, chunks: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, keys, gaps = zip(*chunks)
        row_indices = np.repeat(row_indices, [len(chunk) for chunk in keys])
        keys, gaps = np.concatenate(keys).view(np.int64), np.concatenate(gaps)
        is_new = np.append(
            True, (keys[1:] != keys[:-1]) | (row_indices[1:] != row_indices[:-1])
        )
        return pa.record_batch(
            [*line_keys.take(row_indices).columns, keys, is_new, *gaps.T], column_names
        )

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_keys = batch.select(_LINE_KEY_COLUMNS)
            chunks = []
            n_variants = 0
            for row_index, line in enumerate(to_python_strings(batch["line"])):
                for keys, gaps in deletion_variants(line, max_edits):
                    chunks.append((row_index, keys, gaps))
                    n_variants += len(keys)
                    if n_variants >= _VARIANTS_PER_BATCH:
                        yield to_record_batch(line_keys, chunks)
                        chunks, n_variants = [], 0
            if chunks:
                yield to_record_batch(line_keys, chunks)

    limit_arrow_batch_size(lines.sparkSession)
    n_bytes = lines.agg(F.zeroifnull(F.sum(F.octet_length("line")))).first()[0]
    repartitioned = lines.repartition(
        n_bytes // _CHARACTERS_PER_TASK + 1, *_LINE_KEY_COLUMNS
    )
    column_types = ["bigint", "int", "bigint", "boolean", *["int"] * max_edits]
    return repartitioned.mapInArrow(
        generate_variants, ", ".join(map(" ".join, zip(column_names, column_types)))
    )
