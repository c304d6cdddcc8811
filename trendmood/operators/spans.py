"""Merging of overlapping or nearby spans (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's spans that are at most `max_gap` apart and aggregate each merged group.

    All spans for a key are sorted in a single task. For long histories, first merge within buckets
    by adding the bucket to `keys`, then merge the results.
    """
    key_window = Window.partitionBy(*keys).orderBy("_start")
    prev_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_start", start)
        .withColumn("_after_gap", F.col("_start") - prev_max_end > max_gap)
        .withColumn("_chain", F.count_if("_after_gap").over(key_window))
        .groupBy(*keys, "_chain")
        .agg(*aggregates)
        .drop("_chain")
    )
