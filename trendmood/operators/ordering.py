"""Row numbering, ranking and running aggregates that do not need a group to fit in one task.

A window function sorts each group in a single task. These operators instead range-partition the
rows by the full sort order and collect only one summary row per partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmood.workspace import materialize

Order = Sequence[Column | str]


def _range_partition(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort, adding the partition id `_range` and the row id `_place`.

    Row ids are consecutive within a partition. Range bounds are sampled, so the result is
    materialized to give all readers the same partitioning.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns), "ranges")


def _lookup_by_range(values: dict[int, int | None]) -> Column:
    dense = [values.get(index) for index in range(max(values, default=0) + 1)]
    return F.get(
        F.from_json(F.lit(json.dumps(dense)), "array<bigint>"), F.col("_range")
    )


def add_row_index(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global zero-based row index as column `name`. `order` must have no ties."""
    partitioned = _range_partition(rows, order)
    summaries = (
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, n_preceding = {}, 0
    for partition_id, first_row_id, n_rows in sorted(summaries):
        offsets[partition_id] = n_preceding - first_row_id
        n_preceding += n_rows
    return partitioned.withColumn(
        name, F.col("_place") + _lookup_by_range(offsets)
    ).drop("_range", "_place")


def rank_within_groups(rows: DataFrame, group: str, order: Order) -> DataFrame:
    """Add `position`, the one-based row number within each group. `order` must have no ties.

    Rows are numbered within their range partition. Only a partition's first group can have rows in
    earlier partitions, so only that group needs an offset.
    """
    row_number = F.row_number().over(
        Window.partitionBy("_range", group).orderBy(*order)
    )
    partitioned = rows.repartitionByRange(group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned.withColumn("_place", row_number), "ranges")
    group_hash = F.xxhash64(group)
    last_row = F.max(F.struct(group, "_place"))
    boundaries = partitioned.groupBy("_range").agg(
        F.xxhash64(F.min(F.struct(group))[group]),
        F.xxhash64(last_row[group]),
        last_row["_place"],
    )
    first_groups = {}
    offsets = {}
    prev_group = None
    n_prev = 0
    for index, first_group, last_group, n_last in sorted(boundaries.collect()):
        first_groups[index], offsets[index] = first_group, n_prev * (
            first_group == prev_group
        )
        prev_group, n_prev = last_group, n_last + n_prev * (last_group == prev_group)
    offset = F.when(
        group_hash == _lookup_by_range(first_groups), _lookup_by_range(offsets)
    ).otherwise(0)
    return partitioned.select(
        *rows.columns, (F.col("_place") + offset).cast("int").alias("position")
    )


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `position`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def _running_aggregate(
    rows: DataFrame,
    order: Order,
    value: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[int, int], int],
) -> tuple[DataFrame, Column, Column]:
    """Return the partitioned rows, the aggregate of prior partitions and the local running one."""
    partitioned = _range_partition(rows, order)
    totals = dict(sorted(partitioned.groupBy("_range").agg(aggregate(value)).collect()))
    prefix_totals = dict(zip(totals, [None, *accumulate(totals.values(), combine)]))
    window = Window.partitionBy("_range").orderBy("_place")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    # Hash partitioning on the range id would give some tasks several ranges and others none.
    repartitioned = partitioned.repartitionById(max(totals, default=0) + 1, "_range")
    return (
        repartitioned,
        _lookup_by_range(prefix_totals),
        aggregate(value).over(running_window),
    )


def running_sum(rows: DataFrame, order: Order, value: str, name: str) -> DataFrame:
    """Add the cumulative sum of the integer column `value`, including the current row."""
    partitioned, prefix_sum, local_sum = _running_aggregate(
        rows, order, value, F.sum, add
    )
    return partitioned.select(
        *rows.columns, (F.coalesce(prefix_sum, F.lit(0)) + local_sum).alias(name)
    )


def running_max(rows: DataFrame, order: Order, value: str, name: str) -> DataFrame:
    """Add the cumulative maximum of the integer column `value`, including the current row."""
    partitioned, prefix_max, local_max = _running_aggregate(
        rows, order, value, F.max, max
    )
    return partitioned.select(
        *rows.columns, F.greatest(prefix_max, local_max).alias(name)
    )
