"""Helpers for assigning row ids and isolating input columns from an operator's internal columns.

Each input row is packed into a single struct, `record`, so its column names cannot collide with
internal ones. On unpacking, a result column replaces any input column of the same name.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators.lookup import broadcast_if_fits
from trendmood.operators.ordering import add_row_index
from trendmood.workspace import scratch_path, scratch_scope


def pack_with_row_id(docs: DataFrame) -> DataFrame:
    """Pack each row into a `record` struct and add a unique, non-null, deterministic `row_id`.

    Row ids are ordered by `doc_id`, nulls last, then by content hash. If `doc_id` is already unique
    and non-null, it is reused; otherwise the rows are sorted, indexed and materialized.
    """
    packed_df = docs.select(F.struct("*").alias("record"))
    doc_id = F.col("record.doc_id")
    id_counts = packed_df.groupBy(doc_id.alias("id")).count()
    if not id_counts.filter(F.isnull("id") | (F.col("count") > 1)).count():
        return packed_df.select(doc_id.cast("bigint").alias("row_id"), "record")
    # Arrival order only breaks ties between identical rows, spreading many duplicates across tasks.
    tiebreakers = {
        "content": F.xxhash64(F.to_json("record")),
        "arrival": F.monotonically_increasing_id(),
    }
    indexed = add_row_index(
        packed_df.withColumns(tiebreakers),
        [doc_id.asc_nulls_last(), *tiebreakers],
        "row_id",
    )
    return indexed.select("row_id", "record")


def unpack_records(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Unpack `record` into columns and append `results`, replacing columns of the same name."""
    input_cols = {
        name.lower(): F.col("record")[name].alias(name)
        for name in _get_record_fields(packed_df)
    }
    result_cols = {name: value.alias(name) for name, value in results.items()}
    return packed_df.select(*(input_cols | result_cols).values())


def _get_record_fields(packed_df: DataFrame) -> list[str]:
    return packed_df.schema["record"].dataType.fieldNames()


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Mark a materialized numeric table for a broadcast join if its row count is small enough."""
    return broadcast_if_fits(materialized_df, materialized_df.count())


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most `size` rows, taking those with the lowest hashes of `key`.

    A limit alone would collect `size` rows from every task in one place, so the input is first
    filtered down to about twice the sample size.
    """
    key_hash = F.xxhash64(key)
    fraction = min((2 * size + 100) / max(df.count(), 1), 1)
    return (
        df.filter(key_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(key_hash)
        .limit(size)
    )


def materialize_result(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and clean up the intermediate tables it created."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def nested_literal(value: Sequence, data_type: str) -> Column:
    """Build a nested constant from a single JSON literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(spark: SparkSession, rows: Sequence[dict], fields: str) -> DataFrame:
    """Build a small DataFrame that, unlike `createDataFrame`, needs no Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{fields}>>"))
    )
