"""Broadcast and salted joins for lookup tables with data-dependent sizes and skewed join keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.functions.columns import columns_except
from trendmood.workspace import materialize

BROADCAST_SETTING = "spark.trendmood.broadcastBytes"
ROW_OVERHEAD_BYTES = 48

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_MAX_HOT_KEYS = 4096
_ROWS_PER_SAMPLE = 64
_TYPICAL_TERM_BYTES = 48
_BLOCK_BITS = 6


class TableSize(NamedTuple):
    """Size statistics of a term table: row count, term bytes and total term occurrences."""

    n_rows: int
    term_bytes: int
    n_uses: float

    def fits_broadcast(self, spark: SparkSession, n_values: int = 1) -> bool:
        """Return whether the table fits the broadcast limit with `n_values` numbers per term."""
        return self.term_bytes + self.n_rows * _row_bytes(n_values) <= broadcast_limit(
            spark
        )

    def is_common(self, spark: SparkSession, n_values: int = 1) -> Column:
        """Return a predicate for frequent terms that are guaranteed to fit the broadcast limit.

        At most `capacity` terms can each have 1/`capacity` of all `uses`. Long terms are excluded.
        """
        capacity = broadcast_limit(spark) // (
            _row_bytes(n_values) + _TYPICAL_TERM_BYTES
        )
        is_frequent = F.col("uses") * float(capacity) >= self.n_uses
        return is_frequent & (F.octet_length("term") <= _TYPICAL_TERM_BYTES)


def _row_bytes(n_values: int) -> int:
    return ROW_OVERHEAD_BYTES + 8 * n_values


def table_size(uses: Column | str) -> Column:
    """Return an aggregate expression that computes the `TableSize` fields of a term table."""
    sums = (F.zeroifnull(F.sum(value)) for value in (F.octet_length("term"), uses))
    return F.struct(F.count("*"), *sums)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def broadcast_if_fits(numeric_df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if `n_rows` numeric rows fit the limit, else a sort-merge join."""
    return numeric_df.hint(
        "broadcast" if _fits_broadcast(numeric_df, n_rows) else "merge"
    )


def _fits_broadcast(numeric_df: DataFrame, n_rows: int) -> bool:
    return TableSize(n_rows, 0, 0).fits_broadcast(
        numeric_df.sparkSession, len(numeric_df.columns)
    )


def join_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Join a wide `df` with the distinct rows of `ids` on an integer `key`.

    Ids in the same block of 64 whose other columns match are packed into one bitmask. Up to 64
    times as many ids then fit the broadcast limit, beyond which `df` has to be shuffled.
    """
    block = F.shiftright(key, _BLOCK_BITS)
    bit_index = F.pmod(key, F.lit(2**_BLOCK_BITS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    blocks = ids.groupBy(block.alias("_block"), *columns_except(ids, key))
    masks = materialize(blocks.agg(F.bit_or(bit).alias("_mask")), "id-masks")
    join_condition = (block == F.col("_block")) & (F.getbit("_mask", bit_index) == 1)
    joined = df.join(broadcast_if_fits(masks, masks.count()), join_condition, how)
    return joined.drop("_block", "_mask")


def prefilter_history(
    history: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop history rows that cannot match a materialized batch, so a join does not shuffle them.

    Uses a broadcast semi join on the batch's key hashes. If they do not fit the broadcast limit,
    `history` is returned unfiltered.
    """
    spark = history.sparkSession
    if not history.inputFiles() or not TableSize(batch.count(), 0, 0).fits_broadcast(
        spark
    ):
        return history
    key_hashes = batch.select(F.xxhash64(*on).alias("_key")).distinct()
    return history.join(
        F.broadcast(key_hashes), F.xxhash64(*on) == F.col("_key"), "semi"
    )


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Shuffle-join `df` with `table`, which has one row per key, salting hot keys to handle skew.

    The keys of `df` are counted first. A key with more than 1/4096 of the rows is split into salt
    buckets of that size. Only hot keys are replicated in `table`, adding fewer than 4096 rows.
    """
    df = materialize(df, "join-input")
    counts = df.groupBy(F.xxhash64(*on).alias("_key")).count()
    return _join_with_salt(df, table, on, how, _find_hot_keys(counts, df.count()))


def join_skewed(
    df: DataFrame,
    numeric_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Join a skewed `df` with a materialized numeric table that has few rows per key.

    The table is broadcast if it fits; otherwise hot keys are salted. `uses` can name a column of
    the table with each key's approximate row count in `df`, which avoids counting the keys again.
    """
    if _fits_broadcast(numeric_df, numeric_df.count()):
        return df.join(F.broadcast(numeric_df), list(on), how)
    if uses is None:
        return salted_join(df, numeric_df, on, how)
    counts = numeric_df.select(
        F.xxhash64(*on).alias("_key"), F.col(uses).alias("count")
    )
    n_rows = counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    return _join_with_salt(df, numeric_df, on, how, _find_hot_keys(counts, n_rows))


def _find_hot_keys(counts: DataFrame, n_rows: int) -> DataFrame:
    """Return the keys with over 1/4096 of the rows (fewer than 4096) and their salt counts."""
    rows_per_salt = max(n_rows / _MAX_HOT_KEYS, 1)
    hot_keys = counts.filter(F.col("count") > rows_per_salt).groupBy("_key")
    n_salts = F.ceil(F.max("count") / rows_per_salt).alias("_pieces")
    return materialize(hot_keys.agg(n_salts), "hot-keys")


def _join_with_salt(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    key_hash = F.xxhash64(*on)
    n_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(F.broadcast(hot_keys), key_hash == F.col("_key"), "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    # Hash the whole row instead of using a random salt, so that task retries are deterministic.
    salted = add_salt(df, F.pmod(F.xxhash64(*df.columns), n_salts))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def count_key_occurrences(df: DataFrame, array_col: str, key: str) -> DataFrame:
    """Explode the integer arrays in `array_col` into `key` and add `uses`, its exact row count.

    Takes one shuffle at any scale. A 1-in-64 hash sample identifies the keys that are too hot for
    one task. These (fewer than 4096) are counted up front, so their rows need not be co-located.
    `df` should have distinct rows and be materialized, as it is read three times.
    """
    exploded = df.select(
        *columns_except(df, array_col), F.explode(array_col).alias(key)
    )
    row_hash = F.xxhash64(*exploded.columns)
    sample = exploded.filter(F.pmod(row_hash, F.lit(_ROWS_PER_SAMPLE)) == 0).select(key)
    sample = materialize(sample, "key-probes")
    hot_keys = (
        sample.groupBy(key)
        .count()
        .filter(F.col("count") > max(sample.count() / _MAX_HOT_KEYS, 1))
    )
    counts = _count_in_arrays(
        df.select(array_col), [row[key] for row in hot_keys.collect()]
    )
    counts = materialize(counts.toDF(key, "_uses"), "hot-keys")
    salt = F.when(F.isnotnull("_uses"), F.pmod(row_hash, F.lit(_MAX_HOT_KEYS)))
    uses = F.coalesce("_uses", F.count("*").over(Window.partitionBy(key, salt)))
    return exploded.join(F.broadcast(counts), key, "left").select(
        *exploded.columns, uses.alias("uses")
    )


def _count_in_arrays(arrays: DataFrame, target_keys: Sequence[int]) -> DataFrame:
    """Count the occurrences of a few integer keys in an array column, as `key` and `uses`.

    The arrays are not exploded: each task pre-aggregates and emits at most one row per key.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pa.array(target_keys, pa.int64())
        uses = np.zeros(len(target_keys), np.int64)
        for batch in batches:
            indices = pc.index_in(batch.column(0).flatten(), keys).drop_null()
            uses += np.bincount(indices.to_numpy(), minlength=len(keys))
        yield pa.record_batch([keys, uses], ["key", "uses"]).filter(uses > 0)

    partial_counts = arrays.filter(F.lit(bool(target_keys))).mapInArrow(
        count_partition, "key bigint, uses bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))


def join_terms(df: DataFrame, table: DataFrame, size: TableSize) -> DataFrame:
    """Inner-join on `term`, with a broadcast join if `table` fits and a salted join otherwise."""
    if size.fits_broadcast(df.sparkSession, len(table.columns) - 1):
        return df.join(F.broadcast(table), "term")
    return salted_join(df, table, ["term"], "inner")


def sum_term_weights(
    docs: DataFrame, weights: DataFrame, size: TableSize, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each document's `terms` with the sums of their weights, ignoring unknown terms.

    The other columns of `docs` must uniquely identify the document. `weights` has one row per `by`
    and `term`, with the term's occurrence count in `uses` and any number of weight columns.
    """
    doc_keys = columns_except(docs, "terms")
    on = [*by, "term"]
    weight_cols = columns_except(weights, *on, "uses")
    occurrences = docs.select(*doc_keys, F.explode_outer("terms").alias("term"))

    if size.fits_broadcast(docs.sparkSession, len(weight_cols)):
        joined = occurrences.join(F.broadcast(weights), on, "left")
    else:
        # Broadcast the common terms, which cover nearly all occurrences, and shuffle only the rest.
        is_common = size.is_common(docs.sparkSession, len(weight_cols))
        partial_sums = (
            occurrences.join(F.broadcast(weights.filter(is_common)), on, "left")
            .groupBy(*doc_keys, F.when(F.isnull("uses"), F.col("term")).alias("term"))
            .agg(
                F.count("*").alias("_times"),
                *(F.sum(name).alias(name) for name in weight_cols),
            )
        )
        rare_weights = weights.filter(~is_common).select(
            *on, F.struct(*weight_cols).alias("_rare")
        )
        joined = salted_join(partial_sums, rare_weights, on, "left").withColumns(
            {
                name: F.coalesce(name, F.col("_times") * F.col("_rare")[name])
                for name in weight_cols
            }
        )
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in weight_cols)
    return joined.groupBy(*doc_keys).agg(*sums)
