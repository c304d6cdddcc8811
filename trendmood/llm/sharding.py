"""Shuffles a corpus into training shards using a two-pass external shuffle.

The first pass partitions the rows by a seeded hash into buckets that fit in a task's memory. The
second applies a Fisher-Yates shuffle within each bucket. Concatenated, the buckets form a uniform
permutation of the corpus, which is split into shards of equal row counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmood.llm.rows import pack_with_row_id, unpack_records
from trendmood.operators.ordering import running_sum

_ROW_OVERHEAD_BYTES = 128

# In a shuffle of n rows, the number of times a row is displaced is Poisson with a mean below
# ln(n). Even with ten million rows, the probability of 96 displacements is below 1e-30.
_MAX_DISPLACEMENTS = 96


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 * 2**20
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's contiguous zero-based position in its shard.

    Shard sizes differ by at most one row. The order depends only on the rows and the arguments, not
    on the cluster or the input partitioning. `bucket_bytes` is the mean text size per bucket.

    Every row is assigned a shard, even if it has nulls. Duplicate texts and duplicate rows are
    shuffled independently. With fewer rows than shards, some shards are empty. Input columns
    named `shard` or `slot` are replaced.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError("n_shards and bucket_bytes must be positive")
    packed_df = pack_with_row_id(docs)
    n_rows, text_bytes = packed_df.agg(
        F.count("*"), F.sum(F.octet_length("record.text"))
    ).first()
    n_bytes = (text_bytes or 0) + n_rows * _ROW_OVERHEAD_BYTES
    n_buckets = max(n_shards, math.ceil(n_bytes / bucket_bytes))

    bucket = F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(n_buckets)).cast("int")
    bucketed = packed_df.withColumn("bucket", bucket)
    bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("n"))
    buckets = running_sum(bucket_sizes, ["bucket"], "n", "end").repartitionById(
        n_buckets, "bucket"
    )
    permutations = fisher_yates(
        buckets.withColumn("start", F.col("end") - F.col("n")), seed
    )

    index = F.row_number().over(Window.partitionBy("bucket").orderBy("row_id")) - 1
    shuffled = (
        bucketed.repartitionById(n_buckets, "bucket")
        .withColumn("index", index)
        .join(permutations.hint("merge"), "bucket")
        .select(
            "record",
            (F.col("start") + F.col("places")[F.col("index")]).alias("position"),
        )
    )
    shard = _int_div(F.col("position") * n_shards, max(n_rows, 1))
    slot = F.col("position") - _int_div(shard * n_rows + n_shards - 1, n_shards)
    return unpack_records(shuffled, shard=shard.cast("int"), slot=slot)


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory and read it back.

    Each shard is a partition directory `shard=N` whose files, sorted by name, are in slot order.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add `places`, each element's shuffled position, to rows with a `bucket` and its size `n`.

    Step i swaps position i with a seeded `target` in [0, i]. Swapping in an immutable array would
    take quadratic time, so each element is traced instead: step i moves element i to its target,
    and whenever a later step j targets the element's current position, it moves to position j.
    """
    target = F.pmod(F.xxhash64(F.lit(seed), "bucket", "step"), F.col("step") + 1).cast(
        "int"
    )
    steps = F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1))
    position_window = Window.partitionBy("bucket", "place").orderBy("step")
    swap_positions = (
        buckets.withColumn("step", steps)
        .withColumn("target", target)
        .withColumn("place", F.explode(F.array_distinct(F.array("target", "step"))))
        .withColumn("next", F.lead("step").over(position_window))
    )
    swaps = swap_positions.groupBy(*buckets.columns, "step", "target").agg(
        F.max(F.when(F.col("place") == F.col("target"), F.col("next"))).alias(
            "next_at_target"
        ),
        F.max(F.when(F.col("place") == F.col("step"), F.col("next"))).alias(
            "next_at_step"
        ),
    )
    sorted_swaps = F.sort_array(
        F.collect_list(F.struct("step", "target", "next_at_target", "next_at_step"))
    )

    def resolve_final_position(swap: Column) -> Column:
        displaced_position = F.aggregate(
            F.array_repeat(F.lit(0), _MAX_DISPLACEMENTS),
            swap.next_at_target,
            lambda position, _: F.coalesce(
                F.col("swaps")[position].next_at_step, position
            ),
        )
        return F.when(swap.next_at_target.isNull(), swap.target).otherwise(
            displaced_position
        )

    bucket_swaps = swaps.groupBy(*buckets.columns).agg(sorted_swaps.alias("swaps"))
    return bucket_swaps.select(
        *buckets.columns, F.transform("swaps", resolve_final_position).alias("places")
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
