"""Audits each partition of a broker log for missing records, duplicates and key skew.

All metrics are computed with aggregations, so no partition has to be sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import explode_literals
from trendmood.workspace import materialize

_PARTITION_KEY = ["topic", "partition_no"]


def audit_partitions(log: DataFrame) -> DataFrame:
    """Return record, redelivery, gap and retry counts and the top key's share per topic partition.

    Each distinct offset is one record, and its duplicate rows are redeliveries. `n_missing` is the
    total number of offsets in the `n_gaps` offset gaps. A retry has the same key, value and
    timestamp as an earlier record but a new offset; records with a null value are never retries.
    """
    micros = F.unix_micros("record_ts").alias("micros")
    content_hash = F.sha2(
        F.to_json(F.struct("record_key", "record_value", micros)), 256
    )
    key_hash = F.unhex(F.sha2("record_key", 256)).alias("key")
    message_hash = F.when(F.isnotnull("record_value"), F.unhex(content_hash)).alias(
        "message"
    )
    records = log.groupBy(
        *_PARTITION_KEY, "record_offset", key_hash, message_hash
    ).count()
    records = materialize(records, "records")

    def count_by(column: str) -> DataFrame:
        return (
            records.filter(F.isnotnull(column)).groupBy(*_PARTITION_KEY, column).count()
        )

    n_records = F.count("*")
    totals = records.groupBy(*_PARTITION_KEY).agg(
        n_records.alias("n_records"),
        (F.sum("count") - n_records).alias("n_redelivered"),
        (F.max("record_offset") - F.min("record_offset") - n_records + 1).alias(
            "n_missing"
        ),
    )
    retries = (
        count_by("message")
        .groupBy(*_PARTITION_KEY)
        .agg(F.sum(F.col("count") - 1).alias("again"))
    )
    top_keys = count_by("key").groupBy(*_PARTITION_KEY).agg(F.max("count").alias("top"))
    return (
        totals.join(_count_offset_gaps(records), _PARTITION_KEY)
        .join(retries, _PARTITION_KEY, "left")
        .join(top_keys, _PARTITION_KEY, "left")
        .select(
            *_PARTITION_KEY,
            "n_records",
            "n_redelivered",
            "n_gaps",
            "n_missing",
            F.zeroifnull("again").alias("n_retries"),
            (F.zeroifnull("top") / F.col("n_records")).alias("top_key_share"),
        )
    )


def _count_offset_gaps(records: DataFrame) -> DataFrame:
    """Count the gaps in each partition as the number of runs of consecutive offsets minus one.

    Each block of 64 offsets has two bitmaps: offsets that are present, and offsets whose
    predecessor is present. A run starts at each present offset that has no predecessor.
    """
    offset = F.try_add("record_offset", "step")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    present, has_prev = (
        F.zeroifnull(F.bit_or(F.when(F.col("step") == n, bit))) for n in (0, 1)
    )
    n_runs = F.bit_count(present.bitwiseAND(F.bitwise_not(has_prev))).alias("n_runs")
    exploded = records.withColumn("step", explode_literals([0, 1]))
    blocks = exploded.groupBy(*_PARTITION_KEY, F.shiftright(offset, 6)).agg(n_runs)
    return blocks.groupBy(*_PARTITION_KEY).agg((F.sum("n_runs") - 1).alias("n_gaps"))
