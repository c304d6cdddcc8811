"""Partitioning schemes for stored tables, chosen so that each batch touches few partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmood.functions.times import HOUR, period_number, utc_date

# Exceeds typical data lateness, so a live batch touches at most two partitions.
PERIOD_SECONDS = 6 * HOUR

_CRAWLS_PER_STRIPE = 256
_N_CRAWL_PARTITIONS = 256


def partition_by_period(time_col: str) -> Callable[[], Column]:
    """Return a partitioner that buckets a timestamp column into six-hour periods."""
    return lambda: period_number(time_col, PERIOD_SECONDS)


def period_partition_value(epoch_seconds: int) -> str:
    """Return the partition value that `partition_by_period` assigns to this timestamp."""
    return str(epoch_seconds // PERIOD_SECONDS)


def partition_by_date(time_col: str) -> Callable[[], Column]:
    """Return a partitioner that buckets a timestamp column by UTC date."""
    return lambda: utc_date(time_col)


def by_crawl() -> Column:
    """Bucket consecutive crawls together, keeping the partition count bounded for any crawl IDs."""
    return F.pmod(
        F.floor(F.col("crawl_id") / _CRAWLS_PER_STRIPE), F.lit(_N_CRAWL_PARTITIONS)
    )
