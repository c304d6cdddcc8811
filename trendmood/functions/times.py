"""Epoch-based timestamp helpers whose results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and `time`."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def floor_time(time: Column | str, period_seconds: int) -> Column:
    """Truncate `time` to the start of its period."""
    return F.timestamp_seconds(period_number(time, period_seconds) * period_seconds)


def shift_time(time: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def timestamp_literal(epoch_seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(epoch_seconds))


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def format_time(time: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")


def parse_time(text: Column, utc_offset: str) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` at an offset like `+08:00`; null on invalid input."""
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(
        is_well_formed, F.concat(text, F.lit(utc_offset)).try_cast("timestamp")
    )
