"""Strict number parsing and formatting. Spark's casts are too lenient for these inputs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmood.functions.text import strip_whitespace


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above positive infinity."""
    return (value > -math.inf) & (value < math.inf)


def parse_integer(text: Column | str, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign and padding; null on invalid input or overflow."""
    return F.regexp_extract(strip_whitespace(text), r"\A[+-]?\d++\z", 0).try_cast(
        data_type
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, or return null.

    `text` is evaluated three times.
    """
    pattern = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
    value = text.try_cast("double")
    return F.when(text.rlike(pattern) & (F.abs(value) < math.inf), value)


def format_score(score: Column | str) -> Column:
    """Format a score as a chart label, rounding its exact binary value to two decimal places.

    A zero in the second decimal place is dropped. `round` and `bround` use the shortest decimal
    representation instead, so they round 0.285 incorrectly.
    """
    return F.call_function("format_number", score, F.lit("0.0#"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
