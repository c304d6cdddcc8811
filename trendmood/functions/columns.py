"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive expression.

    Use in `select` or `withColumn`. Predicate pushdown inlines a projected expression into every
    filter pushed below the projection. Wrapping the expression in a generator blocks that pushdown.
    """
    return F.explode(F.array(expr))


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]
