"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendmood.sources.tables import SCHEMAS, table_path

BASE_TIME = datetime(2024, 3, 10, tzinfo=UTC)


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def get_sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def for_reports(*reports):
    """Parametrize a test over `reports`; the `result` fixture provides each report's output."""
    return pytest.mark.parametrize("report", reports)


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame; `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_parquet_file(path: Path | str, table: str, rows: list[tuple]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), path)


def deliver(source_dir: Path, table: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    write_parquet_file(source_dir / "_arriving", table, rows)
    (source_dir / "_arriving").rename(
        source_dir / f"{len(list(source_dir.iterdir())):04d}.parquet"
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table))
    ]


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    return _to_tuples(pq.read_table(table_path(data_dir, table)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps normalized to UTC."""
    return _to_tuples(df.toArrow())


def evaluate(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results."""
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [value for (value,) in collect_rows(df.select(column_fn(df.value)))]


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        result = connection.sql(sql)
        return result.columns, [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-14)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match, ignoring order and floating-point error. Duplicate counts must match."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
