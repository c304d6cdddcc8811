"""Schemas and readers for the training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmood.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding`, preserving the stored floating-point precision."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
