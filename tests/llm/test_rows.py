"""Test the row helpers shared by the operators."""

from pyspark.sql import functions as F

from tests.llm.corpora import get_executed_plan
from tests.support import assert_same_rows
from trendmood.llm.rows import hash_sample


def test_hash_sample_filters_before_limit(spark):
    df = spark.range(50_000)
    sample = hash_sample(df, "id", 40)
    assert "Filter (xxhash64" in get_executed_plan(sample)
    assert_same_rows(sample, df.orderBy(F.xxhash64("id")).limit(40))
    assert hash_sample(spark.range(7), "id", 40).count() == 7
