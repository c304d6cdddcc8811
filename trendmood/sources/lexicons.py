"""Reader for word segmentation lexicons stored as a table or as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.columns import evaluate_once
from trendmood.functions.numbers import parse_integer
from trendmood.functions.text import strip_whitespace
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.tables import is_parquet_path, read_path


def read_lexicon(
    spark: SparkSession, path: str, quarantine: Quarantine = DROP_INVALID
) -> DataFrame:
    """Read lexicon entries as `word` and `freq` from a `.parquet` table or UTF-8 text files.

    Each line is `word freq tag`, delimited by spaces or tabs; `freq` and `tag` are optional.
    A second field that starts like a number is parsed as the frequency. Blank lines are skipped.
    """
    if is_parquet_path(path):
        return read_path(spark, path, "lexicon")
    fields = F.array_remove(F.split("line", "[ \t]+"), "")
    lines = spark.read.text(path).toDF("line").filter(strip_whitespace("line") != "")
    word = F.get("fields", 0)
    second_field = F.get("fields", 1)
    n_fields = F.size("fields")
    freq = parse_integer(second_field, "bigint")
    needs_freq = (n_fields == 3) | second_field.rlike(r"\A[-+.\p{Nd}]")
    error = (
        F.when(~F.is_valid_utf8("line"), "not UTF-8")
        .when(n_fields > 3, "more than three fields")
        .when(needs_freq & freq.isNull(), "frequency is not an integer")
    )
    entries = lines.withColumn("fields", evaluate_once(fields)).select(
        "line", word.alias("word"), freq.alias("freq"), error.alias("error")
    )
    return quarantine.screen(entries, "lexicon_lines").drop("line")
