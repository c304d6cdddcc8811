"""Training corpus pipeline: converts raw documents to token ids for a weighted mix of sources.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns. Null and empty texts pass the filters but are
dropped by source mixing, because they have no words to sample. Rows with null or duplicate ids are
treated as separate documents, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.text import strip_whitespace
from trendmood.llm.byte_bpe import Vocabulary, encode_texts
from trendmood.llm.jaccard_join import JaccardJoin
from trendmood.llm.line_dedup import dedup_lines
from trendmood.llm.mixing import assign_cyclic_weights, mix_sources
from trendmood.llm.queries import SOURCE_WEIGHTS
from trendmood.llm.rows import unpack_records
from trendmood.llm.tables import read_table
from trendmood.llm.toxicity import fit_toxicity
from trendmood.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table in `sf_dir`."""
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line; drop documents this leaves empty."""
    updated_cols = [name for name in ("text", "n_chars") if name in docs.columns]
    deduped_df = dedup_lines(
        docs.select("doc_id", *updated_cols, F.struct("*").alias("record"))
    )
    is_emptied = (F.col("n_removed") > 0) & (strip_whitespace("text") == "")
    return unpack_records(
        deduped_df.filter(~is_emptied), **{name: F.col(name) for name in updated_cols}
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return JaccardJoin(n_words=5, threshold=0.8).drop_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to match the source weights, with one row per sampled occurrence."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).sample()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`."""
    return encode_texts(docs, Vocabulary.read()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
