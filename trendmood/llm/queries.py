"""Report queries that run each operator with its production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm.byte_bpe import Vocabulary, round_trip
from trendmood.llm.chat import rotate_perspectives
from trendmood.llm.jaccard_join import JaccardJoin
from trendmood.llm.licenses import fit_license_model
from trendmood.llm.line_dedup import dedup_lines
from trendmood.llm.mixing import assign_cyclic_weights, mix_sources
from trendmood.llm.neighbours import build_index
from trendmood.llm.sharding import shuffle_into_shards, write_shards
from trendmood.llm.tables import read_embeddings, read_table
from trendmood.llm.toxicity import fit_toxicity
from trendmood.workspace import scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 16


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing lines within edit distance 1 of an earlier line."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix of at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that declare a licence."""
    docs = read_table(spark, data_dir, "documents")
    return fit_license_model(docs).scan(docs)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_embeddings(spark, data_dir)
    return build_index(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% `held_out` labels."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "terms",
        "evidence",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(n_words=4, threshold=0.85).groups(
        read_table(spark, data_dir, "documents")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with its training spans."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shuffled shards of equal row counts and return a manifest."""
    shuffled = shuffle_into_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(shuffled, scratch_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests for comparing runs."""
    round_tripped = round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary.read()
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return round_tripped.select("doc_id", "n_tokens", "ids_sha256", digest)
