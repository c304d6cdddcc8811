"""Incremental model training on newly labelled lines, without reprocessing earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.bayes import SentimentModel
from trendmood.operators.saved_model import (
    load_model,
    read_model,
    write_counts,
    write_model,
)
from trendmood.plans import inputs
from trendmood.sources.corpus import parse_valid_examples
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.store import Transaction, Store
from trendmood.sources.tables import repartition_small_scan, stream_table
from trendmood.streaming.batches import start_store_updates, await_queries
from trendmood.workspace import scratch_path


def start_incremental_training(
    lines: DataFrame,
    initial_model: SentimentModel,
    folder: str,
    interval: str | None = None,
    quarantine: Quarantine = DROP_INVALID,
) -> StreamingQuery:
    """Start a query that trains a copy of `initial_model` on each batch of corpus lines.

    Updates are atomic, so `load_model` on `folder` always returns the latest complete model.
    """
    store = Store(lines.sparkSession, folder)
    tokenizer = initial_model.tokenizer
    if store.latest().number == 0:
        with store.change() as txn:
            write_model(txn, initial_model)

    def train_on_batch(txn: Transaction, batch: DataFrame, load_id: str) -> None:
        docs = tokenizer.terms(
            parse_valid_examples(
                repartition_small_scan(batch), quarantine.for_load(load_id)
            )
        )
        write_counts(txn, read_model(txn, tokenizer.segmenter).learn(docs))

    return start_store_updates(lines, store, train_on_batch, interval)


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the training-set model with the streamed test lines and return its parameters."""
    initial_model = load_model(spark, inputs.fit_and_save_model(spark, data_dir))
    lines = stream_table(spark, data_dir, "corpus_lines").filter(
        F.col("corpus") == "test"
    )
    folder = scratch_path(spark, "learning")
    await_queries(
        start_incremental_training(
            lines, initial_model, folder, quarantine=Quarantine.in_scratch(spark)
        )
    )
    return load_model(spark, folder).parameters()
