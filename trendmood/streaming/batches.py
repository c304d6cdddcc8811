"""Helpers for running streaming queries with exactly-once micro-batch processing.

All jobs take a trigger `interval`, such as "10 seconds". With an interval, they run until stopped.
Without one, they process the available input and terminate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendmood.sources import files
from trendmood.sources.store import Transaction, Store
from trendmood.workspace import scratch_scope


def create_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the job's folder."""
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def has_uncommitted_batch(spark: SparkSession, folder: str) -> bool:
    """Return whether the job stopped mid-batch and will first replay just that batch on restart."""
    last_planned_id, last_committed_id = (
        max(map(int, files.list_names(spark, f"{folder}/checkpoint/{log}")), default=-1)
        for log in ("offsets", "commits")
    )
    return last_planned_id > last_committed_id


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and a unique load ID that is stable across replays."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch_df, f"{query_id}-{batch_id:012d}")

    return (
        create_stream_writer(stream, folder, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def start_store_updates(
    stream: DataFrame,
    store: Store,
    update_fn: Callable[[Transaction, DataFrame, str], None],
    interval: str | None,
    output_mode: str = "append",
    after: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to a store in one commit, then call `after`.

    The commit records the batch's load ID, so a committed batch is skipped if it is replayed after
    a restart. A batch that changes nothing creates no commit.
    """

    def commit_batch(batch_df: DataFrame, load_id: str) -> None:
        if store.latest().info.get("load") != load_id:
            with store.change() as txn:
                update_fn(txn, batch_df, load_id)
                if txn.is_changed:
                    txn.info["load"] = load_id
        elif output_mode != "append":
            # Force evaluation: Spark rebuilds its state store only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        if after:
            after()

    return start_foreach_batch(stream, store.root, commit_batch, interval, output_mode)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
