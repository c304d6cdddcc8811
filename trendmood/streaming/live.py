"""Live mode for the consumer: reads only new records and closes windows by wall-clock time."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.windows import LIVE_WINDOWS
from trendmood.plans import inputs
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.records import ALL_TOPICS, RecordFolder, Subscription, Transport
from trendmood.sources.store import Store
from trendmood.streaming.consumer import SNAPSHOT_INTERVAL, WindowConsumer
from trendmood.workspace import scratch_path

LIVE_TABLE = "live_sentiment"


def _get_or_create_start_time(store: Store) -> int:
    """When the job first ran, so that a restart still reads what arrived while it was down."""
    if "first_start" not in store.latest().info:
        with store.change() as txn:
            txn.info["first_start"] = time.time_ns() // 1_000_000
    return store.latest().info["first_start"]


def start_live_snapshots(
    spark: SparkSession,
    transport: Transport,
    folder: str,
    snapshot_path: str,
    subscription: Subscription = ALL_TOPICS,
    *,
    table_name: str = LIVE_TABLE,
    interval: str | None = SNAPSHOT_INTERVAL,
    quarantine: Quarantine = DROP_INVALID,
    clock: Callable[[], float] = time.time,
    since: int | None = None,
) -> StreamingQuery:
    """Consume from the latest records and continuously publish the last window closed by `clock`.

    Snapshots continue while the stream is idle, so inactive topics drop off the chart.
    For a folder source, set `since` (epoch milliseconds) to also read files from an earlier time.
    """
    consumer = WindowConsumer(
        spark,
        folder,
        table_name=table_name,
        snapshot_path=snapshot_path,
        clock=clock,
        quarantine=quarantine,
    )
    since = _get_or_create_start_time(Store(spark, folder)) if since is None else since
    return consumer.start(transport.stream(spark, subscription, since), interval)


def _run_until(query: StreamingQuery, is_done: Callable[[], bool]) -> None:
    while not is_done() and not query.awaitTermination(0.2):
        pass


def _get_last_batch_id(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return progress["batchId"] if progress else -1


def replay_stored_log(
    spark: SparkSession,
    log: RecordFolder,
    folder: str,
    snapshot_path: str,
    duration_seconds: float = 15,
    interval: str = "2 seconds",
    quarantine: Quarantine = DROP_INVALID,
) -> DataFrame:
    """Replay a stored log through the live job and return the last published window.

    The clock advances in real time, starting `duration_seconds` before the replay ends. The clock
    and the job both stop when the first window containing the log's latest record closes.
    """
    max_record_ts = log.read(spark).agg(F.unix_seconds(F.max("record_ts"))).first()[0]
    state_reader = WindowConsumer(spark, folder)
    if max_record_ts is None:
        return state_reader.result()
    end_time = LIVE_WINDOWS.last_end(max_record_ts) + LIVE_WINDOWS.slide
    clock_offset = time.time() - (end_time - duration_seconds)
    replay_options = {
        "interval": interval,
        "clock": lambda: min(time.time() - clock_offset, end_time),
        "since": 0,
    }
    query = start_live_snapshots(
        spark, log, folder, snapshot_path, quarantine=quarantine, **replay_options
    )
    try:
        _run_until(query, lambda: state_reader.closed_until() == end_time)
        # Wait for the next progress report, which a batch emits only after writing its snapshot.
        last_batch_id = _get_last_batch_id(query)
        _run_until(query, lambda: _get_last_batch_id(query) > last_batch_id)
    finally:
        query.stop()
    return state_reader.result()


def stream_wall_clock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the end of the record log with wall-clock snapshots and return the last snapshot."""
    folder = scratch_path(spark, "live")
    snapshot_path = scratch_path(spark, "snapshots")
    quarantine = Quarantine.in_scratch(spark)
    log = inputs.record_log(data_dir)
    return replay_stored_log(spark, log, folder, snapshot_path, quarantine=quarantine)
