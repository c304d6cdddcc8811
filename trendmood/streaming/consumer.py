"""Streaming consumer that aggregates score messages into window averages and CSV snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.functions.times import timestamp_literal
from trendmood.operators.lookup import prefilter_history
from trendmood.operators.messages import decode
from trendmood.operators.windows import (
    LIVE_WINDOWS,
    WindowConfig,
    add_window_sums,
    filter_last_closed_window,
    batch_window_sums,
    with_average,
)
from trendmood.plans import inputs
from trendmood.sources import parts
from trendmood.sources.outputs import OutputFolder
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.snapshots import write_snapshot
from trendmood.sources.store import Transaction, Store, Table, Version
from trendmood.sources.tables import repartition_small_scan
from trendmood.streaming.batches import (
    start_store_updates,
    await_queries,
    has_uncommitted_batch,
)
from trendmood.workspace import materialize, scratch_path

SNAPSHOT_INTERVAL = "10 seconds"

WINDOW_SUMS_TABLE = Table(
    "windows",
    "window_start timestamp, window_end timestamp, title string, n bigint, total double",
    parts.partition_by_period("window_start"),
    add_window_sums,
)
_COUNTED_ORIGINS_TABLE = Table(
    "counted",
    "origin binary, record_ts timestamp",
    parts.partition_by_period("record_ts"),
)


def _deduplicate_messages(txn: Transaction, messages: DataFrame) -> DataFrame:
    """Deduplicate messages by `origin` within and across batches, and record the new origins."""
    seen_origins = prefilter_history(
        txn.read_beside(_COUNTED_ORIGINS_TABLE, messages), messages, ["origin"]
    )
    new_messages = materialize(
        messages.dropDuplicates(["origin"]).join(seen_origins, "origin", "anti"), "new"
    )
    txn.append(_COUNTED_ORIGINS_TABLE, new_messages)
    return new_messages


def _with_heartbeat(records: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even without new records. No rows are added."""
    heartbeats = records.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return records.unionByName(
        heartbeats.filter(F.col("value") < 0).select(), allowMissingColumns=True
    )


class WindowConsumer:
    """Averages sentiment per title over record-time windows, with no watermark on late records.

    With `history`, the result contains every window. Otherwise it contains only the last closed
    window, and older ones are evicted. Windows close according to `clock` (epoch seconds) if given,
    or else the latest record timestamp. The sums are persisted to a table in `folder` rather than
    held in memory.

    Records with an `origin` column are deduplicated on it. When using a clock, each micro-batch
    must include all available records, as those of `live.start_live_snapshots` do.

    The result can be queried as `table_name` while the consumer runs, and the last closed window
    is published as CSV to `snapshot_path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        table_name: str | None = None,
        snapshot_path: str | None = None,
        history: bool = False,
        clock: Callable[[], float] | None = None,
        windows: WindowConfig = LIVE_WINDOWS,
        quarantine: Quarantine = DROP_INVALID,
    ):
        self._store = Store(spark, folder)
        self._table_name = table_name
        self._snapshots = OutputFolder(spark, snapshot_path) if snapshot_path else None
        self._history = history
        self._clock = clock
        self._windows = windows
        self._quarantine = quarantine
        self._is_replaying = False

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. A snapshot is published after every trigger, even without new records."""
        self._show()
        self._is_replaying = has_uncommitted_batch(self._store.spark, self._store.root)
        stream = _with_heartbeat(records)
        return start_store_updates(
            stream, self._store, self._update, interval, after=self._publish
        )

    def result(self) -> DataFrame:
        """Return `window_start`, `window_end`, `title`, `n` and `avg_score` as of the last batch."""
        version = self._store.latest()
        if self._history:
            return with_average(version.read(WINDOW_SUMS_TABLE))
        return self._last_closed(version)

    def closed_until(self) -> int:
        """Return the end of the last closed window, in epoch seconds."""
        return self._windows.last_end(self._store.latest().info.get("as_of", 0))

    def _publish(self) -> None:
        self._show()
        if self._snapshots:
            write_snapshot(self._last_closed(self._store.latest()), self._snapshots)

    def _show(self) -> None:
        if self._table_name:
            self.result().createOrReplaceTempView(self._table_name)

    def _last_closed(self, version: Version) -> DataFrame:
        as_of = version.info.get("as_of", 0)
        partition = parts.period_partition_value(
            self._windows.last_end(as_of) - self._windows.length
        )
        return filter_last_closed_window(
            with_average(version.read(WINDOW_SUMS_TABLE, [partition])),
            as_of,
            self._windows,
        )

    def _update(self, txn: Transaction, records: DataFrame, load_id: str) -> None:
        # Read the clock first, so a window that ends mid-batch is closed by the next batch. A replayed
        # batch closes no windows, since more records may have arrived while the job was down.
        now = self._clock() if self._clock and not self._is_replaying else None
        self._is_replaying = False
        if not records.isEmpty():
            messages, max_record_ts = self._receive(txn, records, load_id)
            if not self._clock:
                now = max(max_record_ts, txn.info.get("as_of", max_record_ts))
            txn.info["newest"] = max(
                max_record_ts, txn.info.get("newest", max_record_ts)
            )
            self._close_windows(txn, now)
            self._add(txn, messages)
        elif self._has_more_to_show(txn):
            self._close_windows(txn, now)

    def _receive(
        self, txn: Transaction, records: DataFrame, load_id: str
    ) -> tuple[DataFrame, int]:
        """Return the valid, deduplicated messages and the latest record time in epoch seconds."""
        decoded = materialize(
            decode(repartition_small_scan(records)).drop("time"), "messages"
        )
        max_record_ts, n_errors = decoded.agg(
            F.unix_seconds(F.max("record_ts")), F.count("error")
        ).first()
        if "origin" in decoded.columns:
            decoded = _deduplicate_messages(txn, decoded)
        if n_errors:
            self._quarantine.for_load(load_id).hold(decoded, "records")
        return decoded.filter(F.isnull("error")), max_record_ts

    def _has_more_to_show(self, version: Version) -> bool:
        """Return whether the clock has yet to pass the last non-empty window. Later ones are empty."""
        info = version.info
        return (
            "newest" in info
            and info.get("as_of", 0) <= info["newest"] + self._windows.length
        )

    def _close_windows(self, txn: Transaction, now: float | None) -> None:
        if now is not None:
            txn.info["as_of"] = self._windows.last_end(now)

    def _add(self, txn: Transaction, messages: DataFrame) -> None:
        if self._history:
            txn.append(
                WINDOW_SUMS_TABLE,
                batch_window_sums(messages, "record_ts", self._windows),
            )
            return
        last_end = self._windows.last_end(txn.info.get("as_of", 0))
        recent_messages = messages.filter(
            F.col("record_ts") >= timestamp_literal(last_end - self._windows.length)
        )
        batch_sums = batch_window_sums(recent_messages, "record_ts", self._windows)
        merged_sums = add_window_sums(
            txn.read(WINDOW_SUMS_TABLE).unionByName(batch_sums)
        )
        txn.replace(
            WINDOW_SUMS_TABLE,
            merged_sums.filter(F.col("window_end") >= timestamp_literal(last_end)),
        )


def stream_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the record log and return the last closed window."""
    consumer = WindowConsumer(
        spark,
        scratch_path(spark, "consumer"),
        table_name="topic_sentiment",
        snapshot_path=scratch_path(spark, "snapshots"),
        quarantine=Quarantine.in_scratch(spark),
    )
    await_queries(consumer.start(inputs.record_log(data_dir).stream(spark)))
    return spark.table("topic_sentiment")


def stream_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the record log with history enabled and return all window averages."""
    consumer = WindowConsumer(
        spark,
        scratch_path(spark, "consumer"),
        table_name="window_averages",
        history=True,
    )
    await_queries(consumer.start(inputs.record_log(data_dir).stream(spark)))
    return spark.table("window_averages")
