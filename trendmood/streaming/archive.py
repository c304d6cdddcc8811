"""A typed, date-partitioned archive of the message stream, deduplicated by broker record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.functions.times import utc_date
from trendmood.operators.lookup import prefilter_history
from trendmood.operators.messages import decode
from trendmood.plans import inputs
from trendmood.sources import parts
from trendmood.sources.store import Transaction, Store, Table
from trendmood.sources.tables import repartition_small_scan
from trendmood.streaming.batches import start_store_updates, await_queries
from trendmood.workspace import materialize, scratch_path

_RECORD_KEY_COLUMNS = ["topic", "partition_no", "record_offset"]
_RECORD_METADATA_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, record_ts timestamp"
)
_MESSAGES_TABLE = Table(
    "messages",
    f"{_RECORD_METADATA_SCHEMA}, title string, sentiment_score double",
    parts.partition_by_date("record_ts"),
    part_name="record_date",
)
_QUARANTINE_TABLE = Table(
    "quarantined",
    f"{_RECORD_METADATA_SCHEMA}, record_key binary, record_value binary, error string",
    parts.partition_by_date("record_ts"),
    part_name="record_date",
)


def _archive_batch(draft: Transaction, records: DataFrame, _: str) -> None:
    decoded_df = materialize(
        decode(repartition_small_scan(records)).drop("time").distinct(), "messages"
    )
    for table, condition in (
        (_MESSAGES_TABLE, F.isnull("error")),
        (_QUARANTINE_TABLE, F.isnotnull("error")),
    ):
        incoming_df = decoded_df.filter(condition)
        archived_df = prefilter_history(
            draft.read_beside(table, incoming_df), incoming_df, _RECORD_KEY_COLUMNS
        )
        draft.append(table, incoming_df.join(archived_df, _RECORD_KEY_COLUMNS, "anti"))


def start_archive(
    records: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each record to the archive or its quarantine table, skipping duplicates.

    A redelivered record keeps its original date, so the archive itself serves as the deduplication
    state. No watermark is needed, and each batch reads only the partitions for its own dates.
    """
    return start_store_updates(
        records, Store(records.sparkSession, folder), _archive_batch, interval
    )


def read_archive(
    spark: SparkSession, folder: str, dates: list[str] | None = None
) -> DataFrame:
    """Read the archived messages, optionally limited to the given UTC dates (e.g. `2024-03-01`)."""
    messages = Store(spark, folder).latest().read(_MESSAGES_TABLE, dates)
    record_date = utc_date("record_ts").alias("record_date")
    return messages.select(
        *_RECORD_KEY_COLUMNS, "record_ts", record_date, "title", "sentiment_score"
    )


def read_quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that could not be decoded, with their raw bytes and error reason."""
    return Store(spark, folder).latest().read(_QUARANTINE_TABLE)


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record log into an archive and return the archived messages."""
    folder = scratch_path(spark, "archive")
    await_queries(start_archive(inputs.record_log(data_dir).stream(spark), folder))
    return read_archive(spark, folder)
