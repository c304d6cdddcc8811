"""Message transports: a Kafka broker, or a folder of records for offline use.

Both produce streams with the `score_records` schema, and both publish rows with `record_key` and
`record_value`. Any other columns are lineage metadata, stored as Kafka headers or as extra Parquet
columns.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.sources import files
from trendmood.sources.tables import SCHEMAS, empty_dataframe, stream_path

SUBSCRIPTION_TYPES = ("subscribe", "subscribePattern", "assign")

_BATCH_RECORDS_PER_CORE = 5_000_000
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
_TIME_HEADER = "event_micros"


@dataclass(frozen=True)
class Subscription:
    """A topic subscription, expressed as options of Spark's Kafka source.

    `topics` is a comma-separated list for `subscribe`, a regex matching the full topic name for
    `subscribePattern`, and JSON like `{"mood_live": [0, 1]}` for `assign`.
    """

    type: str
    topics: str

    def __post_init__(self):
        if self.type not in SUBSCRIPTION_TYPES:
            raise ValueError(
                f"subscription type {self.type!r} is none of {SUBSCRIPTION_TYPES}"
            )

    def matches(self) -> Column:
        """Return a predicate for the records a broker would deliver under this subscription."""
        topic = F.col("topic")
        if self.type == "subscribe":
            return topic.isin([name.strip() for name in self.topics.split(",")])
        if self.type == "subscribePattern":
            return topic.rlike(rf"\A(?:{self.topics})\z")
        conditions = (
            (topic == name) & F.col("partition_no").isin(partitions)
            for name, partitions in json.loads(self.topics).items()
        )
        return reduce(or_, conditions, F.lit(False))


ALL_TOPICS = Subscription("subscribePattern", "(?s).*")


def _record_columns() -> list[Column]:
    """Return the Kafka source columns, aliased to match the `score_records` schema."""
    return [
        F.col("offset").alias("record_offset"),
        F.col("topic"),
        F.col("partition").alias("partition_no"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("timestamp").alias("record_ts"),
    ]


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster. The session needs the `spark-sql-kafka-0-10` package."""

    servers: str
    connector: str = "kafka"

    def stream(
        self,
        spark: SparkSession,
        subscription: Subscription = ALL_TOPICS,
        since: int | None = None,
    ) -> DataFrame:
        """Stream from the earliest offsets or, with `since`, from the latest at the first start.

        With `since`, batches are not rate limited, because windows then close on wall-clock time.
        """
        if since is None:
            return self._from_oldest(spark, subscription).select(*_record_columns())
        return self._load(spark, subscription, startingOffsets="latest").select(
            *_record_columns()
        )

    def stream_as_sent(
        self, spark: SparkSession, subscription: Subscription
    ) -> DataFrame:
        """Stream all records, using the event time passed to `publish` where available.

        The extra `origin` column is a deduplication key, shared only by copies of the same record.
        """
        headers = F.col("headers")
        time_header = F.get(
            F.filter(headers, lambda header: header.key == _TIME_HEADER), 0
        )["value"]
        event_time = F.timestamp_micros(time_header.cast("string").try_cast("bigint"))
        log_position = F.when(
            time_header.isNull(), F.struct("partition", "offset")
        ).alias("place")
        dedup_key = F.unhex(
            F.md5(F.to_json(F.struct("topic", "value", headers, log_position)))
        )
        raw_df = self._from_oldest(spark, subscription, includeHeaders=True)
        timestamped_df = raw_df.withColumn(
            "timestamp", F.coalesce(event_time, "timestamp")
        )
        return timestamped_df.select(*_record_columns(), dedup_key.alias("origin"))

    def _from_oldest(
        self, spark: SparkSession, subscription: Subscription, **options
    ) -> DataFrame:
        max_offsets = spark.sparkContext.defaultParallelism * _BATCH_RECORDS_PER_CORE
        offset_options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_offsets,
        }
        return self._load(spark, subscription, **offset_options, **options)

    def _load(
        self, spark: SparkSession, subscription: Subscription, **options
    ) -> DataFrame:
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            subscription.type: subscription.topics,
        }
        return spark.readStream.load(format=self.connector, **source_options, **options)

    def publish(self, records: DataFrame, topic: str, load_id: str) -> None:
        """Send each record at least once. Kafka sets the timestamp; `record_ts` is a header."""
        lineage_columns = [
            name for name in records.columns if not name.startswith("record_")
        ]
        header_values = {"load": F.lit(load_id)} | {
            name: F.col(name).cast("string") for name in lineage_columns
        }
        if "record_ts" in records.columns:
            header_values[_TIME_HEADER] = F.concat_ws("", F.unix_micros("record_ts"))
        headers = (
            F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))
            for name, value in header_values.items()
        )
        kafka_df = records.select(
            F.col("record_key").alias("key"),
            F.col("record_value").alias("value"),
            F.array(*headers).alias("headers"),
        )
        options = {"kafka.bootstrap.servers": self.servers, "topic": topic}
        kafka_df.write.save(format=self.connector, mode="append", **options)


@dataclass(frozen=True)
class RecordFolder:
    """A transport that stores records as Parquet files, with one subfolder per load."""

    path: str
    files_per_batch: int | None = None

    def stream(
        self,
        spark: SparkSession,
        subscription: Subscription = ALL_TOPICS,
        since: int | None = None,
    ) -> DataFrame:
        """Stream all records, or those written `since` the first start, in epoch milliseconds.

        With `since`, batches are not rate limited, because windows then close on wall-clock time.
        """
        if not files.exists(spark, self.path):
            files.make_folder(spark, self.path)
        is_live = since is not None
        records = stream_path(
            spark, self.path, "score_records", self.files_per_batch, is_live
        )
        if is_live:
            records = records.filter(
                F.unix_millis("_metadata.file_modification_time") >= since
            )
        return records.filter(subscription.matches())

    def stream_as_sent(
        self, spark: SparkSession, subscription: Subscription
    ) -> DataFrame:
        """Stream all records. A folder preserves event times and has no duplicate deliveries."""
        return self.stream(spark, subscription)

    def read(
        self, spark: SparkSession, lineage_schema: dict[str, str] | None = None
    ) -> DataFrame:
        """Read all records, including the extra columns in `lineage_schema` (name to type)."""
        extra_fields = (
            f"{name} {data_type}" for name, data_type in (lineage_schema or {}).items()
        )
        schema = ", ".join([SCHEMAS["score_records"], *extra_fields])
        if not files.exists(spark, self.path):
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def publish(self, records: DataFrame, topic: str, load_id: str) -> None:
        """Append the records atomically, skipping a load that was already published.

        Each task writes one partition of the log. A record's timestamp is its `record_ts`, if
        present, and otherwise the current time.
        """
        spark = records.sparkSession
        if files.exists(spark, f"{self.path}/{load_id}"):
            return
        base_offset = files.count_entries(spark, self.path) << _ROW_BITS
        timestamp_columns = ["record_ts"] if "record_ts" in records.columns else []
        log_df = records.withColumns(
            {
                "topic": F.lit(topic),
                "partition_no": F.spark_partition_id(),
                "record_offset": F.monotonically_increasing_id() % 2**_ROW_BITS
                + base_offset,
                "record_ts": F.coalesce(*timestamp_columns, F.current_timestamp()),
            }
        )
        files.publish(spark, self.path, load_id, log_df.write.parquet)


Transport = Broker | RecordFolder
