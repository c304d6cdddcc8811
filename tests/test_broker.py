"""Test the broker transport against a fake source with Spark's Kafka options and schema."""

import json
import time
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import (
    assert_same_rows,
    timestamp_at,
    for_reports,
    make_df,
    collect_rows,
)
from trendmood.functions.shipping import register_pickle_by_value
from trendmood.operators.messages import Publisher, decode
from trendmood.operators.windows import build_leaderboard
from trendmood.plans import inputs
from trendmood.sources.records import Broker, Subscription
from trendmood.sources.tables import SCHEMAS, table_path
from trendmood.streaming import linked

register_pickle_by_value(__name__)


class OptionsEchoReader(SimpleDataSourceStreamReader):
    """Emits a single message whose title contains the source options as JSON."""

    def __init__(self, options):
        self.value = json.dumps({"title": json.dumps(dict(options))}).encode()

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        record = (None, self.value, "mood_live", 3, 7, datetime.now(UTC), 0)
        return iter([] if start["next"] else [record]), {"next": 1}


class FileRecordingWriter(DataSourceWriter):
    """Writes each record to its own file, using `kafka.bootstrap.servers` as the directory."""

    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"])
        self.topic = options["topic"]

    def write(self, iterator):
        for row in iterator:
            headers = {header.key: header.value.decode() for header in row.headers}
            record = [self.topic, json.loads(row.key), json.loads(row.value), headers]
            (self.folder / f"{time.time_ns()}-{uuid4().hex}").write_text(
                json.dumps(record)
            )
        return WriterCommitMessage()


class FakeBrokerSource(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int"
        )

    def simpleStreamReader(self, schema):
        return OptionsEchoReader(self.options)

    def writer(self, schema, overwrite):
        return FileRecordingWriter(self.options)


class FileReplayReader(SimpleDataSourceStreamReader):
    """Replays `FileRecordingWriter` records added since the last batch, timestamped at read time."""

    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"])
        assert options["includeHeaders"] == "true"

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        end = {"next": len(list(self.folder.iterdir()))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        paths, records = sorted(self.folder.iterdir()), []
        for offset in range(start["next"], end["next"]):
            topic, _, payload, headers = json.loads(paths[offset].read_text())
            header_pairs = [(key, value.encode()) for key, value in headers.items()]
            value = json.dumps(payload).encode()
            records.append(
                (None, value, topic, 0, offset, datetime.now(UTC), 0, header_pairs)
            )
        return iter(records)


class RoundTripBrokerSource(FakeBrokerSource):
    def schema(self):
        return f"{super().schema()}, headers array<struct<key: string, value: binary>>"

    def simpleStreamReader(self, schema):
        return FileReplayReader(self.options)


@pytest.fixture(scope="module", autouse=True)
def register(spark):
    spark.dataSource.register(FakeBrokerSource)
    spark.dataSource.register(RoundTripBrokerSource)


@pytest.mark.parametrize(
    ("subscription", "since", "offsets"),
    [
        (Subscription("subscribe", "a,b"), None, "earliest"),
        (Subscription("assign", '{"a": [3]}'), 0, "latest"),
    ],
)
def test_stream_sets_kafka_options_and_maps_columns(
    spark, tmp_path, subscription, since, offsets
):
    records_df = Broker("broker.example:9092", FakeBrokerSource.name()).stream(
        spark, subscription, since
    )
    assert records_df.dtypes == make_df(spark, [], SCHEMAS["score_records"]).dtypes
    writer = decode(records_df).writeStream.option("checkpointLocation", str(tmp_path))
    query = writer.start(format="memory", queryName="received")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    received_df = spark.table("received").select(
        "partition_no", "record_offset", "title"
    )
    ((partition_no, offset, options),) = collect_rows(received_df)
    assert (partition_no, offset) == (3, 7)
    rate_limit = {
        "maxoffsetspertrigger": str(spark.sparkContext.defaultParallelism * 5_000_000)
    }
    assert json.loads(options) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        subscription.type: subscription.topics,
        "startingoffsets": offsets,
        **(rate_limit if since is None else {}),
    }


def test_publisher_writes_topic_key_value_and_headers(spark, tmp_path):
    schema = "post_id bigint, title string, sentiment_score double, seen_at timestamp"
    scores_df = make_df(spark, [(5, "天气", 0.25, timestamp_at(1))], schema)
    Publisher(Broker(str(tmp_path), FakeBrokerSource.name()), "moods").send(
        scores_df, "seen_at", "first"
    )
    payload = {"title": "天气", "time": "2024-03-10 00:00:01", "sentiment_score": 0.25}
    headers = {"load": "first", "post_id": "5", "event_micros": "1710028801000000"}
    published = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert published == [["moods", "天气", payload, headers]]


class DuplicatingTransport(Broker):
    def publish(self, records, topic, load):
        for _ in range(2):
            super().publish(records, topic, "the same load")


@for_reports(linked.stream_pages_to_leaderboard)
@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_pipeline_deduplicates_messages_and_uses_event_time(
    spark, tmp_path, result, data_dir
):
    (tmp_path / "log").mkdir()
    publisher = Publisher(
        DuplicatingTransport(str(tmp_path / "log"), RoundTripBrokerSource.name())
    )
    page_paths = [
        table_path(data_dir, name) for name in ("board_pages", "search_pages")
    ]
    job_args = (
        *page_paths,
        inputs.fit_and_save_model(spark, data_dir),
        str(tmp_path / "job"),
        publisher,
    )
    assert_same_rows(
        build_leaderboard(linked.run_streaming_pipeline(spark, *job_args)), result
    )

    for path in list((tmp_path / "log").iterdir()):
        path.with_name(f"again-{path.name}").write_text(path.read_text())
    assert_same_rows(
        build_leaderboard(linked.run_streaming_pipeline(spark, *job_args)), result
    )
