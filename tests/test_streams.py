"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import encode_legacy_message
from tests.support import (
    assert_same_rows,
    timestamp_at,
    for_reports,
    deliver,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)
from trendmood.operators.messages import Publisher
from trendmood.operators.saved_model import load_model
from trendmood.plans import inputs, inputs_sql
from trendmood.plans.messages import PAGE_ORIGIN, publish_topic_scores, read_messages
from trendmood.sources import tables as tables_module
from trendmood.sources.quarantine import Quarantine
from trendmood.sources.records import RecordFolder
from trendmood.sources.snapshots import read_snapshot
from trendmood.sources.store import Store
from trendmood.sources.tables import stream_path, table_path
from trendmood.streaming import (
    alerts,
    archive,
    bursts,
    closed_windows,
    fresh_posts,
    learning,
    live,
    producer,
    results_sql,
    totals,
)
from trendmood.streaming.batches import await_queries
from trendmood.streaming.consumer import WindowConsumer


class CrashRecoveryHarness:
    """Runs a streaming job in micro-batches, simulating a crash after the first batch."""

    def __init__(self, spark, root, data_dir):
        self.spark = spark
        self.root = root
        self.data_dir = data_dir
        self.folder = str(root / "job")

    def stream(self, table):
        (self.root / table).mkdir(exist_ok=True)
        return stream_path(self.spark, str(self.root / table), table, files_per_batch=1)

    def deliver(self, table, rows):
        deliver(self.root / table, table, rows)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between sink write and commit."""
        commits_dir = self.root / "job/checkpoint/commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
        )
        for path in commits_dir.iterdir():
            if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
                path.unlink()

    def run(self, start_query, *tables):
        rows = {table: read_table_rows(self.data_dir, table) for table in tables}
        for table in tables:
            random.Random(0).shuffle(rows[table])
            self.deliver(table, rows[table][::3])
        await_queries(start_query(*map(self.stream, tables)))
        self.forget_last_commit()
        for table in tables:
            for batch in (rows[table][1::3], [], rows[table][2::3]):
                self.deliver(table, batch)
        await_queries(start_query(*map(self.stream, tables)))

    def check(self, result, sql):
        assert_same_rows(result, run_duckdb_query(self.data_dir, sql)[1])


@pytest.fixture
def replay(spark, tmp_path, awkward_dir):
    return CrashRecoveryHarness(spark, tmp_path, awkward_dir)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return inputs.model(spark, awkward_dir)


@pytest.mark.parametrize(
    ("start", "read", "sql"),
    [
        (totals.start_topic_totals, totals.read_topic_totals, results_sql.TOPIC_TOTALS),
        (bursts.start_bursts, bursts.read_bursts, results_sql.TOPIC_BURSTS),
        (alerts.start_alerts, alerts.read_alerts, results_sql.NEGATIVE_ALERTS),
    ],
    ids=["totals", "bursts", "alerts"],
)
def test_score_jobs_recover_from_crash(spark, replay, start, read, sql):
    replay.run(lambda scores: start(scores, replay.folder), "scores")
    replay.check(read(spark, replay.folder), sql)


@pytest.mark.parametrize("history", [False, True])
def test_consumer_recovers_from_crash(spark, replay, history):
    snapshot_path = str(replay.root / "snapshots")
    quarantine = Quarantine(str(replay.root / "rejects"))
    options = {
        "snapshot_path": snapshot_path,
        "history": history,
        "quarantine": quarantine,
    }

    def start_query(records):
        return WindowConsumer(spark, replay.folder, table_name="live", **options).start(
            records
        )

    replay.run(start_query, "score_records")
    latest_window_sql = results_sql.LAST_CLOSED_WINDOW
    replay.check(
        spark.table("live"),
        results_sql.MESSAGE_WINDOW_AVERAGES if history else latest_window_sql,
    )
    replay.check(
        read_snapshot(spark, snapshot_path),
        f"SELECT * EXCLUDE (n) FROM ({latest_window_sql})",
    )
    replay.check(
        quarantine.read(spark, "records").select("record_offset"),
        f"WITH {inputs_sql.MESSAGES} SELECT record_offset FROM messages WHERE is_error",
    )


def test_strict_consumer_fails_before_aggregating(spark, replay):
    replay.deliver("score_records", read_table_rows(replay.data_dir, "score_records"))
    strict_quarantine = Quarantine(strict=True)
    consumer = WindowConsumer(
        spark, replay.folder, history=True, quarantine=strict_quarantine
    )
    with pytest.raises(StreamingQueryException, match="invalid row"):
        await_queries(consumer.start(replay.stream("score_records")))
    assert consumer.result().isEmpty()


def test_live_consumer_starts_at_latest_and_advances_with_clock(spark, replay):
    now, snapshot_path = timestamp_at(47), replay.root / "snapshots"
    log = RecordFolder(str(replay.root / "score_records"))

    def send_score(title, seconds):
        replay.deliver(
            "score_records",
            [
                (
                    0,
                    "t",
                    0,
                    None,
                    encode_legacy_message(title, 0.25),
                    timestamp_at(seconds),
                )
            ],
        )
        time.sleep(0.05)

    def count_snapshots():
        return len(list(snapshot_path.glob("0*")))

    def read_latest_snapshot():
        return count_snapshots() > 0 and collect_rows(
            read_snapshot(spark, str(snapshot_path))
        )

    def await_snapshot(expected):
        deadline = time.monotonic() + 120
        while read_latest_snapshot() != expected:
            assert time.monotonic() < deadline and query.isActive
            time.sleep(0.2)

    send_score("from before the start", 20)
    options = {"interval": "1 second", "clock": lambda: now.timestamp()}
    query = live.start_live_snapshots(
        spark, log, replay.folder, str(snapshot_path), **options
    )
    try:
        await_snapshot([])
        send_score("a", 20)
        send_score("b", 55)
        await_snapshot([(timestamp_at(10), timestamp_at(40), "a", 0.25)])
        assert collect_rows(spark.sql(f"SELECT title, n FROM {live.LIVE_TABLE}")) == [
            ("a", 1)
        ]
        now = timestamp_at(60)
        await_snapshot([(timestamp_at(30), timestamp_at(60), "b", 0.25)])
        now = timestamp_at(95)
        await_snapshot([])
        n_commits = Store(spark, replay.folder).latest().number
        n_snapshots = count_snapshots()
        now = timestamp_at(195)
        while count_snapshots() < n_snapshots + 2:
            await_snapshot([])
        assert Store(spark, replay.folder).latest().number == n_commits
    finally:
        query.stop()


def test_resumed_live_consumer_includes_latest_batch_in_snapshot(spark, replay):
    log = RecordFolder(str(replay.root / "score_records"))
    snapshot_path = str(replay.root / "csv")

    def send_and_read_snapshot(title, seconds):
        replay.deliver(
            "score_records",
            [
                (
                    0,
                    "t",
                    0,
                    None,
                    encode_legacy_message(title, 0.25),
                    timestamp_at(seconds),
                )
            ],
        )
        time.sleep(0.05)
        options = {"interval": None, "clock": timestamp_at(seconds + 1).timestamp}
        await_queries(
            live.start_live_snapshots(
                spark, log, replay.folder, snapshot_path, **options
            )
        )
        return collect_rows(read_snapshot(spark, snapshot_path))

    assert send_and_read_snapshot("from before the first start", 29) == []
    assert send_and_read_snapshot("while it was down", 39) == [
        (timestamp_at(10), timestamp_at(40), "while it was down", 0.25)
    ]


def test_live_consumer_with_backlog_does_not_publish_partial_windows(spark, replay):
    log = RecordFolder(str(replay.root / "score_records"), 1)
    snapshot_path = replay.root / "csv"

    def process_backlog(clock_seconds, *new_scores):
        for score in new_scores:
            replay.deliver(
                "score_records",
                [
                    (
                        0,
                        "t",
                        0,
                        None,
                        encode_legacy_message("a", score),
                        timestamp_at(35),
                    )
                ],
            )
        options = {
            "interval": None,
            "clock": timestamp_at(clock_seconds).timestamp,
            "since": 0,
        }
        await_queries(
            live.start_live_snapshots(
                spark, log, replay.folder, str(snapshot_path), **options
            )
        )

    process_backlog(36, 0.0)
    replay.forget_last_commit()
    max((replay.root / "job/commits").glob("0*")).unlink()
    process_backlog(41, 0.5, 1.0)
    published_df = spark.read.csv(f"{snapshot_path}/0*", header=True).select(
        "avg_score"
    )
    assert set(collect_rows(published_df)) == {("0.5",)}


def test_replay_stored_log_publishes_last_windows_in_order(spark, replay):
    records = [
        (0, "t", 0, None, encode_legacy_message("a", n / 4), timestamp_at(5 + 10 * n))
        for n in range(5)
    ]
    replay.deliver("score_records", records)
    log = RecordFolder(str(replay.root / "score_records"))
    snapshot_path = str(replay.root / "csv")
    last_window_df = live.replay_stored_log(spark, log, replay.folder, snapshot_path)
    assert collect_rows(last_window_df) == [
        (timestamp_at(20), timestamp_at(50), "a", 3, 0.75)
    ]
    assert collect_rows(read_snapshot(spark, snapshot_path)) == [
        (timestamp_at(20), timestamp_at(50), "a", 0.75)
    ]
    published_df = spark.read.csv(f"{snapshot_path}/0*", header=True).orderBy(
        "_metadata.file_path"
    )
    averages = [
        average for (average,) in collect_rows(published_df.select("avg_score"))
    ]
    assert averages == sorted(averages) and {"0.75"} < set(averages) <= {
        "0.25",
        "0.5",
        "0.75",
    }


def test_archive_recovers_from_crash(spark, replay):
    replay.run(
        lambda records: archive.start_archive(records, replay.folder), "score_records"
    )
    replay.check(
        archive.read_archive(spark, replay.folder), results_sql.ARCHIVED_MESSAGES
    )
    replay.check(
        archive.read_archive(spark, replay.folder, ["2024-03-11"]),
        f"FROM ({results_sql.ARCHIVED_MESSAGES}) WHERE record_date = '2024-03-11'",
    )
    replay.check(
        archive.read_quarantined_records(spark, replay.folder).select(
            "record_offset", "record_value"
        ),
        f"""WITH {inputs_sql.MESSAGES} SELECT DISTINCT record_offset, record_value
            FROM messages JOIN score_records USING (record_offset) WHERE is_error""",
    )


def test_subscription_totals_recover_from_crash(spark, replay):
    def start_query(_):
        log = RecordFolder(str(replay.root / "score_records"), files_per_batch=1)
        return totals.start_subscription_totals(
            spark, log, totals.MONITORED_SUBSCRIPTIONS, replay.folder
        )

    replay.run(start_query, "score_records")
    replay.check(
        totals.read_subscription_totals(spark, replay.folder),
        results_sql.SUBSCRIPTION_TOTALS,
    )


def test_fresh_posts_job_recovers_from_crash(spark, replay, model):
    replay.run(
        lambda posts: fresh_posts.start_fresh_posts(posts, model, replay.folder),
        "posts",
    )
    replay.check(
        fresh_posts.read_fresh_posts(spark, replay.folder), results_sql.FRESH_POST_HOURS
    )


def test_post_producer_recovers_from_crash(spark, replay, model):
    log = RecordFolder(str(replay.root / "log"))

    def start_query(posts):
        return producer.start_post_producer(posts, model, Publisher(log), replay.folder)

    replay.run(start_query, "posts")
    replay.check(
        read_messages(spark, log, {"post_id": "bigint"}), results_sql.POST_MESSAGES
    )


def test_page_producer_recovers_from_crash(spark, replay, model):
    log = RecordFolder(str(replay.root / "log"))

    def start_query(boards, searches):
        return producer.start_page_producer(
            boards, searches, model, Publisher(log), replay.folder
        )

    replay.run(start_query, "board_pages", "search_pages")
    expected = publish_topic_scores(spark, replay.data_dir)
    assert_same_rows(read_messages(spark, log, PAGE_ORIGIN), expected)


def test_incremental_training_recovers_from_crash(spark, replay, model):
    quarantine = Quarantine(str(replay.root / "rejects"))

    def start_query(lines):
        labelled_df = lines.filter(lines.corpus == "test")
        return learning.start_incremental_training(
            labelled_df, model, replay.folder, quarantine=quarantine
        )

    replay.run(start_query, "corpus_lines")
    replay.check(
        load_model(spark, replay.folder).parameters(),
        results_sql.UPDATED_MODEL_PARAMETERS,
    )
    replay.check(
        quarantine.read(spark, "corpus_lines").select("line_id"),
        f"""WITH {inputs_sql.EXAMPLES}
            SELECT line_id FROM split_lines WHERE corpus = 'test' AND error IS NOT NULL""",
    )


def scores(*rows):
    return [
        (0, title, score, timestamp_at(seconds), timestamp_at(seconds))
        for seconds, title, score in rows
    ]


def test_late_score_merges_two_bursts(spark, replay):
    def send_and_read_bursts(*rows):
        replay.deliver("scores", scores(*rows))
        await_queries(bursts.start_bursts(replay.stream("scores"), replay.folder))
        return sorted(
            collect_rows(
                bursts.read_bursts(spark, replay.folder).select("first_at", "n")
            )
        )

    initial_bursts = send_and_read_bursts(
        (-60, "a", 0.0), (60, "a", 0.0), (120.000001, "a", 0.0)
    )
    assert initial_bursts == [
        (timestamp_at(-60), 1),
        (timestamp_at(60), 1),
        (timestamp_at(120.000001), 1),
    ]
    assert send_and_read_bursts((0, "a", 0.0)) == [
        (timestamp_at(-60), 3),
        (timestamp_at(120.000001), 1),
    ]


def test_late_scores_update_and_retract_alert(spark, replay):
    def send_and_read_alerts(*rows):
        replay.deliver("scores", scores(*rows))
        await_queries(alerts.start_alerts(replay.stream("scores"), replay.folder))
        return collect_rows(
            alerts.read_alerts(spark, replay.folder).select("window_start")
        )

    assert send_and_read_alerts(*[(10, "a", 0.1)] * 5) == [(timestamp_at(-10),)]
    assert send_and_read_alerts(*[(-10, "a", 1.0)] * 5) == [(timestamp_at(0),)]
    assert send_and_read_alerts(*[(10, "a", 1.0)] * 5) == []


def test_closed_windows_are_final_and_evicted_from_state(spark, replay):
    for rows in (
        scores(
            (1, "A", 0.25), (12, "A", 0.75), (12, "B", 1.0), (9000, "unusable", None)
        ),
        scores((30, "A", 0.5), (100, "B", 0.0)),
        scores((5, "A", 1.0)),
    ):
        replay.deliver("scores", rows)
        query = closed_windows.start_closed_windows(
            spark, f"{replay.root}/scores", replay.folder
        )
        await_queries(query)
        replay.forget_last_commit()
    expected = [
        (10, "A", 0.25),
        (20, "A", 0.5),
        (30, "A", 0.5),
        (40, "A", 0.625),
        (50, "A", 0.5),
    ]
    expected += [(60, "A", 0.5), (20, "B", 1.0), (30, "B", 1.0), (40, "B", 1.0)]
    closed_df = closed_windows.read_closed_windows(spark, replay.folder).drop(
        "window_start", "n"
    )
    assert_same_rows(closed_df, [(timestamp_at(end), *rest) for end, *rest in expected])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_large_out_of_order_backlog_keeps_all_on_time_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables_module, "_BATCH_BYTES_PER_CORE", 1)
    rows = scores(
        *((second, "a", 0.5) for second in range(2400)), (9000, "closes all", 0.5)
    )
    for start in reversed(range(0, len(rows), 200)):
        deliver(tmp_path / "scores.parquet", "scores", rows[start : start + 200])
    scores_path = table_path(str(tmp_path), "scores")
    job_dir = str(tmp_path / "job")
    await_queries(closed_windows.start_closed_windows(spark, scores_path, job_dir))
    replayed_df = closed_windows.stream_closed_windows(spark, str(tmp_path))
    for closed_df in (closed_windows.read_closed_windows(spark, job_dir), replayed_df):
        assert collect_rows(closed_df.groupBy().sum("n")) == [(3 * 2400,)]


@for_reports(closed_windows.stream_closed_windows)
def test_closed_windows_drop_only_late_scores(result, data_dir):
    flagged_feed_sql = """(
        SELECT *, max(scored_us) OVER (ORDER BY arrived_us) - scored_us <= 30000000 AS on_time
        FROM feed)"""
    _, bounds = run_duckdb_query(
        data_dir,
        f"""WITH {inputs_sql.FEED}
            SELECT window_start, window_end, title, count_if(on_time), count(*),
                   avg(sentiment_score)
            FROM ({inputs_sql.sliding_windows_sql(flagged_feed_sql, "scored_us")})
            WHERE epoch_us(window_end) <= (SELECT max(scored_us) FROM feed) - 30000000
            GROUP BY ALL""",
    )
    rows = collect_rows(result)
    stats_by_window = {row[:3]: row[3:] for row in rows}
    assert len(stats_by_window) == len(rows) and stats_by_window.keys() <= {
        row[:3] for row in bounds
    }
    for *key, n_on_time, n_all, expected_avg in bounds:
        n, avg_score = stats_by_window.get(tuple(key), (0, None))
        assert n_on_time <= n <= n_all
        assert n < n_all or avg_score == pytest.approx(expected_avg)
