"""CLI commands for streaming jobs, which resume from their checkpoints."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from trendmood.cli import options
from trendmood.cli.options import option, path, boolean_flag
from trendmood.sources.tables import stream_path
from trendmood.streaming import (
    alerts,
    archive,
    bursts,
    closed_windows,
    fresh_posts,
    learning,
    linked,
    live,
    producer,
    totals,
)
from trendmood.streaming.batches import await_queries
from trendmood.streaming.consumer import WindowConsumer


def produce_posts(spark: SparkSession, args: Namespace) -> None:
    """Score posts as they arrive and publish a message for each."""
    posts_df = stream_path(spark, args.posts, "posts")
    model = options.model(spark, args)
    publisher = options.build_publisher(args)
    await_queries(
        producer.start_post_producer(
            posts_df, model, publisher, args.folder, args.interval
        )
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Average score messages per topic and maintain a CSV snapshot of the latest window."""
    consumer = WindowConsumer(
        spark,
        args.folder,
        table_name=args.table,
        snapshot_path=args.snapshots,
        history=args.history,
        quarantine=options.quarantine(args),
    )
    records_df = options.transport(args).stream(spark, options.build_subscription(args))
    await_queries(consumer.start(records_df, args.interval))


def consume_live(spark: SparkSession, args: Namespace) -> None:
    """Consume only new messages and snapshot the last closed window by wall-clock time."""
    query = live.start_live_snapshots(
        spark,
        options.transport(args),
        args.folder,
        args.snapshots,
        options.build_subscription(args),
        table_name=args.table,
        interval=args.interval,
        quarantine=options.quarantine(args),
    )
    await_queries(query)


def run_linked(spark: SparkSession, args: Namespace) -> None:
    """Run the producer on incoming pages and the consumer on its messages in one application."""
    linked.run_streaming_pipeline(
        spark,
        args.boards,
        args.searches,
        args.model,
        args.folder,
        options.build_publisher(args),
        args.interval,
        options.quarantine(args),
        args.search_url,
        args.segmenter,
    )


def learn(spark: SparkSession, args: Namespace) -> None:
    """Incrementally train a copy of a model, stored in the job directory, on new labelled lines."""
    lines_df = stream_path(spark, args.lines, "corpus_lines")
    model = options.model(spark, args)
    quarantine = options.quarantine(args)
    await_queries(
        learning.start_incremental_training(
            lines_df, model, args.folder, args.interval, quarantine
        )
    )


def keep_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive score messages by date, deduplicating broker records."""
    records_df = options.transport(args).stream(spark, options.build_subscription(args))
    await_queries(archive.start_archive(records_df, args.folder, args.interval))


def keep_offsets(spark: SparkSession, args: Namespace) -> None:
    """Track record and error counts per partition for a subscription."""
    transport = options.transport(args)
    subscriptions = {args.subscription_type: options.build_subscription(args)}
    await_queries(
        totals.start_subscription_totals(
            spark, transport, subscriptions, args.folder, args.interval
        )
    )


def keep_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain the running sentiment and latest score for each topic."""
    scores_df = stream_path(spark, args.scores, "scores")
    await_queries(totals.start_topic_totals(scores_df, args.folder, args.interval))


def keep_closed_windows(spark: SparkSession, args: Namespace) -> None:
    """Append each window's averages once it has closed, with bounded state."""
    timing_args = (args.interval, args.lateness)
    await_queries(
        closed_windows.start_closed_windows(
            spark, args.scores, args.folder, *timing_args
        )
    )


def keep_bursts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the average score for each burst of activity on a topic."""
    scores_df = stream_path(spark, args.scores, "scores")
    await_queries(bursts.start_bursts(scores_df, args.folder, args.interval))


def keep_alerts(spark: SparkSession, args: Namespace) -> None:
    """Record one alert each time a topic's sentiment drops below the negative threshold."""
    scores_df = stream_path(spark, args.scores, "scores")
    await_queries(
        alerts.start_alerts(
            scores_df, args.folder, args.interval, args.below, args.min_scores
        )
    )


def keep_fresh_posts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the hourly sentiment of newly seen posts."""
    posts_df = stream_path(spark, args.posts, "posts")
    model = options.model(spark, args)
    await_queries(
        fresh_posts.start_fresh_posts(posts_df, model, args.folder, args.interval)
    )


_JOB_OPTIONS = (options.FOLDER, options.pace)
_LINES_OPTION = path("--lines", "Parquet table of corpus lines")
_SNAPSHOTS_OPTION = path("--snapshots", "folder for the CSV snapshots")
_TABLE_OPTION = option(
    "--table", "name under which SQL finds the result", default=live.LIVE_TABLE
)

# Each entry is a command handler followed by its options.
COMMANDS = [
    (
        produce_posts,
        options.POSTS,
        options.saved_model,
        options.destination,
        *_JOB_OPTIONS,
    ),
    (
        consume,
        options.origin,
        _SNAPSHOTS_OPTION,
        _TABLE_OPTION,
        boolean_flag("--history", "keep every window, not only the latest"),
        options.bad_rows,
        *_JOB_OPTIONS,
    ),
    (
        consume_live,
        options.origin,
        _SNAPSHOTS_OPTION,
        _TABLE_OPTION,
        options.bad_rows,
        *_JOB_OPTIONS,
    ),
    (
        run_linked,
        options.BOARDS,
        options.SEARCHES,
        options.saved_model,
        options.destination,
        options.URL_TEMPLATE,
        options.bad_rows,
        *_JOB_OPTIONS,
    ),
    (learn, _LINES_OPTION, options.saved_model, options.bad_rows, *_JOB_OPTIONS),
    (keep_archive, options.origin, *_JOB_OPTIONS),
    (keep_offsets, options.origin, *_JOB_OPTIONS),
    (keep_totals, options.SCORES, *_JOB_OPTIONS),
    (
        keep_closed_windows,
        options.SCORES,
        option(
            "--lateness",
            "how long a window stays open",
            default=closed_windows.WATERMARK_DELAY,
        ),
        *_JOB_OPTIONS,
    ),
    (keep_bursts, options.SCORES, *_JOB_OPTIONS),
    (
        keep_alerts,
        options.SCORES,
        option(
            "--below",
            "a negative window's mean",
            type=float,
            default=alerts.NEGATIVE_THRESHOLD,
        ),
        option(
            "--min-scores",
            "scores that a window needs",
            type=int,
            default=alerts.MIN_SCORES,
        ),
        *_JOB_OPTIONS,
    ),
    (keep_fresh_posts, options.POSTS, options.saved_model, *_JOB_OPTIONS),
]
