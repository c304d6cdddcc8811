"""CLI commands for batch jobs."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendmood.cli import options
from trendmood.cli.options import option, path, boolean_flag
from trendmood.operators.boards import ranked_rows
from trendmood.operators.metrics import classification_report
from trendmood.operators.search_results import page_posts
from trendmood.operators.segmentation import audit_lexicon
from trendmood.operators.terms import DEFAULT_TOKENIZER
from trendmood.plans import (
    corpus,
    loads,
    messages,
    pages,
    prototype,
    ratings,
    rollout,
    scoring,
    snapshots,
    text,
    training,
    trends,
)
from trendmood.sources.lexicons import read_lexicon
from trendmood.sources.outputs import write_result
from trendmood.sources.records import RecordFolder
from trendmood.sources.store import Store
from trendmood.sources.tables import read_path, repartition_small_scan

_PLAN_MODULES = (
    corpus,
    loads,
    messages,
    pages,
    prototype,
    ratings,
    rollout,
    scoring,
    snapshots,
    text,
    training,
    trends,
)

# Any public plan function with the signature (spark, data_dir) is registered as a report.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and not name.startswith("_")
}


def check_corpus(spark: SparkSession, args: Namespace) -> None:
    """Parse labelled lines into fields and report the validation error for each invalid line."""
    write_result(
        corpus.validate_corpus_lines(spark, args.lines, args.corpus, args.strict),
        args.output,
    )


def check_lexicon(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate lexicon entries and report which words segmentation would keep intact."""
    lexicon = read_lexicon(spark, args.lexicon, options.quarantine(args))
    write_result(audit_lexicon(lexicon), args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a sentiment model, and report its metrics on the test set."""
    test_predictions_df = training.train_model(
        spark,
        args.train,
        args.test,
        args.stopwords,
        args.model,
        options.tokenizer(spark, args),
        args.alpha,
        options.quarantine(args),
    )
    metrics_df = classification_report(test_predictions_df)
    if args.report:
        metrics_df = write_result(metrics_df, args.report)
    metrics_df.orderBy("report_row").show()


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain a model on both corpora, rescore all posts, and report the change per topic."""
    topic_changes_df = rollout.roll_out_model(
        spark,
        args.train,
        args.test,
        args.stopwords,
        args.posts,
        args.model,
        args.scores,
        options.quarantine(args),
        args.segmenter,
    )
    write_result(topic_changes_df, args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score an archive of posts with a saved model."""
    scoring.score_archive(spark, args.posts, options.model(spark, args), args.output)


def leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Rank topics by the sentiment of their posts in the last closed window."""
    model = options.model(spark, args)
    ranked_df = scoring.rank_recent_topics(spark, args.posts, model, args.as_of)
    write_result(ranked_df, args.output).orderBy("position").show(truncate=False)


def extract_topics(spark: SparkSession, args: Namespace) -> None:
    """Extract ranked topics and their search URLs from stored board pages."""
    board_pages_df = repartition_small_scan(
        read_path(spark, args.boards, "board_pages")
    )
    write_result(
        ranked_rows(board_pages_df, options.quarantine(args), args.search_url),
        args.output,
    )


def extract_posts(spark: SparkSession, args: Namespace) -> None:
    """Extract the text of every post from stored search pages."""
    search_pages_df = repartition_small_scan(
        read_path(spark, args.searches, "search_pages")
    )
    write_result(page_posts(search_pages_df, options.quarantine(args)), args.output)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a score message for every post of every ranked topic in stored pages."""
    messages.publish_page_scores(
        spark,
        args.boards,
        args.searches,
        args.model,
        options.build_publisher(args),
        options.quarantine(args),
        args.search_url,
        args.segmenter,
    )


def publish_feed(spark: SparkSession, args: Namespace) -> None:
    """Publish a message for every valid row in a scores table."""
    messages.publish_scores(
        read_path(spark, args.scores, "scores"), options.build_publisher(args)
    )


def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode a directory of records into titles and scores, flagging invalid records."""
    records_df = repartition_small_scan(RecordFolder(args.records).read(spark))
    write_result(messages.decode_log(records_df, options.quarantine(args)), args.output)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the average sentiment per window and topic as CSV."""
    snapshots.export_averages(read_path(spark, args.scores, "scores"), args.output)


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Import an archive of legacy CSV snapshots into a single history of window averages."""
    quarantine = options.quarantine(args)
    snapshots.import_history(
        spark, args.snapshots, args.output, args.time_zone, quarantine
    )


def chart(spark: SparkSession, args: Namespace) -> None:
    """Generate bar chart titles and score labels from CSV snapshots."""
    if args.legacy:
        quarantine = options.quarantine(args)
        snapshots.chart_legacy_snapshots(spark, args.snapshots, args.output, quarantine)
    else:
        snapshots.chart_current_snapshot(spark, args.snapshots, args.output)


def rate_topics(spark: SparkSession, args: Namespace) -> None:
    """Train with the notebook's cleaning rules and compute each searched topic's positive share."""
    positive_shares_df = prototype.rate_searched_topics(
        spark,
        args.train,
        args.test,
        args.stopwords,
        args.searches,
        args.model,
        args.report,
        options.quarantine(args),
        options.tokenizer(spark, args),
    )
    write_result(positive_shares_df, args.output)


def rate_boards(spark: SparkSession, args: Namespace) -> None:
    """Train a model, match posts to the topics on any site's stored boards, and rate them."""
    ratings.rate_board_topics(
        spark,
        args.boards,
        args.searches,
        args.train,
        args.stopwords,
        options.tokenizer(spark, args),
        args.model,
        args.output,
        options.quarantine(args),
        args.top,
    )


def load_boards(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of board pages into the cumulative table of ranked topics."""
    board_pages_df = repartition_small_scan(
        read_path(spark, args.boards, "board_pages")
    )
    loads.load_board_pages(Store(spark, args.folder), board_pages_df)


def load_scores(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of scores into the table of window averages."""
    loads.load_scores(
        Store(spark, args.folder), read_path(spark, args.scores, "scores")
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a directory of input tables and write the result."""
    write_result(REPORTS[args.name](spark, args.data), args.output)


_TRAINING_OPTIONS = (
    options.text_options(DEFAULT_TOKENIZER.profile),
    option("--alpha", "smoothing strength", type=float, default=1.0),
    path("--report", "folder for the quality report", required=False),
)

# Each entry is a command handler followed by its options.
COMMANDS = [
    (
        check_corpus,
        path("--lines", "labelled lines: text files or a .parquet table"),
        option("--corpus", "name of the corpus", default="train"),
        boolean_flag("--strict", "fail on the first invalid line"),
        options.OUTPUT,
    ),
    (
        check_lexicon,
        path("--lexicon", "lines 'word freq tag', or a .parquet table"),
        options.OUTPUT,
        options.bad_rows,
    ),
    (train, options.corpora, options.saved_model, *_TRAINING_OPTIONS, options.bad_rows),
    (
        retrain,
        options.corpora,
        options.POSTS,
        options.saved_model,
        path("--scores", "folder of the posts' stored scores"),
        options.OUTPUT,
        options.bad_rows,
    ),
    (score, options.POSTS, options.saved_model, options.OUTPUT),
    (
        leaderboard,
        options.POSTS,
        options.saved_model,
        options.OUTPUT,
        option(
            "--as-of", "ISO time, in place of the latest post's", type=options.utc_time
        ),
    ),
    (
        extract_topics,
        options.BOARDS,
        options.OUTPUT,
        options.URL_TEMPLATE,
        options.bad_rows,
    ),
    (extract_posts, options.SEARCHES, options.OUTPUT, options.bad_rows),
    (
        publish,
        options.BOARDS,
        options.SEARCHES,
        options.saved_model,
        options.destination,
        options.URL_TEMPLATE,
        options.bad_rows,
    ),
    (publish_feed, options.SCORES, options.destination),
    (decode, path("--records", "folder of records"), options.OUTPUT, options.bad_rows),
    (export, options.SCORES, options.OUTPUT),
    (
        import_history,
        path("--snapshots", "legacy CSV files, or a .parquet table of them"),
        option(
            "--time-zone",
            "zone in which they were written",
            default=snapshots.LEGACY_ZONE,
        ),
        options.OUTPUT,
        options.bad_rows,
    ),
    (
        chart,
        path("--snapshots", "snapshot folder of a consumer or an export"),
        boolean_flag(
            "--legacy",
            "the snapshots are legacy CSV files, or a .parquet table of them",
        ),
        options.OUTPUT,
        options.bad_rows,
    ),
    (
        rate_topics,
        options.corpora,
        options.SEARCHES,
        options.saved_model,
        options.text_options(prototype.NOTEBOOK_TOKENIZER.profile),
        path("--report", "folder for the quality report"),
        options.OUTPUT,
        options.bad_rows,
    ),
    (
        rate_boards,
        options.BOARDS,
        options.SEARCHES,
        options.TRAIN,
        options.STOPWORDS,
        options.saved_model,
        options.text_options(DEFAULT_TOKENIZER.profile),
        option("--top", "rate only so many rows at the top of each board", type=int),
        options.OUTPUT,
        options.bad_rows,
    ),
    (load_boards, options.BOARDS, options.FOLDER),
    (load_scores, options.SCORES, options.FOLDER),
    (
        report,
        option("name", "one of: %(choices)s", choices=sorted(REPORTS), metavar="NAME"),
        path("--data", "folder that holds each input table as NAME.parquet"),
        options.OUTPUT,
    ),
]
