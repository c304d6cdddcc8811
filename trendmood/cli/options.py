"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from trendmood.functions.text import NOISE_RULES
from trendmood.operators.bayes import SentimentModel
from trendmood.operators.boards import SEARCH_URL
from trendmood.operators.messages import DEFAULT_TOPIC, Publisher
from trendmood.operators.saved_model import load_model
from trendmood.operators.terms import MODES, Tokenizer
from trendmood.sources.lexicons import read_lexicon
from trendmood.sources.quarantine import Quarantine
from trendmood.sources.records import (
    ALL_TOPICS,
    SUBSCRIPTION_TYPES,
    Broker,
    RecordFolder,
    Subscription,
    Transport,
)
from trendmood.streaming.consumer import SNAPSHOT_INTERVAL

Option = Callable[[ArgumentParser], object]


def option(flag: str, description: str, **kwargs) -> Option:
    """Return a function that adds this option to a parser."""
    if kwargs.get("default") is not None:
        description += " (default: %(default)s)"
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def path(flag: str, description: str, required: bool = True) -> Option:
    return option(flag, description, metavar="PATH", required=required)


def boolean_flag(flag: str, description: str) -> Option:
    return option(flag, description, action="store_true")


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


TRAIN = path("--train", "labelled lines to learn from: text files or a .parquet table")
STOPWORDS = path("--stopwords", "stop list, one word per line")
POSTS = path("--posts", "Parquet table of posts")
SCORES = path("--scores", "Parquet table of scores")
BOARDS = path("--boards", "Parquet table of board pages")
SEARCHES = path("--searches", "Parquet table of search pages")
OUTPUT = path("--output", "folder in which the result replaces the one before")
FOLDER = path("--folder", "the job's own folder, for its tables and its progress")
URL_TEMPLATE = option(
    "--search-url", "address of a topic's search page", default=SEARCH_URL
)


def corpora(parser: ArgumentParser) -> None:
    """Add the training set, test set and stopword options."""
    TRAIN(parser)
    path("--test", "labelled lines to measure quality on")(parser)
    STOPWORDS(parser)


def saved_model(parser: ArgumentParser) -> None:
    """Add the options used by `model`."""
    path("--model", "folder of the saved model")(parser)
    help_text = "your function from a Han text to its words, if the model is to use one"
    option("--segmenter", help_text, metavar="MODULE:FUNCTION", type=resolve_name)(
        parser
    )


def model(spark: SparkSession, args: Namespace) -> SentimentModel:
    return load_model(spark, args.model, args.segmenter)


def text_options(default_profile: str) -> Option:
    """Return a function that adds the options used by `tokenizer`."""

    def add_options(parser: ArgumentParser) -> None:
        option(
            "--profile",
            "cleaning rules",
            choices=list(NOISE_RULES),
            default=default_profile,
        )(parser)
        default_help = (
            "by default by the segmenter or the lexicon, or else into characters"
        )
        option("--mode", f"how Han text is split; {default_help}", choices=MODES)(
            parser
        )
        path("--lexicon", "lines 'word freq tag', or a .parquet table", required=False)(
            parser
        )

    return add_options


def tokenizer(spark: SparkSession, args: Namespace) -> Tokenizer:
    lexicon = (
        read_lexicon(spark, args.lexicon, quarantine(args)) if args.lexicon else None
    )
    default_mode = (
        "custom" if args.segmenter else "best_path" if args.lexicon else "characters"
    )
    return Tokenizer(args.profile, args.mode or default_mode, lexicon, args.segmenter)


def bad_rows(parser: ArgumentParser) -> None:
    """Add the options used by `quarantine`."""
    path("--quarantine", "folder for unusable rows and their reasons", required=False)(
        parser
    )
    boolean_flag("--strict", "fail on the first unusable row")(parser)


def quarantine(args: Namespace) -> Quarantine:
    return Quarantine(args.quarantine, args.strict)


def add_transport_options(parser: ArgumentParser) -> None:
    """Add the options used by `transport`."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--servers", help="Kafka bootstrap servers")
    group.add_argument(
        "--records", metavar="PATH", help="folder of records, in place of a broker"
    )


def transport(args: Namespace) -> Transport:
    return Broker(args.servers) if args.servers else RecordFolder(args.records)


def destination(parser: ArgumentParser) -> None:
    """Add the options used by `build_publisher`."""
    add_transport_options(parser)
    option("--topic", "topic to publish to", default=DEFAULT_TOPIC)(parser)
    boolean_flag("--twice", "encode values twice, for legacy consumers")(parser)


def build_publisher(args: Namespace) -> Publisher:
    return Publisher(transport(args), args.topic, args.twice)


def origin(parser: ArgumentParser) -> None:
    """Add the options used by `transport` and `build_subscription`."""
    add_transport_options(parser)
    type_kwargs = {"choices": SUBSCRIPTION_TYPES, "default": ALL_TOPICS.type}
    option("--subscription-type", "how to read --topics", **type_kwargs)(parser)
    option("--topics", "topic list, pattern or partitions", default=ALL_TOPICS.topics)(
        parser
    )


def build_subscription(args: Namespace) -> Subscription:
    return Subscription(args.subscription_type, args.topics)


def pace(parser: ArgumentParser) -> None:
    """Add the mutually exclusive trigger options. `--once` sets `interval` to None."""
    group = parser.add_mutually_exclusive_group()
    option("--interval", "time between batches", default=SNAPSHOT_INTERVAL)(group)
    once_kwargs = {"dest": "interval", "action": "store_const", "const": None}
    option("--once", "work off the input that is there, then end", **once_kwargs)(group)
