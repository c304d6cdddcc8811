"""Saves and loads a sentiment model together with the data and settings needed for scoring."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from trendmood.functions.word_splits import Splitter
from trendmood.operators.bayes import SentimentModel, CountTotals
from trendmood.operators.lookup import TableSize
from trendmood.operators.terms import LEXICON_MODES, Tokenizer
from trendmood.sources.store import Transaction, Store, Table, Version
from trendmood.sources.tables import SCHEMAS

_STOPWORDS_TABLE = Table("stopwords", "word string")
_LEXICON_TABLE = Table("lexicon", SCHEMAS["lexicon"])


def _counts_table(count_type: str) -> Table:
    return Table(
        "counts", f"term string, n0 {count_type}, n1 {count_type}, is_stop boolean"
    )


def write_counts(txn: Transaction, model: SentimentModel) -> None:
    """Write the term counts and totals, the parts of a model that training updates."""
    txn.replace(_counts_table(model.count_type), model.counts)
    txn.info.update(count_type=model.count_type, totals=asdict(model.totals))


def write_model(txn: Transaction, model: SentimentModel) -> None:
    """Overwrite the store's contents with this model."""
    tokenizer = model.tokenizer
    txn.tables.clear()
    txn.info.update(profile=tokenizer.profile, mode=tokenizer.mode, alpha=model.alpha)
    write_counts(txn, model)
    txn.replace(_STOPWORDS_TABLE, model.stopwords)
    if tokenizer.lexicon is not None:
        txn.replace(_LEXICON_TABLE, tokenizer.lexicon)


def read_model(version: Version, segmenter: Splitter | None = None) -> SentimentModel:
    """Read the model from a committed version of its store."""
    info = version.info
    lexicon = version.read(_LEXICON_TABLE) if info["mode"] in LEXICON_MODES else None
    return SentimentModel(
        counts=version.read(_counts_table(info["count_type"])),
        totals=CountTotals(
            **info["totals"] | {"size": TableSize(*info["totals"]["size"])}
        ),
        stopwords=version.read(_STOPWORDS_TABLE),
        tokenizer=Tokenizer(info["profile"], info["mode"], lexicon, segmenter),
        alpha=info["alpha"],
    )


def save_model(model: SentimentModel, path: str) -> int:
    """Save a model as a new version at `path` and return the version number.

    The commit is atomic, and earlier versions remain loadable.
    """
    with Store(model.counts.sparkSession, path).change() as txn:
        write_model(txn, model)
    return txn.number


def load_model(
    spark: SparkSession,
    path: str,
    segmenter: Splitter | None = None,
    version: int | None = None,
) -> SentimentModel:
    """Load the latest or a given version. A custom segmenter is not persisted, so pass it again."""
    store = Store(spark, path)
    snapshot = store.latest() if version is None else store.version(version)
    if "totals" not in snapshot.info:
        raise FileNotFoundError(f"no saved model in {path}")
    return read_model(snapshot, segmenter)
