"""The two notebook workflow jobs: hard labels per searched topic, and posts for the top topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators import crawls, metrics
from trendmood.operators.boards import parse_linked_rows, search_url
from trendmood.operators.explain import positive_share
from trendmood.operators.lookup import prefilter_history
from trendmood.operators.saved_model import load_model
from trendmood.operators.search_results import page_posts
from trendmood.operators.terms import Tokenizer
from trendmood.plans.training import train_model
from trendmood.sources.outputs import write_result
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.tables import (
    read_path,
    read_repartitioned,
    read_table,
    repartition_small_scan,
    table_path,
)
from trendmood.workspace import materialize, scratch_path

NOTEBOOK_TOKENIZER = Tokenizer("notebook")


def rate_searched_topics(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    stopword_path: str,
    search_path: str,
    model_path: str,
    report_path: str,
    quarantine: Quarantine = DROP_INVALID,
    tokenizer: Tokenizer = NOTEBOOK_TOKENIZER,
) -> DataFrame:
    """Train a model and compute the share of positive posts for each search URL.

    Training uses the notebook's tokenizer by default. The classification report for the held-out
    set is written to `report_path`. Test accuracy and AUC are included in every row to indicate how
    reliable the shares are.
    """
    held_out = train_model(
        spark,
        train_path,
        test_path,
        stopword_path,
        model_path,
        tokenizer=tokenizer,
        quarantine=quarantine,
    )
    held_out = materialize(held_out.select("label", "prediction"), "held-out")
    write_result(metrics.classification_report(held_out), report_path)
    test_metrics = metrics.confusion_matrix(held_out).first()

    pages = repartition_small_scan(
        read_path(spark, search_path, "search_pages")
    ).select("page_id", "url", "html")
    model = load_model(spark, model_path, tokenizer.segmenter)
    scored = model.score(page_posts(pages, quarantine))
    return positive_share(scored, "url").select(
        "url",
        "n_posts",
        "positive_share",
        F.lit(test_metrics.accuracy).cast("double").alias("test_accuracy"),
        F.lit(test_metrics.auc_hard).cast("double").alias("test_auc"),
    )


def prototype_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each searched topic's share of positive posts, using the notebook's text cleaning."""
    corpus_path = table_path(data_dir, "corpus_lines")
    return rate_searched_topics(
        spark,
        train_path=corpus_path,
        test_path=corpus_path,
        stopword_path=table_path(data_dir, "stopword_lines"),
        search_path=table_path(data_dir, "search_pages"),
        model_path=scratch_path(spark, "model"),
        report_path=scratch_path(spark, "report"),
        quarantine=Quarantine.in_scratch(spark),
    )


def prototype_top_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts for the topic in the first row of each board page."""
    boards = read_repartitioned(spark, data_dir, "board_pages").select(
        "page_id", "crawl_id", "html"
    )
    top_rows = crawls.rename_topic_columns(parse_linked_rows(boards, top=1)).withColumn(
        "search_url", search_url("title")
    )
    topics = materialize(top_rows, "topics")
    # Few search pages match a top topic, so filter out the rest before parsing.
    pages = crawls.rename_search_columns(read_table(spark, data_dir, "search_pages"))
    joined = crawls.join_topics_with_posts(
        topics, page_posts(prefilter_history(pages, topics, crawls.SEARCH_KEY))
    )
    return joined.select(
        "board_page_id", "page_id", "pos", "title", "heat_text", "text"
    )
