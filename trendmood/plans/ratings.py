"""The board job: rate each listed topic by the sentiment of its posts, using pages from any site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators.bayes import fit
from trendmood.operators.boards import parse_linked_rows, searched_topic
from trendmood.operators.saved_model import load_model, save_model
from trendmood.operators.search_results import page_posts
from trendmood.operators.terms import Tokenizer
from trendmood.sources.corpus import read_examples, read_stopwords
from trendmood.sources.lexicons import read_lexicon
from trendmood.sources.outputs import write_result
from trendmood.sources.quarantine import DROP_INVALID, Quarantine
from trendmood.sources.tables import read_path, repartition_small_scan, table_path
from trendmood.workspace import materialize, scratch_path

_TOPIC_KEY = ["crawl_id", "title"]


def rate_board_topics(
    spark: SparkSession,
    board_path: str,
    search_path: str,
    train_path: str,
    stopword_path: str,
    tokenizer: Tokenizer,
    model_path: str,
    output_path: str,
    quarantine: Quarantine = DROP_INVALID,
    top: int | None = None,
) -> DataFrame:
    """Train and save a model, then compute the share of positive posts for each board row.

    Search pages are joined to board rows on the crawl ID and the title queried in the page URL,
    regardless of site. If `top` is set, only the first `top` rows of each board are rated.

    Three outputs are written under `output_path`: `ratings` (also returned), `posts` (each row's
    posts with their predictions) and `unmatched_pages` (search pages that match no row).
    """
    train = read_examples(spark, train_path, "train", quarantine)
    save_model(fit(train, read_stopwords(spark, stopword_path), tokenizer), model_path)
    model = load_model(spark, model_path, tokenizer.segmenter)

    boards = repartition_small_scan(read_path(spark, board_path, "board_pages")).drop(
        "url", "fetched_at"
    )
    topics = parse_linked_rows(boards, top, quarantine).withColumnRenamed(
        "page_id", "board_page_id"
    )
    topics = materialize(
        topics.select("board_page_id", "pos", *_TOPIC_KEY), "board-rows"
    )
    pages = read_path(spark, search_path, "search_pages").withColumn(
        "title", searched_topic("url")
    )
    posts = page_posts(
        repartition_small_scan(pages).select("page_id", *_TOPIC_KEY, "html"), quarantine
    )
    posts = posts.withColumnRenamed("pos", "post_pos").withColumn("post", F.col("text"))
    scored = model.score(posts)
    scored = materialize(scored.drop("n_known", "log_odds"), "predictions")

    write_result(topics.join(scored, _TOPIC_KEY), f"{output_path}/posts")
    write_result(
        pages.drop("html").join(topics, _TOPIC_KEY, "anti"),
        f"{output_path}/unmatched_pages",
    )
    pages_and_posts = pages.select(*_TOPIC_KEY).unionByName(
        scored.select(*_TOPIC_KEY, "prediction"), allowMissingColumns=True
    )
    topic_stats = pages_and_posts.groupBy(*_TOPIC_KEY).agg(
        F.count_if(F.isnull("prediction")).alias("n_pages"),
        F.count("prediction").alias("n_posts"),
        F.avg("prediction").alias("positive_share"),
    )
    ratings = topics.join(topic_stats, _TOPIC_KEY, "left").fillna(
        0, ["n_pages", "n_posts"]
    )
    output_cols = [
        "board_page_id",
        "pos",
        "title",
        "n_pages",
        "n_posts",
        "positive_share",
    ]
    return write_result(ratings.select(*output_cols), f"{output_path}/ratings")


def board_topic_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each board row's share of positive posts, using lexicon-based word segmentation."""
    lexicon = read_lexicon(spark, table_path(data_dir, "lexicon"))
    return rate_board_topics(
        spark,
        board_path=table_path(data_dir, "board_pages"),
        search_path=table_path(data_dir, "search_pages"),
        train_path=table_path(data_dir, "corpus_lines"),
        stopword_path=table_path(data_dir, "stopword_lines"),
        tokenizer=Tokenizer(mode="best_path", lexicon=lexicon),
        model_path=scratch_path(spark, "model"),
        output_path=scratch_path(spark, "ratings"),
        quarantine=Quarantine.in_scratch(spark),
    )
