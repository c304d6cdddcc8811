"""Extracts posts from stored search result pages, in either of the site's two layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import columns_except
from trendmood.functions.markup import ROOT_NODE, Page, parse_selector
from trendmood.functions.shipping import register_pickle_by_value
from trendmood.functions.text import strip_whitespace
from trendmood.functions.times import HOUR, floor_time
from trendmood.operators.pages import parse_pages
from trendmood.sources.quarantine import DROP_INVALID, Quarantine

register_pickle_by_value(__name__)

# Search page selectors: the path to the card container in each layout, then the parts of a card.
_LAYOUTS = {
    "service": (
        parse_selector("body"),
        parse_selector("div .m-main"),
        parse_selector("div .woo-box-flex"),
        parse_selector("div .woo-box-flex id=pl_feed_main"),
        parse_selector("div .main-full"),
    ),
    "notebook": (
        parse_selector("body"),
        parse_selector("div .m-main"),
        parse_selector("div .m-wrap"),
        parse_selector("div .m-con-l"),
    ),
}
_CARD = parse_selector("div .card-wrap action-type=feed_list_item")
_CONTENT = (
    parse_selector("div .card"),
    parse_selector("div .card-feed"),
    parse_selector("div .content"),
)
_SHORT_TEXT = parse_selector("p .txt node-type=feed_list_content")
_FULL_TEXT = parse_selector("p .txt node-type=feed_list_content_full")


def _parse_cards(page: Page) -> tuple[str, list[tuple]]:
    def parse_card(card: int) -> tuple:
        content = page.first(card, *_CONTENT)
        return tuple(
            page.text(page.first(content, selector))
            for selector in (_SHORT_TEXT, _FULL_TEXT)
        )

    for layout, path in _LAYOUTS.items():
        container = page.first(ROOT_NODE, *path)
        if container is not None:
            return layout, [
                parse_card(card) for card in page.descendants(container, _CARD)
            ]
    return "unknown", []


def _with_cards(pages: DataFrame) -> DataFrame:
    """Replace `html` with `layout` and `cards`. Malformed cards have a null `short_text`."""
    page_schema = "struct<layout string, cards array<struct<short_text string, full_text string>>>"
    return parse_pages(pages, _parse_cards, page_schema).select(
        *columns_except(pages, "html"),
        F.coalesce("parsed.layout", F.lit("failed")).alias("layout"),
        F.coalesce("parsed.cards", F.array()).alias("cards"),
    )


def prefer_full_text(short_text: Column | str, full_text: Column | str) -> Column:
    """Return a post's trimmed text, preferring a non-null `full_text` even if it is empty."""
    return strip_whitespace(F.coalesce(full_text, short_text))


def page_posts(pages: DataFrame, quarantine: Quarantine = DROP_INVALID) -> DataFrame:
    """Return one row per valid card, with the page's columns except `html`, `pos` and `text`."""
    passthrough_cols = columns_except(pages, "html")
    cards = _with_cards(pages).select(
        *passthrough_cols, "layout", F.posexplode_outer("cards").alias("index", "card")
    )
    error = (
        F.when(F.col("layout") == "failed", "no html")
        .when(F.col("layout") == "unknown", "unknown layout")
        .when(F.isnull("card.short_text"), "broken card")
    )
    is_empty_page = F.col("layout").isin(*_LAYOUTS) & F.isnull("index")
    posts = cards.filter(~is_empty_page).select(
        *passthrough_cols,
        (F.col("index") + 1).alias("pos"),
        prefer_full_text("card.short_text", "card.full_text").alias("text"),
        error.alias("error"),
    )
    return quarantine.screen(posts, "cards")


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with its `layout`, `n_posts` and `n_broken_cards`."""
    return (
        _with_cards(pages)
        .withColumn("n_posts", F.size(F.array_compact("cards.short_text")))
        .withColumn("n_broken_cards", F.size("cards") - F.col("n_posts"))
        .drop("cards")
    )


def compute_hourly_health(pages: DataFrame) -> DataFrame:
    """Count pages, posts and failures per hour and layout, to detect a redesign or login wall."""
    return (
        summarize_pages(pages.select("fetched_at", "html"))
        .groupBy(floor_time("fetched_at", HOUR).alias("hour_start"), "layout")
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_broken_cards").alias("n_broken_cards"),
            F.count_if(F.col("n_posts") == 0).alias("n_pages_without_posts"),
        )
    )
