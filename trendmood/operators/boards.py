"""Parse topics from stored trending board pages.

All transformations pass through the input columns except `html`.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import columns_except
from trendmood.functions.markup import ROOT_NODE, Page, parse_selector
from trendmood.functions.numbers import parse_integer
from trendmood.functions.shipping import register_pickle_by_value
from trendmood.functions.text import percent_decode, percent_encode
from trendmood.operators.pages import parse_pages
from trendmood.sources.quarantine import DROP_INVALID, Quarantine

register_pickle_by_value(__name__)

SEARCH_URL = "https://s.trend.example/search?q=%23{title}%23&Refer=top"

# Selectors for a board page's HTML.
_BOARD = parse_selector("id=pl_top_realtimehot")
_TABLE = parse_selector("table")
_BODY = parse_selector("tbody")
_ROW = parse_selector("tr")
_CELL = parse_selector("td")
_RANK_CELL = parse_selector(".ranktop")
_TOPIC_CELL = parse_selector(".td-02")
_LINK = parse_selector("a")
_HEAT = parse_selector("span")


def _parse_rows_by_class(page: Page) -> list[tuple]:
    def find_first_text(cells: list[int], selector: frozenset[str]) -> str | None:
        matches = (node for cell in cells for node in page.descendants(cell, selector))
        return page.text(next(matches, None))

    def parse_row(row: int) -> tuple:
        cells = page.descendants(row, _TOPIC_CELL)
        rank_text = page.text(page.first(row, _RANK_CELL))
        return rank_text, find_first_text(cells, _LINK), find_first_text(cells, _HEAT)

    rows = {
        row
        for body in page.descendants(ROOT_NODE, _BODY)
        for row in page.descendants(body, _ROW)
    }
    return [parse_row(row) for row in sorted(rows)]


def _parse_rows_by_position(page: Page) -> list[tuple]:
    def parse_row(row: int) -> tuple:
        cell = next(islice(page.children(row, _CELL), 1, None), None)
        link = next(page.children(cell, _LINK), None)
        heat = next(page.children(cell, _HEAT), None)
        return page.text(link), page.text(heat), page.attribute(link, "href")

    rows = [page.first(ROOT_NODE, _BOARD)]
    for selector in (_TABLE, _BODY, _ROW):
        rows = [child for parent in rows for child in page.children(parent, selector)]
    return [(pos, *parse_row(row)) for pos, row in enumerate(rows, 1)]


def search_url(title: Column | str, template: str = SEARCH_URL) -> Column:
    """Build a search URL by substituting the full, percent-encoded title for `{title}`."""
    prefix, suffix = template.split("{title}")
    return F.concat(F.lit(prefix), percent_encode(title), F.lit(suffix))


def searched_topic(url: Column | str) -> Column:
    """Extract the title from a URL's `q=#title#` parameter on any host, or null if absent."""
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)
    search_term = percent_decode(
        F.regexp_extract(query, r"(?:\A|&)q(?:=([^&]*+))?+(?![^&])", 1)
    )
    return F.get(F.regexp_extract_all(search_term, F.lit(r"(?s)\A#(.*)#\z")), 0)


def parse_heat(heat_text: Column | str) -> Column:
    """Parse the integer after the last space in `heat_text`, skipping any category prefix."""
    return parse_integer(F.substring_index(heat_text, " ", -1), "bigint")


def _page_error() -> Column:
    return F.when(F.isnull("parsed"), "no html").when(
        F.size("parsed") == 0, "no board rows"
    )


def _parse_rows_with_errors(pages: DataFrame) -> DataFrame:
    passthrough_cols = columns_except(pages, "html")
    row_type = "array<struct<rank_text string, title string, heat_text string>>"
    parsed = parse_pages(pages, _parse_rows_by_class, row_type)
    rows = parsed.withColumn("error", _page_error()).select(
        *passthrough_cols, "error", F.posexplode_outer("parsed").alias("index", "row")
    )
    return rows.select(
        *passthrough_cols, (F.col("index") + 1).alias("pos"), "row.*", "error"
    )


def board_rows(pages: DataFrame, quarantine: Quarantine = DROP_INVALID) -> DataFrame:
    """Parse every table row by CSS class into `pos`, `rank_text`, `title` and `heat_text`."""
    return quarantine.screen(_parse_rows_with_errors(pages), "board_rows")


def ranked_rows(
    pages: DataFrame,
    quarantine: Quarantine = DROP_INVALID,
    url_template: str = SEARCH_URL,
) -> DataFrame:
    """Parse rows with an integer rank into `pos`, `rank`, `title`, `heat` and `search_url`.

    Pinned rows and adverts have no integer rank and are skipped. A ranked row with no title or heat
    is an error.
    """
    rows = _parse_rows_with_errors(pages).withColumn(
        "rank", parse_integer("rank_text", "int")
    )
    rows = rows.filter(F.isnotnull("rank") | F.isnotnull("error"))
    row_error = F.when(F.isnull("title"), "no title").when(
        F.isnull("heat_text"), "no heat"
    )
    rows = rows.withColumn("error", F.coalesce("error", row_error))
    return quarantine.screen(rows, "ranked_rows").select(
        *columns_except(pages, "html"),
        "pos",
        "rank",
        "title",
        parse_heat("heat_text").alias("heat"),
        search_url("title", url_template).alias("search_url"),
    )


def parse_linked_rows(
    pages: DataFrame, top: int | None = None, quarantine: Quarantine = DROP_INVALID
) -> DataFrame:
    """Parse rows with heat by position into `pos`, `row_no`, `title`, `heat_text` and `href`.

    `pos` numbers all rows of the board, while `row_no` numbers only those with heat. If `top` is
    set, only the first `top` rows of the board are considered, whether or not they have heat.
    """
    passthrough_cols = columns_except(pages, "html")
    row_type = "array<struct<pos int, title string, heat_text string, href string>>"
    rows_with_heat = F.filter("parsed", lambda row: row["heat_text"] != "")
    parsed = parse_pages(pages, _parse_rows_by_position, row_type).withColumn(
        "error", _page_error()
    )
    rows = (
        quarantine.screen(parsed, "board_pages")
        .select(*passthrough_cols, F.posexplode(rows_with_heat).alias("index", "row"))
        .withColumn("row_no", F.col("index") + 1)
        .select(
            *passthrough_cols,
            "row.pos",
            "row_no",
            "row.title",
            "row.heat_text",
            "row.href",
        )
    )
    return rows if top is None else rows.filter(F.col("pos") <= top)
