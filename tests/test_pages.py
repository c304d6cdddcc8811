"""Tests for extracting data from stored HTML pages and for the reports built on it."""

from collections import Counter
from datetime import timedelta
from html import escape
from math import isfinite
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import by_hand
from tests.awkward_tables import (
    build_board_html,
    board_row,
    build_card_html,
    build_search_results_html,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    for_reports,
    make_df,
    collect_rows,
    read_table_rows,
)
from trendmood.functions.markup import ROOT_NODE, Page, parse_selector
from trendmood.operators.board_history import find_board_streaks
from trendmood.operators.boards import board_rows, parse_linked_rows, ranked_rows
from trendmood.operators.held_ranks import average_by_board_rank
from trendmood.operators.search_results import page_posts
from trendmood.plans import loads, messages, pages, prototype
from trendmood.sources.quarantine import InvalidInput, Quarantine
from trendmood.sources.tables import read_table
from trendmood.streaming.linked import stream_pages_to_leaderboard

PAGES_SCHEMA = "page_id bigint, html string"


def assert_matches_records(result, expected: list[dict]):
    assert expected
    assert_same_rows(
        result, [tuple(row[name] for name in result.columns) for row in expected]
    )


def test_url_query_parameters_are_not_decoded_as_entities():
    page = Page('<a href="/search?q=a&timestamp=1&region=cn&copy=2&amp;b&#38;&lt">')
    link = page.first(ROOT_NODE, parse_selector("a"))
    assert (
        page.attribute(link, "href") == "/search?q=a&timestamp=1&region=cn&copy=2&b&<"
    )


def peak_heat(rows):
    return max((row["heat"] for row in rows if row["heat"] is not None), default=None)


def get_board_editions(data_dir):
    """Yield each board's editions in fetch order, with each edition as a list of ranked rows."""
    for rows in by_hand.group_rows(by_hand.ranked(data_dir), "url").values():
        by_fetch = by_hand.group_rows(rows, "fetched_at", "page_id")
        yield [by_fetch[fetch_key] for fetch_key in sorted(by_fetch)]


def expected_runs(data_dir):
    runs = []
    for editions in get_board_editions(data_dir):
        active_runs = {}
        for edition in editions:
            previous_runs, active_runs = active_runs, {}
            for title, rows in by_hand.group_rows(edition, "title").items():
                if title not in previous_runs:
                    runs.append([])
                active_runs[title] = previous_runs.get(title, runs[-1])
                active_runs[title] += rows
    return [
        run[0]
        | {
            "first_page_id": run[0]["page_id"],
            "first_seen": run[0]["fetched_at"],
            "last_seen": run[-1]["fetched_at"],
            "n_editions": len({row["page_id"] for row in run}),
            "best_rank": min(row["rank"] for row in run),
            "peak_heat": peak_heat(run),
        }
        for run in runs
    ]


HTML_FRAGMENTS = [
    *[
        "<div>",
        "</div>",
        "<P CLASS='a b'>",
        "</p >",
        '<a href="x>y" class=a>',
        "</A>",
        "<div/>",
    ],
    *[
        "<br>",
        "</br>",
        "<img alt='<p>'/>",
        "<a href=/x/>",
        "<!-- <div> -->",
        "<!DOCTYPE html>",
    ],
    *[
        "<script>'</div>'</script>",
        "<STYLE>p>a{}</STYLE>",
        "text",
        " 1 < 2 ",
        "&amp;",
        "&#x597D;",
    ],
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_page_matches_standard_parser(html):
    page, tree = Page(html), by_hand.parse_html(html)
    for tag in ("div", "p", "a"):
        elements = page.descendants(ROOT_NODE, parse_selector(tag))
        assert [page.text(element) for element in elements] == [
            *map(by_hand.text_of, tree.iter(tag))
        ]
        for element, expected in zip(elements, tree.iter(tag)):
            assert page.attribute(element, "href") == expected.get("href")
            assert len(list(page.children(element, parse_selector("a")))) == len(
                expected.findall("a")
            )


@given(st.text(alphabet="<>/!-=\"' apscrit&#;"))
def test_arbitrary_text_parses_and_escaped_text_round_trips(text):
    Page(text)
    assert Page(f"<p>{escape(text)}").text(0) == text


@pytest.mark.parametrize("tail", ["<a href='x", "<!-- open", "<script>open", "</p"])
def test_truncated_markup_adds_no_text(tail):
    assert Page(f"<p>kept{tail}").text(0) == "kept"


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (pages.board_extract, by_hand.board_rows),
        (pages.ranked_topics, by_hand.ranked),
        (pages.board_links, by_hand.links),
        (pages.post_extract, by_hand.page_posts),
        (pages.topic_posts, by_hand.pairs),
        (pages.topic_board_runs, expected_runs),
    ],
)
def test_extraction(result, data_dir, expected):
    assert_matches_records(result, expected(data_dir))


def test_pinned_rows_and_ads(spark):
    pinned = '<tr><td></td><td class="td-02"><a>Pinned</a></td></tr>'
    rows = [board_row(1, "Cup final", "sport 9000"), board_row("•", "Ad")]
    rows.append(board_row(2, "天气", 750))
    page_df = make_df(spark, [(1, build_board_html(pinned, *rows))], PAGES_SCHEMA)
    assert collect_rows(
        ranked_rows(page_df, url_template="/s?{title}").drop("page_id")
    ) == [
        (2, 1, "Cup final", 9000, "/s?Cup%20final"),
        (4, 2, "天气", 750, "/s?%E5%A4%A9%E6%B0%94"),
    ]
    numbered_df = parse_linked_rows(page_df).select("row_no", "title")
    assert collect_rows(numbered_df) == [(1, "Cup final"), (2, "Ad"), (3, "天气")]
    assert parse_linked_rows(page_df, top=1).isEmpty()


@pytest.mark.parametrize(
    ("read", "kind", "htmls", "reasons"),
    [
        (
            board_rows,
            "board_rows",
            [None, "<p>", build_board_html(board_row(1, "a"))],
            ["no html", "no board rows"],
        ),
        (
            ranked_rows,
            "ranked_rows",
            [
                build_board_html(board_row(1, "a").replace(tag, "<i"))
                for tag in ("<a", "<span", "<none")
            ],
            ["no title", "no heat"],
        ),
        (
            page_posts,
            "cards",
            [
                None,
                "<body>",
                build_search_results_html(
                    build_card_html(None, "full"), build_card_html("fine")
                ),
                build_search_results_html(),
            ],
            ["no html", "unknown layout", "broken card"],
        ),
    ],
)
def test_invalid_input_is_quarantined_or_raises_in_strict_mode(
    spark, tmp_path, read, kind, htmls, reasons
):
    pages_df = make_df(spark, list(enumerate(htmls)), PAGES_SCHEMA)
    quarantine = Quarantine(str(tmp_path))
    assert read(pages_df, quarantine).count() == 1
    assert_same_rows(
        quarantine.read(spark, kind).select("page_id", "error"), [*enumerate(reasons)]
    )
    with pytest.raises(InvalidInput):
        read(pages_df, Quarantine(strict=True))
    read(pages_df.filter(pages_df.page_id >= len(reasons)), Quarantine(strict=True))


def test_streaks_span_block_and_range_boundaries(spark, awkward_dir, as_if_large):
    ranked_df = ranked_rows(read_table(spark, awkward_dir, "board_pages"))
    for block_size in (1, 4):
        assert_matches_records(
            find_board_streaks(ranked_df, block_size), expected_runs(awkward_dir)
        )


@for_reports(prototype.prototype_top_topic_posts)
def test_top_topic_posts(result, data_dir):
    top_links = [
        row
        for row in by_hand.links(data_dir)
        if row["pos"] == 1 and row["title"] is not None
    ]
    assert_matches_records(result, by_hand.pairs(data_dir, top_links))


@for_reports(pages.search_page_health)
def test_search_page_health(result, data_dir):
    page_counts = {}
    for page in by_hand.searches(data_dir):
        hour = page["fetched_at"].replace(minute=0, second=0, microsecond=0)
        n_broken = page["texts"].count(None)
        n_valid = len(page["texts"]) - n_broken
        page_counts.setdefault((hour, page["layout"]), []).append(
            (1, n_valid, n_broken, int(n_valid == 0))
        )
    expected = [(*key, *map(sum, zip(*counts))) for key, counts in page_counts.items()]
    assert_same_rows(result, expected)


@for_reports(pages.crawl_coverage)
def test_crawl_coverage(result, data_dir):
    topics = by_hand.group_rows(by_hand.ranked(data_dir), "crawl_id")
    searches = by_hand.group_rows(by_hand.searches(data_dir), "crawl_id")
    expected = []
    for crawl_key in searches.keys() | {
        row[1:2] for row in read_table_rows(data_dir, "board_pages")
    }:
        topic_urls = {row["search_url"] for row in topics.get(crawl_key, [])}
        fetched_urls = [page["url"] for page in searches.get(crawl_key, [])]
        urls_with_posts = {
            page["url"]
            for page in searches.get(crawl_key, [])
            if set(page["texts"]) - {None}
        }
        n_unmatched = sum(url not in topic_urls for url in fetched_urls)
        topic_counts = map(
            len,
            (topic_urls, topic_urls & set(fetched_urls), topic_urls & urls_with_posts),
        )
        expected.append((*crawl_key, *topic_counts, n_unmatched))
    assert_same_rows(result, expected)


@for_reports(pages.board_rank_moves)
def test_rank_moves(result, data_dir):
    expected = []
    for editions in get_board_editions(data_dir):
        ranks = {}
        for edition in editions:
            worst_first = sorted(edition, key=lambda row: -row["rank"])
            prev_ranks = ranks
            ranks = {row["title"]: row["rank"] for row in worst_first}
            for title in ranks.keys() | prev_ranks.keys():
                rank = ranks.get(title)
                prev_rank = prev_ranks.get(title)
                if None in (rank, prev_rank):
                    move = "left" if rank is None else "entered"
                else:
                    move = (
                        "same"
                        if rank == prev_rank
                        else "up" if rank < prev_rank else "down"
                    )
                expected.append(
                    (
                        edition[0]["url"],
                        edition[0]["page_id"],
                        title,
                        rank,
                        prev_rank,
                        move,
                    )
                )
    assert_same_rows(result, expected)


@for_reports(loads.topic_history_upsert)
def test_topic_history(result, data_dir):
    expected = []
    for (title,), rows in by_hand.group_rows(by_hand.ranked(data_dir), "title").items():
        fetch_times = sorted(row["fetched_at"] for row in rows)
        n_crawls = len({row["crawl_id"] for row in rows})
        best_rank = min(row["rank"] for row in rows)
        last_rank = min(
            row["rank"] for row in rows if row["fetched_at"] == fetch_times[-1]
        )
        expected.append(
            (
                title,
                fetch_times[0],
                fetch_times[-1],
                n_crawls,
                best_rank,
                peak_heat(rows),
                last_rank,
            )
        )
    assert_same_rows(result, expected)


@for_reports(pages.sentiment_by_board_rank)
def test_sentiment_by_board_rank(result, data_dir):
    ranked_by_title = by_hand.group_rows(by_hand.ranked(data_dir), "title")
    scores_by_rank = {}
    for _, title, score, scored_at, _ in read_table_rows(data_dir, "scores"):
        if scored_at and score is not None and isfinite(score):
            observations = ranked_by_title.get((title or "",), [])
            age_rank_pairs = [
                ((scored_at - row["fetched_at"]).total_seconds(), row["rank"])
                for row in observations
            ]
            _, rank = min(
                (pair for pair in age_rank_pairs if 0 <= pair[0] <= 3600),
                default=(None, None),
            )
            scores_by_rank.setdefault(rank, []).append((title or "", score))
    expected = [
        (rank, len(rows), len(dict(rows)), fmean(score for _, score in rows))
        for rank, rows in scores_by_rank.items()
    ]
    assert_same_rows(result, expected)


def test_rank_is_valid_for_exactly_one_hour(spark):
    observations = [
        ("a", timestamp_at(599), 4),
        ("a", timestamp_at(599), 3),
        ("a", timestamp_at(1), 1),
    ]
    scores = [
        ("a", timestamp_at(seconds), 0.5)
        for seconds in (0.999999, 598, 599, 4199, 4199.000001)
    ]
    result = average_by_board_rank(
        make_df(
            spark, scores, "title string, scored_at timestamp, sentiment_score double"
        ),
        make_df(spark, observations, "title string, fetched_at timestamp, rank int"),
    )
    assert_same_rows(result.select("rank", "n"), [(None, 2), (1, 1), (3, 2)])


def test_rank_lookup_has_subsecond_precision(spark):
    observations = [("a", timestamp_at(0.25), 1), ("a", timestamp_at(0.5), 2)]
    scores = [
        ("a", timestamp_at(seconds), 0.5)
        for seconds in (0.2, 0.25, 0.4, 0.5, 1.9, 3600.5, 3600.6)
    ]
    result = average_by_board_rank(
        make_df(
            spark, scores, "title string, scored_at timestamp, sentiment_score double"
        ),
        make_df(spark, observations, "title string, fetched_at timestamp, rank int"),
    )
    assert_same_rows(result.select("rank", "n"), [(None, 2), (1, 2), (2, 3)])


def get_scored_pairs(data_dir):
    model = by_hand.NaiveBayesReference(data_dir)
    return [
        row | {"sentiment_score": model.score(row["text"])}
        for row in by_hand.pairs(data_dir)
    ]


@for_reports(messages.publish_topic_scores)
def test_published_messages(result, data_dir):
    expected = [
        row | {"time": f"{row['fetched_at']:%F %T}"}
        for row in get_scored_pairs(data_dir)
    ]
    assert_matches_records(result, expected)


@for_reports(pages.crawl_mood_index)
def test_crawl_mood_index(result, data_dir):
    expected = []
    for (page_id,), rows in by_hand.group_rows(
        get_scored_pairs(data_dir), "board_page_id"
    ).items():
        topics, page = by_hand.group_rows(rows, "board_pos").values(), rows[0]["topic"]
        avg_scores = [
            fmean(row["sentiment_score"] for row in posts) for posts in topics
        ]
        weights = [max(posts[0]["heat"] or 0, 0) for posts in topics]
        metrics = (
            len(avg_scores),
            len(rows),
            fmean(avg_scores),
            fmean(avg_scores, weights) if any(weights) else None,
        )
        expected.append((page_id, page["url"], page["fetched_at"], *metrics))
    assert_same_rows(result, expected)


@for_reports(stream_pages_to_leaderboard)
def test_chained_streams_emit_leaderboard_for_every_window(result, data_dir):
    windows = {}
    for row in get_scored_pairs(data_dir):
        event_time = row["fetched_at"]
        for offset in (0, 10, 20):
            start = event_time.replace(microsecond=0) - timedelta(
                seconds=event_time.second % 10 + offset
            )
            windows.setdefault((start, row["title"]), []).append(row["sentiment_score"])
    expected, positions = [], Counter()
    for start, title in sorted(
        windows, key=lambda key: (-round(fmean(windows[key]), 9), key)
    ):
        positions[start] += 1
        scores = windows[start, title]
        end = start + timedelta(seconds=30)
        expected.append(
            (start, end, title, len(scores), fmean(scores), positions[start])
        )
    assert_same_rows(result, expected)


@for_reports(prototype.prototype_topic_share)
def test_searched_topic_shares(result, data_dir):
    model = by_hand.NaiveBayesReference(
        data_dir, url=r"(https?|ftp|file)://[-A-Za-z0-9+&@#/%=~_|]"
    )

    def predict(text):
        return int(model.score(text) > 0.5 + 2.5e-10)

    correct_by_label = [[], []]
    for _, label, content in by_hand.examples(data_dir, "test"):
        correct_by_label[label].append(predict(content) == label)
    accuracy_metrics = (
        fmean(correct_by_label[0] + correct_by_label[1]),
        fmean(map(fmean, correct_by_label)),
    )
    expected = [
        (
            url,
            len(posts),
            fmean(predict(post["text"]) for post in posts),
            *accuracy_metrics,
        )
        for (url,), posts in by_hand.group_rows(
            by_hand.page_posts(data_dir), "url"
        ).items()
    ]
    assert_same_rows(result, expected)
