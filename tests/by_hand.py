"""Naive reference implementations of jobs not expressible in SQL, independent of library code."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np
import regex

from tests.awkward_tables import build_search_url
from tests.support import read_table_rows


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth
            for depth, element in enumerate(self.open)
            if depth and element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def text_of(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())


def _find_all(element, tag=None, css_class=None, attributes=()) -> list[Element]:
    return [
        node
        for node in ([] if element is None else element.iter(tag))
        if node is not element
        and (css_class is None or css_class in node.get("class", "").split())
        and all(node.get(name) == value for name, value in dict(attributes).items())
    ]


def _find_first(*args) -> Element | None:
    return next(iter(_find_all(*args)), None)


def _parse_integer(text: str | None, bits: int) -> int | None:
    if text is None or not regex.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def _iter_pages(data_dir: str, table: str):
    for page_id, crawl_id, url, html, fetched_at in read_table_rows(data_dir, table):
        yield html, {
            "page_id": page_id,
            "crawl_id": crawl_id,
            "url": url,
            "fetched_at": fetched_at,
        }


@cache
def board_rows(data_dir: str) -> list[dict]:
    records = []
    for html, page in _iter_pages(data_dir, "board_pages"):
        for pos, row in enumerate(
            dict.fromkeys(parse_html(html).findall(".//tbody//tr")), 1
        ):
            cells = _find_all(row, None, "td-02")
            title, heat = (
                text_of(
                    next(
                        (node for cell in cells for node in _find_all(cell, tag)), None
                    )
                )
                for tag in ("a", "span")
            )
            rank = text_of(_find_first(row, None, "ranktop"))
            records.append(
                page
                | {"pos": pos, "rank_text": rank, "title": title, "heat_text": heat}
            )
    return records


def ranked(data_dir: str) -> list[dict]:
    return [
        row
        | {
            "rank": _parse_integer(row["rank_text"], 32),
            "heat": _parse_integer(row["heat_text"].rpartition(" ")[2], 64),
            "search_url": build_search_url(row["title"]),
        }
        for row in board_rows(data_dir)
        if None
        not in (_parse_integer(row["rank_text"], 32), row["title"], row["heat_text"])
    ]


def links(data_dir: str) -> list[dict]:
    records = []
    for html, page in _iter_pages(data_dir, "board_pages"):
        board = _find_first(parse_html(html), None, None, {"id": "pl_top_realtimehot"})
        row_no = 0
        for pos, row in enumerate(
            [] if board is None else board.findall("table/tbody/tr"), 1
        ):
            link = row.find("td[2]/a")
            heat = text_of(row.find("td[2]/span"))
            if heat:
                row_no += 1
                href = None if link is None else link.get("href")
                values = {"title": text_of(link), "heat_text": heat, "href": href}
                records.append(page | {"pos": pos, "row_no": row_no} | values)
    return records


def _extract_card_text(card: Element) -> str | None:
    for css_class in ("card", "card-feed", "content"):
        card = _find_first(card, "div", css_class)
    short_text, full_text = (
        text_of(
            _find_first(card, "p", "txt", {"node-type": "feed_list_content" + suffix})
        )
        for suffix in ("", "_full")
    )
    return (
        None
        if short_text is None
        else (short_text if full_text is None else full_text).strip()
    )


@cache
def searches(data_dir: str) -> list[dict]:
    """Return each search page with its `layout` and card `texts` (None for a malformed card)."""
    layout_paths = {
        "service": ["m-main", "woo-box-flex", "woo-box-flex#pl_feed_main", "main-full"],
        "notebook": ["m-main", "m-wrap", "m-con-l"],
    }
    pages = []
    for html, page in _iter_pages(data_dir, "search_pages"):
        page |= {"layout": "failed" if html is None else "unknown", "texts": []}
        body = _find_first(parse_html(html), "body")
        for layout, path in reversed(layout_paths.items()):
            element = body
            for css_class, _, element_id in (
                selector.partition("#") for selector in path
            ):
                attributes = {"id": element_id} if element_id else {}
                element = _find_first(element, "div", css_class, attributes)
            if element is not None:
                cards = _find_all(
                    element, "div", "card-wrap", {"action-type": "feed_list_item"}
                )
                page |= {
                    "layout": layout,
                    "texts": [_extract_card_text(card) for card in cards],
                }
        pages.append(page)
    return pages


def page_posts(data_dir: str) -> list[dict]:
    return [
        page | {"pos": pos, "text": text}
        for page in searches(data_dir)
        for pos, text in enumerate(page["texts"], 1)
        if text is not None
    ]


def group_rows(rows: list[dict], *key_cols: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_cols), []).append(row)
    return groups


def pairs(data_dir: str, topics: list[dict] | None = None) -> list[dict]:
    posts_by_key = group_rows(page_posts(data_dir), "crawl_id", "url")
    return [
        topic
        | {"board_page_id": topic["page_id"], "board_pos": topic["pos"], "topic": topic}
        | post
        for topic in (ranked(data_dir) if topics is None else topics)
        for post in posts_by_key.get(
            (topic["crawl_id"], build_search_url(topic["title"])), []
        )
    ]


def remove_noise(text: str | None, url=r"(https?|ftp|file)://[!-~]+") -> str:
    text = text or ""
    for pattern in (url, r"@.+?( |$)", r"\{%.+?%\}", r"\{#.+?#\}", "【.+?】"):
        text = regex.sub(pattern, " ", text)
    return text


def tokenize_text(text: str, split_run=list) -> list[str]:
    words = []
    for han, non_han in regex.findall(
        r"(\p{Han}+)|((?:(?!\p{Han})[\p{L}\p{N}])+)", text
    ):
        words += split_run(han) if han else [non_han]
    return words


def tokens(text: str | None, split_run=list, **rules) -> list[str]:
    return list(
        filter(str.isalpha, tokenize_text(remove_noise(text, **rules), split_run))
    )


def spaced_tokens(text: str | None) -> list[str]:
    return regex.findall(r"\[?[\p{L}\p{N}_]+\]?", remove_noise(text))


def character_pairs(run: str) -> list[str]:
    return [left + right for left, right in zip(run, run[1:])] or [run]


def longest_match(lexicon: list[tuple]):
    words = {word for word, _ in lexicon}
    max_len = max(map(len, words), default=1)

    def split(run: str) -> list[str]:
        segments = []
        while run:
            segments.append(
                next(
                    (run[:n] for n in range(max_len, 0, -1) if run[:n] in words), run[0]
                )
            )
            run = run[len(segments[-1]) :]
        return segments

    return split


def best_path(lexicon: list[tuple]):
    """Build a maximum-probability segmenter. Exact fractions keep rounding from affecting ties."""
    weights = Counter()
    for word, freq in lexicon:
        if freq is not None and freq > 0:
            weights[word] += freq
    total = weights.total() or 1
    max_len = max(map(len, weights), default=1)

    def split(run: str) -> list[str]:
        best = {len(run): (Fraction(1), 0, [])}
        for start in reversed(range(len(run))):
            best[start] = max(
                (
                    Fraction(weights[segment] or 1, total) * best[end][0],
                    end,
                    [segment, *best[end][2]],
                )
                for end in range(start + 1, min(start + max_len, len(run)) + 1)
                for segment in [run[start:end]]
                if segment in weights or len(segment) == 1
            )
        return best[0][2]

    return split


def examples(data_dir: str, corpus: str) -> list[tuple]:
    """Return the id, label and content of each valid line in the corpus."""
    lines = (
        row for row in read_table_rows(data_dir, "corpus_lines") if row[1] == corpus
    )
    matches = (
        (row[0], regex.fullmatch(r"(?s)[^,]*,\s*([01])\s*,(.*)", row[2]))
        for row in lines
    )
    return [(line_id, int(match[1]), match[2]) for line_id, match in matches if match]


def make_term_extractor(data_dir: str, split=tokens, **options):
    stopwords = {
        line.strip() for _, line in read_table_rows(data_dir, "stopword_lines")
    }
    return lambda text: [
        t for t in map(str.lower, split(text, **options)) if t not in stopwords
    ]


class NaiveBayesReference:
    def __init__(self, data_dir: str, corpora=("train",), **options):
        self.terms = make_term_extractor(data_dir, **options)
        doc_counts = Counter()
        term_counts = [Counter(), Counter()]
        for _, label, content in (
            row for name in corpora for row in examples(data_dir, name)
        ):
            doc_counts[label] += 1
            term_counts[label].update(self.terms(content))
        vocabulary = term_counts[0].keys() | term_counts[1].keys()
        totals = [counts.total() + len(vocabulary) for counts in term_counts]
        self.prior = math.log(doc_counts[1] / doc_counts[0])
        self.weights = {
            term: math.log(
                (term_counts[1][term] + 1)
                * totals[0]
                / (term_counts[0][term] + 1)
                / totals[1]
            )
            for term in vocabulary
        }

    def known(self, text: str | None) -> list[str]:
        return [term for term in self.terms(text) if term in self.weights]

    def score(self, text: str | None) -> float:
        log_odds = self.prior + math.fsum(
            self.weights[term] for term in self.known(text)
        )
        return 1 / (1 + math.exp(min(-log_odds, 700)))


def compute_logistic_scores(data_dir: str, l2: float = 0.005) -> dict[int, float]:
    """Fit logistic regression to convergence with Newton's method; return test probabilities."""
    extract_terms = make_term_extractor(data_dir)
    train = examples(data_dir, "train")
    test = examples(data_dir, "test")
    vocabulary = {t for _, _, content in train for t in extract_terms(content)}
    term_index = {term: index for index, term in enumerate(sorted(vocabulary), 1)}

    def vectorize(lines: list[tuple]) -> np.ndarray:
        matrix = np.zeros((len(lines), len(term_index) + 1))
        for row, (_, _, content) in zip(matrix, lines):
            row[
                [
                    0,
                    *(
                        term_index[term]
                        for term in extract_terms(content)
                        if term in term_index
                    ),
                ]
            ] = 1
        return matrix

    features = vectorize(train)
    labels = np.array([label for _, label, _ in train])
    penalty = np.array([0] + [2 * l2] * len(term_index))
    weights = np.zeros(len(penalty))
    for _ in range(8):
        scores = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (scores - labels) / len(train) + penalty * weights
        hessian = (features.T * (scores * (1 - scores))) @ features / len(
            train
        ) + np.diag(penalty)
        weights -= np.linalg.solve(hessian, gradient)
    assert np.linalg.norm(gradient) < 1e-9
    return dict(
        zip((line[0] for line in test), 1 / (1 + np.exp(-vectorize(test) @ weights)))
    )


def parse_csv_records(text: str) -> list[list[str] | None]:
    """Parse CSV character by character into field lists; a record with an unclosed quote is None."""
    records = []
    fields = [""]
    state = "blank"
    remaining = list(reversed(text))
    while remaining:
        char = remaining.pop()
        if state == "quoted":
            if char == '"' and remaining[-1:] != ['"']:
                state = "plain"
            else:
                fields[-1] += remaining.pop() if char == '"' else char
        elif char == "\n":
            records += [] if state == "blank" else [fields]
            fields, state = [""], "blank"
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            state = "quoted"
        elif char != "\r" or remaining[-1:] != ["\n"]:
            fields[-1] += char
            state = "plain"
    return records + {"blank": [], "quoted": [None]}.get(state, [fields])


def read_snapshot_rows(data_dir: str) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "row_no": row_no,
            "written_at": written_at,
            "title": fields[2],
            "avg_score": float(fields[3]),
        }
        for file_id, written_at, text in read_table_rows(data_dir, "snapshot_files")
        for row_no, fields in enumerate(parse_csv_records(text or ""))
        if row_no and fields and len(fields) == 4
        if regex.fullmatch(r"[-+]?[0-9.]+(e[-+]?[0-9]+)?", fields[3])
        if float(fields[3]) < math.inf
    ]
