"""Small edge-case input tables. All content, including malformed records, is synthetic."""

from __future__ import annotations

import json
import math
import random
import re
from html import escape
from urllib.parse import quote

from tests.support import timestamp_at

TEXTS = [
    None,
    "",
    " \u3000\n",
    "今天天气好 Good GOOD day",
    "今天天气好 Good GOOD day",
    "天气ok été a1,好 x² 1a a_b",
    "a http://t.co/x1 b https://t.co/?a=1&b=2好 ftp://x htt://ab file://",
    "好@小明:真棒",
    "hi @bob ok @end\n",
    "@first\nsecond @ x @\r",
    "x{%loc%}y{#tag#}z{#odd%}w #bare# {%%} {%a\nb%}",
    "【快讯】好【图】【】坏\u200b差",
    "Nine men\r\nran\u2028@a\u2028b c\x85d",
    "𠀀𠀁天𝐀b 1𝐀b 😀坏😭 e\u0301t ＡＢ Ж",
    "[笑] [LOL] [lol][a_1] [] [a b] [[哭]]",
    "bad bad film 坏 差 的 的 the The",
    "研究生命起源 天天天 好不好",
    "坏差 " * 3000,
    "good 好" * 3000,
    "unseen 龘",
]
TITLES = [
    "天气",
    "天气",
    "天气",
    "a",
    "A",
    "a ",
    "",
    None,
    '007,"x"\\\n',
    "\r \r\n𠀀",
    "\uff5e",
]


def corpus_lines() -> list[tuple]:
    rng = random.Random(1)
    words = {
        1: "好 棒 good day 今天 天气 的 [笑] 生命",
        0: "坏 差 bad film 今天 不好 的 [哭] 研究",
    }
    lines = ["", "id,label,content", "1,1", "2,x,a", "3,2,a", "4,1.0,a"]
    lines += ["5,+1,a", "6,,a", "7，1，a"]
    lines += [
        ",1,",
        "8, 0\t,",
        "9,\u30001,a",
        '10,0,slow, "cold", late',
        "11,0,same",
        "11,1,same",
    ]
    contents = (re.sub("[\r\n]", "\t", text[:60]) for text in TEXTS[1:-1])
    lines += [f"12,{index % 2},{content}" for index, content in enumerate(contents)]
    for index in range(70):
        label = int(rng.random() < 0.6)
        pool = words[label].split() * 2 + words[1 - label].split()
        lines.append(
            f"{index},{label}," + " ".join(rng.choices(pool, k=rng.randint(0, 6)))
        )
    rows = [("train", line) for line in lines] + [("test", line) for line in lines[:55]]
    rows += [("Train", "1,1,other corpus 好"), ("test", "1,1,novel 新")]
    return [(3 * index - 40, *row) for index, row in enumerate(rows)]


def stopword_lines() -> list[tuple]:
    return list(
        enumerate(
            ["的", " 的\t", "", "\u3000", "the", "DAY", "今天", "a b", "不好\xa0"]
        )
    )


def lexicon() -> list[tuple]:
    return [
        *[("今天", 50), ("今天", 50), ("天气", 80), ("天天", 20), ("天", 30)],
        *[("好", 90), ("不好", 9)],
        *[
            ("研究", 40),
            ("研究生", 5),
            ("生命", 40),
            ("起源", 10),
            ("𠀀𠀁", 3),
            ("good", 7),
        ],
        *[("坏差", None), ("真棒", 0), ("天气好", -4), ("", 2)],
        *[("天气ok", 6), ("今天天气好极了", 1)],
    ]


def posts() -> list[tuple]:
    rng = random.Random(2)
    times = [
        None,
        0,
        3599.999999,
        3600,
        9000,
        86400,
        90_000,
        90_010,
        90_029.5,
        90_030,
        90_031.2,
    ]
    return [
        (
            index - 3,
            rng.choice(TITLES),
            TEXTS[index % len(TEXTS)],
            timestamp_at(rng.choice(times)),
        )
        for index in range(90)
    ]


def scores() -> list[tuple]:
    rng = random.Random(3)
    values = [
        None,
        math.nan,
        math.inf,
        -0.25,
        1.5,
        0.0,
        0.0,
        0.1,
        0.1,
        0.3,
        0.3,
        0.5,
        0.9,
    ]
    base_times = [0, 600, 7200, 21_580, 25_200, 86_380]
    rows = []
    for event_id in range(700):
        event_time = rng.choice(base_times) + rng.choice(
            [0, 10, 19.999999, 20, 30, 90, 150.000001]
        )
        arrival_time = event_time + rng.choice([0, 0, 0, 0.5, 30, 100, 20_000])
        scored_at = None if event_id % 40 == 0 else timestamp_at(event_time)
        title = rng.choice(TITLES)
        score = rng.choice(values)
        rows.append((event_id, title, score, scored_at, timestamp_at(arrival_time)))
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def encode_legacy_message(title="t", score=0.5, **extra_fields) -> bytes:
    """Serialize a message value in the legacy producer's format: double-encoded JSON."""
    return json.dumps(
        json.dumps({"title": title, "sentiment_score": score, **extra_fields})
    ).encode()


def score_records() -> list[tuple]:
    rng = random.Random(4)
    values = [
        None,
        b"",
        b"\xff\xfe",
        b"17",
        b'"ok"',
        b'"[1]"',
        b'"{\\"title',
        b"{}",
        b'"{}"',
    ]
    values += [
        encode_legacy_message(score=score)
        for score in (None, "NaN", " 4e-1 ", "0,7", [1], True, 2)
    ]
    values += [
        encode_legacy_message(title, rng.random()) for title in [*TITLES, 7, [1, "a"]]
    ]
    times = ["2024-03-10 08:00:05", "2024-03-10 02:30:00"]
    times += ["2024-02-30 00:00:00", "2024-3-10 8:0:5", 5]
    values += [encode_legacy_message(time=time) for time in times]
    topics = ["mood_live", "mood_live", "mood_regional", "trial_mood_live", "Mood_live"]
    seconds = [0, 9.999999, 10, 21_599, 86_390, 86_400, 86_415, 86_421]
    rows = [
        (
            index,
            rng.choice(topics),
            index % 3,
            None,
            value,
            timestamp_at(rng.choice(seconds)),
        )
        for index, value in enumerate(values * 4)
    ]
    return [
        *rows,
        *rng.choices(rows, k=20),
        (999, "mood_live", 0, b"k", b"cut", timestamp_at(86_433)),
    ]


def build_search_url(title: str) -> str:
    return f"https://s.trend.example/search?q=%23{quote(title, safe='')}%23&Refer=top"


def board_row(rank, title: str, heat="5") -> str:
    cell = f'<a href="/t?a=1&amp;b">{escape(title)}</a><span>{heat}</span>'
    return f'<tr><td class="c ranktop">{rank}</td><td class="td-02">{cell}</td></tr>'


def build_board_html(*rows: str) -> str:
    return f'<div id="pl_top_realtimehot"><table><tbody>{"".join(rows)}</tbody></table></div>'


def build_card_html(short_text: str | None, full_text: str | None = None) -> str:
    paragraphs = "".join(
        f'<p class="txt" node-type="feed_list_content{suffix}">{text}</p>'
        for suffix, text in (("", short_text), ("_full", full_text))
        if text is not None
    )
    return (
        '<div class="card-wrap" action-type="feed_list_item"><div class="card">'
        f'<div class="card-feed"><div class="content">{paragraphs}</div></div></div></div>'
    )


def build_search_results_html(*cards: str, layout: str = "service") -> str:
    containers = {
        "service": '<div class="woo-box-flex"><div class="x woo-box-flex" id="pl_feed_main">'
        '<div class="main-full">',
        "notebook": '<div class="m-wrap"><div class="m-con-l">',
    }
    return f'<html><body><div class="m-main">{containers[layout]}{"".join(cards)}</body></html>'


PAGE_TITLES = ["天气", "a b", "a b ", "A&B+%#/~*\\<😀", "", "007"]


def board_pages() -> list[tuple]:
    rng = random.Random(5)
    edge_case_rows = [
        '<tr><td class="ranktop-pin"></td><td class="td-02"><a>pinned</a></td></tr>',
        board_row("•", "advert"),
        board_row("\u3000+7\n", "天气", "film 9000000000"),
        board_row(-2147483648, "a b", "12 "),
        board_row(2147483648, "too large"),
        board_row("１", "wide digit"),
        board_row(8, "007", ""),
        '<tr><td class="ranktop">9</td><td class="td-02"><span>1</span></td></tr>',
        '<tr><td class="ranktop">10</td><td class="td-02"><a>no heat</a></td></tr>',
        "<TR><TD CLASS=ranktop>11</TD>"
        + "<TD class='td-02'><b><a>天<i>气</i></a></b><span>0</span></TR>",
        f"<!-- {board_row(12, 'comment')} --><script>'{board_row(13, 'script')}'</script>",
        '<tr><td class="ranktop">14<td class="td-02"><a>open cell</a><span>3</span>',
    ]
    pages = [
        None,
        "",
        "<p>sign in",
        build_board_html(),
        build_board_html(*edge_case_rows),
        build_board_html(*edge_case_rows[2:])[:-40],
    ]
    pages.append(
        build_board_html(board_row(1, "天气")).replace("pl_top", "x")
        + build_board_html(board_row(2, "天气"))
    )
    for _ in range(17):
        titles = rng.choices(PAGE_TITLES, k=4)
        heats = rng.choices(["5", "tv 70", "hot", "-3"], k=4)
        pages.append(build_board_html(*map(board_row, range(1, 5), titles, heats)))
    return [
        (
            index,
            index // 2 * 200 - 600,
            f"board-{index % 3 // 2}",
            html,
            timestamp_at(seconds),
        )
        for index, html in enumerate(pages)
        for seconds in [rng.choice([0, 10, 600, 3600, 3610, 21_600, 86_400])]
    ]


def search_pages() -> list[tuple]:
    rng = random.Random(6)
    cards = [build_card_html(escape(text)) for text in TEXTS[1:]]
    cards += [build_card_html("short", ""), build_card_html(None, "only full")]
    cards += [build_card_html("s", " Great <a>game</a> &amp;<br> ")]
    cards += [
        build_card_html("&nbsp;a<!-- c -->&#x597D;&lt;\u200b"),
        build_card_html("promoted").replace("_item", "_ad"),
    ]
    cards += [
        build_card_html("outer")[: -len("</div>")]
        + build_card_html("quoted")
        + "</div>"
    ]
    pages = [
        None,
        "",
        "<body>sign in",
        build_search_results_html(),
        build_card_html("no container"),
    ]
    pages.append(
        build_search_results_html(build_card_html("whole"), build_card_html("cut off"))[
            : -len("</p>") - 38
        ]
    )
    pages.append(build_search_results_html(*cards))
    for _ in range(60):
        layout = rng.choice(["service", "notebook"])
        pages.append(
            build_search_results_html(
                *rng.choices(cards, k=rng.randint(0, 3)), layout=layout
            )
        )
    fetch_seconds = [0, 5.5, 10, 3600, 86_400]
    return [
        (
            index,
            crawl_id,
            build_search_url(title),
            html,
            timestamp_at(rng.choice(fetch_seconds)),
        )
        for index, html in enumerate(pages)
        for crawl_id, title in [
            (rng.randint(0, 13) * 200 - 600, rng.choice(PAGE_TITLES))
        ]
    ]


def snapshot_files() -> list[tuple]:
    header = ",window,title,avg(sentiment_score)"
    records = [
        *[
            '0,"w, x",plain,0.125',
            '1,w,"a ""b"", c\nd\r\n",0.165',
            "2,w,,0.285",
            "3,w, NA ,1e-05",
        ],
        *[
            "4,w,007,0.5",
            "5,w,007,.5",
            '6,w,back\\,"0.997"',
            '7,w,5" disk,-0.001',
            "",
            '8,w,"",2.',
        ],
        *["9,w,t,inf", "10,w,t,", "11,w,t,0x1", "12,w,t,1e999"],
        *["13,w,t,1d", "14,w,t,0.5,more", " "],
        *["15,w,\uff5e,0.0", "16,w,𠀀,-0.0", "17,w,big,12345.675"],
    ]
    texts = [None, "", header, header + "\n", "\n\n" + header + "\n0,w,t,0.615"]
    texts += [
        line_end.join([header, *records]) + line_end for line_end in ("\n", "\r\n")
    ]
    truncated_records = ('1,"w, x\n2,w,t,0.5\n', '1,w,t,"0.5', "1,w")
    texts += [f"{header}\n0,w,t,0.5\n{record}" for record in truncated_records]
    return [(index, timestamp_at(index), text) for index, text in enumerate(texts)]


TABLES = {
    build_rows.__name__: build_rows
    for build_rows in (
        *(corpus_lines, stopword_lines, lexicon, board_pages, search_pages),
        *(posts, scores, score_records, snapshot_files),
    )
}
