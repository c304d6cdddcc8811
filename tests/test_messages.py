"""Test score message encoding, decoding and transport. The corrupt values are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import TITLES, encode_legacy_message
from tests.support import (
    assert_same_rows,
    timestamp_at,
    for_reports,
    evaluate,
    make_df,
    collect_rows,
    read_table_rows,
    write_parquet_file,
)
from trendmood.functions.times import format_time, parse_time
from trendmood.operators.messages import Publisher, decode, encode
from trendmood.plans import inputs, messages
from trendmood.sources.quarantine import InvalidInput, Quarantine
from trendmood.sources.records import RecordFolder, Subscription
from trendmood.sources.tables import table_path

SCORED_SCHEMA = "id int, title string, sentiment_score double, sent_at timestamp"
NOT_AN_OBJECT_RESULT = (None, None, "not a JSON object")
INVALID_SCORE_RESULT = (None, None, "score is not a finite number")
DECODING_CASES = [
    (encode_legacy_message("A", 0.25), ("A", 0.25, None)),
    (b' {"title":"A","sentiment_score":0.25}\n', ("A", 0.25, None)),
    (b'{"title":"A"}', ("A", 0.5, None)),
    (b'{"sentiment_score":1}', ("", 1.0, None)),
    (encode_legacy_message(None, "-7E-1"), ("", -0.7, None)),
    (encode_legacy_message(7, " .5 "), ("7", 0.5, None)),
    (
        encode_legacy_message({"b": [1, "é"], "a": True}),
        ('{"b":[1,"é"],"a":true}', 0.5, None),
    ),
    (
        b'{"title":"a","sentiment_score":null,"title":"b","sentiment_score":2}',
        ("b", 2.0, None),
    ),
    (b'{"Title":"a","inner":{"title":"b","sentiment_score":null}}', ("", 0.5, None)),
    *[
        (value.encode(), (title, 0.5, None))
        for title in (
            "12345678.5",
            "0.0001",
            "1e999",
            "-1.50",
            '[0.0001,{"2\\"":"3.0"},4]',
        )
        for single_encoded in [f'{{"title": 1.0, "title": {title}}}']
        for value in (single_encoded, json.dumps(single_encoded))
    ],
    (encode_legacy_message('[1.0E-4, "2"]'), ('[1.0E-4, "2"]', 0.5, None)),
    (b'{"title":"x","sentiment_score":0.9},"end of text"] junk', NOT_AN_OBJECT_RESULT),
    (
        json.dumps('{"title":"x"},{"end of text":""}] junk').encode(),
        NOT_AN_OBJECT_RESULT,
    ),
    (b'{"sentiment_score":1,"sentiment_score":null}', INVALID_SCORE_RESULT),
    (b'{"sentiment_score":1e999}', INVALID_SCORE_RESULT),
    *[
        (encode_legacy_message(score=score), INVALID_SCORE_RESULT)
        for score in ("", "NaN", "inf", "1d", "0x1")
    ],
    *[
        (encode_legacy_message(score=score), INVALID_SCORE_RESULT)
        for score in (None, True, [1])
    ],
    *[
        (value, NOT_AN_OBJECT_RESULT)
        for value in (b"", b"null", b"[{}]", b'"[]"', b'""', b"{'a':1}")
    ],
    *[
        (value, NOT_AN_OBJECT_RESULT)
        for value in (b'{"a":1', b"{} x", b"{}]", b"{},{}")
    ],
    *[(value, NOT_AN_OBJECT_RESULT) for value in (b'"{}]"', b'"{},{}"')],
    (json.dumps(encode_legacy_message().decode()).encode(), NOT_AN_OBJECT_RESULT),
    (b'{"title":"\xff"}', (None, None, "not UTF-8")),
    (None, (None, None, "no value")),
]


def records(spark, values):
    rows = [
        (offset, "t", 0, b"key", value, timestamp_at(0))
        for offset, value in enumerate(values)
    ]
    return make_df(spark, rows, "score_records")


def test_decode_handles_valid_and_malformed_values(spark):
    values, expected = zip(*DECODING_CASES)
    decoded_df = decode(records(spark, values)).orderBy("record_offset")
    assert collect_rows(decoded_df.select("title", "sentiment_score", "error")) == list(
        expected
    )


def test_invalid_records_are_quarantined_with_raw_bytes(spark, tmp_path):
    decoded_df = decode(records(spark, [encode_legacy_message(), b"\xff"]))
    quarantine = Quarantine(str(tmp_path)).for_load("only")
    for _ in range(2):
        assert quarantine.screen(decoded_df, "records").count() == 1
    quarantined_df = quarantine.read(spark, "records").select(
        "record_key", "record_value", "error"
    )
    assert collect_rows(quarantined_df) == [(b"key", b"\xff", "not UTF-8")]
    with pytest.raises(InvalidInput, match="not UTF-8"):
        Quarantine(strict=True).screen(decoded_df, "records")


@pytest.mark.parametrize("twice", [False, True])
def test_encode_decode_round_trip(spark, twice):
    titles = [*TITLES, "[x]", "\x00\u2028", '{"title":1}', "null"]
    scores = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2e-3, 1.0]
    rows = [
        (n, title, scores[n % 5], timestamp_at(9000.9) if n else None)
        for n, title in enumerate(titles)
    ]
    decoded_df = decode(encode(make_df(spark, rows, SCORED_SCHEMA), "sent_at", twice))
    expected = [
        (n, title or "", score, time and f"{time:%F %T}")
        for n, title, score, time in rows
    ]
    assert (
        sorted(
            collect_rows(decoded_df.select("id", "title", "sentiment_score", "time"))
        )
        == expected
    )


def test_encode_accepts_custom_key_expression(spark):
    encoded_df = encode(
        make_df(spark, [(1, "a", 0.5, timestamp_at(0))], SCORED_SCHEMA),
        "sent_at",
        key=F.lit("same"),
    )
    assert collect_rows(encoded_df.select("record_key")) == [(b'"same"',)]


@for_reports(messages.encode_messages)
def test_encode_messages_serializes_valid_scores(result, data_dir):
    rows = collect_rows(result)
    expected = [
        (event_id, title or "", f"{scored_at:%F %T}", score)
        for event_id, title, score, scored_at, _ in read_table_rows(data_dir, "scores")
        if scored_at and score is not None and math.isfinite(score)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for _, title, time, score, key, single_encoded, double_encoded in rows:
        assert json.loads(single_encoded) == {
            "title": title,
            "time": time,
            "sentiment_score": score,
        }
        assert (json.loads(key), json.loads(double_encoded)) == (title, single_encoded)


def test_timestamp_formatting_and_strict_parsing(spark):
    formatted = evaluate(
        spark,
        format_time,
        [timestamp_at(9000.999999), timestamp_at(-2e9 - 0.5), None],
        "timestamp",
    )
    assert formatted == ["2024-03-10 02:30:00", "1960-10-23 20:26:39", None]
    texts = [
        "2024-03-10 08:00:01",
        "2024-03-10 24:00:00",
        "2023-02-29 00:00:00",
        "2024-03-10",
    ]
    parsed = evaluate(spark, lambda text: parse_time(text, "+08:00"), texts)
    assert parsed == [timestamp_at(1), None, None, None]


def test_unknown_subscription_type_is_rejected():
    with pytest.raises(ValueError, match="subscription type"):
        Subscription("follow", "mood_live")


def test_record_folder_loads_are_idempotent_with_unique_offsets(spark, tmp_path):
    folder = RecordFolder(str(tmp_path))
    scores_df = make_df(spark, [(n, "a", 0.5, None) for n in range(20)], SCORED_SCHEMA)
    for load_id in ("first", "second", "first"):
        Publisher(folder).send(scores_df, "sent_at", load_id)
    offsets = collect_rows(
        folder.read(spark).dropna().select("topic", "partition_no", "record_offset")
    )
    assert len(offsets) == len(set(offsets)) == 40


def test_producer_rerun_publishes_only_missing_messages(spark, tmp_path, awkward_dir):
    write_parquet_file(
        tmp_path / "half",
        "search_pages",
        read_table_rows(awkward_dir, "search_pages")[::2],
    )
    boards_path, searches_path = (
        table_path(awkward_dir, name) for name in ("board_pages", "search_pages")
    )
    folder = RecordFolder(str(tmp_path / "log"))
    model_path = inputs.fit_and_save_model(spark, awkward_dir)
    # Simulate uncommitted output from a run that was killed mid-write.
    uncommitted_rows = [(0, "t", 0, None, encode_legacy_message(), timestamp_at(0))]
    write_parquet_file(
        tmp_path / "log/_pending-0/part", "score_records", uncommitted_rows
    )
    publisher = Publisher(folder, twice=True)
    for pages_path in (str(tmp_path / "half"), searches_path, searches_path):
        messages.publish_page_scores(
            spark, boards_path, pages_path, model_path, publisher
        )
    published_df = messages.read_messages(spark, folder, messages.PAGE_ORIGIN)
    assert_same_rows(published_df, messages.publish_topic_scores(spark, awkward_dir))


def test_rerun_skips_parsing_fully_published_search_pages(
    spark, tmp_path, awkward_dir, monkeypatch
):
    searches_path = table_path(awkward_dir, "search_pages")
    boards_path = tmp_path / "boards"
    folder = RecordFolder(str(tmp_path / "log"))
    model_path = inputs.fit_and_save_model(spark, awkward_dir)
    parsed_page_ids = []
    original_page_posts = messages.page_posts

    def page_posts_spy(pages, quarantine):
        parsed_page_ids.append(
            {page_id for (page_id,) in collect_rows(pages.select("page_id"))}
        )
        return original_page_posts(pages, quarantine)

    def run_producer():
        messages.publish_page_scores(
            spark, str(boards_path), searches_path, model_path, Publisher(folder)
        )
        return [
            page_id
            for (page_id,) in collect_rows(
                folder.read(spark, messages.PAGE_ORIGIN).select("page_id")
            )
        ]

    monkeypatch.setattr(messages, "page_posts", page_posts_spy)
    board_rows = read_table_rows(awkward_dir, "board_pages")
    write_parquet_file(boards_path / "first", "board_pages", board_rows)
    published_page_ids = run_producer()
    assert published_page_ids and sorted(run_producer()) == sorted(published_page_ids)
    assert parsed_page_ids[1] == parsed_page_ids[0] - set(published_page_ids)

    # Late-arriving board pages add new topics to search pages that were already published.
    write_parquet_file(
        boards_path / "late",
        "board_pages",
        [(page_id + 10**6, *rest) for page_id, *rest in board_rows],
    )
    assert sorted(run_producer()) == sorted(published_page_ids * 2)
