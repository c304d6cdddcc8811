"""Tests for CSV snapshots and chart series."""

import csv
import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from tests.awkward_tables import TITLES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    for_reports,
    evaluate,
    make_df,
    collect_rows,
    run_duckdb_query,
)
from trendmood.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    is_closed,
    unquote,
)
from trendmood.functions.numbers import format_score
from trendmood.operators.charts import build_window_charts
from trendmood.plans import snapshots, trends_sql
from trendmood.sources.outputs import OutputFolder, read_result
from trendmood.sources.quarantine import Quarantine
from trendmood.sources.snapshots import read_snapshot, write_snapshot

AVERAGES_SCHEMA = (
    "window_start timestamp, window_end timestamp, title string, avg_score double"
)


@for_reports(snapshots.snapshot_scan)
def test_scan(result, data_dir):
    expected = [tuple(row.values()) for row in by_hand.read_snapshot_rows(data_dir)]
    assert_same_rows(result, expected)


@for_reports(snapshots.snapshot_chart_series)
def test_chart_series(result, data_dir):
    sorted_rows = sorted(
        by_hand.read_snapshot_rows(data_dir),
        key=lambda r: (-r["avg_score"], r["title"]),
    )
    expected = [
        (file_id, position, row["title"], str(round(row["avg_score"], 2)))
        for (file_id,), rows in by_hand.group_rows(sorted_rows, "file_id").items()
        for position, row in enumerate(rows, 1)
    ]
    assert_same_rows(result, expected)


@settings(max_examples=5, deadline=None)
@given(st.randoms(use_true_random=True))
def test_csv_parsing_matches_reference_on_random_text(spark, rng):
    def parse_record(record):
        fields = split_csv_fields(record)
        return F.when(F.forall(fields, is_closed), F.transform(fields, unquote))

    texts = [
        "".join(rng.choices('a,,""\n\r\\ 𠀀', k=rng.randint(0, 16))) for _ in range(400)
    ]
    texts += ['"' + 'a""\n' * 50_000 + '"', "a," * 50_000]
    parsed = evaluate(
        spark, lambda text: F.transform(split_csv_records(text), parse_record), texts
    )
    assert parsed == [by_hand.parse_csv_records(text) for text in texts]


def test_score_labels_match_python_rounding(spark):
    scores = [step / 10_000 for step in range(-100, 10_001)]
    assert evaluate(spark, format_score, scores, "double") == [
        str(round(s, 2)) for s in scores
    ]


@for_reports(snapshots.window_chart_series)
def test_window_chart_series(result, data_dir):
    charts = {}
    _, ranked = run_duckdb_query(
        data_dir, f"FROM ({trends_sql.WINDOW_LEADERBOARDS}) ORDER BY position"
    )
    for start, end, title, _, average, *_ in ranked:
        charts.setdefault((start, end, 1), []).append((title, average))
    rows = collect_rows(result)
    assert sorted(row[:3] for row in rows) == sorted(charts)
    for *key, titles, labels in rows:
        expected_titles, averages = zip(*charts[tuple(key)])
        assert tuple(json.loads(titles)) == expected_titles
        assert tuple(map(float, json.loads(labels))) == pytest.approx(
            averages, abs=0.005 + 1e-12
        )


def test_long_chart_is_paginated(spark):
    averages_df = make_df(
        spark,
        [(timestamp_at(0), timestamp_at(30), str(n), n / 10) for n in range(5)],
        AVERAGES_SCHEMA,
    )
    pages_df = build_window_charts(averages_df, bars_per_page=2).select(
        "page", "titles"
    )
    assert sorted(collect_rows(pages_df)) == [
        (1, ["4", "3"]),
        (2, ["2", "1"]),
        (3, ["0"]),
    ]


def test_legacy_snapshot_job_charts_valid_records_and_quarantines_invalid(
    spark, tmp_path
):
    (tmp_path / "old").mkdir()
    (tmp_path / "old/a.csv").write_text(
        'header\n0,w,low,0.125\n1,w,high,1\n2,w,t,inf\n3,w\n4,"w'
    )
    quarantine = Quarantine(str(tmp_path / "rejects"))
    charts_dir = str(tmp_path / "charts")
    snapshots.chart_legacy_snapshots(
        spark, str(tmp_path / "old"), charts_dir, quarantine
    )
    series_df = read_result(spark, charts_dir).drop("file_id")
    assert collect_rows(series_df) == [(["high", "low"], ["1.0", "0.12"])]
    rejected_df = quarantine.read(spark, "snapshot_records").select("record", "error")
    assert sorted(collect_rows(rejected_df)) == [
        ("2,w,t,inf", "average is not a finite number"),
        ("3,w", "not four fields"),
        ('4,"w', "unclosed quote"),
    ]


def test_snapshot_round_trips_and_is_readable_as_standard_csv(spark, tmp_path):
    titles = [*filter(None, TITLES), "", '"', '""', "\\", " x ", "\n"]
    titles += ["null", "#", "\x00", "\ufeff"]
    rows = [
        (timestamp_at(0.001), timestamp_at(30), title, 0.1 * index)
        for index, title in enumerate(titles)
    ]
    folder = OutputFolder(spark, str(tmp_path))
    write_snapshot(make_df(spark, rows, AVERAGES_SCHEMA), folder)
    assert sorted(collect_rows(read_snapshot(spark, folder.path))) == sorted(rows)

    csv_titles = []
    for path in Path(folder.current()).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            csv_titles += [record["title"] for record in csv.DictReader(csv_file)]
    assert sorted(csv_titles) == sorted(titles)


def test_snapshot_is_replaced_atomically(spark, tmp_path):
    averages_df = make_df(
        spark,
        [
            (timestamp_at(0), timestamp_at(30), "a", 0.5),
            (timestamp_at(0), timestamp_at(30), "b", 0.75),
        ],
        AVERAGES_SCHEMA,
    )
    folder = OutputFolder(spark, str(tmp_path / "snapshots"))
    write_snapshot(averages_df, folder)
    failing_col = F.raise_error("interrupted").cast("string")
    with pytest.raises(Exception, match="interrupted"):
        write_snapshot(
            averages_df.repartition(2).withColumn("title", failing_col), folder
        )
    chart_df = snapshots.chart_current_snapshot(
        spark, folder.path, str(tmp_path / "charts")
    )
    assert collect_rows(chart_df) == [
        (timestamp_at(0), timestamp_at(30), 1, ["b", "a"], ["0.75", "0.5"])
    ]

    write_snapshot(averages_df.limit(0), folder)
    assert read_snapshot(spark, folder.path).isEmpty()
    assert "avg_score" in next(Path(folder.current()).glob("*.csv")).read_text()
