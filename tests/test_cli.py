"""End-to-end tests that chain CLI commands and compare their output with the library's reports."""

from pathlib import Path

import pytest

from tests import by_hand
from tests.support import assert_same_rows, timestamp_at, collect_rows, run_duckdb_query
from trendmood import cli
from trendmood.operators.saved_model import load_model
from trendmood.plans import (
    loads,
    messages_sql,
    scoring_sql,
    snapshots,
    training_sql,
    trends_sql,
)
from trendmood.sources.outputs import read_result
from trendmood.sources.quarantine import InvalidInput, Quarantine
from trendmood.sources.records import RecordFolder
from trendmood.sources.snapshots import read_snapshot
from trendmood.sources.store import Store
from trendmood.sources.tables import SCHEMAS, table_path
from trendmood.streaming import (
    alerts,
    archive,
    bursts,
    fresh_posts,
    results_sql,
    totals,
)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory, text_files):
    folder = tmp_path_factory.mktemp("trained")
    train_path, test_path, stopwords_path = text_files
    input_args = f"--train {train_path} --test {test_path} --stopwords {stopwords_path}"
    cli.main(
        f"train {input_args} --model {folder}/model --report {folder}/report".split()
    )
    return folder


@pytest.fixture
def run(tmp_path, awkward_dir, trained):
    """Return a CLI runner that expands table, `data`, `model` and `out` placeholders to paths."""
    paths = {table: table_path(awkward_dir, table) for table in SCHEMAS}
    paths |= {"data": awkward_dir, "model": trained / "model", "out": tmp_path}
    return lambda command_line: cli.main(command_line.format(**paths).split())


def test_train_writes_classification_report(spark, awkward_dir, trained):
    _, expected = run_duckdb_query(awkward_dir, training_sql.CLASSIFICATION_REPORT)
    assert_same_rows(read_result(spark, str(trained / "report")), expected)


def window_averages(spark, folder):
    return loads.read_window_averages(Store(spark, folder))


@pytest.mark.parametrize(
    ("line", "read", "sql"),
    [
        (
            "score --posts {posts} --model {model} --output",
            read_result,
            scoring_sql.POST_SCORES,
        ),
        (
            "report topic_smoothed_mood --data {data} --output",
            read_result,
            trends_sql.SMOOTHED_MOOD,
        ),
        (
            "decode --records {score_records} --output",
            read_result,
            messages_sql.DECODED_RECORDS,
        ),
        (
            "export --scores {scores} --output",
            read_snapshot,
            trends_sql.EXPORTED_AVERAGES,
        ),
        (
            "load-scores --scores {scores} --folder",
            window_averages,
            trends_sql.DEDUPLICATED_AVERAGES,
        ),
        (
            "keep-totals --once --scores {scores} --folder",
            totals.read_topic_totals,
            results_sql.TOPIC_TOTALS,
        ),
        (
            "keep-bursts --once --scores {scores} --folder",
            bursts.read_bursts,
            results_sql.TOPIC_BURSTS,
        ),
        (
            "keep-alerts --once --scores {scores} --folder",
            alerts.read_alerts,
            results_sql.NEGATIVE_ALERTS,
        ),
        (
            "keep-archive --once --records {score_records} --folder",
            archive.read_archive,
            results_sql.ARCHIVED_MESSAGES,
        ),
        (
            "keep-fresh-posts --once --posts {posts} --model {model} --folder",
            fresh_posts.read_fresh_posts,
            results_sql.FRESH_POST_HOURS,
        ),
    ],
    ids=lambda value: (
        value.split()[0] if isinstance(value, str) and "--" in value else ""
    ),
)
def test_command_output_matches_reference_sql(
    spark, tmp_path, awkward_dir, run, line, read, sql
):
    run(line + " {out}")
    assert_same_rows(read(spark, str(tmp_path)), run_duckdb_query(awkward_dir, sql)[1])


def test_pages_to_chart_pipeline_in_stages_and_as_linked_streams(spark, tmp_path, run):
    input_args = "--boards {board_pages} --searches {search_pages} --model {model}"
    run(f"publish {input_args} --records {{out}}/log --twice")
    run(
        f"run-linked --once {input_args} --records {{out}}/linked-log --folder {{out}}/linked"
    )
    batch_log, linked_log = (
        RecordFolder(str(tmp_path / name)) for name in ("log", "linked-log")
    )
    assert batch_log.read(spark).count() == linked_log.read(spark).count() > 0

    run("publish-feed --scores {scores} --records {out}/log --topic feed")
    subscription_args = (
        "--records {out}/log --subscription-type subscribe --topics mood_live,feed"
    )
    output_args = "--folder {out}/consumer --snapshots {out}/snapshots --table mood_now"
    run(f"consume --once {subscription_args} {output_args}")
    run("chart --snapshots {out}/snapshots --output {out}/charts")
    snapshot_df = read_snapshot(spark, str(tmp_path / "snapshots"))
    chart_titles_df = read_result(spark, str(tmp_path / "charts")).selectExpr(
        "explode(titles)"
    )
    assert_same_rows(chart_titles_df, snapshot_df.select("title"))
    assert_same_rows(spark.table("mood_now").drop("n"), snapshot_df)


@pytest.mark.parametrize(
    ("line", "expected", "kind"),
    [
        ("extract-topics --boards {board_pages}", by_hand.ranked, "ranked_rows"),
        ("extract-posts --searches {search_pages}", by_hand.page_posts, "cards"),
    ],
)
def test_extract_writes_rows_and_quarantines_rejects(
    spark, tmp_path, awkward_dir, run, line, expected, kind
):
    run(line + " --output {out}/rows --quarantine {out}/rejects")
    positions_df = read_result(spark, str(tmp_path / "rows")).select("page_id", "pos")
    assert_same_rows(
        positions_df, [(row["page_id"], row["pos"]) for row in expected(awkward_dir)]
    )
    assert not Quarantine(str(tmp_path / "rejects")).read(spark, kind).isEmpty()


def test_chart_reads_legacy_snapshots(spark, tmp_path, awkward_dir, run):
    run("chart --legacy --snapshots {snapshot_files} --output {out}")
    chart_titles_df = read_result(spark, str(tmp_path)).selectExpr("explode(titles)")
    assert_same_rows(
        chart_titles_df, snapshots.snapshot_scan(spark, awkward_dir).select("title")
    )


def test_naive_timestamp_is_parsed_as_utc(spark, tmp_path, run):
    run(
        "leaderboard --posts {posts} --model {model} --as-of 2024-03-10T01:00:15 --output {out}"
    )
    assert set(
        collect_rows(read_result(spark, str(tmp_path)).select("window_end"))
    ) == {(timestamp_at(3610),)}


def test_learn_updates_a_copy_of_the_model(spark, tmp_path, trained, run):
    run("learn --once --lines {corpus_lines} --model {model} --folder {out}")
    original, updated = (
        load_model(spark, str(path)) for path in (trained / "model", tmp_path)
    )
    assert sum(updated.totals.n_docs) > 2 * sum(original.totals.n_docs)


def test_check_corpus_reports_errors_and_raises_in_strict_mode(spark, tmp_path, run):
    run("check-corpus --lines {corpus_lines} --output {out}")
    errors = set(collect_rows(read_result(spark, str(tmp_path)).select("error")))
    assert errors == {(None,), ("fields",), ("label",)}
    with pytest.raises(InvalidInput):
        run("check-corpus --lines {corpus_lines} --output {out} --strict")


@pytest.mark.parametrize(
    "line",
    [
        "consume --folder a --snapshots b",
        "consume --folder a --snapshots b --records c --servers d",
        "consume --folder a --snapshots b --records c --subscription-type follow",
        "keep-totals --folder a --scores b --once --interval 5s",
        "report unknown --data a --output b",
    ],
)
def test_invalid_arguments_are_rejected(line):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(line.split())


@pytest.mark.parametrize(
    "command", [row[0] for row in cli.batch.COMMANDS + cli.streams.COMMANDS]
)
def test_command_help_includes_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__ in " ".join(capsys.readouterr().out.split())


def test_every_report_is_documented():
    report_docs = (Path(__file__).parents[1] / "docs/reports.md").read_text()
    assert [
        name for name in cli.batch.REPORTS if f"| `{name}` |" not in report_docs
    ] == []
