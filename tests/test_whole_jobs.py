"""Test the board rating, model rollout, history import and lexicon jobs and their CLI commands."""

from datetime import UTC, datetime, timedelta, timezone
from statistics import fmean
from urllib.parse import unquote

import regex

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
    evaluate,
    collect_rows,
    read_table_rows,
    write_parquet_file,
)
from trendmood import cli
from trendmood.operators.boards import searched_topic
from trendmood.operators.saved_model import load_model
from trendmood.plans import inputs, ratings, rollout, snapshots, text
from trendmood.sources.outputs import read_result
from trendmood.sources.quarantine import Quarantine
from trendmood.sources.snapshots import read_snapshot
from trendmood.sources.tables import table_path


def run(command: str) -> None:
    cli.main(command.split())


def predict(model, content) -> int:
    return int(model.score(content) > 0.5 + 2.5e-10)


def test_extracts_topic_from_search_url(spark):
    expected_by_url = {
        "https://a.example/s?q=%23%E5%A4%A9%23&Refer=top": "天",
        "x?qq=1&aq=2&q=%23a+b%20%2523%0A%23&q=%23second%23": "a+b %23\n",
        "x?q=%23%23#fragment": "",
        "x?q=%23%23a%ef%bf%bd%23%23": "#a�#",
        **dict.fromkeys(["x", "x?q=%23", "x?q=a%23", "x?q&q=%23a%23", "x#?q=%23a%23"]),
        **dict.fromkeys(
            ["x?q=%23%E5%23", "x?q=%23%2%23", "x?q=%23%-0%23", "x?a=?q=%23a%23"]
        ),
    }
    assert evaluate(spark, searched_topic, list(expected_by_url)) == list(
        expected_by_url.values()
    )


@for_reports(ratings.board_topic_ratings)
def test_board_ratings_match_reference(result, data_dir):
    model = by_hand.NaiveBayesReference(
        data_dir, split_run=by_hand.best_path(read_table_rows(data_dir, "lexicon"))
    )
    search_pages = [
        page | {"query": unquote(regex.search(r"\?q=([^&]*)|$", page["url"])[1] or "")}
        for page in by_hand.searches(data_dir)
    ]
    pages_by_topic = by_hand.group_rows(search_pages, "crawl_id", "query")
    expected = []
    for row in by_hand.links(data_dir):
        pages = pages_by_topic.get((row["crawl_id"], f"#{row['title']}#"), [])
        posts = [post for page in pages for post in page["texts"] if post is not None]
        labels = [predict(model, post) for post in posts]
        positive_share = fmean(labels) if labels else None
        expected.append(
            (
                row["page_id"],
                row["pos"],
                row["title"],
                len(pages),
                len(labels),
                positive_share,
            )
        )
    assert_same_rows(result, expected)


def test_rate_boards_supports_other_sites_and_custom_segmenter(
    spark, tmp_path, text_files
):
    boards = [build_board_html(board_row(1, "a b"), board_row(2, "second")), None]
    board_pages = [(n, 7, "", html, timestamp_at(0)) for n, html in enumerate(boards)]
    write_parquet_file(tmp_path / "b", "board_pages", board_pages)
    search_html = build_search_results_html(
        build_card_html("今天天气好 good good"),
        build_card_html(None),
        build_card_html("bad bad film"),
    )
    url_template = "http://other.example/find?page=2&q=%23{}%23"
    titles = enumerate(["a%20b", "second"])
    search_pages = [
        (n, 7, url_template.format(title), search_html, timestamp_at(0))
        for n, title in titles
    ]
    write_parquet_file(tmp_path / "s", "search_pages", search_pages)
    train_path, _, stopwords_path = text_files
    run(
        f"rate-boards --boards {tmp_path}/b --searches {tmp_path}/s --train {train_path} "
        f"--stopwords {stopwords_path} --segmenter trendmood.functions.word_splits:character_pairs --top 1 "
        f"--model {tmp_path}/model --output {tmp_path}/out --quarantine {tmp_path}/rejects"
    )
    ratings_df, posts_df, unmatched_df = (
        read_result(spark, f"{tmp_path}/out/{name}")
        for name in ("ratings", "posts", "unmatched_pages")
    )
    assert collect_rows(ratings_df) == [(0, 1, "a b", 1, 2, 0.5)]
    assert_same_rows(posts_df.select("post_pos", "prediction"), [(1, 1), (3, 0)])
    assert collect_rows(unmatched_df.select("page_id")) == [(1,)]
    rejected_df = Quarantine(f"{tmp_path}/rejects").read(spark, "board_pages")
    assert collect_rows(rejected_df.select("page_id", "error")) == [(1, "no html")]


@for_reports(text.lexicon_scan)
def test_lexicon_scan_matches_reference(result, data_dir):
    lexicon = read_table_rows(data_dir, "lexicon")
    freqs_by_word = {}
    segment = by_hand.best_path(lexicon)
    for word, freq in lexicon:
        freqs_by_word.setdefault(word, []).append(max(freq or 0, 0))

    def get_status(word):
        if not (regex.fullmatch(r"\p{Han}+", word) and word.isalpha()):
            return "not_han"
        if not any(freqs_by_word[word]):
            return "no_weight"
        return "usable" if segment(word) == [word] else "outweighed"

    expected = [
        (word, len(freqs), sum(freqs), get_status(word))
        for word, freqs in freqs_by_word.items()
    ]
    assert_same_rows(result, expected)


def test_loads_lexicon_from_text_file(spark, tmp_path, text_files):
    # The last four lines are intentionally malformed.
    lines = "今天 50 n\r\n今天\t7\n\n \t\n 天气\n好 adj\n坏 1.5\n差 many n\na 1 n x\n"
    (tmp_path / "words").write_bytes(lines.encode() + b"\xff 1")
    train_path, test_path, stopwords_path = text_files
    lexicon_args = f"--lexicon {tmp_path}/words --quarantine {tmp_path}/rejects"
    run(f"check-lexicon {lexicon_args} --output {tmp_path}/out")
    corpus_args = (
        f"--train {train_path} --test {test_path} --stopwords {stopwords_path}"
    )
    run(f"train {lexicon_args} {corpus_args} --model {tmp_path}/model")

    expected = [
        ("今天", 2, 57, "usable"),
        ("天气", 1, 0, "no_weight"),
        ("好", 1, 0, "no_weight"),
    ]
    assert_same_rows(read_result(spark, f"{tmp_path}/out"), expected)
    assert Quarantine(f"{tmp_path}/rejects").read(spark, "lexicon_lines").count() == 4
    tokenizer = load_model(spark, f"{tmp_path}/model").tokenizer
    assert tokenizer.mode == "best_path"
    assert_same_rows(
        tokenizer.lexicon, [("今天", 50), ("今天", 7), ("天气", None), ("好", None)]
    )


@for_reports(rollout.rescore_after_retraining)
def test_topic_score_changes_after_retraining(result, data_dir):
    old_model = by_hand.NaiveBayesReference(data_dir)
    new_model = by_hand.NaiveBayesReference(data_dir, corpora=("train", "test"))
    contents_by_title, expected = {}, []
    for _, title, content, _ in read_table_rows(data_dir, "posts"):
        contents_by_title.setdefault(title or "", []).append(content)
    for title, contents in contents_by_title.items():
        label_deltas = [
            predict(new_model, content) - predict(old_model, content)
            for content in contents
        ]
        means = (fmean(map(model.score, contents)) for model in (old_model, new_model))
        expected.append(
            (
                title,
                len(contents),
                *means,
                label_deltas.count(1),
                label_deltas.count(-1),
            )
        )
    assert_same_rows(result, expected)


def test_repeated_rollout_adds_no_duplicates_and_retains_old_models(
    spark, tmp_path, awkward_dir
):
    corpus_path, stopwords_path, posts_path = (
        table_path(awkward_dir, name)
        for name in ("corpus_lines", "stopword_lines", "posts")
    )
    model_path = inputs.fit_and_save_model(spark, awkward_dir)
    reject_counts = []
    for version in (2, 3):
        run(
            f"retrain --train {corpus_path} --test {corpus_path} --stopwords {stopwords_path} "
            f"--posts {posts_path} --model {model_path} "
            f"--scores {tmp_path}/scores --output {tmp_path}/out --quarantine {tmp_path}/rejects"
        )
        scores_df = read_result(spark, f"{tmp_path}/scores").select(
            "post_id", "model_version"
        )
        assert_same_rows(
            scores_df,
            [(row[0], version) for row in read_table_rows(awkward_dir, "posts")],
        )
        reject_counts.append(
            Quarantine(f"{tmp_path}/rejects").read(spark, "corpus_lines").count()
        )
    assert reject_counts[0] == reject_counts[1] > 0
    first_model = load_model(spark, model_path, version=1)
    assert sum(first_model.totals.n_docs) == len(by_hand.examples(awkward_dir, "train"))
    assert not first_model.vocabulary.isEmpty()


def parse_legacy_window(window: str) -> list[datetime] | None:
    datetime_pattern = r"datetime\.datetime\(([0-9]+(?:, [0-9]+){4,5})\)"
    match = regex.fullmatch(
        rf"Row\(start={datetime_pattern}, end={datetime_pattern}\)", window
    )
    source_tz = timezone(timedelta(hours=8))
    try:
        start, end = (
            datetime(*map(int, part.split(",")), tzinfo=source_tz)
            for part in match.groups()
        )
    except (AttributeError, ValueError):
        return None
    has_valid_length = end - start == timedelta(seconds=30)
    return [start.astimezone(UTC), end.astimezone(UTC)] if has_valid_length else None


@for_reports(snapshots.snapshot_history_import)
def test_history_import_matches_reference(result, data_dir):
    files = {
        file_id: content
        for file_id, _, content in read_table_rows(data_dir, "snapshot_files")
    }
    records = {
        file_id: by_hand.parse_csv_records(content or "")
        for file_id, content in files.items()
    }
    history = {}
    for row in by_hand.read_snapshot_rows(data_dir):
        file_records = records[row["file_id"]]
        row_no = row["row_no"]
        window = parse_legacy_window(file_records[row_no][1])
        if window and (
            row_no < len(file_records) - 1 or files[row["file_id"]].endswith("\n")
        ):
            recency_key = (row["written_at"], row["file_id"], row_no)
            entry = (recency_key, row["avg_score"], row["file_id"])
            history.setdefault((*window, row["title"]), []).append(entry)
    assert_same_rows(
        result, [(*key, *max(rows)[1:], len(rows)) for key, rows in history.items()]
    )


def test_history_import_is_idempotent_with_custom_time_zone(spark, tmp_path):
    def make_csv_record(start: str, end: str, average: float) -> str:
        times = (f"datetime.datetime(2024, {time})" for time in (start, end))
        return '0,"Row(start={}, end={})",,{}\n'.format(*times, average)

    valid_window = ("3, 10, 1, 0, 30", "3, 10, 1, 1")
    invalid_windows = [
        ("2, 30, 1, 0", "2, 30, 1, 0, 30"),
        ("3, 10, 1, 0, 30", "3, 10, 1, 0, 60"),
        valid_window[::-1],
    ]
    newer_csv = (
        make_csv_record(*valid_window, 0.1)
        + make_csv_record(*valid_window, 0.2)
        + make_csv_record(*valid_window, 0.3).rstrip()
    )
    older_csv = make_csv_record(*valid_window, 0.4) + "".join(
        make_csv_record(*times, 0.5) for times in invalid_windows
    )
    snapshot_files = [
        (1, timestamp_at(9), f"header\n{newer_csv}"),
        (2, timestamp_at(8), f"header\n{older_csv}"),
    ]
    write_parquet_file(tmp_path / "old.parquet", "snapshot_files", snapshot_files)
    for _ in range(2):
        run(
            f"import-history --snapshots {tmp_path}/old.parquet --time-zone Europe/Paris "
            f"--output {tmp_path}/out --quarantine {tmp_path}/rejects"
        )
        assert collect_rows(read_snapshot(spark, f"{tmp_path}/out")) == [
            (timestamp_at(30), timestamp_at(60), "", 0.2)
        ]
    rejected_df = Quarantine(f"{tmp_path}/rejects").read(spark, "history_records")
    assert_same_rows(
        rejected_df.select("file_id", "row_no"), [(1, 3), (2, 2), (2, 3), (2, 4)]
    )
