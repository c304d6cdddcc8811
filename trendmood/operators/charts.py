"""Parse legacy CSV snapshots and build bar chart series of topics by sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import evaluate_once, columns_except
from trendmood.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    is_closed,
    unquote,
)
from trendmood.functions.numbers import format_score, parse_number
from trendmood.functions.times import shift_time
from trendmood.operators.windows import LIVE_WINDOWS, WINDOW_KEY, build_leaderboard

BARS_PER_PAGE = 1000

# Window format used in legacy snapshots. Seconds are omitted when they are zero.
_LEGACY_TIME_PATTERN = r"datetime\.datetime\((\d++(?:, \d++){4,5})\)"
_LEGACY_WINDOW_PATTERN = (
    rf"\ARow\(start={_LEGACY_TIME_PATTERN}, end={_LEGACY_TIME_PATTERN}\)\z"
)


def parse_snapshots(snapshot_files: DataFrame) -> DataFrame:
    """Parse `csv_text` into one row per record, with `row_no`, `title`, `avg_score` and `error`.

    Each record after the header has four fields: index, window, title and average score. The raw
    `record` text is retained only for invalid records.
    """
    return _keep_raw_record_on_error(
        _parse_records(snapshot_files).drop("window", "is_unended")
    )


def parse_timed_snapshots(snapshot_files: DataFrame, zone: str) -> DataFrame:
    """Like `parse_snapshots`, also parsing `window_start` and `window_end` in the writer's `zone`.

    A record is also invalid if it has no 30-second window, or if it is the last record of a file
    with no trailing newline, since its average may then be truncated.
    """

    def parse_timestamp(name: str) -> Column:
        *datetime_parts, second = (
            F.get(name, index).try_cast("int") for index in range(6)
        )
        is_valid = datetime_parts[0].between(1, 9999) & (second < 60)
        return F.when(
            is_valid, F.try_make_timestamp(*datetime_parts, second, F.lit(zone))
        )

    records = _parse_records(snapshot_files)
    for group, name in enumerate(["window_start", "window_end"], 1):
        datetime_args = F.concat(
            F.regexp_extract("window", _LEGACY_WINDOW_PATTERN, group), F.lit(", 0")
        )
        records = records.withColumn(name, evaluate_once(F.split(datetime_args, ", ")))
        records = records.withColumn(name, parse_timestamp(name))
    is_valid_window = F.col("window_end") == shift_time(
        "window_start", LIVE_WINDOWS.length
    )
    error = (
        F.when(F.col("is_unended"), "no line end")
        .when(is_valid_window.isNull(), "window is not two times")
        .when(~is_valid_window, f"window does not last {LIVE_WINDOWS.length} seconds")
    )
    validated = records.withColumn("error", F.coalesce("error", error))
    return _keep_raw_record_on_error(validated.drop("window", "is_unended"))


def get_latest_averages(records: DataFrame) -> DataFrame:
    """Return the latest `avg_score` and `file_id` per window and title, along with `n_records`."""
    latest = F.max(F.struct("written_at", "file_id", "row_no", "avg_score"))
    return records.groupBy(*WINDOW_KEY).agg(
        latest["avg_score"].alias("avg_score"),
        latest["file_id"].alias("file_id"),
        F.count("*").alias("n_records"),
    )


def _keep_raw_record_on_error(records: DataFrame) -> DataFrame:
    return records.withColumn("record", F.when(F.isnotnull("error"), F.col("record")))


def _parse_records(snapshot_files: DataFrame) -> DataFrame:
    passthrough_cols = columns_except(snapshot_files, "csv_text")
    unterminated_row_no = F.when(
        ~F.col("csv_text").endswith("\n"), F.size("records") - 1
    ).alias("unended")
    numbered_record = F.posexplode("records").alias("row_no", "record")
    records = (
        snapshot_files.withColumn(
            "records", evaluate_once(split_csv_records("csv_text"))
        )
        .select(*passthrough_cols, "records", unterminated_row_no)
        .select(*passthrough_cols, "unended", numbered_record)
        .filter(F.col("row_no") > 0)
        .withColumn("fields", evaluate_once(split_csv_fields("record")))
        .withColumn("avg_score", unquote(F.get("fields", 3)))
        .withColumn("avg_score", evaluate_once(parse_number(F.col("avg_score"))))
    )
    error = (
        F.when(~is_closed(F.element_at("fields", -1)), "unclosed quote")
        .when(F.size("fields") != 4, "not four fields")
        .when(F.isnull("avg_score"), "average is not a finite number")
    )
    return records.withColumn("error", error).select(
        *passthrough_cols,
        "row_no",
        unquote(F.get("fields", 2)).alias("title"),
        "avg_score",
        "error",
        "record",
        unquote(F.get("fields", 1)).alias("window"),
        F.col("row_no").eqNullSafe(F.col("unended")).alias("is_unended"),
    )


def _build_series(
    averages: DataFrame, chart_keys: list[str], sort_key: Column
) -> DataFrame:
    """Return one row per chart, with its bars as the parallel arrays `titles` and `score_texts`."""
    bar = F.struct(
        sort_key.alias("order"), "title", format_score("avg_score").alias("text")
    )
    bars = averages.groupBy(*chart_keys).agg(
        F.sort_array(F.collect_list(bar)).alias("bars")
    )
    return bars.select(
        *chart_keys,
        F.col("bars.title").alias("titles"),
        F.col("bars.text").alias("score_texts"),
    )


def build_file_charts(averages: DataFrame) -> DataFrame:
    """Build one series per `file_id`, sorted by average score in descending order.

    Each file was read as a single value, so its series, which is smaller, also fits in one row.
    """
    return _build_series(averages, ["file_id"], -F.col("avg_score"))


def build_window_charts(
    averages: DataFrame, bars_per_page: int = BARS_PER_PAGE
) -> DataFrame:
    """Build each window's series in leaderboard order, paginated by `bars_per_page`."""
    page = F.ceil(F.col("position") / bars_per_page).cast("int")
    paginated = build_leaderboard(averages).withColumn("page", page)
    return _build_series(
        paginated, ["window_start", "window_end", "page"], F.col("position")
    )


def explode_chart_bars(series: DataFrame) -> DataFrame:
    """Explode each series into one row per bar, with `position`, `title` and `score_text`."""
    passthrough_cols = columns_except(series, "titles", "score_texts")
    indexed_bars = F.posexplode(F.arrays_zip("titles", "score_texts")).alias(
        "index", "bar"
    )
    return series.select(*passthrough_cols, indexed_bars).select(
        *passthrough_cols,
        (F.col("index") + 1).alias("position"),
        F.col("bar.titles").alias("title"),
        F.col("bar.score_texts").alias("score_text"),
    )
