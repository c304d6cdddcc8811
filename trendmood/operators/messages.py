"""Encodes and decodes score messages: JSON records with `title`, `time` and `sentiment_score`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import evaluate_once, columns_except
from trendmood.functions.json_text import (
    encode_json_string,
    get_raw_member,
    get_object_members,
    parse_object,
    parse_value,
    get_value_text,
)
from trendmood.functions.numbers import parse_number
from trendmood.functions.text import strip_whitespace
from trendmood.functions.times import HOUR, floor_time, format_time, parse_time
from trendmood.operators.windows import topic_title
from trendmood.sources.files import unique_name
from trendmood.sources.records import RecordFolder, Transport

DEFAULT_TOPIC = "mood_live"
NEUTRAL_SCORE = 0.5

_MESSAGE_FIELDS = ("title", "time", "sentiment_score")


def encode(
    scores: DataFrame,
    time_col: str,
    double_encode: bool = False,
    key: Column | None = None,
) -> DataFrame:
    """Serialize title, score and `time_col` into `record_key`, `record_value` and `record_ts`.

    Key and value are UTF-8 JSON, and the key defaults to the title. Legacy consumers need
    `double_encode`, which wraps the serialized object in a JSON string.
    """
    message = F.struct(
        topic_title(), format_time(time_col).alias("time"), "sentiment_score"
    )
    value = F.to_json(message, {"ignoreNullFields": "false"})
    return scores.select(
        *columns_except(scores, "title", time_col, "sentiment_score"),
        encode_json_string(topic_title() if key is None else key)
        .cast("binary")
        .alias("record_key"),
        (encode_json_string(value) if double_encode else value)
        .cast("binary")
        .alias("record_value"),
        F.col(time_col).alias("record_ts"),
    )


@dataclass(frozen=True, eq=False)
class Publisher:
    """Publishes scores to a topic. `twice` enables double encoding; see `encode`."""

    transport: Transport
    topic: str = DEFAULT_TOPIC
    twice: bool = False
    key: Column | None = None

    def send(
        self, scores: DataFrame, time_col: str, load_id: str | None = None
    ) -> None:
        """Publish one message per row. Writes to a `RecordFolder` are idempotent per `load_id`."""
        records = encode(scores, time_col, self.twice, self.key)
        self.transport.publish(records, self.topic, load_id or unique_name("load"))

    def sent(self, spark: SparkSession, origin: dict[str, str]) -> DataFrame | None:
        """Return the `origin` columns of published messages; None for a broker or a new folder."""
        if not isinstance(self.transport, RecordFolder):
            return None
        records = self.transport.read(spark, origin).filter(
            F.col("topic") == self.topic
        )
        return records.select(*origin) if records.inputFiles() else None


def decode(records: DataFrame) -> DataFrame:
    """Parse single- or double-encoded records into `title`, `time`, `sentiment_score` and `error`.

    A missing title defaults to empty and a missing score to neutral, but an unparseable score is an
    error. The raw `record_key` and `record_value` are kept only for invalid records.
    """
    text = F.col("record_value").cast("string")
    payload = get_value_text("_outer")
    members = get_object_members("_inner")
    # Padded, null and missing scores are rare, so their more expensive checks come last.
    is_score_missing = ~F.array_contains(F.json_object_keys(payload), "sentiment_score")
    score = F.coalesce(
        parse_number(F.col("_score")),
        parse_number(strip_whitespace("_score")),
        F.when(members.isNotNull() & is_score_missing, NEUTRAL_SCORE),
    )
    parsed = (
        records.withColumn(
            "_outer", evaluate_once(parse_value(F.try_validate_utf8(text)))
        )
        .withColumn("_inner", evaluate_once(parse_object(payload, _MESSAGE_FIELDS)))
        .withColumn("_score", members["sentiment_score"])
        .withColumn("sentiment_score", evaluate_once(score))
    )
    is_valid = F.isnotnull("sentiment_score")
    error_reason = (
        F.when(text.isNull(), "no value")
        .when(~F.is_valid_utf8(text), "not UTF-8")
        .when(members.isNull(), "not a JSON object")
        .otherwise("score is not a finite number")
    )
    # Re-parse only titles that may contain a float, to preserve the number's original text.
    raw_json = F.when(text.rlike(r'\A\s*"'), payload).otherwise(text)
    may_have_float = members["title"].rlike(r'\A(?:[\[{]|"?-?Infinity|-?\d+\.\d)')
    title = F.when(may_have_float, get_raw_member(raw_json, "title")).otherwise(
        members["title"]
    )
    decoded = parsed.withColumns(
        {
            "title": F.when(is_valid, F.coalesce(title, F.lit(""))),
            "time": F.when(is_valid, members["time"]),
            "error": F.when(~is_valid, error_reason),
            "record_key": F.when(~is_valid, F.col("record_key")),
            "record_value": F.when(~is_valid, F.col("record_value")),
        }
    )
    return decoded.drop("_outer", "_inner", "_score")


def compute_hourly_delays(
    messages: DataFrame, sender_utc_offset: str = "+08:00"
) -> DataFrame:
    """Summarize the delay in seconds from the sender's `time` to `record_ts` per topic and hour."""
    sent_at = parse_time(F.col("time"), sender_utc_offset)
    delay = F.unix_seconds("record_ts") - F.unix_seconds(sent_at)
    return (
        messages.withColumn("delay", evaluate_once(delay))
        .groupBy("topic", floor_time("record_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_records"),
            F.count("delay").alias("n_timed"),
            F.min("delay").alias("min_delay_s"),
            F.avg("delay").alias("avg_delay_s"),
            F.max("delay").alias("max_delay_s"),
        )
    )
