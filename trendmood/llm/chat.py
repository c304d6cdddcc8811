"""Convert multi-speaker dialogues into chat training examples, one per participant."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.llm.rows import broadcast_if_small
from trendmood.operators.ordering import add_row_index
from trendmood.workspace import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as `start`, a header, a newline, the content, `end` and a newline.

    The header is `system`, `assistant` or `user name=SPEAKER`.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape template markers by inserting a space, to prevent message injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def opening(self, message: Column) -> Column:
        name = F.concat(
            F.lit("name="), F.regexp_replace(self.defuse(message["name"]), r"\s", "_")
        )
        return F.concat(
            F.lit(self.start), F.concat_ws(" ", message.role, name), F.lit("\n")
        )

    def body(self, message: Column) -> Column:
        return F.concat(self.defuse(message.content), F.lit(self.end))


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_roles: Sequence[str] = ("system",),
    max_turns: int = 1024,
) -> DataFrame:
    """Render each dialogue once per participant, with them as assistant and others as named users.

    `turns` has `conv_id`, `turn`, `role` (the speaker) and `text`; other columns are ignored. The
    result has `conv_id`, `part`, `participant`, `n_turns`, the rendered `text`, `message_mask`,
    which flags the participant's messages, and `loss_spans`: the `start` and `end` of those
    messages' content including the end marker, as zero-based, end-exclusive code point offsets.

    Dialogues longer than `max_turns` are split into parts, so no dialogue has to fit in a single
    task. Each part is rendered only for its own speakers. Speakers in `system_roles` are never
    participants; a part with only system speakers is rendered once, with a null participant.

    Null roles become `unknown`, null texts become empty, and null ids form a single dialogue. Turns
    are ordered by number (nulls last), then by role and text. Rows are not deduplicated.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("number"),
        F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    dialogues = (
        _assign_parts(turns.select("conv_id", turn.alias("turn")), max_turns)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    speakers = F.array_distinct("turns.speaker")
    participants = F.filter(speakers, lambda speaker: ~speaker.isin(*system_roles))
    perspectives = dialogues.withColumn("participant", F.explode_outer(participants))

    def render_turn(turn: Column) -> Column:
        role = (
            F.when(turn.speaker.isin(*system_roles), "system")
            .when(turn.speaker == F.col("participant"), "assistant")
            .otherwise("user")
        )
        name = F.when(role == "user", turn.speaker)
        message = F.struct(
            role.alias("role"), name.alias("name"), turn.content.alias("content")
        )
        return F.struct(
            template.opening(message).alias("opening"),
            template.body(message).alias("body"),
            (role == "assistant").alias("is_own"),
        )

    texts = F.transform(
        "messages", lambda message: F.concat(message.opening, message.body)
    )
    return perspectives.withColumn(
        "messages", F.transform("turns", render_turn)
    ).select(
        "conv_id",
        "part",
        "participant",
        F.size("messages").alias("n_turns"),
        F.concat(F.array_join(texts, "\n"), F.lit("\n")).alias("text"),
        F.col("messages.is_own").alias("message_mask"),
        _compute_loss_spans(F.col("messages")).alias("loss_spans"),
    )


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add the `part` column. Only dialogues longer than `max_turns` are sorted and indexed."""
    counts = turns.groupBy(F.col("conv_id").alias("id")).count()
    long_ids = materialize(
        counts.filter(F.col("count") > max_turns).select("id"), "long-dialogues"
    )
    first_part = F.lit(0).cast("bigint")
    if long_ids.isEmpty():
        return turns.withColumn("part", first_part)

    long_ids = broadcast_if_small(long_ids)
    same_dialogue = F.col("conv_id").eqNullSafe(F.col("id"))
    long_turns = turns.join(long_ids, same_dialogue, "semi")
    indexed = add_row_index(
        long_turns.withColumn("arrival", F.monotonically_increasing_id()),
        ["conv_id", "turn", "arrival"],
        "place",
    )
    starts = indexed.groupBy(F.col("conv_id").alias("id")).agg(
        F.min("place").alias("start")
    )
    part = F.floor((F.col("place") - F.col("start")) / max_turns).alias("part")
    with_start = indexed.join(
        broadcast_if_small(materialize(starts, "dialogue-starts")), same_dialogue
    )
    short_turns = turns.join(long_ids, same_dialogue, "anti").withColumn(
        "part", first_part
    )
    return short_turns.unionByName(with_start.select("conv_id", "turn", part))


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate(acc: Column, message: Column) -> Column:
        start = acc.offset + F.length(message.opening)
        end = start + F.length(message.body)
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.is_own, with_span).otherwise(acc.spans)
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial, accumulate, lambda acc: acc.spans)
