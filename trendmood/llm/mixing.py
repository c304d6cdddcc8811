"""Mixes sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled once per epoch. A draw's virtual finish time is
`cumulative words in its queue / the source's target`. Sorting the draws by finish time yields a
stream in which every prefix has the target proportions. The stream is truncated at the word budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.llm.rows import pack_with_row_id, broadcast_if_small, unpack_records
from trendmood.operators.lookup import join_ids, join_skewed
from trendmood.operators.ordering import add_row_index, running_sum
from trendmood.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix. Only `documents` and `sample` re-read the texts.

    `draws` has `row_id`, `epoch`, `finish_time` and `stream_end`, the stream's cumulative word
    count including the draw. `sizes` has one row per document and `targets` one per source.
    """

    rows: DataFrame
    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each document's `size` and words `taken`, with its source's size and `target`."""
        draw_counts = self.draws.groupBy("row_id").agg(F.count("*").alias("n_draws"))
        n_draws = F.coalesce("n_draws", F.lit(0))
        doc_stats = self.sizes.join(draw_counts, "row_id", "left")
        return join_skewed(doc_stats, self.targets, ["source_key"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * n_draws).alias("taken"),
            n_draws.alias("n_draws"),
        )

    def documents(self) -> DataFrame:
        """Return one input row per draw, with its `epoch`. Sort by `stream_end` for draw order."""
        sampled = self.rows.join(broadcast_if_small(self.draws), "row_id")
        return unpack_records(
            sampled, epoch=F.col("epoch"), stream_end=F.col("stream_end")
        )

    def sample(self) -> DataFrame:
        """Return one input row per draw, with only the input columns."""
        sampled_ids = self.draws.select("row_id", "epoch")
        return unpack_records(join_ids(self.rows, sampled_ids, "row_id", "inner"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` words, which defaults to the total word count of `docs`.

    `weights` has `source` and `weight`; weights of repeated sources are summed. Each source is
    capped at `max_epochs` times its size, and any shortfall is redistributed to the others by
    weight. Documents are never truncated, and the last draw is the one that reaches the budget.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    and blank texts have size 0 and are never drawn. Rows with null or duplicate ids are separate
    documents. Ties in finish time go to the earlier document. Empty input yields an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    packed_df = pack_with_row_id(docs)
    n_words = F.regexp_count(F.coalesce("record.text", F.lit("")), F.lit(WORD_PATTERN))
    sizes = packed_df.select(
        "row_id",
        "record.doc_id",
        _source_key("record.source"),
        n_words.cast("bigint").alias("size"),
    )
    sizes = materialize(sizes, "sizes")
    sources = materialize(_join_source_weights(sizes, weights), "sources")
    if budget is None:
        budget = sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    targets = materialize(
        _compute_capped_targets(sources, budget, max_epochs), "targets"
    )

    finish_times = _compute_finish_times(sizes, targets, max_epochs, seed)
    stream = running_sum(
        finish_times, ["finish_time", "row_id", "epoch"], "size", "stream_end"
    )
    draws = stream.filter(F.col("stream_end") - F.col("size") < budget).drop("size")
    return MixPlan(packed_df, sizes, targets, materialize(draws, "draws"))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    indexed = add_row_index(sources, [F.asc_nulls_last("source")], "number")
    weight_index = (F.col("number") % len(weights)).cast("int")
    return indexed.select(
        "source", F.lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def _source_key(source_col: str) -> Column:
    return F.xxhash64(F.isnull(source_col), source_col).alias("source_key")


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_source_key("source")).agg(
        F.sum(weight).alias("weight")
    )
    source_sizes = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    return source_sizes.join(source_weights, "source_key", "left").fillna(0.0, "weight")


def _compute_capped_targets(
    sources: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit of weight until the budget is met."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(weight * words_per_weight, cap.cast("double")).alias(
                "target"
            )
            return sources.select("source_key", "source_size", target)
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _compute_finish_times(
    sizes: DataFrame, targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute each draw's virtual finish time.

    All queues share one range-partitioned running sum, so a large source spans many tasks.
    """
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
    draws = sizes.filter(F.col("size") > 0).select(
        "row_id", "source_key", "size", epochs
    )
    sort_keys = [
        "source_key",
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "row_id"),
        "row_id",
    ]
    queues = running_sum(draws, sort_keys, "size", "queued")

    end_offsets = running_sum(targets, ["source_key"], "source_size", "end")
    start = ((F.col("end") - F.col("source_size")) * max_epochs).alias("start")
    start_offsets = end_offsets.filter(F.col("target") > 0).select(
        "source_key", "target", start
    )
    finish_time = F.try_divide(F.col("queued") - F.col("start"), "target").alias(
        "finish_time"
    )
    joined = join_skewed(
        queues, materialize(start_offsets, "queue-starts"), ["source_key"]
    )
    return joined.select("row_id", "epoch", "size", finish_time)
