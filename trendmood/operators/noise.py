"""Removes noise such as links, mentions and tags from a text column."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.columns import evaluate_once
from trendmood.functions.text import NOISE_RULES, apply_noise_rule


def remove_noise(
    docs: DataFrame,
    profile: str = "standard",
    rules: Iterable[str] | None = None,
    column: str = "text",
) -> DataFrame:
    """Replace noise in `column` with spaces, using the given `rules` or all of the profile's."""
    text = F.col(column)
    for rule in NOISE_RULES[profile] if rules is None else rules:
        docs = docs.withColumn(column, apply_noise_rule(text, profile, rule))
    return docs.withColumn(column, evaluate_once(text))


def measure_rule_effects(docs: DataFrame) -> DataFrame:
    """Measure the effect of each rule on `text`, applying each profile's rules in order.

    Returns one row per `profile`, `step` and `rule`, with the number of texts modified
    (`n_changed`), texts left without letters (`n_blanked`) and net characters removed
    (`n_characters`).
    """
    before, after = F.col("before"), F.col("text")
    is_blanked = (before != after) & ~after.rlike(r"\p{L}") & before.rlike(r"\p{L}")
    effect = F.struct(
        (before != after).alias("changed"),
        is_blanked.alias("blanked"),
        (F.length(before) - F.length(after)).alias("characters"),
    )

    def measure_profile(profile: str) -> DataFrame:
        cleaned, rule_stats = docs.select("text"), []
        for step, rule in enumerate(NOISE_RULES[profile], 1):
            cleaned = remove_noise(cleaned.withColumn("before", after), profile, [rule])
            cleaned = cleaned.withColumn(rule, effect)
            rule_stats.append(
                F.struct(
                    F.lit(profile).alias("profile"),
                    F.lit(step).alias("step"),
                    F.lit(rule).alias("rule"),
                    F.count_if(f"{rule}.changed").alias("n_changed"),
                    F.count_if(f"{rule}.blanked").alias("n_blanked"),
                    F.zeroifnull(F.sum(f"{rule}.characters")).alias("n_characters"),
                )
            )
        return cleaned.agg(F.array(*rule_stats).alias("rules")).select(
            F.inline("rules")
        )

    return reduce(DataFrame.unionByName, map(measure_profile, NOISE_RULES))
