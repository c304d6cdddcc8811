"""Helpers for testing with small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row_id",
    "record",
    "size",
    "line",
    "digest",
    "bucket",
    "node",
    "votes",
    "odd.name",
)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("aeioukmnst"[int(digit)] for digit in str(n * 7)) for n in word_ids
    )


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "aeké😀"
) -> str:
    """Apply `n_edits` random single-character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def components(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    groups = {node: {node} for node in ids}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def documents(
    spark: SparkSession,
    rows,
    schema: str = "doc_id bigint, text string",
    clashing: bool = True,
) -> DataFrame:
    """Build a DataFrame, adding `CONFLICTING_COLUMNS` by default to expose name collisions."""
    docs = make_df(spark, list(rows), schema)
    return docs.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_operator_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Execute a non-adaptive plan and return each operator's name and output row count."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if node.metrics().contains("numOutputRows"):
            row_counts.append(
                (node.nodeName(), node.metrics().apply("numOutputRows").value())
            )
    return row_counts
