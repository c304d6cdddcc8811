"""Test that shards contain every row exactly once, in per-bucket Fisher-Yates shuffle order."""

import random
import zlib
from collections import defaultdict
from statistics import correlation

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    get_sample_dir,
    read_table_rows,
)
from trendmood.llm.queries import shuffled_shards
from trendmood.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    slots_by_shard = {shard: [] for shard in range(n_shards)}
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def test_fisher_yates_matches_in_memory_reference(spark):
    buckets = make_df(
        spark, [(0, 1), (1, 2), (2, 7), (3, 3000)], "bucket int, n bigint"
    )
    steps = buckets.selectExpr("bucket", "explode(sequence(0, int(n) - 1)) AS step")
    shuffled = defaultdict(list)
    for bucket, step, step_hash in sorted(
        collect_rows(steps.selectExpr("*", "xxhash64(5, bucket, step)"))
    ):
        order, swap_index = shuffled[bucket], step_hash % (step + 1)
        order.append(step)
        order[step], order[swap_index] = order[swap_index], order[step]
    actual = dict(collect_rows(fisher_yates(buckets, 5).select("bucket", "places")))
    assert actual == {
        b: list(map(order.index, range(len(order)))) for b, order in shuffled.items()
    }


def test_sample_corpus_is_shuffled_into_balanced_shards(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = collect_rows(shuffled_shards(spark, data_dir))
    texts = [
        (row[0], row[1].encode()) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_shards_balanced_and_contiguous([row[4:6] for row in rows], 16)
    for column in (4, 5):
        assert (
            abs(correlation([row[0] for row in rows], [row[column] for row in rows]))
            < 0.1
        )


def test_order_is_determined_by_seed_and_preserved_in_files(
    spark, tmp_path, as_if_large
):
    rows = [(n, "the same text") for n in range(500)]

    def shuffle_docs(docs, seed):
        return shuffle_into_shards(docs, 3, seed, bucket_bytes=10_000)

    shuffled_df = shuffle_docs(documents(spark, rows), 1)
    assert "Python" not in get_executed_plan(shuffled_df)
    written = collect_rows(
        write_shards(shuffled_df, str(tmp_path / "out")).select(
            "doc_id", "shard", "slot"
        )
    )
    assert_shards_balanced_and_contiguous([row[1:] for row in written], 3)
    for shard in range(3):
        paths = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(paths) > 1 and slots == list(range(len(slots)))

    reordered_df = documents(spark, rows[::-1], clashing=False).repartition(5)
    assert_same_rows(shuffle_docs(reordered_df, 1).drop("text"), written)
    assert (
        len(
            set(collect_rows(shuffle_docs(reordered_df, 2).drop("text"))) & set(written)
        )
        < 10
    )


def test_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, generate_text(random.Random(0), 100_000)),
        *[(3, "again")] * 9,
    ]
    docs = documents(spark, rows).withColumn("SHARD", F.lit("old"))
    result = collect_rows(shuffle_into_shards(docs, 16))
    assert_same_rows(
        [row[:-2] for row in result],
        [row + ("own",) * len(CONFLICTING_COLUMNS) for row in rows],
    )
    assert_shards_balanced_and_contiguous([row[-2:] for row in result], 16)


def test_empty_input(spark, tmp_path):
    shuffled_df = shuffle_into_shards(documents(spark, []), 4)
    assert write_shards(shuffled_df, str(tmp_path / "out")).isEmpty()
