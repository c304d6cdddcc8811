"""Scalability tests covering the jobs' physical plans and large-data code paths."""

import re
import tracemalloc

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward_tables import (
    TABLES,
    build_board_html,
    board_row,
    build_card_html,
    build_search_results_html,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    for_reports,
    deliver,
    make_df,
    collect_rows,
    get_sample_dir,
    write_parquet_file,
)
from trendmood.operators import bayes, crawls, explain, lookup, ordering
from trendmood.operators.messages import decode
from trendmood.operators.search_results import page_posts
from trendmood.plans import (
    corpus,
    inputs,
    loads,
    pages,
    prototype,
    scoring,
    text,
    training,
    trends,
)
from trendmood.plans.messages import publish_topic_scores
from trendmood.sources.files import unique_name
from trendmood.sources.store import Store
from trendmood.sources.tables import (
    read_table,
    repartition_small_scan,
    stream_path,
    table_path,
)
from trendmood.streaming import alerts, fresh_posts
from trendmood.streaming.batches import await_queries
from trendmood.streaming.totals import start_topic_totals
from trendmood.workspace import materialize


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return inputs.model(spark, small_dir)


@pytest.fixture
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def test_scoring_runs_in_jvm_and_shuffles_one_row_per_post(spark, small_dir, model):
    plan = get_executed_plan(
        model.score(read_table(spark, small_dir, "posts").select("post_id", "text"))
    )
    assert "Python" not in plan
    assert plan.count("regexp_replace(") == 5
    assert re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan) == [
        "HashAggregate"
    ]


def test_model_over_broadcast_limit_uses_salted_join(
    spark, small_dir, model, as_if_large
):
    scored_df = model.score(inputs.posts(spark, small_dir))
    assert re.search(r"SortMergeJoin \[term#\d+, _salt", get_executed_plan(scored_df))


def test_each_json_layer_is_parsed_once_in_jvm(spark, small_dir):
    plan = get_executed_plan(
        decode(read_table(spark, small_dir, "score_records")).filter("error IS NULL")
    )
    assert "Python" not in plan and "Exchange" not in plan
    per_record_parses = re.findall(r"Generate explode\(array\(from_json\(", plan)
    fractional_title_parses = re.findall(r"THEN regexp_replace\(from_json\(", plan)
    assert (len(per_record_parses), len(fractional_title_parses)) == (2, 1)
    assert plan.count("from_json(") == 3


def test_pages_are_parsed_once_without_a_shuffle(spark, small_dir):
    plan = get_executed_plan(page_posts(read_table(spark, small_dir, "search_pages")))
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Write the edge-case tables plus about 10 MiB of synthetic search pages per core."""
    data_dir = str(tmp_path_factory.mktemp("bulky"))
    html = build_search_results_html(build_card_html("good")) + " " * 2**17
    n_pages = 80 * spark.sparkContext.defaultParallelism
    extra_rows = {
        "search_pages": [
            (10**6 + n, 1, "", html, timestamp_at(n)) for n in range(n_pages)
        ]
    }
    for table, build_rows in TABLES.items():
        write_parquet_file(
            table_path(data_dir, table), table, build_rows() + extra_rows.get(table, [])
        )
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        publish_topic_scores,
        pages.search_page_health,
        pages.crawl_coverage,
    ],
)
def test_arrow_batch_size_is_bounded(spark, bulky_dir, job, monkeypatch):
    session = spark.newSession()
    dataframe_cls = type(spark.range(0))
    n_oversized = spark.sparkContext.accumulator(0)
    map_in_arrow = dataframe_cls.mapInArrow

    def instrumented_map_in_arrow(df, func, schema):
        def track_batch_size(batch):
            n_oversized.add(int(batch.nbytes > 5 * 2**20))
            return batch

        if df.sparkSession is not session:
            return map_in_arrow(df, func, schema)
        return map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    assert collect_rows(job(session, bulky_dir)) and n_oversized.value == 0


@pytest.fixture(scope="module")
def scripted_dir(tmp_path_factory):
    """Write synthetic board and search pages, each with a large, unique script element."""
    data_dir = str(tmp_path_factory.mktemp("scripted"))
    for table in ("board_pages", "search_pages"):
        _, crawl_id, url, html, fetched_at = next(
            row for row in TABLES[table]() if row[3]
        )
        scripts = (f"<script>{n}{' ' * 2**16}</script>" for n in range(300))
        rows = [
            (n, crawl_id, url, script + html, fetched_at)
            for n, script in enumerate(scripts)
        ]
        write_parquet_file(table_path(data_dir, table), table, rows)
    return data_dir


@pytest.mark.parametrize("job", [pages.search_page_health, pages.crawl_coverage])
def test_worker_does_not_retain_scripts_from_previous_pages(
    spark, scripted_dir, job, monkeypatch
):
    session = spark.newSession()
    dataframe_cls = type(spark.range(0))
    n_bytes_retained = spark.sparkContext.accumulator(0)
    map_in_arrow = dataframe_cls.mapInArrow

    def instrumented_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            tracemalloc.start()
            for batch in func(batches):
                traces = tracemalloc.take_snapshot().traces
                yield batch
            tracemalloc.stop()
            parser_traces = (
                trace
                for trace in traces
                if trace.traceback[0].filename.endswith("markup.py")
            )
            n_bytes_retained.add(sum(trace.size for trace in parser_traces))

        return map_in_arrow(
            df, trace_memory if df.sparkSession is session else func, schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    assert collect_rows(job(session, scripted_dir))
    assert 0 < n_bytes_retained.value < 4 * 2**20


def test_topics_and_posts_are_never_broadcast(spark, small_dir):
    pairs_df = pages.topic_posts(spark, small_dir)
    assert collect_rows(pairs_df) and "Broadcast" not in get_executed_plan(pairs_df)


def test_last_window_filter_is_pushed_down(spark, small_dir, whole_plans):
    recent_df = scoring.filter_last_window_posts(
        read_table(spark, small_dir, "posts"), timestamp_at(47)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(seen_at.*LessThan\(",
        get_executed_plan(recent_df),
    )


@pytest.mark.parametrize(
    "report",
    [
        trends.topic_window_avg,
        trends.topic_sentiment_rollup,
        trends.topic_sentiment_swings,
        trends.topic_smoothed_mood,
        trends.topic_score_quantiles,
    ],
)
def test_scores_are_column_pruned_and_aggregated_before_shuffle(
    spark, small_dir, report, whole_plans
):
    scan_stage_pattern = (
        r"Exchange .*\n\W*(\w+)(?:(?!Exchange)[\s\S])*?ReadSchema: (.*)"
    )
    scan_stages = re.findall(
        scan_stage_pattern, get_executed_plan(report(spark, small_dir))
    )
    assert scan_stages
    for operator, schema in scan_stages:
        assert operator.endswith("HashAggregate")
        assert (
            schema == "struct<title:string,sentiment_score:double,scored_at:timestamp>"
        )


@pytest.fixture
def no_automatic_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def get_scan_stage(plan: str, scan_pattern: str) -> str:
    """Return the operators between the last scan matching `scan_pattern` and the shuffle above it."""
    *_, last_match = re.finditer(rf"FileScan parquet \[{scan_pattern}", plan)
    return plan[: last_match.start()].rpartition("Exchange hashpartitioning")[2]


def test_leaderboard_uses_single_join(spark, small_dir, no_automatic_broadcast):
    plan = get_executed_plan(trends.window_leaderboard(spark, small_dir))
    assert plan.count("Join") == 1 and plan.count("Exchange") == 2


def test_pages_are_filtered_and_parsed_before_shuffle(
    spark, small_dir, no_automatic_broadcast
):
    plan = get_executed_plan(prototype.prototype_top_topic_posts(spark, small_dir))
    assert re.search(
        r"(?s)MapInArrow.*BroadcastHashJoin.*LeftSemi", get_scan_stage(plan, r"\S*html")
    )


def test_post_texts_are_filtered_before_shuffle(
    spark, small_dir, model, no_automatic_broadcast
):
    plan = get_executed_plan(
        explain.extreme_posts(model, read_table(spark, small_dir, "posts"))
    )
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi", get_scan_stage(plan, r"post_id\S*text")
    )


def test_self_training_shuffles_terms_once(spark, small_dir, model, monkeypatch):
    plans = []

    def capture_plan(self, docs):
        plans.append(docs._jdf.queryExecution().executedPlan().executedPlan())
        return self

    def get_node_names(node):
        children = node.children()
        subtree_names = (
            get_node_names(children.apply(index)) for index in range(children.size())
        )
        return [node.nodeName(), *(name for names in subtree_names for name in names)]

    monkeypatch.setattr(bayes.SentimentModel, "learn", capture_plan)
    bayes.self_train(
        model, model.tokenizer.terms(read_table(spark, small_dir, "posts"))
    )
    assert len(plans) == 3 and not any(
        "Exchange" in get_node_names(plan) for plan in plans
    )


def count_rows_read(spark, action) -> int:
    """Count rows read by the Spark jobs `action` triggers, ignoring jobs from concurrent tests."""
    sc = spark.sparkContext._jsc.sc()
    tag = unique_name("measured")
    first_job_id = sc.dagScheduler().numTotalJobs()
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    status_store, stage_ids = sc.statusStore(), set()
    jobs_newest_first = status_store.jobsList(None).iterator()
    while (
        jobs_newest_first.hasNext()
        and (job := jobs_newest_first.next()).jobId() >= first_job_id
    ):
        if job.jobTags().contains(tag):
            stage_ids.update(map(int, job.stageIds().mkString(" ").split()))
    # A busy session quickly evicts skipped stages from the status store.
    # They read no input, so they are safe to ignore.
    stage_infos = map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    executed_stage_ids = (
        stage.stageId for stage in stage_infos if stage and stage.numCompletedTasks
    )
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_stage_ids
    )


@pytest.mark.parametrize("job", ["fresh_posts", "totals", "alerts", "boards", "scores"])
def test_rows_read_by_small_batch_do_not_grow_with_history(spark, tmp_path, model, job):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")

    def run_stream(table, rows, start_query):
        deliver(input_dir, table, rows)
        await_queries(start_query(stream_path(spark, str(input_dir), table), job_dir))

    def load_batch(days, n_per_day):
        events = [
            (day * 1000 + n, f"{day} {n}", timestamp_at(day * 86_400 + n))
            for day in days
            for n in range(n_per_day)
        ]
        scores = [(n, title, 0.1, time, time) for n, title, time in events] * 5
        if job == "fresh_posts":
            posts = [(n, title, "good", time) for n, title, time in events]
            run_stream(
                "posts",
                posts,
                lambda df, path: fresh_posts.start_fresh_posts(df, model, path),
            )
        elif job == "boards":
            boards = [
                (n, n // 1000 * 256, "", build_board_html(board_row(1, title)), time)
                for n, title, time in events
            ]
            loads.load_board_pages(
                Store(spark, job_dir), make_df(spark, boards, "board_pages")
            )
        elif job == "scores":
            loads.load_scores(Store(spark, job_dir), make_df(spark, scores, "scores"))
        else:
            run_stream(
                "scores",
                scores,
                start_topic_totals if job == "totals" else alerts.start_alerts,
            )

    load_batch([0], 50)
    baseline_rows_read = count_rows_read(spark, lambda: load_batch([20], 2))
    load_batch(range(1, 10), 50)
    assert 0 < count_rows_read(spark, lambda: load_batch([30], 2)) <= baseline_rows_read


def test_fresh_posts_keeps_one_state_row_per_shard(spark, tmp_path, model, monkeypatch):
    monkeypatch.setattr(fresh_posts, "_N_SHARDS", 4, raising=False)
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    for hour, post_ids in ((5, range(300)), (2, range(200, 400)), (3, range(150, 250))):
        deliver(
            input_dir,
            "posts",
            [(n, "topic", f"good {n}", timestamp_at(hour * 3600)) for n in post_ids]
            * 2,
        )
        query = fresh_posts.start_fresh_posts(
            stream_path(spark, str(input_dir), "posts"), model, job_dir
        )
        await_queries(query)
        assert query.lastProgress.stateOperators[0].numRowsTotal == 4
    expected = [
        ("topic", timestamp_at(2 * 3600), 200, 700),
        ("topic", timestamp_at(3 * 3600), 50, 200),
    ]
    hourly_df = fresh_posts.read_fresh_posts(spark, job_dir).drop("avg_score")
    assert_same_rows(
        hourly_df, [*expected, ("topic", timestamp_at(5 * 3600), 150, 300)]
    )


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(9).withColumn("group", F.col("id") % 2)
    top_df = ordering.top_n_per_group(df, ["group"], ["id"], 3)
    assert re.search(
        r"Exchange .*\n\W*WindowGroupLimit .*Partial", get_executed_plan(top_df)
    )


def test_only_small_scans_are_repartitioned_to_default_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(99, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_executed_plan(
        repartition_small_scan(spark.range(99, numPartitions=2 * cores))
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(40_000).withColumns(
        {"key": key, "value": F.pmod(F.hash("id"), F.lit(50))}
    )


def get_largest_partition_share(df) -> float:
    sizes = [n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(0, 5000, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined_df = lookup.salted_join(skewed, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert get_largest_partition_share(joined_df.filter(F.hash("found") != 0)) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_spreads_hot_key_detected_from_lookup_counts(
    skewed, as_if_large, how
):
    counts_df = skewed.filter("key % 3 = 0").groupBy("key").count()
    lookup_df = materialize(counts_df.union(counts_df.filter("key < 9")), "counts")
    joined_df = lookup.join_skewed(skewed, lookup_df, ["key"], how, uses="count")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize("limit", [0, 2**20])
@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_bitmask_id_join_matches_plain_join(spark, configure, how, limit):
    configure(lookup.BROADCAST_SETTING, limit)
    boundary_ids = [None, -(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    df = make_df(
        spark,
        [(n, "row") for n in [*boundary_ids, *range(-70, 70)]],
        "id bigint, text string",
    )
    ids_df = make_df(
        spark,
        [(n, 0) for n in boundary_ids] + [(63, 0), (63, 1)],
        "id bigint, epoch int",
    )
    assert_same_rows(
        lookup.join_ids(df, ids_df, "id", how), df.join(ids_df.distinct(), "id", how)
    )


def test_many_contiguous_ids_are_still_broadcast(spark, as_if_large):
    def get_join_plan(ids_df):
        return get_executed_plan(
            lookup.join_ids(spark.range(10**5), ids_df, "id", "semi")
        )

    assert "Exchange hashpartitioning" not in get_join_plan(spark.range(250))
    assert "Broadcast" not in get_join_plan(spark.range(0, 250 * 64, 64))


def test_history_is_prefiltered_only_if_batch_keys_can_be_broadcast(spark, as_if_large):
    history_df = materialize(spark.range(1000), "history")
    filtered_df = lookup.prefilter_history(history_df, spark.range(998, 1002), ["id"])
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)
    assert sorted(collect_rows(filtered_df)) == [(998,), (999,)]
    assert lookup.prefilter_history(history_df, spark.range(500), ["id"]) is history_df


def test_hot_search_key_triggers_adaptive_skew_join(spark, skewed, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 10_000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    posts_df = skewed.selectExpr(
        "key AS crawl_id", "string(key) AS search_url", "md5(string(id))"
    )
    topics_df = spark.range(5000).selectExpr(
        "id AS crawl_id", "string(id) AS search_url"
    )
    pairs_df = crawls.join_topics_with_posts(topics_df, posts_df)
    assert len(collect_rows(pairs_df)) == skewed.count()
    assert "SortMergeJoin(skew=true)" in get_executed_plan(pairs_df)


def test_high_fanout_topic_post_join_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(1000).selectExpr(
        "if(id < 900, 0, id) AS crawl_id", "'' search_url", "id"
    )
    topics_df = df.withColumnRenamed("id", "topic")
    posts_df = df.filter("id >= 850")
    pairs_df = crawls.join_topics_with_posts(topics_df, posts_df)
    assert_same_rows(pairs_df, topics_df.join(posts_df, crawls.SEARCH_KEY))
    assert get_largest_partition_share(pairs_df) < 0.3


def test_ranking_and_running_aggregates_spread_hot_group_across_partitions(
    skewed, as_if_large
):
    group_window = Window.partitionBy("key").orderBy(F.desc("value"), "id")
    ranked_df = ordering.rank_within_groups(skewed, "key", [F.desc("value"), "id"])
    assert_same_rows(
        ranked_df, skewed.withColumn("position", F.row_number().over(group_window))
    )
    assert len(ranked_df.inputFiles()) == 8

    order_cols = ["key", "id"]
    for running_func, agg_func in (
        (ordering.running_sum, F.sum),
        (ordering.running_max, F.max),
    ):
        expected = skewed.withColumn(
            "so_far", agg_func("id").over(Window.orderBy(*order_cols))
        )
        running_df = running_func(skewed, order_cols, "id", "so_far")
        assert_same_rows(running_df, expected)
        assert (
            get_largest_partition_share(running_df.filter(running_df.so_far >= 0)) < 0.2
        )


@for_reports(
    corpus.term_counts,
    pages.board_rank_moves,
    pages.sentiment_by_board_rank,
    scoring.topic_term_drivers,
    scoring.word_model_scores,
    text.post_terms,
    text.segment_longest_match,
    text.segment_unknown_words,
    training.roc_auc,
    training.smoothing_cross_validation,
    trends.lateness_profile,
    trends.window_leaderboard,
)
@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_large_data_paths_give_the_same_result(
    spark, result, data_dir, report, as_if_large
):
    assert_same_rows(report(spark, data_dir), result)
