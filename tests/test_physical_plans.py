"""Check physical plans for performance problems that timing small inputs would not reveal."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, spark_partition_id

from casetrail.graph import importance
from casetrail.models.embeddings import similar_pages
from casetrail.operators import frequency
from casetrail.operators.paths import split_histories
from casetrail.plans import estimates, pages, paths, storage
from casetrail.plans.inputs import (
    click_log,
    load_paths,
    open_message_topic,
    load_steps_with_positions,
)
from casetrail.skew.sampling import SEGMENT_ROWS_SETTING
from casetrail.skew.tasks import TASK_BYTES_SETTING
from casetrail.sources.messages import decode_clicks
from casetrail.sources.scratch import materialize
from casetrail.sources.tables import table_path


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed_dir(spark, configure, tmp_path) -> str:
    """Write a skewed click log in which one hot user has a third of the rows (20 segments)."""
    configure(SEGMENT_ROWS_SETTING, 2000)
    spark.range(120_000).selectExpr(
        "id AS event_id",
        "id AS epochtime",
        "if(id % 3 = 0, -1, id % 5000) AS userid",
        "id % 20 AS pageid_target",
        "hash(id) % 4 = 0 AS case_status",
    ).write.parquet(table_path(str(tmp_path), "click_log"))
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["data_dir", "skewed_dir"])
def test_path_rank_uses_one_scan_and_two_shuffles(spark, request, plan_of, folder):
    plan = plan_of(paths.path_rank(spark, request.getfixturevalue(folder)))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert "Python" not in plan and "pageid_origin" not in plan
    assert re.search(
        r"PushedFilters: \[IsNotNull\(userid\), IsNotNull\(epochtime\)\]", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        paths.path_length_stats,
        paths.path_length_distribution,
        paths.efficiency_rollup,
        paths.frequent_subpaths,
        paths.resolution_survival,
        paths.open_case_backlog,
        paths.turnaround_paths,
        pages.page_scorecard,
        pages.repeat_contacts,
        storage.slice_boundary_loss,
    ],
)
def test_queries_avoid_unnecessary_collect_list(spark, data_dir, plan_of, query):
    assert "collect_list" not in plan_of(query(spark, data_dir))


def test_path_splitting_and_numbering_share_one_shuffle(
    spark, data_dir, plan_of, configure
):
    configure(SEGMENT_ROWS_SETTING, 10**9)
    assert plan_of(paths.resolve_paths(spark, data_dir)).count("Exchange") == 1


@pytest.mark.parametrize("query", [paths.resolve_paths, paths.user_history])
def test_non_hot_keys_use_one_scan_and_one_shuffle_on_skewed_input(
    spark, skewed_dir, plan_of, query
):
    plan = plan_of(query(spark, skewed_dir))
    non_hot_plan = plan[: plan.index("click_log.parquet")]
    assert plan.count("click_log.parquet") == 1 and non_hot_plan.count("Exchange") == 1
    assert "Not(EqualTo(userid,-1))" in plan


def test_time_slice_uses_partition_pruning(spark, data_dir, plan_of):
    plan = plan_of(storage.read_time_slice(spark, data_dir))
    assert re.search(r"PartitionFilters: \[[^\]]", plan) and "DataFilters: []" in plan


def test_messages_are_parsed_once(spark, data_dir, plan_of):
    assert (
        plan_of(decode_clicks(open_message_topic(data_dir).read(spark))).count(
            "from_json("
        )
        == 1
    )


def test_hot_key_does_not_skew_partition_sizes(spark, skewed_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fragments_df = split_histories(click_log(spark, skewed_dir)).rows
    sizes = [
        n
        for _, n in fragments_df.groupBy(spark_partition_id())
        .sum("path_length")
        .collect()
    ]
    assert sum(sizes) == 120_000 and max(sizes) < 120_000 / 4


def test_step_partitions_scale_with_input_size(spark, skewed_dir, configure):
    configure(TASK_BYTES_SETTING, 20_000)
    steps_df = load_steps_with_positions(spark, skewed_dir)
    sizes = [
        n
        for _, n in steps_df.groupBy(spark_partition_id())
        .agg(count("position"))
        .collect()
    ]
    assert sum(sizes) == 120_000 and max(sizes) < 120_000 / 10


def test_path_partitions_scale_with_input_size(spark, skewed_dir, configure):
    configure(TASK_BYTES_SETTING, 20_000)
    by_partition = load_paths(spark, skewed_dir).groupBy(spark_partition_id())
    sizes = [n for _, n in by_partition.agg(F.sum(size("path"))).collect()]
    assert sum(sizes) == 120_000 and max(sizes) < 120_000 / 10


def test_weekly_ranking_partitions_scale_with_input_size(spark, configure, monkeypatch):
    configure(SEGMENT_ROWS_SETTING, 2000)
    configure(TASK_BYTES_SETTING, 5_000)
    partition_counts = []

    def record_partition_count(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df)

    monkeypatch.setattr(frequency, "materialize", record_partition_count)
    week_df = spark.range(50_000).selectExpr(
        "id AS path_start", "array(xxhash64(id)) AS path"
    )
    ranks = [
        row.rank_no
        for row in frequency.weekly_movers(week_df).orderBy("path").collect()
    ]
    assert ranks == list(range(1, 1001)) and partition_counts[0] > 50


def test_traffic_spikes_shuffle_clicks_and_hourly_counts_once_each(
    spark, data_dir, plan_of, configure
):
    configure(SEGMENT_ROWS_SETTING, 10**9)
    configure(TASK_BYTES_SETTING, 20_000)
    plan = plan_of(pages.traffic_spikes(spark, data_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "REPARTITION_BY_NUM" in plan


def test_quality_report_casts_before_shuffle_and_scales_partitions_with_input_size(
    spark, data_dir, plan_of, configure
):
    configure(SEGMENT_ROWS_SETTING, 10**9)
    configure(TASK_BYTES_SETTING, 5_000)
    plan = plan_of(storage.store_quality_report(spark, data_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    pre_shuffle_plan = plan[plan.rindex("Exchange") :]
    assert pre_shuffle_plan.count("try_cast") == plan.count("try_cast") == 4
    assert "REPARTITION_BY_NUM" in pre_shuffle_plan


def test_similarity_plan_has_no_per_dimension_expressions(spark, plan_of):
    vectors = [(1, [1.0, 0.0]), (2, [0.6, 0.8]), (3, [0.0, 1.0])]
    vectors_df = spark.createDataFrame(vectors, "pageid long, vector array<float>")
    contexts_df = spark.createDataFrame(
        [(1, 2), (1, 3), (2, 3)], "pageid long, context long"
    )
    actual_df = similar_pages(vectors_df, contexts_df)
    assert not re.search(r"vector#\d+\[", plan_of(actual_df))
    row = actual_df.where("pageid = 2").first()
    assert row.similar_pages == [3, 1] and row.similarities == pytest.approx([0.8, 0.6])


def test_rollup_scans_once_and_repartitions_without_expand(
    spark, skewed_dir, plan_of, configure
):
    configure(TASK_BYTES_SETTING, 20_000)
    plan = plan_of(paths.efficiency_rollup(spark, skewed_dir))
    assert (
        "Expand" not in plan
        and "REPARTITION_BY_NUM" in plan
        and plan.count("FileScan") == 1
    )


def test_recommender_does_not_shuffle_by_user_and_candidate(
    spark, data_dir, plan_of, configure
):
    configure(SEGMENT_ROWS_SETTING, 10**9)
    plan = plan_of(estimates.solution_recommender(spark, data_dir))
    assert not re.search(r"hashpartitioning\(userid#\d+L, solution", plan)


def test_page_importance_iterations_reuse_edge_shuffle(
    spark, data_dir, plan_of, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(
        importance, "settle", lambda state, step, unsettled: step(state).dropna()
    )
    plan = plan_of(importance.page_importance(click_log(spark, data_dir)))
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*probability[^>]*)>", plan)
    assert set(read_schemas) == {"pageid:bigint,receiver:bigint,probability:double"}
    assert "ReusedExchange" in plan
