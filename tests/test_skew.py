"""Test that skew-aware operations match native Spark and distribute hot keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from casetrail.skew import sampling, windows
from casetrail.skew.groups import build_ordered_groups
from casetrail.skew.joins import SkewJoiner, join_lookup_columns
from casetrail.skew.ranks import (
    join_as_of,
    compute_exact_percentiles,
    add_global_row_number,
    get_top_n,
)
from tests.support import assert_same_rows, collect_sorted_rows

SEGMENT_ROWS = 200


@pytest.fixture
def rows(spark, configure):
    """Return skewed rows: half have key 0, a sixth key 1. `rare` is null for entire segments."""
    configure(sampling.SEGMENT_ROWS_SETTING, SEGMENT_ROWS)
    return spark.range(6000, numPartitions=4).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN 1 ELSE id % 101 + 2 END AS key",
        "id * 7919 % 6007 AS time",
        "id % 7 AS value",
        "if(id % 997 = 0, id, NULL) AS rare",
    )


def max_segment_size(groups) -> int:
    return groups.rows.groupBy("key", "segment").count().agg(F.max("count")).first()[0]


def test_segmented_windows_match_native_windows(rows):
    over_clause = "OVER (PARTITION BY key ORDER BY time)"
    expected_df = rows.selectExpr(
        "*",
        f"row_number() {over_clause} AS number",
        f"sum(value) {over_clause} AS so_far",
        "sum(rare) OVER (PARTITION BY key) AS in_all",
        f"lag(value) {over_clause} AS before",
        f"lead(value) {over_clause} AS after",
        f"last(rare, true) {over_clause} AS newest",
    )
    groups = build_ordered_groups(rows, ["key"], ["time"]).with_windows(
        number=windows.row_number(),
        so_far=windows.running_sum("value"),
        in_all=windows.group_sum("rare"),
        before=windows.lag("value"),
        after=windows.lead("value"),
        newest=windows.latest("rare"),
    )
    assert len(groups.hot_hashes) == 2
    assert_same_rows(groups.rows.select(expected_df.columns), expected_df)


def test_long_sort_keys_are_ordered_but_not_used_as_split_points(rows):
    paths_df = rows.withColumn(
        "path", expr("array_repeat(time, if(value < 2, 1000, 2))")
    )
    groups = build_ordered_groups(paths_df, ["key"], ["path"])
    assert groups.hot_hashes
    # Split points are plan literals, so a long one would appear as a page ID repeated many times.
    assert not re.search(
        r"(\d+,)\1{5}", groups.rows._jdf.queryExecution().analyzed().toJSON()
    )
    expected_df = rows.selectExpr(
        "key", "time", "row_number() OVER (PARTITION BY key ORDER BY time)"
    )
    assert collect_sorted_rows(
        groups.numbered("number").rows.select("key", "time", "number")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("order", ["time", "value"])
def test_segment_size_is_bounded_even_with_tied_sort_keys(rows, order):
    groups = build_ordered_groups(rows, ["key"], [order]).numbered("number")
    assert max_segment_size(groups) < 3 * SEGMENT_ROWS
    assert groups.rows.select("key", "number").distinct().count() == 6000


@pytest.mark.parametrize(
    ("boundary", "is_common"), [("value < 2", True), ("false", False)]
)
def test_hot_keys_are_split_with_or_without_boundary_rows(rows, boundary, is_common):
    groups = build_ordered_groups(rows, ["key"], ["time"], boundary=expr(boundary))
    assert groups.cut_at_boundaries == is_common
    assert max_segment_size(groups) < 5 * SEGMENT_ROWS


def test_distinct_deduplicates_heavily_repeated_rows(rows):
    duplicated_df = rows.selectExpr("key", "if(key = 0, 5, time DIV 2) AS time")
    groups = build_ordered_groups(duplicated_df, ["key"], ["time"], distinct=True)
    assert_same_rows(groups.rows.select("key", "time"), duplicated_df.distinct())


def test_sample_size_is_bounded_regardless_of_input_size(spark, configure):
    configure(sampling.SEGMENT_ROWS_SETTING, 1)
    sizes = [
        sampling.bounded_sample(spark.range(n), col("id")).count()
        for n in (10**4, 10**5)
    ]
    assert sizes[0] == sizes[1] < 10**4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_native_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c")], "key int, label string"
    )
    assert_same_rows(
        SkewJoiner(rows, "key").join(lookup_df, how), rows.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(rows, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = SkewJoiner(rows, "key").join(rows.groupBy("key").count())
    partitions_df = (
        joined_df.select("key", spark_partition_id().alias("task"))
        .where("key = 0")
        .distinct()
    )
    assert partitions_df.count() >= 4


def test_joins_multiple_columns_to_one_lookup_table(spark, rows):
    lookup_df = spark.range(5).selectExpr("id", "2 * id AS doubled")
    columns = ["key", "value"]
    expected_df = rows.selectExpr(
        "time", *(f"if({name} < 5, 2 * {name}, NULL)" for name in columns)
    )
    joined_df = join_lookup_columns(rows, columns, lookup_df, "left")
    assert_same_rows(
        joined_df.select("time", "key_doubled", "value_doubled"), expected_df
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_with_small_and_large_limits(rows, limit):
    ranked_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY time) AS rank_no"
    )
    assert_same_rows(
        get_top_n(rows, ["time"], limit, ["key"]),
        ranked_df.where(f"rank_no <= {limit}"),
    )


def test_global_row_numbers_are_consecutive_in_sort_order(rows):
    actual = sorted(
        add_global_row_number(rows, ["time"], "number")
        .select("time", "number")
        .collect()
    )
    assert [row.number for row in actual] == list(range(1, 6001))


def test_exact_percentiles_use_nearest_rank(rows):
    actual_df = compute_exact_percentiles(
        rows.groupBy("key", "time").count(), ["key"], "time", {"p90": 90}
    )
    nearest_rank_expr = (
        "element_at(sort_array(collect_list(time)), int(ceil(count(*) * 0.9)))"
    )
    assert_same_rows(actual_df, rows.groupBy("key").agg(expr(nearest_rank_expr)))


def test_as_of_join_returns_version_effective_at_event_time(spark):
    versions_df = spark.createDataFrame(
        [
            (1, None, None, "first"),
            (1, 10, 2, "later edit"),
            (1, 10, 1, "edit"),
            (2, 10, 3, "new"),
        ],
        "page long, epochtime long, edit long, version string",
    )
    events_df = spark.createDataFrame(
        [(1, 9), (1, 10), (2, 9), (2, 11)], "page long, epochtime long"
    )
    expected = [(1, 9, "first"), (1, 10, "later edit"), (2, 9, None), (2, 11, "new")]
    assert_same_rows(join_as_of(events_df, versions_df, "page", "edit"), expected)


def test_small_input_is_not_sampled(spark):
    assert sampling.is_small(spark.range(1000))
    assert not sampling.is_small(spark.range(10**9))
    assert collect_sorted_rows(
        build_ordered_groups(spark.range(1), ["id"], ["id"]).rows
    ) == [(0,)]
