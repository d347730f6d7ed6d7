"""Test sketches, sampling, bucketing and pattern mining against exact counts and error bounds."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from casetrail.jobs.export import export_sample
from casetrail.operators.lengths import bucket_by_length, bucket_ranges
from casetrail.operators.sketches import (
    find_heavy_hitter_paths,
    find_heavy_hitter_texts,
    is_sampled_user,
)
from casetrail.plans import estimates, paths, storage
from casetrail.sources.ledger import VersionedOutput
from casetrail.sources.tables import read_table
from tests.support import query_duckdb, assert_same_rows, make_steps

PATH_COUNTS_SQL = "WITH {paths} SELECT path, count(*) FROM paths GROUP BY path"


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_distinct_paths_is_within_five_percent(spark, any_dir):
    exact_sql = """WITH {paths}
        SELECT grain, epoch_ms(date_trunc(grain, epoch_ms(path_start))),
               count(*), count(DISTINCT path)
        FROM (SELECT *, unnest(['day', 'week']) AS grain FROM paths) GROUP BY ALL
        UNION ALL SELECT 'all', 0, count(*), count(DISTINCT path) FROM paths"""
    expected = sorted(query_duckdb(any_dir, exact_sql))
    actual = sorted(estimates.approx_distinct_paths(spark, any_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        is_within_tolerance(approx[3], exact[3], 0.05, 2)
        for approx, exact in zip(actual, expected)
    )


def assert_heavy_hitters(actual, counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {row.path_text for row in actual} >= {
        p for p, n in counts.items() if n >= total / 500
    }
    for text, estimate, total_paths in actual:
        assert total_paths == total and counts[text] >= total / 1000
        assert abs(estimate - counts[text]) <= total / 1000


def test_finds_all_heavy_hitter_paths(spark, any_dir):
    counts = {
        str(path): count for path, count in query_duckdb(any_dir, PATH_COUNTS_SQL)
    }
    assert_heavy_hitters(estimates.approx_heavy_paths(spark, any_dir).collect(), counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "if(id % 2 = 0, id + 1000, bigint(sqrt(id)) DIV 3)"
    df = spark.range(400_000, numPartitions=5).selectExpr(
        f"string({page_expr}) AS path_text"
    )
    assert_heavy_hitters(
        find_heavy_hitter_texts(df).collect(),
        dict(df.groupBy("path_text").count().collect()),
    )


def test_long_heavy_hitter_path_is_not_truncated(spark):
    long_path, short_path = list(range(40)), [4, 9]
    actual = find_heavy_hitter_paths(
        make_steps(spark, [long_path] * 5 + [short_path] * 4 + [[*long_path, 1]]),
        one_in=3,
    )
    assert_same_rows(actual, [(str(long_path), 5, 10), (str(short_path), 4, 10)])


def test_duration_quantiles_are_within_rank_error(spark, any_dir):
    daily_durations_sql = """WITH {paths}
        SELECT epoch_ms(date_trunc('day', epoch_ms(path_end))),
               list_sort(list(path_end - path_start))
        FROM paths WHERE is_resolved GROUP BY ALL"""
    durations = dict(query_duckdb(any_dir, daily_durations_sql))
    actual = sorted(estimates.approx_duration_quantiles(spark, any_dir).collect())
    assert [row[:2] for row in actual] == sorted(
        itertools.product(durations, (50, 90, 99))
    )
    for day, percentile, count, duration in actual:
        rank = math.ceil(count * percentile / 100)
        rank_error = math.ceil(count / 200)
        assert count == len(durations[day])
        assert (
            duration
            in durations[day][max(rank - 1 - rank_error, 0) : rank + rank_error]
        )


def test_page_reach_approximates_exact_user_count(spark, any_dir):
    exact_sql = """WITH seen AS (
            SELECT pageid_target AS page, userid,
                   epoch_ms(date_trunc('day', epoch_ms(epochtime))) AS day
            FROM click_log WHERE userid + epochtime + pageid_target IS NOT NULL),
        days AS (SELECT page, day, count(*) AS visits FROM seen GROUP BY ALL)
        SELECT page, days.day, visits, count(DISTINCT userid) FROM days JOIN seen USING (page)
        WHERE days.day - seen.day BETWEEN 0 AND 6 * 86400000 GROUP BY ALL"""
    expected = sorted(query_duckdb(any_dir, exact_sql))
    actual = sorted(estimates.approx_page_reach(spark, any_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    pairs = [(approx[3], exact[3]) for approx, exact in zip(actual, expected)]
    assert all(is_within_tolerance(*pair, 0.2, 3) for pair in pairs)
    assert sum(is_within_tolerance(*pair, 0.05, 2) for pair in pairs) >= 0.99 * len(
        pairs
    )


def test_sample_customers_returns_row_count_for_every_customer(spark, any_dir):
    counts_sql = "SELECT userid, count(*) FROM click_log WHERE userid IS NOT NULL GROUP BY userid"
    customers = storage.sample_customers(spark, any_dir)
    assert_same_rows(customers.drop("in_sample"), query_duckdb(any_dir, counts_sql))


def test_sample_table_contains_full_history_of_sampled_users(spark, data_dir, tmp_path):
    clicks = read_table(spark, data_dir, "click_log")
    sampled_ids = [
        row.userid
        for row in export_sample(clicks, str(tmp_path)).collect()
        if row.in_sample
    ]
    sample_df = spark.read.parquet(VersionedOutput(spark, str(tmp_path)).current())
    assert sampled_ids
    assert_same_rows(sample_df, clicks.where(col("userid").isin(sampled_ids)))


@pytest.mark.parametrize("step", [1, 2, 10, 2**32])
def test_samples_ten_percent_regardless_of_id_pattern(spark, step):
    users = spark.range(0, 10_000 * step, step).toDF("userid")
    assert abs(users.where(is_sampled_user()).count() - 1000) <= 151


def test_paths_are_assigned_to_bucket_range_by_length(spark, any_dir):
    ranges = [(0, 8), (9, 14), (15, 19), (20, 22), (23, 24), (25, 29)]
    actual = paths.length_buckets(spark, any_dir).collect()
    expected = [
        (str(p), n, *ranges[min(len(p), 6) - 1])
        for p, n in query_duckdb(any_dir, PATH_COUNTS_SQL)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.bucket_low <= row.bucket_no <= row.bucket_high for row in actual)
    assert [row.bucket_no for row in actual] == sorted(row.bucket_no for row in actual)


def test_evenly_spaced_page_ids_do_not_skew_buckets(spark):
    paths_df = spark.range(6000).selectExpr(
        "array_repeat(id * 360, int(id % 6) + 1) AS path"
    )
    sizes = Counter(row.bucket_no for row in bucket_by_length(paths_df).collect())
    for low, high in bucket_ranges(30):
        assert all(
            sizes[bucket] < 1.5 * 1000 / (high - low + 1)
            for bucket in range(low, high + 1)
        )


@pytest.mark.parametrize("buckets", [1, 10, 11, 30, 1000])
def test_bucket_ranges_use_every_bucket_once(buckets):
    bucket_ids = [
        bucket
        for low, high in bucket_ranges(buckets)
        for bucket in range(low, high + 1)
    ]
    assert bucket_ids == list(range(max(buckets, 10)))


def test_sequential_patterns_match_exhaustive_search(spark, any_dir):
    counts = query_duckdb(any_dir, PATH_COUNTS_SQL)
    min_support = max(10, sum(count for _, count in counts) / 200)

    def extend_pattern(prefix, suffixes):
        suffixes_by_page = defaultdict(list)
        for suffix, count in suffixes:
            for page in set(suffix):
                suffixes_by_page[page].append((suffix[suffix.index(page) + 1 :], count))
        for page, next_suffixes in suffixes_by_page.items():
            support = sum(count for _, count in next_suffixes)
            if support >= min_support and prefix:
                yield str([*prefix, page]), support, support / sum(
                    n for _, n in suffixes
                )
            if support >= min_support and len(prefix) < 4:
                yield from extend_pattern([*prefix, page], next_suffixes)

    assert_same_rows(
        paths.sequential_patterns(spark, any_dir), list(extend_pattern([], counts))
    )
