"""Test splitting click histories into paths, using handwritten examples and random logs."""

import random
from collections import Counter
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from casetrail.functions.clock import EARLIEST_MS, IDLE_MS, LATEST_MS, WEEK_MS
from casetrail.operators import frequency, patterns, timing
from casetrail.operators.affinity import page_affinity
from casetrail.operators.chains import untangle
from casetrail.operators.flows import build_sankey_rows, funnel
from casetrail.operators.paths import (
    build_numbered_paths,
    resolve_paths,
    sessionize_cases,
    build_user_history,
)
from casetrail.operators.steps import PATH_KEY
from casetrail.operators.turnarounds import flag_turnarounds
from casetrail.operators.variants import main_variants
from casetrail.skew.sampling import SEGMENT_ROWS_SETTING
from tests.support import (
    assert_same_rows,
    click_log,
    make_clicks_from_histories,
    make_paths,
    collect_sorted_rows,
    make_steps,
)


def test_interleaved_users_get_separate_paths(spark):
    clicks_df = click_log(
        spark,
        [
            (1515764691, 1, 11, 28, False),
            (1515764752, 2, 11, 35, False),
            (1515764876, 2, 35, 42, True),
            (1515764997, 1, 28, 35, False),
            (1515765000, 1, 35, 42, True),
        ],
    )
    paths_df = resolve_paths(clicks_df).select(
        "path_start", "userid", "path", "path_length"
    )
    assert collect_sorted_rows(paths_df) == [
        (1515764691, 1, [28, 35, 42], 3),
        (1515764752, 2, [35, 42], 2),
    ]

    ranking_df = frequency.rank_paths(frequency.count_run_paths(clicks_df))
    assert collect_sorted_rows(ranking_df) == [
        (1, [], 2),
        (2, [28, 35, 42], 1),
        (3, [35, 42], 1),
    ]
    assert collect_sorted_rows(build_sankey_rows(ranking_df, 42)) == [
        (2, "[28, 35]", "42", 1),
        (3, "[35]", "42", 1),
    ]


def test_path_splitting_handles_resolution_flags_and_null_pages(spark):
    expected = {
        "1 2! 3": [([1, 2], True), ([3], False)],
        "1! 2!": [([1], True), ([2], True)],
        "1? 2!": [([1, 2], True)],
        "1 _! 2!": [([1], True), ([2], True)],
        "1 _ 2!": [([1, 2], True)],
        "_! 5 _": [([5], False)],
        "_ _!": [],
    }
    actual_df = build_numbered_paths(make_clicks_from_histories(spark, *expected))
    assert collect_sorted_rows(
        actual_df.select("userid", "path_no", "path", "is_resolved")
    ) == [
        (userid, path_no, *path)
        for userid, paths in enumerate(expected.values(), start=1)
        for path_no, path in enumerate(paths, start=1)
    ]


def test_run_counts_include_empty_path_per_user_ending_on_a_resolution(spark):
    clicks_df = make_clicks_from_histories(spark, "1!", "1! 2", "_!", "1! _")
    assert_same_rows(
        frequency.count_run_paths(clicks_df), [([], 2), ([1], 3), ([2], 1)]
    )
    assert collect_sorted_rows(
        frequency.count_run_paths(clicks_df, resolved_only=True)
    ) == [([1], 3)]


def test_ranking_breaks_ties_by_numerically_smaller_path(spark):
    counts_df = frequency.count_paths(
        make_paths(spark, [[10], [9, 1], [9], [-1], [70], [70]])
    )
    expected = [(1, [70], 2), (2, [-1], 1), (3, [9], 1), (4, [9, 1], 1)]
    assert collect_sorted_rows(frequency.rank_paths(counts_df, limit=4)) == expected


def test_weekly_movers_count_duplicates_and_skip_null_user_or_time(spark):
    week1_ms = 1_517_184_000_000  # a Monday
    week2_ms = week1_ms + WEEK_MS
    clicks_df = click_log(
        spark,
        [
            (week1_ms, 1, 0, 4, True),
            (week2_ms - 1, 2, 0, None, None),
            (week2_ms, 2, 0, 9, True),
            (week2_ms + 1, 2, 0, 9, False),
            (week2_ms, 3, 0, None, True),
            (week2_ms, None, 0, 4, True),
            (None, 1, 0, 4, True),
        ],
    )
    paths_df = resolve_paths(clicks_df.union(clicks_df.where("event_id = 0")))
    expected = [(week1_ms, 1, [4], 2, None, 0), (week2_ms, 1, [9], 1, 2, 1)]
    assert collect_sorted_rows(frequency.weekly_movers(paths_df, limit=1)) == expected


def test_sankey_accepts_home_page_target_and_labels_single_page_paths_as_self(spark):
    ranking_df = frequency.rank_paths(
        frequency.count_run_paths(make_clicks_from_histories(spark, "3 0! 0! 4!"))
    )
    assert collect_sorted_rows(build_sankey_rows(ranking_df, 0).drop("rank_no")) == [
        ("[3]", "0", 1),
        ("self", "0", 1),
    ]


def test_history_arrays_stay_aligned_with_nulls_and_split_into_blocks(spark):
    assert collect_sorted_rows(
        build_user_history(make_clicks_from_histories(spark, "1 _? 3!"), block_size=2)
    ) == [
        (1, 1, 2, [0, 1000], [None, 1], [1, None], [False, None]),
        (1, 2, 1, [2000], [None], [3], [True]),
    ]


def test_session_splits_only_when_gap_exceeds_idle_timeout(spark):
    times = [0, IDLE_MS, 2 * IDLE_MS + 1]
    clicks_df = click_log(
        spark, [(time, 1, None, page, False) for page, time in enumerate(times)]
    )
    cases_df = sessionize_cases(clicks_df, report_ms=times[-1] + IDLE_MS).select(
        "path", "outcome"
    )
    assert collect_sorted_rows(cases_df) == [([0, 1], "abandoned"), ([2], "open")]


def test_extreme_timestamps_are_treated_as_long_gaps(spark):
    clicks_df = click_log(spark, [(EARLIEST_MS, 1, 0, 4, False), (5, 1, 3, 9, True)])
    cases_df = sessionize_cases(clicks_df, report_ms=0).select("path", "outcome")
    assert collect_sorted_rows(cases_df) == [([4], "abandoned"), ([9], "resolved")]
    assert (
        timing.compute_resolution_times(resolve_paths(clicks_df)).first().max_ms
        == LATEST_MS
    )
    assert timing.compute_dwell_times(clicks_df).count() == 0


def test_turnarounds_can_overlap_and_exclude_reloads(spark):
    clicks_df = make_clicks_from_histories(spark, "1 2 _ 1 2", "1 1 1", "1 2! 1")
    flagged_df = flag_turnarounds(clicks_df).select(
        "userid", "turnarounds", "first_pivot"
    )
    assert collect_sorted_rows(flagged_df) == [
        (1, 2, 2),
        (2, 0, None),
        (3, 0, None),
        (3, 0, None),
    ]


def test_loop_removal_is_consistent_for_short_and_long_paths(spark):
    short_path = [1, 2, 3, 2, 2, 4, 3]
    long_path = [1, *range(100, 5100), *short_path]
    routes_df = patterns.count_loop_free_routes(
        make_paths(spark, [short_path, long_path])
    )
    assert collect_sorted_rows(routes_df) == [
        ("[1, 2, 4, 3]", 2, 2, len(short_path) + len(long_path) - 8)
    ]


def test_prefix_tree_has_no_depth_limit(spark):
    tree_df = patterns.build_prefix_tree(
        make_steps(spark, [range(40)] * 2 + [range(20)]), min_paths=2
    )
    expected = [(depth, 3 if depth <= 20 else 2) for depth in range(1, 41)]
    assert_same_rows(tree_df.select("depth", "path_count"), expected)


@pytest.mark.parametrize(
    "analysis",
    [
        patterns.frequent_subpaths,
        partial(patterns.sequential_patterns, max_length=3),
        partial(funnel, pages=[0, 1, 0, 2, 3, 3, 1]),
    ],
)
def test_chunked_analysis_matches_unchunked(spark, analysis):
    rng = random.Random(0)
    steps_df = make_steps(
        spark, [rng.choices(range(4), k=length) for length in range(1, 50)]
    )
    expected = analysis(steps_df).collect()
    assert len(expected) > 5
    assert_same_rows(analysis(steps_df, chunk_size=5), expected)


def test_parallel_tabs_are_separated_regardless_of_chain_length(spark):
    hops = [(n, 1, n, n + 1, False) for n in range(70)]
    tab_hops = [
        (70, 1, 3, 900, False),
        (71, 1, 70, 71, True),
        (72, 1, 900, None, False),
    ]
    stale_hops = [(72, 1, 71, 5, False), (IDLE_MS + 3, 1, 3, 8, False)]
    actual_df = untangle(click_log(spark, hops + tab_hops + stale_hops)).select(
        "path", "is_resolved"
    )
    expected = [
        (list(range(1, 72)), True),
        ([1, 2, 3, 900], False),
        ([5], False),
        ([8], False),
    ]
    assert_same_rows(actual_df, expected)


def test_variants_are_found_anywhere_in_a_long_path(spark):
    main_path = list(range(3000))
    variants = [
        main_path[1:],
        [*main_path, 7],
        [*main_path[:1500], -1, *main_path[1501:]],
    ]
    actual_df = main_variants(
        make_paths(spark, [main_path, main_path, *variants, main_path[1:-1]])
    )
    assert_same_rows(
        actual_df, [(str(variant), 1, str(main_path), 2) for variant in variants]
    )


def test_affinity_is_independent_of_narrow_size_threshold(spark):
    steps_df = make_steps(spark, [range(n % 5, n % 5 + n % 13 + 1) for n in range(60)])
    expected = page_affinity(steps_df, narrow_size=100).collect()
    assert expected
    assert_same_rows(page_affinity(steps_df, narrow_size=4), expected)


def test_affinity_counts_very_wide_paths_without_enumerating_page_pairs(spark):
    # Enumerating every page pair in these three paths would produce 15 billion rows.
    crawls_df = spark.range(3).selectExpr(
        "-id", "0", "0", "explode(sequence(id, 100000)) AS page"
    )
    crawls_df = crawls_df.withColumn("before", lit(None))
    steps_df = make_steps(spark, [[5, 6]] * 7 + [[0, 6]] * 8).select(
        *PATH_KEY, "pageid", "before"
    )
    steps_df = steps_df.union(crawls_df)
    assert collect_sorted_rows(
        page_affinity(steps_df).select("page_a", "page_b", "both_count")
    ) == [(5, 6, 10)]


def _nullable(strategy):
    return st.one_of(strategy, strategy, strategy, st.none())


_CLICK_STRATEGY = st.tuples(
    _nullable(st.integers(0, 9)),
    _nullable(st.sampled_from([1, 1, 1, 2])),
    st.none(),
    _nullable(st.integers(0, 3)),
    _nullable(st.booleans()),
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_CLICK_STRATEGY, min_size=150, max_size=250))
def test_paths_contain_every_page_view_once_and_in_order(spark, configure, rows):
    configure(SEGMENT_ROWS_SETTING, 16)
    valid_rows = sorted(
        (row for row in rows if None not in row[:2]), key=lambda row: row[0]
    )
    paths = sorted(
        build_numbered_paths(click_log(spark, rows).repartition(3)).collect()
    )
    for user in (1, 2):
        pages = [
            page
            for _, userid, _, page, _ in valid_rows
            if userid == user and page is not None
        ]
        user_paths = [path for path in paths if path.userid == user]
        assert [page for path in user_paths for page in path.path] == pages
        assert [path.path_no for path in user_paths] == list(
            range(1, len(user_paths) + 1)
        )
        assert all(path.is_resolved for path in user_paths[:-1])
    resolution_counts = Counter(
        page for *_, page, flag in valid_rows if flag and page is not None
    )
    assert resolution_counts <= Counter(
        path.path[-1] for path in paths if path.is_resolved
    )


def test_short_duration_chains_are_not_materialized_per_click(spark, scratch_rows):
    hops = [(n, user, n, n + 1, False) for user in range(10) for n in range(50)]
    actual_df = untangle(click_log(spark, hops)).select("userid", "path")
    assert_same_rows(actual_df, [(user, list(range(1, 51))) for user in range(10)])
    assert sum(scratch_rows) < len(hops)


def test_chains_stay_intact_across_days_batches_and_bursts(
    spark, configure, tiny_segments
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    slow_hops = [((n - 40) * IDLE_MS, 1, n, n + 1, False) for n in range(100)]
    tab_hops = [((n - 40) * IDLE_MS, 1, n, -n, True) for n in range(1, 100, 3)]
    burst_hops = [(0, 2, n, n + 1, False) for n in range(90)]
    actual_df = untangle(click_log(spark, slow_hops + tab_hops + burst_hops))
    expected = [
        (1, [*range(1, n + 1), -n], -40 * IDLE_MS, time)
        for time, _, n, _, _ in tab_hops
    ]
    expected += [(1, list(range(1, 101)), -40 * IDLE_MS, 59 * IDLE_MS)]
    expected += [(2, list(range(1, 91)), 0, 0)]
    assert_same_rows(
        actual_df.select("userid", "path", "path_start", "path_end"), expected
    )


def test_short_path_patterns_are_not_materialized_per_path(spark, scratch_rows):
    paths = [[1, 2, 100 + n, 3, 4, 5] for n in range(200)]
    actual = patterns.sequential_patterns(make_steps(spark, paths)).collect()
    assert len(actual) == 26 and {row[1:] for row in actual} == {(200, 1.0)}
    assert sum(scratch_rows) < 2 * len(paths)
