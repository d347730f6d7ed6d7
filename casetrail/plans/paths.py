"""Browsing path analyses over the click log: construction, frequency, length and similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetrail.operators import (
    chains,
    cohorts,
    experiments,
    flows,
    frequency,
    lengths,
    paths,
    patterns,
    timing,
    turnarounds,
)
from casetrail.operators.quality import find_robots
from casetrail.operators.variants import main_variants
from casetrail.plans.inputs import (
    click_log,
    load_paths_with_ids,
    load_paths,
    load_solved_paths,
    load_steps_with_positions,
)
from casetrail.sources.ledger import publish_table
from casetrail.sources.scratch import new_scratch_path
from casetrail.sources.tables import read_table

FUNNEL_PAGES = (0, 1, 4, 9)
REPORT_MS = 1_518_998_400_000  # 2018-02-19 00:00 UTC


def path_rank(
    spark: SparkSession,
    data_dir: str,
    limit: int = frequency.RANKING_SIZE,
    resolved_only: bool = False,
) -> DataFrame:
    """Rank the most frequent paths in the full click log (top 1000 by default)."""
    paths_df = (
        load_solved_paths(spark, data_dir)
        if resolved_only
        else load_paths(spark, data_dir)
    )
    return frequency.rank_paths(frequency.count_paths(paths_df), limit)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's clicks in time order, as parallel arrays of up to 1000 clicks."""
    return paths.build_user_history(click_log(spark, data_dir))


def resolve_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's clicks into numbered paths, with their times and lengths."""
    return paths.build_numbered_paths(click_log(spark, data_dir))


def idle_timeout_cases(
    spark: SparkSession, data_dir: str, report_ms: int = REPORT_MS
) -> DataFrame:
    """Sessionize clicks by resolution and idle timeout into resolved, open and abandoned cases."""
    return paths.sessionize_cases(click_log(spark, data_dir), report_ms)


def untangle_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate interleaved cases by tracing each click back to its origin page."""
    return chains.untangle(click_log(spark, data_dir))


def path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each distinct path with SQL, leaving the `paths` view registered for later queries."""
    return frequency.with_coverage(
        frequency.count_paths_via_view(load_paths(spark, data_dir))
    )


def shortest_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest observed path from each entry page to each resolution page."""
    return frequency.find_shortest_resolved_paths(load_solved_paths(spark, data_dir))


def top_routes_per_solution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent routes to each resolution page."""
    return frequency.routes_per_solution(load_solved_paths(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week rank changes for each week's top 1000 paths."""
    return frequency.weekly_movers(load_paths(spark, data_dir))


def top_paths_without_robots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the list of crawlers and shared accounts, then rank paths excluding those users."""
    detected_bots = find_robots(click_log(spark, data_dir))
    bots = publish_table(detected_bots, output or new_scratch_path(spark, "robots"))
    return frequency.rank_paths_excluding_bots(load_paths(spark, data_dir), bots)


def top_event_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the event type sequences that end in a purchase."""
    return frequency.rank_journeys(read_table(spark, data_dir, "events"))


def path_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of path length for all, resolved and open paths."""
    return lengths.length_stats(load_paths(spark, data_dir))


def path_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of path lengths."""
    return lengths.length_distribution(load_paths_with_ids(spark, data_dir))


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute distinct paths across 30 buckets, allocating more buckets to common lengths."""
    return lengths.bucket_by_length(load_paths(spark, data_dir))


def efficiency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up path volume, resolution rate and length by hour, day and week."""
    return lengths.efficiency_by_period(load_paths_with_ids(spark, data_dir))


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a case is still unresolved after each number of pages."""
    return lengths.survival_curve(load_paths(spark, data_dir))


def struggling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a path length above the 99th percentile."""
    return lengths.find_long_path_users(load_paths(spark, data_dir))


def return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and path length trends for weekly cohorts of new customers."""
    return cohorts.compute_cohort_retention(load_paths(spark, data_dir))


def site_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare path length and resolution rate by variant, with errors clustered by customer."""
    assignments = read_table(spark, data_dir, "experiment_assignments")
    return experiments.compare_variants(load_paths(spark, data_dir), assignments)


def turnaround_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every path that contains a turnaround, where the customer backtracks."""
    return turnarounds.flag_turnarounds(click_log(spark, data_dir))


def step_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a flow diagram per resolution page, numbering steps backward from the resolution."""
    return flows.step_flows(load_solved_paths(spark, data_dir))


def page_funnel(
    spark: SparkSession, data_dir: str, pages: Sequence[int] = FUNNEL_PAGES
) -> DataFrame:
    """Measure how far paths progress through an ordered funnel of pages."""
    return flows.funnel(load_steps_with_positions(spark, data_dir), pages)


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case resolution time by entry page."""
    return timing.compute_resolution_times(load_paths(spark, data_dir))


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of unresolved cases."""
    return timing.compute_case_backlog(load_paths(spark, data_dir))


def path_prefix_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tree of common path prefixes, showing where paths branch and end."""
    return patterns.build_prefix_tree(load_steps_with_positions(spark, data_dir))


def frequent_subpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous page sequences that recur across different paths."""
    return patterns.frequent_subpaths(load_steps_with_positions(spark, data_dir))


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequential page patterns, allowing gaps between pages."""
    return patterns.sequential_patterns(load_steps_with_positions(spark, data_dir))


def loop_free_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove reloads and loops, then count the resulting routes and wasted clicks."""
    return patterns.count_loop_free_routes(load_paths(spark, data_dir))


def path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each less frequent path to a more frequent one that differs by one page."""
    return main_variants(load_paths(spark, data_dir))
