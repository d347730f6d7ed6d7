"""Save, list, read and incrementally update path rankings and counts."""

from pyspark.sql import DataFrame, SparkSession

from casetrail.functions.clock import LATEST_MS
from casetrail.jobs.archive import count_distinct_paths
from casetrail.jobs.incremental import HourlyPathCounts, RunningPathCounts
from casetrail.jobs.ranking import backfill, rank_slice
from casetrail.operators.clicks import quantile_bounds
from casetrail.operators.flows import build_sankey_rows
from casetrail.operators.frequency import format_paths_as_text, compare_rankings
from casetrail.plans import inputs
from casetrail.sources.scratch import new_scratch_path

RANKED_DAY = "year=2018/month=02/day=13"
DAY_BEFORE = "year=2018/month=02/day=12"
RANKED_MONTH = "year=2018/month=02"
ARCHIVE_DAY = "20180130"
TARGET_PAGE = 3
LOADS = 3


def top_paths_run(
    spark: SparkSession,
    data_dir: str,
    target: str = RANKED_DAY,
    output: str | None = None,
) -> DataFrame:
    """Rank the paths in one daily partition, save the top 1000 as a run, and read it back."""
    store = inputs.build_click_store(spark, data_dir)
    return rank_slice(store, target, output or new_scratch_path(spark, "runs"))


def run_sankey(
    spark: SparkSession,
    data_dir: str,
    run_id: str = RANKED_MONTH,
    target_page: int = TARGET_PAGE,
) -> DataFrame:
    """Save a monthly run and return Sankey rows for its paths to the target page."""
    store = inputs.build_click_store(spark, data_dir)
    return build_sankey_rows(
        rank_slice(store, run_id, new_scratch_path(spark, "runs")), target_page
    )


def list_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill hourly runs and list the runs in the output directory with their sizes."""
    store = inputs.build_click_store(spark, data_dir)
    return backfill(store, output or new_scratch_path(spark, "runs"), "hour").summary()


def daily_rank_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill daily runs in one restartable job and read them all back."""
    store = inputs.build_click_store(spark, data_dir)
    return backfill(store, output or new_scratch_path(spark, "runs"), "day").read_all()


def compare_runs(
    spark: SparkSession, data_dir: str, days: tuple[str, str] = (DAY_BEFORE, RANKED_DAY)
) -> DataFrame:
    """Save two daily runs and report which paths entered, moved up, moved down or dropped out."""
    store = inputs.build_click_store(spark, data_dir)
    runs = backfill(store, new_scratch_path(spark, "runs"), "day", only=days).read_all()
    previous_run, current_run = (runs.where(runs["run_id"] == day) for day in days)
    return compare_rankings(previous_run, current_run)


def distinct_paths_run(
    spark: SparkSession,
    data_dir: str,
    target_time: str = ARCHIVE_DAY,
    output: str | None = None,
) -> DataFrame:
    """Count the distinct paths in one day's archive files and write the count as CSV."""
    archive = inputs.build_archive(spark, data_dir)
    output = output or new_scratch_path(spark, "counts")
    return count_distinct_paths(spark, target_time, archive, output)


def incremental_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative path counts incrementally, carrying open paths over between loads."""
    clicks = inputs.click_log(spark, data_dir)
    table = RunningPathCounts(spark, new_scratch_path(spark, "counts"))
    for cutoff_ms in [*quantile_bounds(clicks, "epochtime", LOADS), LATEST_MS]:
        table.load(clicks, cutoff_ms)
    return format_paths_as_text(table.counts())


def late_click_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute hourly path counts affected by late-arriving clicks and report the changes."""
    table = HourlyPathCounts(spark, new_scratch_path(spark, "counts"))
    return format_paths_as_text(
        table.drain(inputs.open_message_topic(data_dir).stream(spark)).result()
    )
