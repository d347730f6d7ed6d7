"""Page and link analyses: performance metrics and the impact of past or proposed changes."""

from pyspark.sql import DataFrame, SparkSession

from casetrail.jobs.incremental import CurrentSitemap
from casetrail.operators import affinity, flows, pages, sitemap, timing, turnarounds
from casetrail.operators.clicks import split_by_range
from casetrail.plans.inputs import (
    click_log,
    load_solved_paths,
    load_steps,
    site_pages,
    load_page_versions,
)
from casetrail.sources.scratch import new_scratch_path
from casetrail.sources.tables import read_table

EDIT_BATCHES = 3


def page_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits, entries, resolutions and unresolved exits per page."""
    return pages.build_page_scorecard(load_steps(spark, data_dir))


def resolution_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute credit for each resolved case across the pages that led to it."""
    return pages.attribute_resolution_credit(load_solved_paths(spark, data_dir))


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resolution pages after which customers return within a day."""
    return pages.repeat_contacts(click_log(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in page visits relative to the preceding day."""
    return pages.traffic_spikes(click_log(spark, data_dir))


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time per page, measured until the customer's next click."""
    return timing.compute_dwell_times(click_log(spark, data_dir))


def turnaround_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with an anomalous turnaround (backtracking) rate, ranked by priority."""
    return turnarounds.find_hotspots(load_steps(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability and resolution rate of each page-to-page transition."""
    return flows.summarize_transitions(click_log(spark, data_dir))


def page_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that co-occur within a case, as candidates for merging or linking."""
    return affinity.page_affinity(load_steps(spark, data_dir))


def merge_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge page edits into the stored sitemap in batches and return its final state."""
    table = CurrentSitemap(spark, new_scratch_path(spark, "sitemap"))
    table.start_from(site_pages(spark, data_dir))
    for edits in split_by_range(
        read_table(spark, data_dir, "page_edits"), "edit_id", EDIT_BATCHES
    ):
        table.merge(edits)
    return table.pages()


def link_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used links, unused links and other transitions, using the sitemap as of each click."""
    return sitemap.link_usage(
        click_log(spark, data_dir), load_page_versions(spark, data_dir)
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current links to deleted or unknown pages, with the number of clicks affected."""
    return sitemap.broken_links(
        click_log(spark, data_dir), load_page_versions(spark, data_dir)
    )


def page_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a page's resolution rate in the week before and the week after each edit."""
    edits = read_table(spark, data_dir, "page_edits")
    return sitemap.edit_impact(edits, click_log(spark, data_dir))


def shortcut_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the 1000 new links that would have saved the most clicks on resolved paths."""
    return sitemap.shortcuts(
        load_solved_paths(spark, data_dir), site_pages(spark, data_dir)
    )
