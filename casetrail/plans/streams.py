"""Run the streaming jobs until all messages in the data directory have been processed."""

from pyspark.sql import DataFrame, SparkSession

from casetrail.jobs.end_to_end import build_daily_flows
from casetrail.plans.inputs import open_message_topic, load_page_versions
from casetrail.sources.scratch import new_scratch_path
from casetrail.sources.store import ClickStore, to_flat_table
from casetrail.streaming.counters import InputRate, MissingPages, PageWindows
from casetrail.streaming.histories import LivePaths, LiveVisits, TurnaroundAlerts
from casetrail.streaming.leaders import LiveRanking
from casetrail.streaming.persistence import DistinctClicks, persist_messages


def _drain_job(job_type, spark: SparkSession, data_dir: str, *settings):
    job = job_type(spark, new_scratch_path(spark, "stream"), *settings)
    return job.drain(open_message_topic(data_dir).stream(spark))


def _finish_job(job_type, spark: SparkSession, data_dir: str):
    job = job_type(spark, new_scratch_path(spark, "stream"))
    return job.finish(open_message_topic(data_dir).stream(spark))


def persist_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all messages to hourly partitions by event time and read the store back."""
    root = new_scratch_path(spark, "stream")
    store = ClickStore(spark, f"{root}/store")
    query = persist_messages(
        open_message_topic(data_dir), store, f"{root}/checkpoint", drain=True
    )
    query.awaitTermination()
    return to_flat_table(store.read())


def stream_to_sankey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from messages to hourly partitions, daily runs and Sankey rows."""
    return build_daily_flows(
        spark, open_message_topic(data_dir), new_scratch_path(spark, "stream")
    )


def stream_input_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic's input rate as messages per minute and a cumulative average."""
    return _drain_job(InputRate, spark, data_dir).result()


def stream_dedup_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages resent by producers so that each click is emitted exactly once."""
    return _drain_job(DistinctClicks, spark, data_dir).result()


def stream_page_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's visits and resolutions in one-hour windows that slide by 15 minutes."""
    return _drain_job(PageWindows, spark, data_dir).result()


def stream_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clicks on pages that are missing or have been deleted from the sitemap."""
    return _drain_job(
        MissingPages, spark, data_dir, load_page_versions(spark, data_dir)
    ).result()


def stream_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ranking of the top 1000 resolved paths, corrected for late-arriving clicks."""
    return _drain_job(LiveRanking, spark, data_dir).result()


def stream_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each path once its case is resolved, keeping open paths in state until then."""
    return _finish_job(LivePaths, spark, data_dir).result()


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize clicks into visits with a 30-minute inactivity gap and flag unresolved visits."""
    return _finish_job(LiveVisits, spark, data_dir).result()


def stream_turnaround_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for pages where many customers backtrack within an hour."""
    return _finish_job(TurnaroundAlerts, spark, data_dir).result()
