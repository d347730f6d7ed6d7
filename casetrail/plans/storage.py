"""Click ingestion and export, plus maintenance and quality checks for the master dataset."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casetrail.jobs import export, upkeep
from casetrail.jobs.archive import ArchiveLoad
from casetrail.operators import quality
from casetrail.operators.clicks import split_by_range, cast_clicks
from casetrail.plans import inputs
from casetrail.sources import files
from casetrail.sources.rewrites import is_from_files
from casetrail.sources.scratch import new_scratch_path
from casetrail.sources.store import FOLDER_COLUMNS, to_flat_table
from casetrail.sources.tables import CLICK_FIELDS, read_table
from casetrail.sources.topic import FolderTopic

FIRST_HOUR = "2018-02-12T22"
LAST_HOUR = "2018-02-13T01"
EXPORT_FLUSHES = 2


def publish_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logged clicks as JSON messages keyed by user, and read them back."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    export.publish(inputs.click_log(spark, data_dir), topic)
    return topic.read(spark).select("msg_key", "msg_value")


def export_clicks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the click log to CSV in batches ordered by arrival, and return the data lines."""
    exporter = export.CsvExport(spark, new_scratch_path(spark, "export"))
    for clicks in split_by_range(
        inputs.click_log(spark, data_dir), "event_id", EXPORT_FLUSHES
    ):
        exporter.flush(clicks)
    return exporter.lines()


def sample_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export full histories for a deterministic 10% customer sample and list those customers."""
    clicks = inputs.click_log(spark, data_dir)
    return export.export_sample(clicks, output or new_scratch_path(spark, "sample"))


def typed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast stored clicks, quarantine those missing a user or timestamp, and return both sets."""
    raw_clicks = inputs.read_stored_clicks(spark, data_dir).select(*CLICK_FIELDS)
    valid, quarantined = upkeep.validate(
        raw_clicks, new_scratch_path(spark, "validated")
    )
    return valid.unionByName(cast_clicks(quarantined), allowMissingColumns=True)


def read_time_slice(
    spark: SparkSession,
    data_dir: str,
    first_hour: str = FIRST_HOUR,
    last_hour: str = LAST_HOUR,
) -> DataFrame:
    """Read only the hourly partitions in a range (by default, four hours spanning midnight)."""
    hour_bounds = map(datetime.fromisoformat, (first_hour, last_hour))
    return to_flat_table(
        inputs.build_click_store(spark, data_dir).read_hours(*hour_bounds)
    )


def archive_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines archive into hourly partitions and return each line's outcome."""
    loader = ArchiveLoad(spark, new_scratch_path(spark, "loaded"))
    return loader.run(inputs.build_archive(spark, data_dir)).outcomes()


def compact_click_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact hourly partitions, deduplicating clicks and moving any in the wrong partition."""
    store = upkeep.compact(
        inputs.build_click_store(spark, data_dir), new_scratch_path(spark, "compact")
    )
    compacted = store.read(extra_columns=upkeep.COPIES_COLUMN)
    return to_flat_table(compacted.select(*CLICK_FIELDS, *FOLDER_COLUMNS, "copies"))


def forget_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer erasure requests to a working copy of the store and read it back."""
    store = inputs.build_click_store(spark, data_dir)
    requests = read_table(spark, data_dir, "erasure_requests")
    # This query owns the working copy created above, so it can safely delete superseded files.
    rewritten = upkeep.erase_customers(
        store, requests, partial(files.remove_own, spark)
    )
    flagged = store.read().withColumn(
        "folder_rewritten", is_from_files(spark, store.root, rewritten)
    )
    return to_flat_table(flagged)


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed fields, invalid flags, duplicates and misplaced rows per hourly partition."""
    return quality.build_partition_quality_report(
        inputs.read_stored_clicks(spark, data_dir)
    )


def origin_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or interleaved clicks, where an origin isn't the previous destination."""
    return quality.find_chain_breaks(inputs.click_log(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message arrival lag per hour to determine when an hour is ready to rank."""
    return quality.compute_arrival_lags(read_table(spark, data_dir, "click_messages"))


def slice_boundary_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths truncated at partition boundaries when rankings run hourly or daily."""
    return quality.count_truncated_paths(inputs.click_log(spark, data_dir))


def robot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List crawlers and shared accounts with their total clicks and peak clicks per minute."""
    return quality.find_robots(inputs.click_log(spark, data_dir))
