"""Load the tables of a data directory as inputs for jobs and operators."""

from pyspark.sql import DataFrame, SparkSession

from casetrail.operators.paths import (
    build_hashed_paths,
    resolve_paths,
    build_resolved_paths,
)
from casetrail.operators.sitemap import page_versions
from casetrail.operators.steps import build_path_steps
from casetrail.sources.archive import write_archive
from casetrail.sources.scratch import new_scratch_path
from casetrail.sources.store import ClickStore, from_flat_table
from casetrail.sources.tables import read_table, table_path
from casetrail.sources.topic import FolderTopic


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def load_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_paths(click_log(spark, data_dir))


def load_paths_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hashed_paths(click_log(spark, data_dir))


def load_solved_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_resolved_paths(click_log(spark, data_dir))


def load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_path_steps(click_log(spark, data_dir))


def load_steps_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_path_steps(click_log(spark, data_dir), with_positions=True)


def site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages")


def load_page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_versions(
        site_pages(spark, data_dir), read_table(spark, data_dir, "page_edits")
    )


def open_message_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "click_messages"))


def read_stored_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_flat_table(read_table(spark, data_dir, "stored_clicks"))


def build_click_store(spark: SparkSession, data_dir: str) -> ClickStore:
    """Write all stored clicks unchanged to a scratch store, in each row's hourly partition."""
    return ClickStore(spark, new_scratch_path(spark, "store")).append(
        read_stored_clicks(spark, data_dir)
    )


def build_archive(spark: SparkSession, data_dir: str) -> str:
    """Write each archived line to the text file named in its row, and return the directory."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "click_lines"), archive_dir)
    return archive_dir
