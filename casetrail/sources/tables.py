"""Schemas and readers for the input tables, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

# The five click fields, in the order used by messages and exports.
CLICK_FIELDS = ("epochtime", "userid", "pageid_origin", "pageid_target", "case_status")
TEXT_CLICK_SCHEMA = ", ".join(f"{field} string" for field in CLICK_FIELDS)
MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_key string, msg_value string, received_at timestamp"
)

TABLE_SCHEMAS = {
    "click_log": (
        "event_id bigint, epochtime bigint, userid bigint, "
        "pageid_origin bigint, pageid_target bigint, case_status boolean"
    ),
    "click_messages": MESSAGE_SCHEMA,
    "stored_clicks": (
        f"{TEXT_CLICK_SCHEMA}, dir_year string, dir_month string, dir_day string, dir_hour string"
    ),
    "click_lines": "file_name string, line_no bigint, line_text string",
    "site_pages": "pageid bigint, links array<bigint>",
    "page_edits": (
        "edit_id bigint, pageid bigint, epochtime bigint, is_removed boolean, links array<bigint>"
    ),
    "experiment_assignments": (
        "assignment_id bigint, userid bigint, experiment string, variant string, assigned_at bigint"
    ),
    "erasure_requests": "request_id bigint, userid bigint, requested_at bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, uri: str, name: str) -> DataFrame:
    """Read Parquet files with the declared schema of table `name`, if any, to skip schema inference."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(uri)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), name)
