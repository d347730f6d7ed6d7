"""Jobs that count paths in the legacy JSON Lines archive and load it into hourly partitions."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, when

from casetrail.functions.text import TRUE_TEXT, parse_integer
from casetrail.operators.clicks import (
    CONTENT_ORDER,
    has_user_and_time,
    filter_valid_clicks,
)
from casetrail.operators.frequency import count_run_path_totals
from casetrail.operators.paths import split_histories
from casetrail.sources.archive import read_archive, stream_archive
from casetrail.sources.messages import extract_fields
from casetrail.sources.scratch import ScratchTable
from casetrail.sources.store import (
    FOLDER_COLUMNS,
    ClickStore,
    folder_name,
    add_folder_columns,
)
from casetrail.sources.tables import CLICK_FIELDS
from casetrail.streaming.job import start_query

_log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = "file_name string, line_text string, outcome string"
_MAX_PREVIEW_CLICKS = 1000


def count_distinct_paths(
    spark: SparkSession, target_time: str, archive_dir: str, output_dir: str
) -> DataFrame:
    """Count the distinct and total paths in the archive files for `target_time`.

    Parsing strictly follows the collectors' semantics: user ids are compared as strings, and only
    `True` marks a resolution. The distinct count is written as CSV to
    `<output_dir>/results-<target>-<start>`. Lines without a user or timestamp are written to
    `<output_dir>/rejects-<target>-<start>`.
    """
    run_id = f"{target_time}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
    fields = extract_fields(read_archive(spark, archive_dir, target_time), "line_text")
    typed = fields.select(
        "userid",
        parse_integer("epochtime").alias("epochtime"),
        parse_integer("pageid_target").alias("pageid_target"),
        col("case_status").eqNullSafe(TRUE_TEXT).alias("case_status"),
        "line_text",
    )
    # Materialize so that the expensive parsing runs once. Keep raw text only for rejected lines.
    parsed = ScratchTable(
        typed.withColumn("line_text", when(~has_user_and_time(), col("line_text"))),
        rejected=count("line_text"),
    )
    parsed.rows.select("line_text").dropna().write.text(
        f"{output_dir}/rejects-{run_id}"
    )
    _log_sample_user_paths(filter_valid_clicks(parsed.rows))

    distinct_count, total_count = count_run_path_totals(
        parsed.rows.drop("line_text")
    ).first()
    parsed.discard()
    _log.info(
        "%s holds %d distinct paths among %d.", target_time, distinct_count, total_count
    )
    summary = spark.range(0, 1, numPartitions=1).selectExpr(
        f"{distinct_count}L AS distinct_paths",
        f"{total_count}L AS total_paths",
        f"{parsed.measured['rejected']}L AS rejected_lines",
    )
    summary.select("distinct_paths").write.csv(f"{output_dir}/results-{run_id}")
    return summary


def _log_sample_user_paths(clicks: DataFrame) -> None:
    """Log all paths of the first non-crawler user to show how the input was parsed."""
    users = clicks.groupBy("userid").count()
    for userid, _ in users.orderBy(
        greatest("count", lit(_MAX_PREVIEW_CLICKS)), "userid"
    ).take(1):
        segments = split_histories(
            clicks.where(col("userid") == userid), order=CONTENT_ORDER
        )
        paths = (
            segments.where("path_length > 0")
            .numbered("path_no")
            .rows.select("path_no", "path")
        )
        _log.info(
            "Paths of user %r: %s",
            userid,
            [path for _, path in sorted(paths.collect())],
        )


class ArchiveLoad:
    """Loads each archive file exactly once into `<root>/store` and `<root>/quarantine`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.store = ClickStore(spark, f"{root}/store")

    def run(
        self, archive_dir: str, files_per_batch: int | None = None
    ) -> "ArchiveLoad":
        """Load the files not yet committed by a previous run."""
        lines = stream_archive(self.spark, archive_dir, files_per_batch)
        reject_reason = (
            when(~col("is_object"), "broken")
            .when(parse_integer("userid").isNull(), "no_user")
            .when(col("year").isNull(), "no_time")
        )
        parsed = add_folder_columns(extract_fields(lines, "line_text")).withColumn(
            "outcome", reject_reason
        )
        valid = parsed.where("outcome IS NULL").select(
            *CLICK_FIELDS, "file_name", *FOLDER_COLUMNS
        )
        rejected = parsed.where("outcome IS NOT NULL").select(
            "file_name", "line_text", "outcome"
        )
        writers = [
            self.store.stream_writer(valid, f"{self.root}/checkpoints/store"),
            rejected.writeStream.format("parquet").options(
                path=f"{self.root}/quarantine",
                checkpointLocation=f"{self.root}/checkpoints/quarantine",
            ),
        ]
        queries = [start_query(writer, drain=True) for writer in writers]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(_QUARANTINE_SCHEMA).parquet(
            f"{self.root}/quarantine"
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of every line loaded so far, read from the store and quarantine."""
        stored = self.store.read(extra_columns="file_name string").select(
            "file_name",
            *CLICK_FIELDS,
            lit("stored").alias("outcome"),
            folder_name().alias("folder"),
        )
        quarantined = extract_fields(self.quarantine(), "line_text").drop(
            "line_text", "is_object"
        )
        return stored.unionByName(quarantined, allowMissingColumns=True)
