"""Export clicks as topic messages, CSV files or a user-level sample."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from casetrail.operators.sketches import is_sampled_user
from casetrail.sources.ledger import VersionedOutput, publish_table
from casetrail.sources.messages import encode_messages, cast_fields_to_string
from casetrail.sources.tables import CLICK_FIELDS
from casetrail.sources.topic import Topic

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    messages: int
    seconds: float

    @property
    def per_second(self) -> float:
        return self.messages / self.seconds


def publish(clicks: DataFrame, topic: Topic) -> PublishReport:
    """Publish each typed click to the topic as a message keyed by user id."""
    observation = Observation()
    start_time = time.perf_counter()
    topic.send(
        encode_messages(clicks).observe(observation, count("*").alias("messages"))
    )
    report = PublishReport(
        observation.get["messages"], time.perf_counter() - start_time
    )
    _log.info("Sent %d messages, %.0f per second.", report.messages, report.per_second)
    return report


class CsvExport:
    """An incremental CSV export that appends on each flush. Every file has a header.

    The first flush creates a new version under `root`, which replaces any previous export as soon
    as that flush completes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._editions = VersionedOutput(spark, root)
        self.folder: str | None = None

    def flush(self, clicks: DataFrame) -> None:
        formatted = clicks.select(
            *(col.alias(field) for field, col in cast_fields_to_string().items())
        )
        writer = formatted.write.option("header", True)
        if self.folder is None:
            self.folder = self._editions.publish(writer.csv)
        else:
            writer.mode("append").csv(self.folder)

    def lines(self) -> DataFrame:
        """Return the lines of the current export as `csv_line`, excluding headers."""
        lines = self._spark.read.text(self._editions.current() or []).toDF("csv_line")
        return lines.where(F.col("csv_line") != ",".join(CLICK_FIELDS))


def export_sample(
    clicks: DataFrame, root: str, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Write all clicks for a 1-in-N sample of users. Return all users with an `in_sample` flag."""
    user_clicks = clicks.where("userid IS NOT NULL")
    is_sampled = is_sampled_user(one_in_n, seed)
    publish_table(user_clicks.where(is_sampled), root)
    users = user_clicks.groupBy("userid").agg(expr("count(*) AS click_count"))
    return users.withColumn("in_sample", is_sampled)
