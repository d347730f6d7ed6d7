"""The click message topic, backed by either Kafka or Parquet files.

Both backends expose the columns `msg_offset`, `msg_key`, `msg_value` and `received_at`.
"""

from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.sources import files
from casetrail.sources.tables import MESSAGE_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector, to which `options` are passed.

    Offsets are per partition. Messages are keyed by user, so offsets still order a user's clicks.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.read_options(spark))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.load(format="kafka", **self.read_options(spark))
        )

    def send(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.save(format="kafka", **options)

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the Kafka source options.

        By default, reads start at the earliest offset so the backlog is not skipped, and
        `minPartitions` splits skewed partitions, such as a shared account's, across tasks.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "offset AS msg_offset",
            "string(key) AS msg_key",
            "string(value) AS msg_value",
            "timestamp AS received_at",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by one Parquet file, or by a directory that is streamed oldest file first.

    `options`, such as `maxFilesPerTrigger`, are passed to Spark's file stream source.
    """

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
        if not files.is_file(spark, self.path):
            return reader.parquet(self.path)
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        directory, separator, file_name = self.path.rpartition("/")
        return reader.parquet(f"{directory}{separator}{{{file_name}}}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def send(self, messages: DataFrame) -> None:
        spark, last_offset = messages.sparkSession, None
        if files.exists(spark, self.path):
            last_offset = self.read(spark).agg(F.max("msg_offset")).first()[0]
        first_offset = 0 if last_offset is None else last_offset + 1
        messages.selectExpr(
            f"{first_offset} + monotonically_increasing_id() AS msg_offset",
            "msg_key",
            "msg_value",
            "date_trunc('millisecond', now()) AS received_at",
        ).write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(source: str, name: str) -> Topic:
    """Open a Kafka topic on `kafka://host:9092,host:9092`, or a subdirectory of any other URI.

    Options may be passed as a query string, e.g. `?maxOffsetsPerTrigger=1000000`.
    """
    location, _, query_string = source.partition("?")
    url = urlsplit(location)
    options = dict(parse_qsl(query_string))
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, name, options)
    return FolderTopic(f"{location.rstrip('/')}/{name}", options)
