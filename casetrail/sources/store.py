"""The master dataset: raw string clicks, partitioned by UTC event time as `year=/month=/day=/hour=`."""

import itertools
import re
from collections.abc import Collection, Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from casetrail.functions.clock import calendar_fields
from casetrail.functions.text import parse_integer
from casetrail.sources import files
from casetrail.sources.rewrites import RewriteLog, is_from_files
from casetrail.sources.tables import CLICK_FIELDS, TEXT_CLICK_SCHEMA

# Partition columns and the zero-padded width of their values.
FOLDER_DIGITS = {"year": 4, "month": 2, "day": 2, "hour": 2}
FOLDER_COLUMNS = tuple(FOLDER_DIGITS)

# Per-format options for a lossless round trip of whitespace, newlines, empty strings and nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "nullValue": r"\N",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# In CSV, strings that look like the null marker are escaped with an extra backslash.
_CSV_ESCAPE = r"\A(\\+N)\z", r"\\$1"
_CSV_UNESCAPE = r"\A\\(\\+N)\z", "$1"

_TARGET_PATTERN = re.compile(
    r"year=\d{4}(/month=\d\d(/day=\d\d(/hour=\d\d)?)?)?", re.ASCII
)
_FOLDER_SCHEMA = ", ".join(f"{level} string" for level in FOLDER_COLUMNS)
_TABLE_COLUMN_NAMES = {level: f"dir_{level}" for level in FOLDER_COLUMNS}


def add_folder_columns(clicks: DataFrame) -> DataFrame:
    """Add partition columns to raw clicks. They are null if the event time cannot be parsed."""
    with_time = clicks.withColumn("time", parse_integer("epochtime"))
    return with_time.withColumns(calendar_fields(col("time"))).drop("time")


def from_flat_table(stored_clicks: DataFrame) -> DataFrame:
    """Rename a flat table's `dir_year` through `dir_hour` to the store's partition columns."""
    return stored_clicks.withColumnsRenamed(
        {flat: level for level, flat in _TABLE_COLUMN_NAMES.items()}
    )


def to_flat_table(stored_clicks: DataFrame) -> DataFrame:
    """Rename the partition columns to `dir_*`. The inverse of `from_flat_table`."""
    return stored_clicks.withColumnsRenamed(_TABLE_COLUMN_NAMES)


def folder_levels(grain: str) -> tuple[str, ...]:
    """Return the partition columns from `year` down to `grain`."""
    return FOLDER_COLUMNS[: FOLDER_COLUMNS.index(grain) + 1]


def folder_name(grain: str = "hour") -> Column:
    """Return a row's partition path at `grain`, e.g. `year=2018/month=02`, or null if malformed."""
    levels = folder_levels(grain)
    path = concat_ws("/", *(concat(lit(f"{level}="), level) for level in levels))
    format_checks = [
        rf"{level} RLIKE r'\A[0-9]{{{FOLDER_DIGITS[level]}}}\z'" for level in levels
    ]
    return when(expr(" AND ".join(format_checks)), path)


def folder_number(grain: str) -> Column:
    """Encode a well-formed partition as an integer like 20180213, which is cheap to shuffle and sort."""
    return concat(*folder_levels(grain)).try_cast("bigint")


def decode_folder_number(column_name: str, grain: str) -> dict[str, Column]:
    """Decode a `folder_number` column back into partition columns."""
    widths = [FOLDER_DIGITS[level] for level in folder_levels(grain)]
    digits = lpad(col(column_name).cast("string"), sum(widths), "0")
    slices = zip(FOLDER_COLUMNS, itertools.accumulate(widths, initial=1), widths)
    return {level: digits.substr(start, width) for level, start, width in slices}


def parse_target(target: str) -> dict[str, str]:
    """Parse a path such as `year=2018/month=02/day=13` into partition values."""
    if not _TARGET_PATTERN.fullmatch(target):
        raise ValueError(
            f"{target!r} is not of the form year=YYYY[/month=MM[/day=DD[/hour=HH]]]."
        )
    return dict(part.split("=") for part in target.split("/"))


class ClickStore:
    """Clicks in hourly partitions under `root`. Reads skip files superseded by a rewrite."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(f"The format must be one of {', '.join(FORMAT_OPTIONS)}.")
        self.spark, self.file_format = spark, file_format
        self.root = root.rstrip("/")
        self.rewrites = RewriteLog(spark, root)

    def append(self, df: DataFrame) -> "ClickStore":
        """Append `df`, which must include the partition columns."""
        self._check_writable()
        self._laid_out(self._by_folder(df).write).mode("append").save(self.root)
        return self

    def replace_files(self, replaced: Iterable[str], df: DataFrame, **metadata) -> None:
        """Atomically replace the given files with `df`, which must include the partition columns."""
        self._check_writable()
        self.rewrites.replace(
            replaced, self._laid_out(self._by_folder(df).write).save, **metadata
        )

    def stream_writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return an exactly-once append writer for a stream that includes the partition columns."""
        writer = self._laid_out(self._by_folder(df).writeStream)
        return writer.options(path=self.root, checkpointLocation=checkpoint)

    def read(self, target: str | None = None, extra_columns: str = "") -> DataFrame:
        """Read the whole store, or one year, month, day or hour with all other partitions pruned."""
        if target is None:
            return self._load(None, extra_columns)
        predicate = " AND ".join(
            f"{level} = '{value}'" for level, value in parse_target(target).items()
        )
        return self._load([target], extra_columns).where(predicate)

    def read_folders(self, partitions: Collection[str], grain: str) -> DataFrame:
        """Read the given partitions at `grain` without listing files for other days."""
        days = {partition.partition("/hour=")[0] for partition in partitions}
        return self._load(sorted(days)).where(folder_name(grain).isin(list(partitions)))

    def read_files(
        self, file_names: Collection[str], extra_columns: str = ""
    ) -> DataFrame:
        """Read the given files from the store without opening any others."""
        return self.read(extra_columns=extra_columns).where(
            is_from_files(self.spark, self.root, file_names)
        )

    def read_hours(self, start: datetime, end: datetime) -> DataFrame:
        """Read the hourly partitions from `start` to `end`, inclusive. Naive datetimes are UTC."""
        start, end = (
            t.astimezone(timezone.utc) if t.tzinfo else t for t in (start, end)
        )
        low, high = (
            hour.strftime("year=%Y/month=%m/day=%d/hour=%H") for hour in (start, end)
        )
        partitions = []
        for day_offset in range((end.date() - start.date()).days + 1):
            day = (start + timedelta(day_offset)).strftime("year=%Y/month=%m/day=%d")
            hours = [
                h for n in range(24) if low <= (h := f"{day}/hour={n:02d}") <= high
            ]
            partitions += hours if len(hours) < 24 else [day]
        return self._load(partitions).where(folder_name().between(low, high))

    def _load(self, partitions: list[str] | None, extra_columns: str = "") -> DataFrame:
        """Load a superset of the rows in `partitions`, listing only those paths where possible."""
        reader = (
            self.spark.read.format(self.file_format)
            .schema(
                ", ".join(
                    filter(None, [TEXT_CLICK_SCHEMA, extra_columns, _FOLDER_SCHEMA])
                )
            )
            .options(**FORMAT_OPTIONS[self.file_format])
        )
        paths = [f"{self.root}/{partition}" for partition in partitions or []]
        paths = [path for path in paths if files.exists(self.spark, path)]
        # Only a stream's metadata log distinguishes its committed files from those of failed attempts.
        if paths and not self._has_stream_log():
            df = reader.option("basePath", self.root).load(paths)
        else:
            df = reader.load(self.root)
        return self._respelled(self.rewrites.current(df), *_CSV_UNESCAPE)

    def folder_sizes(self, grain: str) -> DataFrame:
        """Return `files` and `bytes` per well-formed `folder` at `grain`, without opening data files."""
        levels = folder_levels(grain)
        partition_regex = "/".join(
            f"{level}=[0-9]{{{FOLDER_DIGITS[level]}}}" for level in levels
        )
        suffix_regex = "/[^/]+" * (len(FOLDER_COLUMNS) - len(levels) + 1)
        return (
            self.rewrites.current(self.spark.read.load(self.root, "binaryFile"))
            .groupBy(
                regexp_extract("path", f"/({partition_regex}){suffix_regex}$", 1).alias(
                    "folder"
                )
            )
            .agg(expr("count(*) AS files"), expr("sum(length) AS bytes"))
            .where("folder <> ''")
        )

    def _check_writable(self) -> None:
        if self._has_stream_log():
            raise ValueError(
                f"A stream owns {self.root}; readers would not see other files in it."
            )

    def _has_stream_log(self) -> bool:
        return files.exists(self.spark, f"{self.root}/_spark_metadata")

    def _laid_out(self, writer):
        options = FORMAT_OPTIONS[self.file_format]
        return (
            writer.format(self.file_format)
            .options(**options)
            .partitionBy(*FOLDER_COLUMNS)
        )

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance so a small partition is written as one file and a large one is split across tasks."""
        return self._respelled(df, *_CSV_ESCAPE).hint("rebalance", *FOLDER_COLUMNS)

    def _respelled(self, df: DataFrame, pattern: str, replacement: str) -> DataFrame:
        if self.file_format != "csv":
            return df
        replaced_columns = {
            field: regexp_replace(field, pattern, replacement) for field in CLICK_FIELDS
        }
        return df.withColumns(replaced_columns)
