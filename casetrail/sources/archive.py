"""The legacy archive: a folder of JSON Lines files named `clickstreams-<start time>-...`.

A file may also be stored as part files in a `file_name=<name>` partition folder. `write_archive`
uses this layout so that a large file does not have to be written by a single task.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate

from casetrail.sources import files

FILE_PREFIX = "clickstreams-"

_PARTITION_PREFIX = "file_name="
_LINE_END = "\n"


def write_archive(lines_df: DataFrame, root: str) -> None:
    """Write `line_text` to an archive partitioned by `file_name`."""
    # Replace line feeds with carriage returns: equivalent in JSON, but they don't split the record.
    text = translate("line_text", _LINE_END, "\r")
    rebalanced_df = lines_df.select("file_name", text).hint("rebalance", "file_name")
    rebalanced_df.write.partitionBy("file_name").text(root, lineSep=_LINE_END)


def read_archive(spark: SparkSession, root: str, time_prefix: str) -> DataFrame:
    """Read `line_text` from files whose start time begins with `time_prefix`, e.g. 20180130."""
    if not re.fullmatch(r"[\w-]*", time_prefix):
        raise ValueError(
            f"{time_prefix!r} is not the beginning of a time like 20180130T060000."
        )
    if not files.exists(spark, root):
        raise FileNotFoundError(f"There is no archive at {root}.")
    pattern = f"{root}/{{,{_PARTITION_PREFIX}}}{FILE_PREFIX}{time_prefix}*"
    paths = [pattern] if files.matches_any(spark, pattern) else []
    return spark.read.text(paths, lineSep=_LINE_END).toDF("line_text")


def stream_archive(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the archive as `file_name` and `line_text`, processing each file once."""
    is_partitioned = files.matches_any(spark, f"{root}/{_PARTITION_PREFIX}*")
    reader = spark.readStream.schema(
        "value string" + (", file_name string" if is_partitioned else "")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    name_expr = (
        "file_name"
        if is_partitioned
        else "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    )
    lines_df = reader.text(root, lineSep=_LINE_END)
    return lines_df.selectExpr(f"{name_expr} AS file_name", "value AS line_text")
