"""Repartitioning with a task count that scales with the input size.

Spark sizes tasks by compressed input bytes and cannot account for rows being exploded before
aggregation. This module keeps such tasks small. It does not affect results.
"""

import math

from pyspark.sql import DataFrame

from casetrail.skew.sampling import estimate_source_bytes

TASK_BYTES_SETTING = "spark.casetrail.taskBytes"
DEFAULT_TASK_BYTES = 2 * 2**20

_MAX_TASKS = 100_000
_UNKNOWN_BYTES = 2**63 - 1


def in_bounded_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, targeting one task per `TASK_BYTES_SETTING` bytes of source data.

    Spark chooses the partition count if the input is smaller than that or its size is unknown.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    if not task_bytes < source_bytes < _UNKNOWN_BYTES:
        return df.repartition(*keys)
    num_tasks = min(math.ceil(source_bytes / task_bytes), _MAX_TASKS)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)
