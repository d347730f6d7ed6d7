"""Read text tables, which need far more CPU per byte than Spark's size-based splits assume."""

from pyspark.sql import DataFrame, SparkSession

from casetrail.skew.sampling import estimate_size_bytes
from casetrail.sources.scratch import materialize
from casetrail.sources.tables import read_table

_MAX_REWRITTEN_BYTES = 128 << 20


def read_texts(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "documents",
    task_bytes: int = 1 << 20,
) -> DataFrame:
    """Read a table, repartitioning it if it has too few files to use the available cores.

    A small Parquet file is usually one row group, which only one task can read. Small tables with
    few files are rewritten into partitions of at least `task_bytes`; all others are read as is.
    """
    df = read_table(spark, data_dir, table_name)
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(spark.sparkContext.defaultParallelism, size_bytes // task_bytes)
    if size_bytes > _MAX_REWRITTEN_BYTES or n_partitions <= 2 * len(df.inputFiles()):
        return df
    return materialize(df.repartition(n_partitions))
