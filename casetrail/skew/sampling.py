"""Detect hot keys (keys with too many rows for one task) from a bounded random sample.

The sample only affects how work is distributed, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, floor, lit, rand, row_number, xxhash64

SEGMENT_ROWS_SETTING = "spark.casetrail.segmentRows"
DEFAULT_SEGMENT_ROWS = 250_000

# Sampled rows per segment. A segment is the portion of a key's rows that one task should process.
SAMPLES_PER_SEGMENT = 32

# These limits allow enough segments to balance the tasks. Past them, segments grow in size rather
# than number, which bounds the hot key data collected or broadcast regardless of input size.
_SEGMENTS_PER_PARTITION = 32
_MAX_SEGMENTS = 32_768

_BYTES_PER_ROW = 32
_SAMPLE_SEED, _THINNING_SEED = 1, 1_000_003


def get_segment_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a key across multiple tasks."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of `df`. Spark treats unknown sizes as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of `df` are known to be small enough to ignore skew."""
    return (
        estimate_source_bytes(df) <= get_segment_rows(df.sparkSession) * _BYTES_PER_ROW
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a plain scan, this is the file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _max_segments(spark: SparkSession) -> int:
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )
    return min(num_partitions * _SEGMENTS_PER_PARTITION, _MAX_SEGMENTS)


def bounded_sample(df: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` from a uniform sample of `SAMPLES_PER_SEGMENT` rows per input segment.

    The sample is first capped per bucket in parallel, so the final task gets a bounded row count.
    """
    spark = df.sparkSession
    window = Window.partitionBy(floor(col("draw") * _max_segments(spark))).orderBy(
        "draw"
    )
    return (
        df.sample(min(SAMPLES_PER_SEGMENT / get_segment_rows(spark), 1.0), _SAMPLE_SEED)
        .select(*columns, rand(_THINNING_SEED).alias("draw"))
        .withColumn("draw_no", row_number().over(window))
        .where(col("draw_no") <= 2 * SAMPLES_PER_SEGMENT)
        .orderBy("draw")
        .limit(SAMPLES_PER_SEGMENT * _max_segments(spark))
        .drop("draw", "draw_no")
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. A collision only causes a normal key to be treated as hot."""
    return xxhash64(*keys)


def has_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Match rows whose `key_hash` is in `hashes`. Uses SQL so a long list takes one JVM call."""
    return expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{h}L' for h in hashes)})"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `key_hash` of each key larger than one segment to its estimated segment count."""
    sample_df = bounded_sample(df, key_hash(keys).alias("hash"))
    hot_df = sample_df.groupBy("hash").count().where(col("count") > SAMPLES_PER_SEGMENT)
    return {
        hash_value: count // SAMPLES_PER_SEGMENT + 1
        for hash_value, count in hot_df.collect()
    }


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Match rows with a hot key. If no key is hot, return a literal that Spark optimizes away."""
    hashes = [] if is_small(df) else list(find_hot_keys(df, keys))
    return has_hash_in(keys, hashes) if hashes else lit(False)
