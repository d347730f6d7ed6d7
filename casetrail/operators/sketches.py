"""Approximate aggregates from mergeable sketches, for dashboards where exact counts are too slow."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from casetrail.functions.clock import DAY_MS, elapsed_ms, period_start
from casetrail.functions.sequences import path_text
from casetrail.operators.clicks import filter_valid_clicks
from casetrail.operators.paths import path_id
from casetrail.operators.steps import PATH_KEY, collect_ordered_pages
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.scratch import ScratchTable, materialize

# HyperLogLog with 2^14 registers: at most 16 kB, and a standard error of 0.8%.
_HLL_BITS = 14

# A theta sketch keeps the 2^14 smallest hashes. It is as precise as the HLL sketch, is exact below
# 2^14 users, and is deterministic for a given set of users.
_THETA_BITS = 14

# A frequent-items sketch that tracks k items has an error of at most 3.5 / k of the row count.
_TRACKED_PER_HEAVY_PATH = 16
_SKETCH_MERGE_TASKS = 256

# Longer paths are sketched by id, and expanded to their full text only if they are heavy hitters.
_MAX_SKETCH_PATH_LENGTH = 32


def build_daily_path_sketches(paths: DataFrame) -> DataFrame:
    """Return the exact `path_count` and an HLL `sketch` of the distinct paths per start day."""
    return paths.groupBy(period_start("path_start", "day").alias("day_start")).agg(
        expr("count(*) AS path_count"),
        hll_sketch_agg(xxhash64("path_id"), _HLL_BITS).alias("sketch"),
    )


def estimate_distinct_paths(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct paths per day, per week and overall by merging the daily sketches."""
    aggregations = [
        expr("coalesce(sum(path_count), 0) AS path_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
    ]
    periods = (
        daily_sketches.withColumn("week_start", period_start("day_start", "week"))
        .selectExpr(
            "*",
            "stack(2, 'day', day_start, 'week', week_start) AS (grain, period_start)",
        )
        .groupBy("grain", "period_start")
        .agg(*aggregations)
    )
    overall = daily_sketches.agg(*aggregations).selectExpr(
        "'all' AS grain", "0L AS period_start", "*"
    )
    return periods.unionByName(overall)


def find_heavy_hitter_paths(steps: DataFrame, one_in: int = 500) -> DataFrame:
    """Group steps with positions into paths and apply `find_heavy_hitter_texts` to them."""
    short_text = path_text(
        collect_ordered_pages(f"position <= {_MAX_SKETCH_PATH_LENGTH}")
    )
    id_text = concat(lit("#"), path_text(path_id("pageid")))
    sketch_item = when(
        F.max("position") <= _MAX_SKETCH_PATH_LENGTH, short_text
    ).otherwise(id_text)
    paths = steps.groupBy(*PATH_KEY).agg(sketch_item.alias("path_text"))
    is_id = col("path_text").startswith("#")
    heavy_hitters = ScratchTable(
        find_heavy_hitter_texts(paths, one_in), ids=count_if(is_id)
    )
    if not heavy_hitters.measured["ids"]:
        return heavy_hitters.rows

    examples = SkewJoiner(paths, "path_text").join(
        heavy_hitters.rows.where(is_id), "semi"
    )
    examples = examples.groupBy("path_text").agg(F.min(struct(*PATH_KEY)).alias("key"))
    example_steps = SkewJoiner(steps, *PATH_KEY).join(
        materialize(examples.select("path_text", "key.*"))
    )
    full_texts = example_steps.groupBy("path_text").agg(
        path_text(collect_ordered_pages()).alias("spelled")
    )
    joined = heavy_hitters.rows.join(full_texts, "path_text", "left")
    return joined.withColumn("path_text", coalesce("spelled", "path_text")).drop(
        "spelled"
    )


def find_heavy_hitter_texts(paths: DataFrame, one_in: int = 500) -> DataFrame:
    """Return every `path_text` with a share of at least 1/`one_in`, and none below half of that.

    Each task keeps a sketch of bounded size, so the paths themselves are never shuffled. The count
    error is less than a quarter of the target share, and the cutoff is three quarters of it.
    """
    max_items_tracked = _TRACKED_PER_HEAVY_PATH * one_in
    # Any partitioning of the rows gives a valid sketch; merging in two stages keeps merges small.
    merge_task = spark_partition_id() % _SKETCH_MERGE_TASKS
    partial_sketches = (
        paths.select(merge_task.alias("merge_task"), "path_text")
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(path_text, {max_items_tracked}) AS sketch"),
            expr("count(*) AS paths"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant yields no group for empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(paths) AS total_paths"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "total_paths"
        )
        .where(f"count * {4 * one_in} >= total_paths * 3")
        .toDF("path_text", "count_estimate", "total_paths")
    )


def estimate_duration_quantiles(
    paths: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate daily time-to-resolution percentiles, with a rank error of at most 1/`accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    durations = percentile_approx(
        elapsed_ms("path_start", "path_end"), fractions, accuracy
    )
    daily = (
        paths.where("is_resolved")
        .groupBy(period_start("path_end", "day").alias("day_start"))
        .agg(expr("count(*) AS path_count"), durations.alias("duration_ms"))
    )
    labelled = arrays_zip(lit(list(percentiles)).alias("percentile_no"), "duration_ms")
    return daily.select("day_start", "path_count", inline(labelled)).select(
        "day_start", "percentile_no", "path_count", "duration_ms"
    )


def estimate_page_reach(clicks: DataFrame, window_days: int = 7) -> DataFrame:
    """Count visits per page and day, and estimate distinct users over the last `window_days`."""
    daily = (
        filter_valid_clicks(clicks)
        .where("pageid_target IS NOT NULL")
        .groupBy(
            col("pageid_target").alias("pageid"),
            period_start("epochtime", "day").alias("day_start"),
        )
        .agg(
            expr("count(*) AS visits"),
            theta_sketch_agg("userid", _THETA_BITS).alias("sketch"),
        )
    )
    # The window input has one row per page and day, so high-traffic pages cause no skew.
    day_no = expr(f"day_start DIV {DAY_MS}")
    rolling_window = (
        Window.partitionBy("pageid").orderBy(day_no).rangeBetween(1 - window_days, 0)
    )
    users_estimate = theta_sketch_estimate(
        theta_union_agg("sketch", _THETA_BITS).over(rolling_window)
    )
    return daily.select(
        "pageid", "day_start", "visits", users_estimate.alias("users_estimate")
    )


def is_sampled_user(one_in: int = 10, seed: int = 0) -> Column:
    """Return whether `userid` is sampled. Hashing only the id and seed keeps histories complete."""
    return pmod(xxhash64(lit(seed), "userid"), lit(one_in)) == 0
