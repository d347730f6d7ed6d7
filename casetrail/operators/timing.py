"""Timing metrics: page dwell time, case resolution time and case backlog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from casetrail.functions.clock import IDLE_MS, MINUTE_MS, elapsed_ms, period_start
from casetrail.operators.clicks import deduplicate_histories, is_resolving_click
from casetrail.skew.ranks import compute_exact_percentiles
from casetrail.skew.windows import lead

_MEDIAN_AND_P90 = {"median_ms": 50, "p90_ms": 90}


def compute_dwell_times(clicks: DataFrame, idle_timeout_ms: int = IDLE_MS) -> DataFrame:
    """Summarize time to the next click per page, excluding resolving clicks and idle timeouts."""
    dwell_times = (
        deduplicate_histories(clicks)
        .with_windows(next_time=lead("epochtime"))
        .rows.where(~is_resolving_click())
        .withColumnRenamed("pageid_target", "pageid")
        .withColumn("dwell_ms", elapsed_ms("epochtime", "next_time"))
        .where(f"pageid IS NOT NULL AND dwell_ms <= {idle_timeout_ms}")
    )
    return compute_exact_percentiles(
        dwell_times.groupBy("pageid", "dwell_ms").count(),
        ["pageid"],
        "dwell_ms",
        _MEDIAN_AND_P90,
        expr("sum(count) AS dwell_count"),
        expr("sum(double(dwell_ms) * count) / sum(count) AS mean_ms"),
    )


def compute_resolution_times(
    paths: DataFrame, threshold_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Summarize resolution times per entry page, with the share resolved within `threshold_ms`."""
    durations = paths.where("is_resolved").groupBy(
        expr("first_page AS entry_page"),
        elapsed_ms("path_start", "path_end").alias("duration_ms"),
    )
    return compute_exact_percentiles(
        durations.count(),
        ["entry_page"],
        "duration_ms",
        _MEDIAN_AND_P90 | {"max_ms": 100},
        expr("sum(count) AS path_count"),
        expr(
            f"sum(if(duration_ms <= {threshold_ms}, count, 0)) / sum(count) AS quick_share"
        ),
    ).select("entry_page", "path_count", "median_ms", "p90_ms", "max_ms", "quick_share")


def compute_case_backlog(paths: DataFrame) -> DataFrame:
    """Count the cases opened and closed in each hour, and those still unresolved at its end."""
    case_events = paths.select(
        period_start("path_start", "hour").alias("opens"),
        when(col("is_resolved"), period_start("path_end", "hour")).alias("closes"),
    ).selectExpr("stack(2, opens, true, closes, false) AS (hour_start, is_opening)")
    hourly = (
        case_events.where("hour_start IS NOT NULL")
        .groupBy("hour_start")
        .agg(
            expr("count_if(is_opening) AS opened"),
            expr("count_if(NOT is_opening) AS closed"),
        )
    )
    # The unpartitioned window has only one row per hour, regardless of the number of cases.
    return hourly.selectExpr(
        "*", "sum(opened - closed) OVER (ORDER BY hour_start) AS backlog"
    )
