"""Cohort analysis of retention, resolution rate and path length from a customer's first case."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casetrail.functions.clock import PERIOD_MS, period_start


def compute_cohort_retention(paths: DataFrame, grain: str = "week") -> DataFrame:
    """Group users into cohorts by the period of their first path, and compute metrics per period.

    `return_share` is the share of the cohort that started a path at offset `periods_later`.
    """
    # Both windows run on aggregated rows: one per user and period, then one per cohort and period.
    user_periods = (
        paths.groupBy("userid", period_start("path_start", grain).alias("period_start"))
        .agg(
            expr("count(*) AS paths"),
            expr("count_if(is_resolved) AS resolved"),
            expr("sum(path_length) AS pages"),
        )
        .withColumn(
            "cohort_start", expr("min(period_start) OVER (PARTITION BY userid)")
        )
    )
    periods_later = expr(f"(period_start - cohort_start) DIV {PERIOD_MS[grain]}")
    return (
        user_periods.groupBy("cohort_start", periods_later.alias("periods_later"))
        .agg(
            expr("count(*) AS user_count"),
            expr("sum(paths) AS path_count"),
            expr("sum(resolved) / sum(paths) AS resolved_share"),
            expr("sum(pages) / sum(paths) AS mean_length"),
        )
        .withColumn(
            "return_share",
            expr("user_count / max(user_count) OVER (PARTITION BY cohort_start)"),
        )
    )
