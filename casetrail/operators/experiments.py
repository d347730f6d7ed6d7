"""A/B test analysis of site variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hypot, when

from casetrail.skew.joins import SkewJoiner
from casetrail.sources.scratch import frees_scratch, materialize

_ARM_KEY = ["experiment", "variant"]
_METRICS = {"length": "path_length", "resolved": "int(is_resolved)"}


@frees_scratch
def compare_variants(
    paths: DataFrame, assignments: DataFrame, control: str = "control"
) -> DataFrame:
    """Compute each metric's mean over paths and difference from `control`, per experiment arm.

    A customer's paths count from their first assignment onwards. Customers assigned to multiple
    variants are excluded from that experiment. A customer's paths are not independent, so
    `std_error` is clustered by customer.
    """
    valid_assignments = (
        assignments.dropna()
        .groupBy("userid", "experiment")
        .agg(
            F.expr("min(variant) AS variant"),
            F.expr("min(variant) = max(variant) AS is_consistent"),
            F.expr("min(assigned_at) AS since"),
        )
        .where("is_consistent")
    )
    path_metrics = paths.select("userid", "path_start", "path_length", "is_resolved")
    stack_args = ", ".join(f"'{metric}', {metric}" for metric in _METRICS)
    user_totals = (
        SkewJoiner(path_metrics, "userid", costly=True)
        .join(materialize(valid_assignments))
        .where("path_start >= since")
        .groupBy(*_ARM_KEY, "userid")
        .agg(
            F.expr("count(*) AS n"),
            *(F.expr(f"sum({expr}) AS {metric}") for metric, expr in _METRICS.items()),
        )
        .selectExpr(
            *_ARM_KEY, "n", f"stack({len(_METRICS)}, {stack_args}) AS (metric, total)"
        )
    )
    arms = materialize(_clustered_means(materialize(user_totals)))
    controls = arms.where(col("variant") == control).selectExpr(
        "experiment",
        "metric",
        "mean_value AS control_mean",
        "std_error AS control_error",
    )
    is_treated = col("variant") != control
    return arms.join(controls, ["experiment", "metric"], "left").select(
        *arms.columns,
        when(is_treated, F.expr("mean_value - control_mean")).alias("difference"),
        when(is_treated, hypot("std_error", "control_error")).alias("difference_error"),
    )


def _clustered_means(user_totals: DataFrame) -> DataFrame:
    """Compute the mean and user-clustered standard error for each arm and metric.

    Uses two passes for numerical stability: in a single pass, one large shared account could cause
    catastrophic cancellation.
    """
    key = [*_ARM_KEY, "metric"]
    means = materialize(
        user_totals.groupBy(key).agg(F.expr("sum(total) / sum(n) AS mean_value"))
    )
    sum_squared_residuals = "sum(pow(total - n * mean_value, 2))"
    return (
        SkewJoiner(user_totals, *key)
        .join(means)
        .groupBy(key)
        .agg(
            F.expr("sum(n) AS path_count"),
            F.expr("count(*) AS user_count"),
            F.expr("max(mean_value) AS mean_value"),
            F.expr(
                f"sqrt(try_divide({sum_squared_residuals} * count(*), count(*) - 1)) / sum(n) AS std_error"
            ),
        )
    )
