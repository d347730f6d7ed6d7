"""Forecast each page's hourly visits for one week.

Hourly counts per page are too sparse to estimate seasonality, so a forecast is the page's mean
level multiplied by site-wide day-of-week and hour-of-day factors.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from casetrail.functions.clock import HOUR_MS, WEEK_MS
from casetrail.operators.pages import deduplicate_visits
from casetrail.sources.scratch import materialize

_DAY_HOURS = 24
_WEEK_HOURS = 7 * _DAY_HOURS


def forecast_visits(
    clicks: DataFrame, split_ms: int, training_weeks: int = 3, min_visits: int = 100
) -> DataFrame:
    """Return hourly `forecast` and `actual` visits per page for the week starting at `split_ms`.

    Pages with fewer than `min_visits` visits in the training period are excluded.
    """
    if split_ms % HOUR_MS:
        raise ValueError("The forecast must start on a full hour.")
    in_time_range = col("epochtime").between(
        split_ms - training_weeks * WEEK_MS, split_ms + WEEK_MS - 1
    )
    visits = deduplicate_visits(clicks.where(in_time_range))
    hourly = materialize(visits.groupBy("pageid", "hour_start").count())
    training = hourly.where(col("hour_start") < split_ms)
    page_totals = training.groupBy("pageid").agg(expr("sum(count) AS visits"))
    shares = lit(_hour_of_week_shares(training, split_ms))
    return (
        page_totals.where(col("visits") >= min_visits)
        .select("pageid", "visits", posexplode(shares).alias("hour_no", "share"))
        .withColumn("hour_start", expr(f"{split_ms}L + hour_no * {HOUR_MS}L"))
        .join(
            hourly.where(col("hour_start") >= split_ms),
            ["pageid", "hour_start"],
            "left",
        )
        .selectExpr(
            "pageid",
            "hour_start",
            "coalesce(count, 0) AS actual",
            f"visits / {training_weeks} * share AS forecast",
        )
    )


def _hour_of_week_shares(training: DataFrame, split_ms: int) -> list[float]:
    """Estimate the share of weekly visits in each of the week's 168 hours."""
    hour_of_week = expr(f"pmod(hour_start - {split_ms}, {WEEK_MS}) DIV {HOUR_MS}")
    visits = dict(training.groupBy(hour_of_week).sum("count").collect())
    counts = [visits.get(hour, 0) for hour in range(_WEEK_HOURS)]
    total = sum(counts) or 1
    day_totals = [
        sum(counts[start : start + _DAY_HOURS])
        for start in range(0, _WEEK_HOURS, _DAY_HOURS)
    ]
    hour_totals = [sum(counts[hour::_DAY_HOURS]) for hour in range(_DAY_HOURS)]
    return [
        day_total / total * hour_total / total
        for day_total in day_totals
        for hour_total in hour_totals
    ]
