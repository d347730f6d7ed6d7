"""Page-level resolution attribution and traffic metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from casetrail.functions.clock import DAY_MS, HOUR_MS, elapsed_ms, period_start
from casetrail.functions.sequences import lag_array
from casetrail.operators.paths import build_ordered_paths
from casetrail.operators.steps import PATH_KEY
from casetrail.skew.sampling import has_hot_key
from casetrail.skew.tasks import in_bounded_tasks
from casetrail.skew.windows import lead

_PAGE_HOUR_KEY = ("pageid", "hour_start")


def page_visits(paths: DataFrame) -> DataFrame:
    """Explode paths into one row per page visit, keeping all columns except `path`.

    Adds `pageid`, its 1-based `position`, and `is_first_visit`, which flags a page's first
    occurrence in the path. Counting the flags gives paths per page without a deduplication shuffle.
    """
    other_cols = [name for name in paths.columns if name != "path"]
    indexed_pages = arrays_zip(
        col("path").alias("pageid"), expr("sequence(1, size(path))").alias("position")
    )
    visits = arrays_zip(
        col("by_page").alias("visit"), lag_array("by_page").alias("before")
    )
    return (
        paths.withColumn("by_page", sort_array(indexed_pages))
        .select(*other_cols, inline(visits))
        .selectExpr(
            *other_cols,
            "visit.*",
            "NOT (before.pageid <=> visit.pageid) AS is_first_visit",
        )
    )


def build_page_scorecard(steps: DataFrame) -> DataFrame:
    """Summarize each page's visits, reach, and the paths that start, resolve or stay open on it."""
    path_page_counts = steps.groupBy(*PATH_KEY, "pageid").agg(
        expr("count(*) AS visits"),
        expr("count_if(before IS NULL) AS entries"),
        expr("count_if(after IS NULL) AS ends"),
        expr("count_if(solves) AS resolutions"),
    )
    return path_page_counts.groupBy("pageid").agg(
        expr("sum(visits) AS visits"),
        expr("count(*) AS path_count"),
        expr("count(DISTINCT userid) AS user_count"),
        expr("sum(entries) AS entries"),
        expr("sum(resolutions) AS resolutions"),
        expr("sum(ends - resolutions) AS open_ends"),
        expr("sum(resolutions) / sum(visits) AS resolution_rate"),
    )


def attribute_resolution_credit(paths: DataFrame) -> DataFrame:
    """Attribute one unit of credit per resolved case to its pages, using linear and decay models.

    Linear credit is split evenly, while decay credit halves with each step back from the
    resolution. `assists` counts resolved cases that visited a page but ended on another.
    """
    decay_weight = (
        "pow(0.5D, path_length - position) / (2 - pow(0.5D, path_length - 1))"
    )
    return (
        page_visits(paths.where("is_resolved"))
        .groupBy("pageid")
        .agg(
            expr("sum(1 / path_length) AS linear_credit"),
            expr(f"sum({decay_weight}) AS decay_credit"),
            expr("count_if(is_first_visit AND pageid <> last_page) AS assists"),
        )
    )


def repeat_contacts(clicks: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Compute how often users return within `within_ms` of a resolution, per success page."""
    success_page = expr("if(is_resolved, last_page, NULL)")
    paths = build_ordered_paths(clicks).with_columns(success_page=success_page)
    is_return = elapsed_ms("path_end", "next.path_start") <= within_ms
    is_same_page_return = is_return & expr("next.success_page = success_page")
    return (
        paths.with_windows(next=lead(struct("path_start", "success_page")))
        .rows.where("is_resolved")
        .groupBy("success_page")
        .agg(
            expr("count(*) AS resolutions"),
            count_if(is_return).alias("return_count"),
            count_if(is_same_page_return).alias("same_page_returns"),
        )
        .withColumn("return_rate", expr("return_count / resolutions"))
    )


def _with_page_hours(clicks: DataFrame) -> DataFrame:
    return clicks.where(
        "epochtime IS NOT NULL AND pageid_target IS NOT NULL"
    ).withColumns(
        {
            "pageid": col("pageid_target"),
            "hour_start": period_start("epochtime", "hour"),
        }
    )


def deduplicate_visits(clicks: DataFrame, whole_hours: bool = False) -> DataFrame:
    """Deduplicate clicks by `pageid`, `hour_start` and `event_id`, keeping the highest `userid`.

    Clicks without a timestamp or page are dropped. `whole_hours` colocates each page-hour in one
    partition, so aggregating it needs no further shuffle. Avoid this option for hot keys.
    """
    visits = _with_page_hours(clicks).select(
        "hour_start", "pageid", "userid", "event_id"
    )
    if not whole_hours:
        return visits.groupBy(*_PAGE_HOUR_KEY, "event_id").agg(
            expr("max(userid) AS userid")
        )
    dedup_window = Window.partitionBy("event_id", *_PAGE_HOUR_KEY).orderBy(
        desc("userid")
    )
    return (
        in_bounded_tasks(visits, *_PAGE_HOUR_KEY)
        .withColumn("copy_no", row_number().over(dedup_window))
        .where("copy_no = 1")
        .select(*_PAGE_HOUR_KEY, "event_id", "userid")
    )


def _count_colocated_hours(visits: DataFrame) -> DataFrame:
    """Count visits and distinct users per page-hour by taking the last row of running counts.

    A single sort uses much less memory than the four hash tables a distinct count needs in a task.
    """
    window = Window.partitionBy(*_PAGE_HOUR_KEY).orderBy(asc_nulls_last("userid"))
    running_user_count = dense_rank().over(window) - expr("int(userid IS NULL)")
    numbered = visits.select(
        *_PAGE_HOUR_KEY,
        row_number().over(window).cast("bigint").alias("visits"),
        running_user_count.cast("bigint").alias("user_count"),
        F.lead("pageid").over(window).isNull().alias("is_last"),
    )
    return numbered.where("is_last").drop("is_last")


def _hourly_traffic(clicks: DataFrame) -> DataFrame:
    """Compute `visits` and `user_count` for each page and hour.

    Clicks are shuffled once, except for hot page-hours that are too large for one task. Those are
    distributed across tasks, first by event and then by user.
    """
    clicks = _with_page_hours(clicks)
    is_hot = has_hot_key(clicks, _PAGE_HOUR_KEY)
    regular_counts = _count_colocated_hours(
        deduplicate_visits(clicks.where(~is_hot), whole_hours=True)
    )
    hot_counts = (
        deduplicate_visits(clicks.where(is_hot))
        .groupBy(*_PAGE_HOUR_KEY)
        .agg(expr("count(*) AS visits"), expr("count(DISTINCT userid) AS user_count"))
    )
    return regular_counts.unionByName(hot_counts)


def traffic_spikes(
    clicks: DataFrame, min_visits: int = 10, factor: int = 4, lookback_hours: int = 24
) -> DataFrame:
    """Find page-hours with visits above `factor` times the mean of the prior `lookback_hours`."""
    # The window has at most one row per page and hour, regardless of traffic volume.
    lookback_window = (
        Window.partitionBy("pageid")
        .orderBy("hour_no")
        .rangeBetween(-lookback_hours, -1)
    )
    count_cols = ["visits", "user_count"]
    return (
        _hourly_traffic(clicks)
        .selectExpr("pageid", f"hour_start DIV {HOUR_MS} AS hour_no", *count_cols)
        .withColumn(
            "previous_visits", coalesce(F.sum("visits").over(lookback_window), lit(0))
        )
        .where(
            f"visits >= {min_visits} AND visits * {lookback_hours} > previous_visits * {factor}"
        )
        .selectExpr(
            "pageid",
            f"hour_no * {HOUR_MS} AS hour_start",
            *count_cols,
            "previous_visits",
        )
    )
