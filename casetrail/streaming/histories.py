"""Stateful streaming jobs that track each user's paths, visits and turnarounds across batches.

Paths and visits are appended with a `sign` of 1. In the rare case that a late click changes one, a
retraction with a `sign` of -1 is appended along with the corrected rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
)

from casetrail.functions.clock import HOUR_MS, IDLE_MS, floor_time, period_start
from casetrail.jobs.tails import TAILS, resolve_batch_paths
from casetrail.operators.clicks import ARRIVAL_ORDER
from casetrail.operators.paths import build_ordered_paths
from casetrail.operators.steps import is_pivot, filter_path_clicks
from casetrail.skew.groups import build_ordered_groups
from casetrail.skew.windows import lead, lag
from casetrail.sources.scratch import materialize
from casetrail.sources.state import (
    Batch,
    Snapshot,
    TableSpec,
    partition_by_hour,
    partition_by_key,
    keep_latest_by,
    sum_by,
)
from casetrail.streaming.job import OrderedClickJob, RetractingJob, Rewound


def _with_sign(df: DataFrame, columns: list[str], sign: int) -> DataFrame:
    return df.select(*columns, lit(sign).alias("sign"))


def _compute_net_changes(changelog: DataFrame) -> DataFrame:
    """Sum `sign` per distinct row and drop the rows that net to zero."""
    columns = changelog.drop("sign").columns
    return sum_by(*columns)(changelog).where("sign <> 0")


_PATH_COLUMNS = ["closing_offset", "userid", "path", "path_start", "path_end"]


class LivePaths(RetractingJob):
    """Appends each resolved path once. Open paths stay in state with no timeout."""

    tables = RetractingJob.tables | {
        "tails": TAILS,
        "paths": TableSpec(
            "closing_offset bigint, userid bigint, path array<bigint>, "
            "path_start bigint, path_end bigint, sign bigint"
        ),
    }

    def _take_in(self, clicks: DataFrame, replay: Rewound | None, batch: Batch) -> None:
        last_offset = max_by("event_id", struct(*ARRIVAL_ORDER))
        reset_users = replay.users if replay else None
        resolved_paths = resolve_batch_paths(
            batch, clicks, reset_users, closing_offset=last_offset
        )
        paths = _with_sign(resolved_paths, _PATH_COLUMNS, 1)
        if replay:
            old_paths = build_ordered_paths(
                replay.clicks, closing_offset=last_offset
            ).where("is_resolved")
            paths = _compute_net_changes(
                paths.union(_with_sign(old_paths.rows, _PATH_COLUMNS, -1))
            )
        batch.write("paths", paths)

    def result(self) -> DataFrame:
        return _compute_net_changes(self.table("paths")).drop("sign")


_VISIT_SCHEMA = (
    "userid bigint, visit_start bigint, visit_end bigint, click_count bigint, "
    "resolutions bigint, last_page bigint, left_unsolved boolean, last_offset bigint"
)
_VISIT_COLUMNS = [field.split()[0] for field in _VISIT_SCHEMA.split(", ")]


class LiveVisits(OrderedClickJob):
    """Sessionizes clicks into visits. A visit is closed and appended after `idle_ms` of inactivity."""

    tables = OrderedClickJob.tables | {
        "visits": TableSpec(
            f"{_VISIT_SCHEMA}, sign bigint", part=partition_by_key("userid")
        ),
        "running": TableSpec(_VISIT_SCHEMA, replaced_by_each_write=True),
    }

    def __init__(self, spark: SparkSession, root: str, idle_ms: int = IDLE_MS):
        super().__init__(spark, root)
        self._idle_ms = idle_ms

    def _advance(
        self, ready_clicks: DataFrame, late_clicks: DataFrame | None, batch: Batch
    ) -> None:
        partial_visits = self._stretches(ready_clicks).unionByName(
            batch.before.read("running")
        )
        if late_clicks is not None:
            reopened = self._within_reach(late_clicks, batch.before)
            partial_visits = partial_visits.unionByName(
                self._stretches(late_clicks)
            ).unionByName(reopened)
        visits = materialize(self._join_up(partial_visits))
        is_closed = col("visit_end") + self._idle_ms < batch.mark
        closed = _with_sign(visits.where(is_closed), _VISIT_COLUMNS, 1)
        if late_clicks is not None:
            closed = _compute_net_changes(
                closed.union(_with_sign(reopened, _VISIT_COLUMNS, -1))
            )
        batch.write("visits", closed)
        batch.write("running", visits.where(~is_closed))

    def _within_reach(self, late_clicks: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the closed visits that late clicks may extend or merge."""
        cutoff = late_clicks.agg(F.min("epochtime")).first()[0] - self._idle_ms
        recent = snapshot.look_up("visits", late_clicks.select("userid")).where(
            col("visit_end") >= cutoff
        )
        return materialize(_compute_net_changes(recent).drop("sign"))

    def _stretches(self, clicks: DataFrame) -> DataFrame:
        """Pre-aggregate each user's clicks into `idle_ms` buckets, which cannot span two visits."""
        single_click_visits = clicks.selectExpr(
            "userid",
            "epochtime AS visit_start",
            "epochtime AS visit_end",
            "1 AS click_count",
            "int(case_status) AS resolutions",
            "pageid_target AS last_page",
            "NOT case_status AS left_unsolved",
            "event_id AS last_offset",
        )
        return _merge_partial_visits(
            single_click_visits, floor_time("visit_start", self._idle_ms)
        )

    def _join_up(self, partial_visits: DataFrame) -> DataFrame:
        """Merge partial visits that are at most `idle_ms` apart.

        The window processes only a few rows per user and bucket, regardless of click volume.
        """
        user_window = Window.partitionBy("userid").orderBy("visit_start")
        prev_end = F.max("visit_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partial_visits.withColumn(
            "starts_visit", col("visit_start") - prev_end > self._idle_ms
        )
        return _merge_partial_visits(
            flagged, count_if("starts_visit").over(user_window)
        )

    def result(self) -> DataFrame:
        return _compute_net_changes(self.table("visits")).drop("sign", "last_offset")


def _merge_partial_visits(partial_visits: DataFrame, visit_key: Column) -> DataFrame:
    """Aggregate partial visits into one row per user and `visit_key`."""
    merged = (
        partial_visits.withColumn("visit", visit_key)
        .groupBy("userid", "visit")
        .agg(
            expr("min(visit_start) AS visit_start"),
            expr("sum(click_count) AS click_count"),
            expr("sum(resolutions) AS resolutions"),
            expr(
                "max(struct(visit_end, last_offset, last_page, left_unsolved)) AS last"
            ),
        )
    )
    return merged.select("*", "last.*").select(_VISIT_COLUMNS)


_PAGE_HOUR_KEY = ["hour_start", "pageid"]
_PAGE_HOURS_SCHEMA = "hour_start bigint, pageid bigint, visits bigint, pivots bigint"
_STEP_COLUMNS = ("epochtime", "event_id", "pageid", "case_status")
_RECENT_STEPS_SCHEMA = (
    "userid bigint, batch_no bigint, "
    "steps array<struct<epochtime bigint, event_id bigint, pageid bigint, case_status boolean>>"
)


class TurnaroundAlerts(RetractingJob):
    """Counts turnarounds per page and hour, and appends to `alerts` once when the thresholds are met.

    An hour is evaluated when the watermark passes it, and again whenever its counts change, e.g.
    when users return. Alerts are never retracted; `result` has the exact counts.
    """

    tables = RetractingJob.tables | {
        "recent_steps": TableSpec(
            _RECENT_STEPS_SCHEMA,
            keep_latest_by("userid"),
            part=partition_by_key("userid"),
        ),
        "page_hours": TableSpec(
            _PAGE_HOURS_SCHEMA,
            sum_by(*_PAGE_HOUR_KEY),
            part=partition_by_hour("hour_start"),
        ),
        "unjudged": TableSpec(
            "hour_start bigint, pageid bigint", replaced_by_each_write=True
        ),
        "alerts": TableSpec(_PAGE_HOURS_SCHEMA, part=partition_by_hour("hour_start")),
    }

    def __init__(
        self, spark: SparkSession, root: str, min_pivots: int = 3, one_in: int = 5
    ):
        super().__init__(spark, root)
        self._is_alert = f"pivots >= {min_pivots} AND pivots * {one_in} >= visits"

    def _take_in(self, clicks: DataFrame, replay: Rewound | None, batch: Batch) -> None:
        steps = combined_steps = _extract_steps(clicks)
        if not batch.before.is_empty:
            users = steps.select("userid").distinct()
            users = users.join(replay.users, "userid", "anti") if replay else users
            recent_steps = batch.before.look_up("recent_steps", materialize(users))
            combined_steps = steps.union(
                materialize(recent_steps.selectExpr("userid", "inline(steps)"))
            )
        flagged_steps = materialize(
            _flag_pivots(combined_steps).where("is_pivot OR after IS NULL")
        )

        # State needs only two steps: the last, whose pivot check is pending, and its predecessor.
        last_two = array_compact(array("before", struct(*_STEP_COLUMNS)))
        batch.write(
            "recent_steps",
            flagged_steps.where("after IS NULL").withColumn("steps", last_two),
        )

        signed_counts = _count(steps, flagged_steps, 1)
        if replay:
            retracted_steps = _extract_steps(replay.clicks)
            signed_counts = signed_counts.union(
                _count(retracted_steps, _flag_pivots(retracted_steps), -1)
            )
        deltas = materialize(sum_by(*_PAGE_HOUR_KEY)(signed_counts))
        batch.write("page_hours", deltas)
        self._raise_alerts(deltas.select(_PAGE_HOUR_KEY), batch)

    def _raise_alerts(self, changed_keys: DataFrame, batch: Batch) -> None:
        pending_keys = changed_keys.union(batch.before.read("unjudged"))
        is_closed = col("hour_start") + HOUR_MS <= batch.mark
        batch.write("unjudged", pending_keys.where(~is_closed).distinct())
        alerts = batch.after.look_up("page_hours", pending_keys.where(is_closed)).where(
            self._is_alert
        )
        existing_alerts = batch.before.read(
            "alerts", near=pending_keys.where(is_closed)
        )
        batch.write("alerts", alerts.join(existing_alerts, _PAGE_HOUR_KEY, "anti"))

    def result(self) -> DataFrame:
        pivot_counts = self.table("page_hours").where("pivots > 0")
        return pivot_counts.selectExpr("*", f"{self._is_alert} AS is_alert")


def _extract_steps(clicks: DataFrame) -> DataFrame:
    steps = filter_path_clicks(clicks).withColumnRenamed("pageid_target", "pageid")
    return steps.select("userid", *_STEP_COLUMNS)


def _flag_pivots(steps: DataFrame) -> DataFrame:
    """Add the previous step (`before`), the next step (`after`) and an `is_pivot` flag."""
    with_neighbors = build_ordered_groups(
        steps, ["userid"], ARRIVAL_ORDER
    ).with_windows(
        before=lag(struct(*_STEP_COLUMNS)), after=lead(struct(*_STEP_COLUMNS))
    )
    is_turnaround = is_pivot("before.pageid", "after.pageid")
    is_same_path = expr("NOT (before.case_status OR case_status)")
    return with_neighbors.rows.withColumn("is_pivot", is_turnaround & is_same_path)


def _count(steps: DataFrame, flagged_steps: DataFrame, sign: int) -> DataFrame:
    page_hour = [period_start("epochtime", "hour").alias("hour_start"), "pageid"]
    visits = steps.where("pageid IS NOT NULL").select(page_hour)
    pivots = flagged_steps.where("is_pivot").select(page_hour)
    return visits.selectExpr("*", f"{sign} AS visits", "0 AS pivots").union(
        pivots.selectExpr("*", "0 AS visits", f"{sign} AS pivots")
    )
