"""Incrementally maintained tables. Repeated or interrupted loads never double-count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from casetrail.functions.clock import EARLIEST_MS, LATEST_MS, period_start
from casetrail.jobs.tails import TAILS, resolve_batch_paths, get_open_paths
from casetrail.operators.paths import resolve_paths
from casetrail.operators.quality import is_late
from casetrail.operators.sitemap import VERSIONS_SCHEMA, first_versions, latest_versions
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.messages import decode_clicks
from casetrail.sources.scratch import materialize
from casetrail.sources.state import (
    SavedState,
    Snapshot,
    TableSpec,
    partition_by_hour,
    sum_by,
)
from casetrail.streaming.job import MessageJob


def _merge_path_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("path").agg(
        expr("sum(resolved_count) AS resolved_count"),
        expr("max(last_resolved) AS last_resolved"),
    )


class RunningPathCounts:
    """Cumulative path counts. Paths still open at the end of a load carry over to the next."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "path array<bigint>, resolved_count bigint, last_resolved bigint"
        self._state = SavedState(
            spark, root, counts=TableSpec(schema, _merge_path_counts), tails=TAILS
        )

    def load(self, clicks: DataFrame, through_ms: int = LATEST_MS) -> None:
        """Ingest clicks after the previous high-water mark, up to and including `through_ms`."""
        snapshot = self._state.latest()
        if through_ms <= snapshot.mark:
            return
        from_ms = EARLIEST_MS if snapshot.is_empty else snapshot.mark + 1
        new_clicks = clicks.where(col("epochtime").between(from_ms, through_ms))
        with self._state.batch(
            snapshot, snapshot.batch_no + 1, mark=through_ms
        ) as batch:
            resolved = resolve_batch_paths(batch, new_clicks)
            batch.write(
                "counts",
                resolved.selectExpr(
                    "path", "1 AS resolved_count", "path_end AS last_resolved"
                ),
            )

    def counts(self) -> DataFrame:
        """Return each path's resolved count, open count (one per user) and last resolution time."""
        snapshot = self._state.latest()
        tails = get_open_paths(snapshot.read("tails")).where("size(path) > 0")
        open_paths = tails.selectExpr("path", "true AS is_open")
        combined = snapshot.read("counts").unionByName(
            open_paths, allowMissingColumns=True
        )
        return combined.groupBy("path").agg(
            expr("coalesce(sum(resolved_count), 0) AS resolved_count"),
            expr("count(is_open) AS open_count"),
            expr("max(last_resolved) AS last_resolved"),
        )


_USER_HOUR_KEY = ["userid", "hour_start"]


class HourlyPathCounts(MessageJob):
    """Hourly path counts: `count_before` excludes late clicks and `count_after` includes them.

    Each run reads only new messages and the stored clicks for the affected hours. It recounts only
    the affected users in those hours, with and without the new clicks, to compute the delta.
    """

    tables = {
        "clicks": TableSpec(
            "userid bigint, hour_start bigint, epochtime bigint, event_id bigint, "
            "pageid_target bigint, case_status boolean, is_late boolean",
            part=partition_by_hour("hour_start"),
        ),
        "counts": TableSpec(
            "hour_start bigint, path array<bigint>, count_before bigint, count_after bigint",
            sum_by("hour_start", "path"),
        ),
    }

    def _process(self, messages: DataFrame, before: Snapshot, batch_no: int) -> None:
        decoded = decode_clicks(messages).withColumn(
            "hour_start", period_start("epochtime", "hour")
        )
        flagged = decoded.withColumn("is_late", is_late()).drop(
            "pageid_origin", "received_at"
        )
        new_clicks = materialize(flagged).where("hour_start IS NOT NULL")
        signed_clicks = new_clicks.withColumn("sign", lit(1))
        if not before.is_empty:
            stored_clicks = _filter_by_user_hours(
                before.read("clicks", near=new_clicks), new_clicks
            )
            replayed_clicks = stored_clicks.withColumn("sign", explode(lit([-1, 1])))
            signed_clicks = materialize(signed_clicks.unionByName(replayed_clicks))

        # For user-hours without late clicks, the on-time count applies to both columns.
        on_time_counts = self._count(
            signed_clicks.where("NOT is_late"), before=1, after=1
        )
        affected_clicks = materialize(
            _filter_by_user_hours(signed_clicks, signed_clicks.where("is_late"))
        )
        retractions = self._count(
            affected_clicks.where("NOT is_late"), before=0, after=-1
        )
        recomputed_counts = self._count(affected_clicks, before=0, after=1)
        with self._state.batch(before, batch_no) as batch:
            batch.write("clicks", new_clicks)
            batch.write(
                "counts", on_time_counts.union(retractions).union(recomputed_counts)
            )

    @staticmethod
    def _count(signed_clicks: DataFrame, before: int, after: int) -> DataFrame:
        return resolve_paths(signed_clicks, ["hour_start", "sign"]).selectExpr(
            "hour_start",
            "path",
            f"sign * {before} AS count_before",
            f"sign * {after} AS count_after",
        )

    def counts(self) -> DataFrame:
        """Return the current counts, excluding paths fully retracted because of late clicks."""
        current = self.table("counts").where("count_after > 0")
        return current.selectExpr("hour_start", "path", "count_after AS path_count")

    def result(self) -> DataFrame:
        """Return the counts changed by late clicks."""
        return self.table("counts").where("count_before <> count_after")


def _filter_by_user_hours(clicks: DataFrame, filter_keys: DataFrame) -> DataFrame:
    user_hours = materialize(filter_keys.select(_USER_HOUR_KEY).distinct())
    return SkewJoiner(clicks, *_USER_HOUR_KEY).join(user_hours, "semi")


class CurrentSitemap:
    """A sitemap maintained by upserting edits. Precedence follows event time, not batch order."""

    def __init__(self, spark: SparkSession, root: str):
        self._state = SavedState(
            spark, root, pages=TableSpec(VERSIONS_SCHEMA, latest_versions)
        )

    def start_from(self, site_pages: DataFrame) -> None:
        """Load the initial sitemap. This never overwrites an edit, so it is safe to rerun."""
        self.merge(first_versions(site_pages))

    def merge(self, page_edits: DataFrame) -> None:
        snapshot = self._state.latest()
        with self._state.batch(snapshot, snapshot.batch_no + 1) as batch:
            batch.write("pages", page_edits)

    def pages(self) -> DataFrame:
        active_pages = self._state.latest().read("pages").where("NOT is_removed")
        return active_pages.selectExpr("pageid", "links", "epochtime AS edited_at")
