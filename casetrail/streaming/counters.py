"""Streaming counts that include arbitrarily late messages.

No watermark could close their windows, so counts are persisted in tables instead of executor state.
Each batch upserts only the keys that it touches.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, unix_millis

from casetrail.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    valid_time_or_null,
    floor_time,
    period_start,
)
from casetrail.operators.sitemap import missing_page_hits
from casetrail.sources.messages import decode_clicks
from casetrail.sources.scratch import materialize, new_scratch_path
from casetrail.sources.state import (
    SavedState,
    Snapshot,
    TableSpec,
    partition_by_key,
    sum_by,
)
from casetrail.streaming.job import MessageJob


class InputRate(MessageJob):
    """Tracks messages and bytes per arrival minute, and the average rate since the first minute."""

    tables = {
        "minutes": TableSpec(
            "minute_start bigint, message_count bigint, value_bytes bigint",
            sum_by("minute_start"),
        )
    }

    def _process(self, messages: DataFrame, snapshot: Snapshot, batch_no: int) -> None:
        arrivals = messages.select(
            period_start(unix_millis("received_at"), "minute").alias("minute_start"),
            expr("1 AS message_count"),
            expr("coalesce(octet_length(msg_value), 0) AS value_bytes"),
        )
        with self._state.batch(snapshot, batch_no) as batch:
            batch.write("minutes", arrivals)

    def result(self) -> DataFrame:
        # The unpartitioned windows process one row per minute, regardless of message volume.
        running_total = "sum(message_count) OVER (ORDER BY minute_start)"
        elapsed_seconds = (
            f"(minute_start + {MINUTE_MS} - min(minute_start) OVER ()) / {SECOND_MS}"
        )
        average_rate = expr(f"{running_total} / ({elapsed_seconds})")
        return self.table("minutes").withColumn("average_per_second", average_rate)


class PageWindows(MessageJob):
    """Counts visits and resolutions per page in sliding event-time windows."""

    tables = {
        "windows": TableSpec(
            "window_start bigint, pageid bigint, visits bigint, resolutions bigint",
            sum_by("window_start", "pageid"),
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width_ms: int = HOUR_MS,
        slide_ms: int = 15 * MINUTE_MS,
    ):
        if width_ms % slide_ms:
            raise ValueError("A window must last a whole number of slides.")
        super().__init__(spark, root)
        self._width_ms = width_ms
        self._slide_ms = slide_ms

    def _process(self, messages: DataFrame, snapshot: Snapshot, batch_no: int) -> None:
        slide_start = floor_time(valid_time_or_null(col("epochtime")), self._slide_ms)
        window_starts = f"sequence(slide - {self._width_ms - self._slide_ms}, slide, {self._slide_ms})"
        # Pre-aggregate per slide so that counts, not individual clicks, are exploded into windows.
        window_counts = (
            decode_clicks(messages)
            .groupBy(slide_start.alias("slide"), col("pageid_target").alias("pageid"))
            .agg(
                expr("count(*) AS visits"), expr("count_if(case_status) AS resolutions")
            )
            .dropna()
            .selectExpr("*", f"explode({window_starts}) AS window_start")
        )
        with self._state.batch(snapshot, batch_no) as batch:
            batch.write("windows", window_counts)

    def result(self) -> DataFrame:
        return self.table("windows").selectExpr(
            "*", "resolutions / visits AS resolution_rate"
        )


def _aggregate_hits(hits: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    return hits.groupBy(*keys).agg(
        expr("sum(hits) AS hits"),
        expr("min(first_hit) AS first_hit"),
        expr("max(last_hit) AS last_hit"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


class MissingPages(MessageJob):
    """Counts clicks on pages that did not exist at event time, according to the static `versions`.

    State has one row per page and origin, which gives exact origin counts without unbounded arrays.
    """

    tables = {
        "hits": TableSpec(
            "pageid bigint, pageid_origin bigint, hits bigint, first_hit bigint, last_hit bigint",
            lambda hits: _aggregate_hits(hits, "pageid", "pageid_origin"),
        )
    }

    def __init__(self, spark: SparkSession, root: str, versions: DataFrame):
        super().__init__(spark, root)
        self._versions = versions

    @cached_property
    def _sitemap(self) -> Snapshot:
        """Page version history, written once and partitioned so a batch reads only the pages it needs."""
        spark = self._versions.sparkSession
        schema = "pageid bigint, epochtime bigint, edit_id bigint, is_removed boolean"
        versions_spec = TableSpec(schema, part=partition_by_key("pageid"))
        state = SavedState(
            spark, new_scratch_path(spark, "sitemap"), versions=versions_spec
        )
        with state.batch(state.latest(), 0) as batch:
            batch.write("versions", self._versions)
        return batch.after

    def _process(self, messages: DataFrame, snapshot: Snapshot, batch_no: int) -> None:
        decoded = decode_clicks(messages).select(
            "epochtime", "pageid_origin", "pageid_target"
        )
        clicks = materialize(decoded)
        versions = self._sitemap.look_up(
            "versions", clicks.selectExpr("pageid_target AS pageid")
        )
        hits = missing_page_hits(clicks, materialize(versions)).selectExpr(
            "*", "1 AS hits", "epochtime AS first_hit", "epochtime AS last_hit"
        )
        with self._state.batch(snapshot, batch_no) as batch:
            batch.write("hits", hits)

    def result(self) -> DataFrame:
        return _aggregate_hits(
            self.table("hits"), "pageid", origin_count=count("pageid_origin")
        )
