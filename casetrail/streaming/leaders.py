"""A streaming top-N ranking of resolved paths, corrected when late clicks change earlier paths."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, explode, expr, last, lit

from casetrail.functions.clock import period_start
from casetrail.operators.frequency import RANKING_SIZE, rank_paths
from casetrail.operators.paths import build_resolved_paths
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.messages import decode_clicks
from casetrail.sources.scratch import materialize
from casetrail.sources.state import (
    Batch,
    Snapshot,
    TableSpec,
    partition_by_hour,
    partition_by_key,
    sum_by,
)
from casetrail.streaming.job import MessageJob

_USER_MINUTE_KEY = ["userid", "minute_start"]


class LiveRanking(MessageJob):
    """Publishes the most frequent resolved paths after every batch.

    Clicks can be arbitrarily late, so all are retained, partitioned by hour. A batch reads only the
    ranges of history around its new clicks, builds paths with and without those clicks, and applies
    the delta to the counts. Paths truncated at a range boundary are the same in both and cancel out.
    """

    tables = {
        "clicks": TableSpec(
            "userid bigint, minute_start bigint, epochtime bigint, event_id bigint, "
            "pageid_target bigint, case_status boolean",
            part=partition_by_hour("minute_start"),
        ),
        "minutes": TableSpec(
            "userid bigint, minute_start bigint, resolutions bigint",
            sum_by(*_USER_MINUTE_KEY),
            part=partition_by_key("userid"),
        ),
        "counts": TableSpec(
            "path array<bigint>, path_count bigint",
            sum_by("path"),
            part=partition_by_key("path"),
        ),
        "ranking": TableSpec(
            "rank_no int, path array<bigint>, path_count bigint",
            replaced_by_each_write=True,
        ),
    }

    def __init__(self, spark: SparkSession, root: str, limit: int = RANKING_SIZE):
        super().__init__(spark, root)
        self._limit = limit

    def _process(self, messages: DataFrame, snapshot: Snapshot, batch_no: int) -> None:
        minute_start = coalesce(period_start("epochtime", "minute"), col("epochtime"))
        new_clicks = materialize(
            decode_clicks(messages)
            .drop("pageid_origin", "received_at")
            .withColumn("minute_start", minute_start)
        )
        signed = new_clicks.withColumn("sign", lit(1))
        if not snapshot.is_empty:
            minutes = self._minutes_around(new_clicks, snapshot)
            old_clicks = SkewJoiner(
                snapshot.read("clicks", near=minutes), *_USER_MINUTE_KEY
            ).join(minutes, "semi")
            signed = signed.unionByName(
                old_clicks.withColumn("sign", explode(lit([-1, 1])))
            )
        net_counts = (
            build_resolved_paths(signed, ["sign"])
            .groupBy("path")
            .agg(F.sum("sign").alias("path_count"))
        )
        deltas = materialize(net_counts.where("path_count <> 0"))

        with self._state.batch(snapshot, batch_no) as batch:
            batch.write("clicks", new_clicks)
            batch.write(
                "minutes",
                new_clicks.withColumn("resolutions", expr("int(case_status)")),
            )
            batch.write("counts", deltas)
            batch.write("ranking", self._ranking(batch, deltas))

    def _ranking(self, batch: Batch, deltas: DataFrame) -> DataFrame:
        """Rank only the previous top N and the changed paths when that is provably sufficient.

        All other paths still rank below the previous Nth entry, so a full re-rank is needed only if
        the new Nth entry is worse than the previous one.
        """

        def get_top_paths(counts: DataFrame) -> DataFrame:
            return rank_paths(counts.where("path_count > 0"), self._limit)

        def get_cutoff_key(ranking: DataFrame) -> tuple[int, list[int]]:
            last_row = ranking.where(col("rank_no") == self._limit).first()
            return (-last_row.path_count, last_row.path) if last_row else (0, [])

        if batch.before.is_empty:
            return get_top_paths(deltas)
        old_ranking = batch.before.read("ranking")
        candidates = old_ranking.select("path").union(deltas.select("path"))
        new_ranking = materialize(
            get_top_paths(batch.after.look_up("counts", candidates))
        )
        is_exact = get_cutoff_key(new_ranking) <= get_cutoff_key(old_ranking)
        return new_ranking if is_exact else get_top_paths(batch.after.read("counts"))

    @staticmethod
    def _minutes_around(new_clicks: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return each user's minutes between the stored resolutions on either side of a new click.

        A click with no subsequent resolution cannot change a resolved path, so it needs no minutes.
        """
        stored_minutes = snapshot.look_up("minutes", new_clicks.select("userid"))
        minutes = (
            stored_minutes.unionByName(
                new_clicks.select(*_USER_MINUTE_KEY, "case_status"),
                allowMissingColumns=True,
            )
            .groupBy(*_USER_MINUTE_KEY)
            .agg(
                expr("bool_or(resolutions IS NULL) AS is_new"),
                expr("bool_or(resolutions > 0) AS is_barrier"),
                expr("bool_or(resolutions > 0 OR case_status) AS resolves"),
            )
        )
        # The windows process one row per user and minute, regardless of click volume.
        last_resolution = (
            "max(if(resolves, minute_start, NULL)) OVER (PARTITION BY userid)"
        )
        minutes = minutes.withColumn("last", expr(last_resolution)).where(
            "minute_start <= last"
        )
        range_marker = expr("CASE WHEN is_new THEN true WHEN is_barrier THEN false END")
        is_affected = col("is_new")
        for direction in (asc, desc):
            user_window = Window.partitionBy("userid").orderBy(
                direction("minute_start")
            )
            is_affected |= last(range_marker, True).over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        affected_minutes = minutes.withColumn("in_reach", is_affected).where("in_reach")
        return materialize(affected_minutes.select(_USER_MINUTE_KEY))

    def result(self) -> DataFrame:
        return self.table("ranking")
