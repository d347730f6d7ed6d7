"""Path frequency counts and rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from casetrail.functions.clock import WEEK_MS, period_start
from casetrail.functions.sequences import first_page, last_page, path_text
from casetrail.operators.clicks import CONTENT_ORDER
from casetrail.operators.paths import (
    split_histories,
    number_positions,
    path_id,
    build_resolved_paths,
)
from casetrail.skew.groups import build_ordered_groups
from casetrail.skew.joins import SkewJoiner
from casetrail.skew.ranks import get_top_n
from casetrail.sources.scratch import frees_scratch, materialize

RANKING_SIZE = 1000
PATHS_VIEW = "paths"

# Spark SQL that counts the paths in a view registered by `count_paths_via_view`.
COUNT_PATHS_IN_VIEW = """
    SELECT concat('[', array_join(CAST(path AS array<string>), ', '), ']') AS path_text,
           count(*) AS path_count,
           count(DISTINCT userid) AS user_count
    FROM IDENTIFIER(:view)
    GROUP BY path
"""


def count_paths(paths: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct `path` in each group, with its `path_count`."""
    return paths.groupBy(*group_cols, "path").agg(expr("count(*) AS path_count"))


def count_run_paths(
    clicks: DataFrame, group_cols: Sequence[str] = (), resolved_only: bool = False
) -> DataFrame:
    """Count paths in stored clicks using saved-run semantics, optionally only resolved paths.

    A user whose last click resolves a case starts a new path, which is counted as the empty path.
    The number of such users is the total minus those with an open piece, so each first piece adds
    1 to the empty path's count and each open piece subtracts 1. This avoids a second pass.
    """
    if resolved_only:
        return count_paths(
            build_resolved_paths(clicks, group_cols, CONTENT_ORDER), group_cols
        )
    return _count_pieces(
        split_histories(clicks, group_cols, CONTENT_ORDER).rows, group_cols
    )


def count_run_path_totals(clicks: DataFrame) -> DataFrame:
    """Return the distinct and total counts for `count_run_paths` without collecting page arrays."""
    pieces = split_histories(
        clicks, (), CONTENT_ORDER, number_positions, path=path_id("page")
    ).rows
    totals = [
        "count(*) AS distinct_paths",
        "coalesce(sum(path_count), 0) AS total_paths",
    ]
    return _count_pieces(pieces, ()).selectExpr(*totals)


def _count_pieces(pieces: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    weighted_paths = pieces.selectExpr(
        *group_cols,
        """stack(2,
                 path, int(path_length > 0),
                 slice(path, 1, 0), int(is_first) - int(NOT is_resolved)) AS (path, weight)""",
    )
    by_path = weighted_paths.where("weight <> 0").groupBy(*group_cols, "path")
    return by_path.agg(expr("sum(weight) AS path_count")).where("path_count > 0")


def rank_paths(
    counts: DataFrame, limit: int = RANKING_SIZE, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent paths with their `rank_no`, breaking ties by ascending `path`."""
    ranked = get_top_n(counts, [desc("path_count"), "path"], limit, group_cols)
    return ranked.select(
        *group_cols,
        "rank_no",
        *(name for name in counts.columns if name not in group_cols),
    )


def compare_rankings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join two rankings, returning each path's ranks, counts and `movement`.

    Rankings are truncated, so a path missing from one has a null rank and count rather than zero.
    """
    before = previous.selectExpr(
        "path", "rank_no AS rank_before", "path_count AS count_before"
    )
    after = current.selectExpr(
        "path", "rank_no AS rank_after", "path_count AS count_after"
    )
    return before.join(after, "path", "full").selectExpr(
        "*",
        """CASE WHEN rank_before IS NULL THEN 'entered'
                WHEN rank_after IS NULL THEN 'left'
                WHEN rank_after < rank_before THEN 'rose'
                WHEN rank_after > rank_before THEN 'fell'
                ELSE 'held' END AS movement""",
    )


def count_paths_via_view(paths: DataFrame, view: str = PATHS_VIEW) -> DataFrame:
    """Register `paths` as a temporary view for SQL users and query it for path counts."""
    paths.createOrReplaceTempView(view)
    return paths.sparkSession.sql(COUNT_PATHS_IN_VIEW, args={"view": view})


def with_coverage(counts: DataFrame) -> DataFrame:
    """Add `coverage`: the share of all paths whose sequence is at least as frequent as this one."""
    counts = materialize(counts)
    # N paths have fewer than sqrt(2N) distinct frequencies, so unpartitioned windows stay small.
    cumulative_paths = F.sum("paths").over(Window.orderBy(desc("path_count")))
    coverage = (
        counts.groupBy("path_count")
        .agg(expr("sum(path_count) AS paths"))
        .select(
            "path_count",
            (cumulative_paths / expr("sum(paths) OVER ()")).alias("coverage"),
        )
    )
    joined = SkewJoiner(counts, "path_count").join(materialize(coverage))
    return joined.select(*counts.columns, "coverage")


def find_shortest_resolved_paths(paths: DataFrame) -> DataFrame:
    """Return the shortest resolved path for each pair of entry page and success page.

    Ties are broken by descending frequency, then by ascending `path`.
    """
    counts = count_paths(paths.where("is_resolved"))
    pairs = counts.groupBy(
        first_page().alias("entry_page"), last_page().alias("success_page")
    ).agg(
        expr("min(struct(size(path) AS length, -path_count AS rarity, path)) AS best"),
        expr("sum(path_count) AS pair_paths"),
    )
    return pairs.selectExpr(
        "entry_page",
        "success_page",
        "best.path AS path",
        "best.length AS path_length",
        "-best.rarity AS path_count",
        "pair_paths",
    )


def routes_per_solution(paths: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent paths to each success page, with their share of its resolutions."""
    counts = count_paths(paths.where("is_resolved")).withColumn(
        "success_page", last_page()
    )
    totals = counts.groupBy("success_page").agg(expr("sum(path_count) AS resolutions"))
    top_paths = rank_paths(counts, limit, ["success_page"]).join(totals, "success_page")
    return top_paths.selectExpr(
        "success_page",
        "rank_no",
        "path",
        "path_count",
        "path_count / resolutions AS route_share",
    )


@frees_scratch
def weekly_movers(paths: DataFrame, limit: int = RANKING_SIZE) -> DataFrame:
    """Return each week's top paths with their prior-week rank and count, even beyond `limit`."""
    weekly = paths.withColumn("week_start", period_start("path_start", "week"))
    counts = count_paths(weekly, ["week_start"]).withColumn(
        "rarity", -col("path_count")
    )
    by_week = build_ordered_groups(
        counts, ["week_start"], ["rarity", "path"], costly=True
    )
    # Extra tasks only help if some weeks were large enough to be split into segments.
    by_week = by_week.in_bounded_tasks() if by_week.hot_hashes else by_week
    ranked = materialize(
        by_week.numbered("rank_no").rows.select(
            "week_start", "rank_no", "path", "path_count"
        )
    )
    previous_week = ranked.selectExpr(
        f"try_add(week_start, {WEEK_MS}) AS week_start",
        "path",
        "rank_no AS previous_rank",
        "path_count AS previous_count",
    )
    # Materialize the top paths so Spark knows their size and can broadcast them to avoid a shuffle.
    top_paths = materialize(ranked.where(col("rank_no") <= limit))
    join_keys = ["week_start", "path"]
    return top_paths.join(
        previous_week.join(top_paths, join_keys, "semi"), join_keys, "left"
    ).selectExpr(
        "week_start",
        "int(rank_no) AS rank_no",
        "path",
        "path_count",
        "previous_rank",
        "coalesce(previous_count, 0) AS previous_count",
    )


def rank_paths_excluding_bots(
    paths: DataFrame, bots: DataFrame, limit: int = RANKING_SIZE
) -> DataFrame:
    """Rank paths excluding users in `bots`, and report the excluded traffic as `robot_count`."""
    flagged = SkewJoiner(paths.select("userid", "path"), "userid", costly=True).join(
        bots.selectExpr("userid", "true AS is_robot"), "left"
    )
    counts = flagged.groupBy("path").agg(
        expr("count_if(is_robot IS NULL) AS path_count"),
        expr("count(is_robot) AS robot_count"),
    )
    return rank_paths(counts.where("path_count > 0"), limit)


def rank_journeys(
    events: DataFrame, goal_event: str = "purchase", limit: int = RANKING_SIZE
) -> DataFrame:
    """Rank journeys from another channel.

    Event types are treated as pages, and `goal_event` as the resolving click.
    """
    clicks = events.where("event_type IS NOT NULL").select(
        "event_id",
        col("ts").alias("epochtime"),
        col("user_id").alias("userid"),
        col("event_type").alias("pageid_target"),
        (col("event_type") == goal_event).alias("case_status"),
    )
    journeys = split_histories(
        clicks, order=["epochtime", "event_id", "pageid_target"]
    ).rows
    return rank_paths(count_paths(journeys), limit).toDF(
        "rank_no", "journey", "journey_count"
    )


def format_paths_as_text(counts: DataFrame) -> DataFrame:
    """Replace the `path` column with `path_text`, preserving column order."""
    return counts.withColumn("path", path_text()).withColumnRenamed("path", "path_text")
