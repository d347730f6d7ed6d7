"""Exact page co-occurrence counts per case, without generating every pair in long paths.

A crawler's path of a thousand pages yields half a million pairs, nearly all of them infrequent.
But a pair found in ten paths must also occur outside the nine largest paths of either page. So each
page's largest sets are *deferred* during candidate generation, and looked up afterwards only for
pairs that can still reach minimum support. This is prefix filtering (Chaudhuri et al., 2006).
The very largest paths thus generate no candidates. The remaining pages of other large sets are
paired in tiles to distribute the work across tasks. Small sets, of bounded size, are paired
directly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, size, struct

from casetrail.operators.steps import PATH_KEY
from casetrail.skew.groups import build_ordered_groups
from casetrail.skew.joins import SkewJoiner, join_lookup_columns
from casetrail.skew.ranks import get_top_n
from casetrail.skew.windows import group_size, row_number
from casetrail.sources.scratch import ScratchTable, frees_scratch, materialize

_PAIR_KEY = ["page_a", "page_b"]
_PAIR_WITH_COUNTS = [*_PAIR_KEY, "page_a_paths", "page_b_paths"]
_MEMBER_KEY = ["set_id", "page"]


@frees_scratch
def page_affinity(
    steps: DataFrame, min_paths: int = 10, narrow_size: int = 32
) -> DataFrame:
    """Return page pairs found in at least `min_paths` paths, with their lift and Jaccard index.

    Each path is treated as a set of pages, excluding pages too infrequent to be in such a pair.
    `narrow_size` only controls how the work is split; it does not affect the result.
    """
    visits = ScratchTable(
        steps.groupBy(*PATH_KEY, col("pageid").alias("page")).agg(
            expr("bool_or(before IS NULL) AS starts_path")
        ),
        paths=count_if("starts_path"),
    )
    frequent_pages = visits.rows.groupBy("page").agg(expr("count(*) AS paths"))
    frequent_pages = materialize(frequent_pages.where(col("paths") >= min_paths))
    page_sets = materialize(
        SkewJoiner(visits.rows, "page")
        .join(frequent_pages, "semi")
        .groupBy(*PATH_KEY)
        .agg(expr("sort_array(collect_list(page)) AS pages"))
        .where("size(pages) > 1")
        .groupBy("pages")
        .agg(expr("count(*) AS weight"), F.min(struct(*PATH_KEY)).alias("set_no"))
    )
    is_large = size("pages") > narrow_size
    members = materialize(_explode_members(page_sets.where(is_large)))
    deferred = materialize(_select_largest_sets(members, min_paths))
    candidates = (
        _small_set_pairs(page_sets.where(~is_large))
        .unionByName(
            _tiled_pairs(members.join(deferred, _MEMBER_KEY, "anti"), narrow_size)
        )
        .groupBy(*_PAIR_KEY)
        .agg(expr("sum(weight) AS weight"))
    )
    pages = materialize(_with_deferred_stats(frequent_pages, deferred))
    viable_pairs = materialize(
        _prune_candidate_pairs(
            join_lookup_columns(materialize(candidates), _PAIR_KEY, pages), min_paths
        )
    )
    return (
        viable_pairs.select(*_PAIR_WITH_COUNTS, "weight")
        .unionByName(_find_uncounted_sets(viable_pairs, deferred, members))
        .groupBy(*_PAIR_WITH_COUNTS)
        .agg(expr("sum(weight) AS both_count"))
        .where(col("both_count") >= min_paths)
        .selectExpr(
            *_PAIR_KEY,
            "both_count",
            f"both_count / page_a_paths * {visits.measured['paths']} / page_b_paths AS lift",
            "both_count / (page_a_paths + page_b_paths - both_count) AS jaccard",
        )
    )


def _explode_members(page_sets: DataFrame) -> DataFrame:
    """Return one row per set and `page`. Larger sets sort first by `set_id`."""
    keyed_sets = page_sets.withColumn(
        "set_id", expr("struct(-size(pages) AS narrowness, set_no)")
    )
    return keyed_sets.selectExpr("set_id", "weight", "explode(pages) AS page")


def _select_largest_sets(members: DataFrame, min_paths: int) -> DataFrame:
    """Select each page's largest sets while their cumulative path count is below `min_paths`."""
    largest_sets = get_top_n(members, ["set_id"], min_paths, ["page"])
    cumulative_weight = expr("sum(weight) OVER (PARTITION BY page ORDER BY set_id)")
    return largest_sets.withColumn("so_far", cumulative_weight).where(
        col("so_far") < min_paths
    )


def _with_deferred_stats(pages: DataFrame, deferred: DataFrame) -> DataFrame:
    """Add a `held` struct with each page's smallest deferred set and total deferred weight."""
    deferred_stats = deferred.groupBy("page").agg(
        expr("max(struct(set_id, so_far, page)) AS held")
    )
    return pages.join(deferred_stats, "page", "left")


def _small_set_pairs(page_sets: DataFrame) -> DataFrame:
    return page_sets.selectExpr(
        "pages", "weight", "posexplode(pages) AS (position, page_a)"
    ).selectExpr(
        "page_a", "explode(slice(pages, position + 2, size(pages))) AS page_b", "weight"
    )


def _tiled_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate each set's page pairs by splitting it into strips; each strip pair is one tile."""
    strips = (
        build_ordered_groups(members, ["set_id"], ["page"], costly=True)
        .with_windows(page_no=row_number(), size=group_size())
        .with_columns(strip_no=expr(f"(page_no - 1) DIV {tile_size}"))
        .collapse(
            "strip_no",
            expr("collect_list(page) AS pages"),
            expr("max(weight) AS weight"),
            expr(f"(max(size) - 1) DIV {tile_size} AS last_strip"),
        )
        .rows
    )
    left = strips.selectExpr(
        "set_id",
        "strip_no AS strip_a",
        "explode(sequence(strip_no, last_strip)) AS strip_b",
        "pages AS pages_a",
        "weight",
    )
    right = strips.selectExpr(
        "set_id",
        "explode(sequence(0, strip_no)) AS strip_a",
        "strip_no AS strip_b",
        "pages",
    )
    return (
        left.join(right.hint("merge"), ["set_id", "strip_a", "strip_b"])
        .selectExpr("explode(pages_a) AS page_a", "pages", "weight")
        .selectExpr("page_a", "explode(pages) AS page_b", "weight")
        .where("page_a < page_b")
    )


def _prune_candidate_pairs(pairs: DataFrame, min_paths: int) -> DataFrame:
    """Keep the pairs that can still reach `min_paths`.

    A pair's uncounted sets were all deferred by whichever page has the greater `held.set_id`, so
    that page's deferred weight is an upper bound on the missing count.
    """
    with_bound = pairs.withColumn("held", greatest("page_a_held", "page_b_held"))
    return with_bound.where(
        f"weight + coalesce(held.so_far, 0) >= {min_paths}"
    ).selectExpr(*_PAIR_WITH_COUNTS, "weight", "held.page AS held_page")


def _find_uncounted_sets(
    pairs: DataFrame, deferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per pair and containing set that was skipped during candidate generation."""
    pairs_to_verify = pairs.where("held_page IS NOT NULL").drop("weight")
    deferred_sets = deferred.selectExpr("page AS held_page", "set_id")
    probes = SkewJoiner(pairs_to_verify, "held_page").join(deferred_sets)
    with_other_page = probes.withColumn(
        "page", expr("if(held_page = page_a, page_b, page_a)")
    )
    return with_other_page.join(members, _MEMBER_KEY).select(
        *_PAIR_WITH_COUNTS, "weight"
    )
