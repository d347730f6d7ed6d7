"""Page-to-page navigation analysis: Sankey diagrams, transitions and funnels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    inline,
    lit,
    size,
    transform,
    when,
)

from casetrail.functions.sequences import page_transitions, last_page, path_text
from casetrail.operators.steps import PATH_KEY, collect_ordered_pages
from casetrail.skew.groups import build_ordered_groups
from casetrail.skew.windows import group_sum


def build_sankey_rows(ranking: DataFrame, target_page: int | None = None) -> DataFrame:
    """Convert ranked paths to Sankey chart rows: `flow_from`, `flow_to` and `weight`.

    The target is the path's last page. The source is the preceding pages, or `self` for a
    single-page path. If `target_page` is set, only paths ending on it are returned. Other columns
    are preserved.
    """
    target_filter = (
        last_page().isNotNull() if target_page is None else last_page() == target_page
    )
    prefix_text = path_text(expr("slice(path, 1, size(path) - 1)"))
    return ranking.where(target_filter).select(
        *(name for name in ranking.columns if name not in ("path", "path_count")),
        when(size("path") == 1, "self").otherwise(prefix_text).alias("flow_from"),
        last_page().cast("string").alias("flow_to"),
        col("path_count").alias("weight"),
    )


def step_flows(paths: DataFrame) -> DataFrame:
    """Build flow diagram edges per success page, grouped by steps remaining until resolution.

    `entering` counts the paths that start with the given transition.
    """
    return (
        paths.where("is_resolved AND path_length > 1")
        .select(
            last_page().alias("success_page"),
            "path_length",
            page_transitions().alias("hops"),
        )
        .selectExpr("success_page", "path_length", "posexplode(hops) AS (hop_no, hop)")
        .where("hop.to_page IS NOT NULL")
        .selectExpr(
            "success_page", "path_length - hop_no - 2 AS steps_left", "hop.*", "hop_no"
        )
        .groupBy("success_page", "steps_left", "from_page", "to_page")
        .agg(expr("count(*) AS weight"), expr("count_if(hop_no = 0) AS entering"))
    )


def filter_complete_transitions(clicks: DataFrame) -> DataFrame:
    """Return clicks whose origin and target pages are both non-null."""
    return clicks.where("pageid_origin IS NOT NULL AND pageid_target IS NOT NULL")


def transition_probabilities(clicks: DataFrame, *measures: Column) -> DataFrame:
    """Compute each transition's count (`hops`), `measures` and probability given its origin."""
    transitions = (
        filter_complete_transitions(clicks)
        .groupBy("pageid_origin", "pageid_target")
        .agg(expr("count(*) AS hops"), *measures)
    )
    by_origin = build_ordered_groups(
        transitions, ["pageid_origin"], ["pageid_target"], costly=True
    )
    return by_origin.with_windows(origin_hops=group_sum("hops")).rows.selectExpr(
        *transitions.columns, "hops / origin_hops AS probability"
    )


def summarize_transitions(clicks: DataFrame) -> DataFrame:
    """Compute the probability, distinct user count and resolution count of each transition."""
    return transition_probabilities(
        clicks,
        expr("count(DISTINCT userid) AS user_count"),
        expr("count_if(case_status) AS resolutions"),
    )


def funnel(
    steps: DataFrame, pages: Sequence[int], chunk_size: int = 65_536
) -> DataFrame:
    """Count the paths that reach each stage of the funnel defined by `pages`.

    Pages must be visited in order, but not necessarily consecutively. Steps are processed in
    chunks, each reduced to a small array mapping start stage to end stage. These mappings are then
    composed in order, so no task has to hold a long path in memory.
    """
    funnel_pages = lit(list(pages)).cast("array<bigint>")
    stages = range(len(pages) + 1)  # Every path reaches stage 0.

    def advance_stage(stage: Column, page: Column) -> Column:
        return when(page == get(funnel_pages, stage), stage + 1).otherwise(stage)

    end_stages = transform(
        lit(list(stages)), lambda start: aggregate("visited", start, advance_stage)
    )
    in_funnel = f"pageid IN ({', '.join(map(str, pages))})"
    chunks = steps.groupBy(
        *PATH_KEY, expr(f"position DIV {chunk_size} AS chunk_no")
    ).agg(
        collect_ordered_pages(in_funnel).alias("visited"),
        expr("bool_or(solves) AS solves"),
    )
    sorted_chunks = "sort_array(collect_list(struct(chunk_no, leads_to)))"
    by_user = (
        chunks.withColumn("leads_to", end_stages)
        .groupBy(*PATH_KEY)
        .agg(
            expr(
                f"aggregate({sorted_chunks}, 0, (at, chunk) -> chunk.leads_to[at]) AS reached"
            ),
            expr("bool_or(solves) AS is_resolved"),
        )
        .groupBy("userid")
        .agg(
            *(expr(f"count_if(reached >= {k}) AS paths_{k}") for k in stages),
            *(
                expr(f"count_if(reached >= {k} AND is_resolved) AS resolved_{k}")
                for k in stages
            ),
        )
    )
    stage_structs = [
        f"""struct({k} AS step_no,
                   bigint({page}) AS pageid,
                   coalesce(sum(paths_{k}), 0) AS path_count,
                   count_if(paths_{k} > 0) AS user_count,
                   coalesce(sum(resolved_{k}), 0) AS resolved_count,
                   try_divide(sum(paths_{k}), sum(paths_{k - 1})) AS conversion)"""
        for k, page in enumerate(pages, start=1)
    ]
    return by_user.selectExpr(f"array({', '.join(stage_structs)}) AS steps").select(
        inline("steps")
    )
