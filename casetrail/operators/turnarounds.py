"""Turnarounds: a customer opens a page and goes straight back, as in A, B, A.

B is the *pivot*. A page that is often a pivot is likely to be misleading customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    min_by,
    sqrt,
    try_divide,
    when,
)

from casetrail.operators.paths import build_ordered_paths
from casetrail.operators.steps import is_pivot, number_steps, filter_path_clicks
from casetrail.skew.ranks import add_global_row_number
from casetrail.sources.scratch import ScratchTable


def flag_turnarounds(clicks: DataFrame) -> DataFrame:
    """Return each path's turnaround flag, count (including overlapping ones) and first pivot."""
    paths = build_ordered_paths(
        filter_path_clicks(clicks),
        number_steps,
        turnarounds=count_if(is_pivot()).cast("int"),
        first_pivot=min_by("pageid", when(is_pivot(), col("click_no"))),
    )
    return paths.numbered("path_no").rows.selectExpr(
        "userid",
        "path_no",
        "path_length",
        "turnarounds > 0 AS has_turnaround",
        "turnarounds",
        "first_pivot",
    )


def find_hotspots(
    steps: DataFrame, min_visits: int = 30, min_z_score: float = 3.0
) -> DataFrame:
    """Compute each page's turnaround rate and its z-score against the site-wide rate.

    Pages with at least `min_visits` visits and a z-score above `min_z_score` get a `priority_no`
    for inspection, in descending order of z-score.
    """
    counts = expr("count(*) AS visits"), count_if(is_pivot()).alias("pivots")
    page_stats = ScratchTable(
        steps.groupBy("pageid").agg(*counts),
        site_rate=expr("sum(pivots) / sum(visits)"),
    )
    site_rate = lit(page_stats.measured["site_rate"]).cast("double")
    expected_pivots = col("visits") * site_rate
    z_score = try_divide(
        col("pivots") - expected_pivots, sqrt(expected_pivots * (1 - site_rate))
    )
    scored = page_stats.rows.select(
        "*", expr("pivots / visits AS turnaround_rate"), z_score.alias("z_score")
    )
    is_hotspot = expr(f"(visits >= {min_visits} AND z_score > {min_z_score}) <=> true")
    hotspots = scored.where(is_hotspot).withColumn("dullness", -col("z_score"))
    ranked = add_global_row_number(
        hotspots, ["dullness", "pageid"], "priority_no"
    ).drop("dullness")
    return ranked.unionByName(scored.where(~is_hotspot), allowMissingColumns=True)
