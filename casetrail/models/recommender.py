"""Recommend the pages most likely to resolve each customer's next case.

Customers tend to revisit the same topics, so a page is scored by how often it resolves cases on or
immediately after the pages a customer visits. A popularity term, the share of all customers the
page has helped, dominates for customers with little history (cold start).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count, desc, expr, lit

from casetrail.operators.clicks import filter_valid_clicks
from casetrail.skew import sampling
from casetrail.skew.joins import SkewJoiner
from casetrail.skew.ranks import get_top_n
from casetrail.skew.tasks import in_bounded_tasks
from casetrail.sources.scratch import ScratchTable, frees_scratch, materialize

# Weight of global popularity relative to a single visit by the customer.
_POPULARITY_WEIGHT = 4.0

# Pseudocount of non-resolving clicks, which damps noisy rates on low-traffic pages.
_PRIOR_CLICKS = 5

# Scores are summed as fixed-point integers so that ties don't depend on summation order.
_POINTS_PER_SCORE = 10**9


@frees_scratch
def recommend_solutions(clicks: DataFrame, size: int = 10) -> DataFrame:
    """Return the top `size` recommended `pages` for each user in `clicks`, best first."""
    clicks = filter_valid_clicks(clicks).where("pageid_target IS NOT NULL")
    interactions = materialize(
        clicks.groupBy("userid", col("pageid_target").alias("pageid")).agg(
            expr("count(*) AS visits"), expr("count_if(case_status) AS solved")
        )
    )
    pages = materialize(
        interactions.groupBy("pageid").agg(
            expr(f"sum(visits) + {_PRIOR_CLICKS} AS page_visits"),
            expr("sum(solved) AS page_solved"),
            expr("count_if(solved > 0) AS helped_users"),
        )
    )
    users = ScratchTable(interactions.select("userid").distinct(), count=count("*"))
    page_solutions = materialize(_top_solutions_per_page(clicks, pages, size))
    user_solutions = SkewJoiner(interactions.drop("solved"), "pageid").join(
        page_solutions
    )
    candidates = user_solutions.drop("pageid").unionByName(
        _popular_candidates(users, pages, 2 * size)
    )

    # Partition candidates by user before exploding them, except for hot keys too large for a task.
    hot_keys = (
        []
        if sampling.is_small(interactions)
        else list(sampling.find_hot_keys(interactions, ["userid"]))
    )
    if not hot_keys:
        return _top_pages_per_user(in_bounded_tasks(candidates, "userid"), size)
    is_hot = sampling.has_hash_in(["userid"], hot_keys)
    partitioned = in_bounded_tasks(candidates.where(~is_hot), "userid")
    return _top_pages_per_user(partitioned, size).union(
        _top_pages_per_user(candidates.where(is_hot), size)
    )


def _top_pages_per_user(candidates: DataFrame, size: int) -> DataFrame:
    scores = (
        candidates.selectExpr("userid", "visits", "inline(solutions)")
        .selectExpr("userid", "solution", "sqrt(visits) * chance AS score")
        .groupBy("userid", "solution")
        .agg(expr(f"sum(bigint(score * {_POINTS_PER_SCORE})) AS score"))
    )
    top_solutions = get_top_n(scores, [desc("score"), "solution"], size, ["userid"])
    return top_solutions.groupBy("userid").agg(
        expr("sort_array(collect_list(struct(rank_no, solution))).solution AS pages")
    )


def _top_solutions_per_page(
    clicks: DataFrame, pages: DataFrame, size: int
) -> DataFrame:
    """Return each page's top `size` `solutions`, by cases resolved on it or on the next click."""
    next_click_groups = clicks.where(
        "case_status AND pageid_origin <> pageid_target"
    ).groupBy(
        col("pageid_origin").alias("pageid"), col("pageid_target").alias("solution")
    )
    resolution_counts = next_click_groups.count().union(
        pages.selectExpr("pageid", "pageid", "page_solved")
    )
    top_solutions = get_top_n(
        resolution_counts, [desc("count"), "solution"], size, ["pageid"]
    )
    resolution_rates = expr(
        "collect_list(struct(solution, count / page_visits AS chance)) AS solutions"
    )
    return top_solutions.join(pages, "pageid").groupBy("pageid").agg(resolution_rates)


def _popular_candidates(users: ScratchTable, pages: DataFrame, size: int) -> DataFrame:
    top_pages = pages.orderBy(desc("helped_users"), "pageid").take(size)
    scores = [
        _POPULARITY_WEIGHT * page.helped_users / users.measured["count"]
        for page in top_pages
    ]
    candidates = arrays_zip(
        lit([page.pageid for page in top_pages])
        .cast("array<bigint>")
        .alias("solution"),
        lit(scores).cast("array<double>").alias("chance"),
    )
    return users.rows.select(
        "userid", expr("1L AS visits"), candidates.alias("solutions")
    )
