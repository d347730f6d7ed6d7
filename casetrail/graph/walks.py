"""Markov chain model of navigation: from each page, users continue, resolve or drop off."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, posexplode

from casetrail.graph.iteration import Edges, Step, repeat_step, settle
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.scratch import frees_scratch, materialize

_STEPS_PER_CHECKPOINT = 10
_ROUTE_STEPS_PER_CHECKPOINT = 4


def fit_markov_chain(steps: DataFrame) -> Edges:
    """Fit a Markov chain to path steps, with edges reversed from each page to its predecessor.

    Each edge holds the transition `probability`. A page's self-loop holds `visits`, `entries`
    (visits that start a path) and `solves` (the fraction of visits that end a resolved path).
    """
    transition_counts = materialize(
        steps.groupBy("pageid", "after").agg(
            expr("count(*) AS moves"),
            expr("count_if(before IS NULL) AS entries"),
            expr("count_if(solves) AS solved"),
        )
    )
    page_stats = transition_counts.groupBy("pageid").agg(
        expr("sum(moves) AS visits"),
        expr("sum(entries) AS entries"),
        expr("sum(solved) / sum(moves) AS solves"),
        expr("0D AS probability"),
    )
    reversed_edges = (
        SkewJoiner(transition_counts.where("after IS NOT NULL"), "pageid")
        .join(page_stats.select("pageid", "visits"))
        .selectExpr(
            "after AS pageid", "pageid AS receiver", "moves / visits AS probability"
        )
    )
    return Edges(reversed_edges, page_stats)


def _apply_steps(state: DataFrame, step: Step, num_steps: int) -> DataFrame:
    while num_steps > _STEPS_PER_CHECKPOINT:
        state = materialize(repeat_step(step, _STEPS_PER_CHECKPOINT)(state))
        num_steps = num_steps - _STEPS_PER_CHECKPOINT
    return repeat_step(step, num_steps)(state)


@frees_scratch
def resolution_outlook(chain: Edges, horizons: Sequence[int] = (0, 3, 10)) -> DataFrame:
    """For each horizon n, compute `within_n`, the probability of resolving within n transitions."""

    def step(state: DataFrame) -> DataFrame:
        passthrough = [
            f"max({name}) FILTER (WHERE is_self) AS {name}"
            for name in state.columns[2:]
        ]
        # Clamp to keep the probability non-decreasing and at most 1 despite rounding errors.
        update_sql = "greatest(max(solves) + sum(probability * chance), max(if(is_self, chance, 0)))"
        return chain.gather(
            state, expr(f"least({update_sql}, 1) AS chance"), *map(expr, passthrough)
        )

    state, prev_horizon = chain.pages.selectExpr("pageid", "solves AS chance"), 0
    for horizon in sorted(horizons):
        state = _apply_steps(state, step, horizon - prev_horizon).withColumn(
            f"within_{horizon}", col("chance")
        )
        prev_horizon = horizon
    return state.drop("chance")


@frees_scratch
def removal_effects(chain: Edges, pages: int = 20, max_visits: int = 20) -> DataFrame:
    """Compute the fraction of successful walks lost by removing each of the most visited pages.

    All scenarios are evaluated together, with one probability column per removed page plus one for
    the baseline.
    """
    top_pages = [
        row.pageid for row in chain.pages.orderBy(desc("visits"), "pageid").take(pages)
    ]
    scenarios = {
        f"chance_{index}": page for index, page in enumerate(["NULL", *top_pages])
    }

    def build_scenario_columns(page_column: str, formula: str) -> list[Column]:
        return [
            expr(
                f"if({page_column} <=> {page}, 0, {formula.format(chance=name)}) AS {name}"
            )
            for name, page in scenarios.items()
        ]

    initial_state = chain.pages.select(
        "pageid", *build_scenario_columns("pageid", "solves")
    )
    updates = build_scenario_columns(
        "receiver", "max(solves) + sum(probability * {chance})"
    )
    final_state = _apply_steps(
        initial_state, lambda state: chain.gather(state, *updates), max_visits - 1
    )

    success_rates = ", ".join(
        f"sum(entries * {name}) / sum(entries)" for name in scenarios
    )
    overall = final_state.join(chain.pages, "pageid").selectExpr(
        f"array({success_rates}) AS success"
    )
    return overall.select(
        "success",
        posexplode(lit(top_pages).cast("array<bigint>")).alias("position", "pageid"),
    ).selectExpr(
        "pageid",
        "success[0] AS base_success",
        "success[position + 1] AS success_without",
        "1 - try_divide(success[position + 1], success[0]) AS removal_effect",
    )


@frees_scratch
def likeliest_routes(chain: Edges) -> DataFrame:
    """Find the most probable route to a resolution from each page that can reach one.

    Uses Bellman-Ford on probability products. Only routes improved in the last step are propagated.
    """

    def step(state: DataFrame) -> DataFrame:
        candidate = "struct(if(is_self, 1, probability) * route_probability AS chance, is_self, route)"
        best = chain.gather(
            state, expr(f"max({candidate}) AS best"), only="is_self OR improved"
        )
        return best.selectExpr(
            "pageid",
            "best.chance AS route_probability",
            "if(best.is_self, best.route, concat(array(pageid), best.route)) AS route",
            "NOT best.is_self AS improved",
        )

    initial_state = chain.pages.where("solves > 0").selectExpr(
        "pageid",
        "solves AS route_probability",
        "array(pageid) AS route",
        "true AS improved",
    )
    return settle(
        initial_state, repeat_step(step, _ROUTE_STEPS_PER_CHECKPOINT), "improved"
    ).drop("improved")
