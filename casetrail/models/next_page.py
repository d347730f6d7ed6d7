"""Predict the next page a customer will open.

A click navigates either back to the previous page or forward. For each page, the model learns the
back-navigation rate and the forward transition probabilities. Predictions are padded with the
site's most visited pages, which also serve as a fallback for pages unseen in training.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    desc,
    expr,
    lit,
    struct,
)

from casetrail.functions.clock import IDLE_MS, elapsed_ms
from casetrail.operators.clicks import deduplicate_histories
from casetrail.operators.flows import filter_complete_transitions
from casetrail.skew.joins import SkewJoiner
from casetrail.skew.ranks import get_top_n
from casetrail.skew.windows import lag
from casetrail.sources.scratch import ScratchTable, materialize

# Pseudocount that smooths each page's back-navigation rate towards the site-wide rate.
_PRIOR_CLICKS = 20


def guess_next_pages(clicks: DataFrame, split_ms: int, guesses: int = 3) -> DataFrame:
    """Train on transitions before `split_ms` and predict `guesses` for the rest, best first."""
    continues_previous = f"before.pageid_target = pageid_origin AND gap_ms <= {IDLE_MS}"
    transitions = materialize(
        deduplicate_histories(filter_complete_transitions(clicks))
        .with_windows(before=lag(struct("epochtime", "pageid_origin", "pageid_target")))
        .with_columns(gap_ms=elapsed_ms("before.epochtime", "epochtime"))
        .rows.selectExpr(
            "event_id",
            "pageid_origin",
            "pageid_target",
            f"if({continues_previous}, nullif(before.pageid_origin, pageid_origin), NULL) AS way_back",
            f"epochtime < {split_ms} AS is_training",
        )
    )
    counts = ScratchTable(
        transitions.where("is_training")
        .groupBy("pageid_origin", "pageid_target")
        .agg(
            expr("count_if(NOT (pageid_target <=> way_back)) AS onward"),
            expr("count_if(pageid_target = way_back) AS back"),
            expr("count(way_back) AS could_go_back"),
        ),
        back_rate=expr("coalesce(try_divide(sum(back), sum(could_go_back)), 0D)"),
    )
    global_back_rate = f"{counts.measured['back_rate']}D"
    visits = counts.rows.groupBy("pageid_target").agg(
        expr("sum(onward + back) AS visits")
    )
    popular_pages = [
        row[0] for row in visits.orderBy(desc("visits"), "pageid_target").take(guesses)
    ]

    # Sort by negated probability to put the most likely page first; ties go to the lower page id.
    candidates = expr("""sort_array(concat(
             transform(coalesce(targets, array()), target ->
               struct((back_rate - 1) * target.onward / (onward + 1) AS doubt, target.page)),
             array(struct(-back_rate AS doubt, way_back AS page)))).page""")
    padded = concat(array_compact(candidates), lit(popular_pages).cast("array<bigint>"))
    return (
        SkewJoiner(transitions.where("NOT is_training"), "pageid_origin")
        .join(_fit_origin_models(counts.rows, global_back_rate, guesses), "left")
        .withColumn("back_rate", expr(f"coalesce(back_rate, {global_back_rate})"))
        .select(
            "event_id",
            "pageid_origin",
            "pageid_target",
            F.slice(array_distinct(padded), 1, guesses).alias("guesses"),
        )
    )


def _fit_origin_models(
    counts: DataFrame, global_back_rate: str, guesses: int
) -> DataFrame:
    back_rate = f"""(sum(back) + {_PRIOR_CLICKS} * {global_back_rate})
                    / (sum(could_go_back) + {_PRIOR_CLICKS})"""
    rates = counts.groupBy("pageid_origin").agg(
        expr("sum(onward) AS onward"), expr(f"{back_rate} AS back_rate")
    )
    top_targets = get_top_n(
        counts, [desc("onward"), "pageid_target"], guesses, ["pageid_origin"]
    )
    targets = top_targets.groupBy("pageid_origin").agg(
        expr("collect_list(struct(pageid_target AS page, onward)) AS targets")
    )
    return rates.join(targets, "pageid_origin")
