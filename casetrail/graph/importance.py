"""PageRank over observed page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from casetrail.graph.iteration import Edges, repeat_step, settle
from casetrail.operators.flows import transition_probabilities
from casetrail.sources.scratch import frees_scratch, materialize

_STEPS_PER_CHECKPOINT = 9


@frees_scratch
def page_importance(
    clicks: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute normalized PageRank, with a relative error of at most `tolerance` per page.

    With probability `damping`, the random walk follows an observed outgoing transition. Otherwise,
    and on dangling pages, it teleports to a random page. Teleportation is uniform, so ranks are
    proportional to the solution of `visits = 1 + damping * inflow`. Once no page's visits change by
    more than e in an iteration, each is within a factor of 1 +/- e of that solution.
    """
    transitions = materialize(
        transition_probabilities(clicks).selectExpr(
            "pageid_origin AS pageid", "pageid_target AS receiver", "probability"
        )
    )
    pages = transitions.selectExpr(
        "explode(array(pageid, receiver)) AS pageid"
    ).distinct()
    edges = Edges(transitions, pages.withColumn("probability", lit(0.0)))

    new_visits = expr(f"1 + {damping}D * sum(probability * visits) AS visits")
    # Avoid `is_self` so that all steps read the same columns and reuse one shuffle of the edges.
    old_visits = expr("max(visits) FILTER (WHERE pageid = receiver) AS visits_before")
    steps = repeat_step(
        lambda state: edges.gather(state, new_visits, old_visits), _STEPS_PER_CHECKPOINT
    )
    initial_state = edges.pages.selectExpr("pageid", f"{1 / (1 - damping)}D AS visits")
    threshold = tolerance / (
        2 + tolerance
    )  # Normalizing by the total can double the error.
    visits = settle(initial_state, steps, f"abs(visits - visits_before) > {threshold}")
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.select("pageid", (col("visits") / lit(total)).alias("importance"))
