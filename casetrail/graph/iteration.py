"""Iterative message passing along graph edges until convergence."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from casetrail.skew.joins import SkewJoiner
from casetrail.sources.scratch import ScratchTable, materialize

Step = Callable[[DataFrame], DataFrame]


class Edges:
    """Materialized edges that propagate state from `pageid` to `receiver`.

    Each page in `pages` also gets a self-loop, flagged `is_self`, that carries its own state. A
    step therefore reads the state only once, so chaining steps does not double the query plan.
    Columns present in only one kind of edge are null in the other.
    """

    def __init__(self, edges: DataFrame, pages: DataFrame):
        self_loops = pages.selectExpr("*", "pageid AS receiver", "true AS is_self")
        all_edges = edges.selectExpr("*", "false AS is_self").unionByName(
            self_loops, allowMissingColumns=True
        )
        # Co-locate edges by receiver so that most aggregation happens map-side, before the shuffle.
        materialized = materialize(all_edges.hint("rebalance", "receiver"))
        self._spread = SkewJoiner(materialized, "pageid")
        self.pages = materialized.where("is_self").select(pages.columns)

    def gather(
        self, state: DataFrame, *aggregates: Column, only: str = "true"
    ) -> DataFrame:
        """Join `state` to the edges, filter by the predicate `only` and aggregate by receiver."""
        incoming = (
            self._spread.join(state).where(only).groupBy(expr("receiver AS pageid"))
        )
        return incoming.agg(*aggregates)


def repeat_step(step: Step, num_steps: int) -> Step:
    """Chain `step` `num_steps` times, so that only the final state needs a checkpoint."""

    def run_steps(state: DataFrame) -> DataFrame:
        for _ in range(num_steps):
            state = step(state)
        return state

    return run_steps


def settle(state: DataFrame, step: Step, active_predicate: str) -> DataFrame:
    """Apply `step` until no row matches `active_predicate`, keeping only the latest checkpoint."""
    previous = None
    while True:
        checkpoint = ScratchTable(
            step(state), unsettled=expr(f"count_if({active_predicate})")
        )
        if previous:
            previous.discard()
        previous, state = checkpoint, checkpoint.rows
        if not checkpoint.measured["unsettled"]:
            return state
