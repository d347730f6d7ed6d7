"""Paths as *steps*: one row per page occurrence, with the previous and next page.

This is enough for many analyses. Steps are computed directly with a window over the clicks. No
page array is collected, so even a single very long path is distributed across tasks.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from casetrail.operators.paths import number_pieces, number_positions, order_histories
from casetrail.skew.groups import OrderedGroups
from casetrail.skew.windows import lead, lag

# Composite key that identifies the path a step belongs to.
PATH_KEY = ("userid", "stretch", "piece_no")


def filter_path_clicks(clicks: DataFrame) -> DataFrame:
    """Keep the clicks that add a page to a path or end it."""
    return clicks.where("pageid_target IS NOT NULL OR case_status")


def number_steps(
    histories: OrderedGroups, numbering: Callable[..., OrderedGroups] = number_pieces
) -> OrderedGroups:
    """Apply `numbering` to path clicks, and add `pageid`, `before`, `after` and `solves`."""
    click = struct("pageid_target", "case_status")
    return numbering(histories, prior=lag(click), next=lead(click)).with_columns(
        pageid=col("pageid_target"),
        before=expr("if(prior.case_status, NULL, prior.pageid_target)"),
        after=expr("if(case_status, NULL, next.pageid_target)"),
        solves=expr("case_status OR (next IS NOT NULL AND next.pageid_target IS NULL)"),
    )


def build_path_steps(clicks: DataFrame, with_positions: bool = False) -> DataFrame:
    """Return each step's `PATH_KEY`, `pageid`, and the pages `before` and `after` it in its path.

    `before` and `after` are null at path boundaries. `solves` marks the last step of a resolved
    path. `with_positions` adds the step's 1-based `position` in its path.
    """
    histories = order_histories(filter_path_clicks(clicks)).in_bounded_tasks()
    add_step_columns = partial(
        number_steps, numbering=number_positions if with_positions else number_pieces
    )
    steps = histories.between_boundaries(add_step_columns).with_columns(
        stretch=histories.stretch
    )
    columns = [*PATH_KEY, "before", "pageid", "after", "solves"] + [
        "position"
    ] * with_positions
    return steps.rows.where("pageid IS NOT NULL").select(columns)


def collect_ordered_pages(condition: str = "true") -> Column:
    """Aggregate the pages of the steps matching `condition` into an array ordered by position."""
    step = f"if({condition}, struct(position, pageid), NULL)"
    return expr(f"sort_array(collect_list({step})).pageid")


def is_pivot(before_col: str = "before", after_col: str = "after") -> Column:
    """Return whether a step's `pageid` is the pivot B of an A, B, A turnaround."""
    return expr(f"({before_col} = {after_col} AND {before_col} <> pageid) <=> true")
