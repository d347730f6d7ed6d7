"""Window functions decomposed so that each segment of a key can be processed independently."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, last, lit, max_by, min_by, when

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SplitWindow:
    """A window function decomposed into four steps, for `OrderedGroups.with_windows`.

    Attributes:
        inside: Evaluates the window function within one segment.
        summary: Aggregates a segment into the value that other segments need. Receives a sort
            key column that matches the row order.
        outside: Computes the other segments' contribution with a window over the key's summaries.
        combine: Computes a row's result from its `inside` value and its segment's `outside` value.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    outside: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column | str) -> SplitWindow:
    """Compute the cumulative sum of a non-null column per group, including the current row."""
    return SplitWindow(
        inside=lambda window: F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda sort_key: F.sum(value),
        outside=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda segment_sum, offset: segment_sum + coalesce(offset, lit(0)),
    )


def row_number() -> SplitWindow:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> SplitWindow:
    """Sum `value` over the whole group."""
    return SplitWindow(
        inside=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: F.sum(value),
        outside=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda segment_sum, total: coalesce(total, segment_sum),
    )


def group_size() -> SplitWindow:
    """Count the rows in the group."""
    return group_sum(lit(1))


def lag(value: Column | str) -> SplitWindow:
    """Get `value` from the previous row. Nullable values must be wrapped in a struct."""
    return SplitWindow(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        outside=lambda last_value, window: F.lag(last_value).over(window),
    )


def lead(value: Column | str) -> SplitWindow:
    """Get `value` from the next row. Nullable values must be wrapped in a struct."""
    return SplitWindow(
        inside=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        outside=lambda first_value, window: F.lead(first_value).over(window),
    )


def latest(value: Column | str) -> SplitWindow:
    """Forward-fill `value` with the last non-null value up to and including the current row."""
    return SplitWindow(
        inside=lambda window: last(value, True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        outside=lambda last_value, window: last(last_value, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )
