"""Skew-aware window functions that stay parallel on hot keys.

`Window.partitionBy(key)` sends all rows for a key to one task. This module splits each hot key into
contiguous segments at sampled split points and evaluates windows per segment. Cross-segment state
(a running total, the preceding row) is aggregated into one row per segment and joined back.
Without hot keys, this reduces to a standard window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    floor,
    from_json,
    get,
    lag,
    lit,
    octet_length,
    rand,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from casetrail.skew import sampling
from casetrail.skew.tasks import in_bounded_tasks
from casetrail.skew.windows import SplitWindow, row_number
from casetrail.sources.scratch import materialize

_SEGMENT = "segment"
_TIE_BREAK = "tie_break"

# Split at a non-boundary row only after this many segments' worth of rows without a boundary.
_BOUNDARY_TOLERANCE = 3

# Any row can be a split point, so skip those with oversized sort keys, such as a crawler's path.
_MAX_POSITION_BYTES = 1024

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, created by `build_ordered_groups`.

    Attributes:
        hot_hashes: hashes of the keys that were split into segments.
        cut_at_boundaries: whether every segment except a key's last ends on a boundary row.
        hot_ids: the hot key values, if the key is a single bigint. Enables predicate pushdown.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()
    cut_at_boundaries: bool = True
    hot_ids: tuple[int, ...] = ()

    def with_windows(self, **windows: SplitWindow) -> OrderedGroups:
        """Add a column for each window function, sharing a single pass over the hot keys."""
        window_spec = Window.partitionBy(*self._parts).orderBy(*self.order)
        df = self.rows.withColumns(
            {name: w.inside(window_spec) for name, w in windows.items()}
        )
        if not self.hot_hashes:
            return replace(self, rows=df)

        key_window = Window.partitionBy(*self.keys).orderBy(_SEGMENT)
        state_cols = [
            w.outside(col(name), key_window).alias(name) for name, w in windows.items()
        ]
        summaries = (
            self.rows.where(self._is_hot)
            .groupBy(*self._parts)
            .agg(*(w.summary(self.position).alias(name) for name, w in windows.items()))
            .select(*self._parts, struct(*state_cols).alias("outside"))
        )
        # Safe to broadcast: there is one summary per hot key segment, bounded by the sample size.
        joined = df.join(broadcast(summaries), list(self._parts), "left")
        combined_cols = {
            name: w.combine(col(name), col("outside")[name])
            for name, w in windows.items()
        }
        return replace(self, rows=joined.withColumns(combined_cols).drop("outside"))

    def in_bounded_tasks(self) -> OrderedGroups:
        """Bound window task size regardless of input size, for operations that fan out rows."""
        return replace(self, rows=in_bounded_tasks(self.rows, *self._parts))

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.with_windows(**{output_col: row_number()})

    def collapse(self, run_col: str, *aggs: Column) -> OrderedGroups:
        """Aggregate each run of rows sharing `run_col`, which must be non-decreasing in sort order.

        Only the runs of hot keys, which may span segments, need a second shuffle.
        """
        if not self.hot_hashes:
            runs = self.rows.groupBy(*self.keys, run_col).agg(*aggs)
        else:
            cold_runs = (
                self.rows.where(~self._is_hot).groupBy(*self._parts, run_col).agg(*aggs)
            )
            hot_grouped = self.rows.where(self._is_hot).groupBy(*self.keys, run_col)
            runs = cold_runs.unionByName(
                hot_grouped.agg(F.min(_SEGMENT).alias(_SEGMENT), *aggs)
            )
        return replace(self, rows=runs, order=(run_col,))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column | str) -> OrderedGroups:
        return replace(self, rows=self.rows.where(condition))

    def without_copies(self) -> OrderedGroups:
        """Deduplicate each group by sort key. Ties share a segment, so this adds no shuffle."""
        previous = lag(self.position).over(
            Window.partitionBy(*self._parts).orderBy(*self.order)
        )
        flagged = self.rows.withColumn("is_copy", previous.eqNullSafe(self.position))
        return replace(self, rows=flagged.where("NOT is_copy").drop("is_copy"))

    def between_boundaries(
        self, func: Callable[[OrderedGroups], OrderedGroups]
    ) -> OrderedGroups:
        """Apply `func`, per segment where safe. It must never look past a boundary row."""
        if not self.cut_at_boundaries:
            return func(self)
        result = func(OrderedGroups(self.rows, self._parts, self.order))
        return replace(self, rows=result.rows, order=result.order)

    def hot_keys_apart(self, func: Callable[[OrderedGroups], DataFrame]) -> DataFrame:
        """Apply a multi-step transformation to hot and cold keys separately and union the results.

        Cold keys then need only one scan and standard windows. Hot rows are materialized once,
        because every step rereads them.
        """
        if not self.hot_hashes:
            return func(self)
        cold_groups = OrderedGroups(
            self.rows.where(~self._is_hot), self.keys, self.order
        )
        hot_groups = replace(self, rows=materialize(self.rows.where(self._is_hot)))
        return func(cold_groups).unionByName(func(hot_groups))

    @property
    def position(self) -> Column:
        """The sort key within a group, as a struct of the `order` columns."""
        return struct(*self.order)

    @property
    def stretch(self) -> Column:
        """An ID for each part of a key that `between_boundaries` processes independently."""
        return col(_SEGMENT) if self.hot_hashes and self.cut_at_boundaries else lit(0)

    @property
    def in_first_segment(self) -> Column:
        return col(_SEGMENT) == 0 if self.hot_hashes else lit(True)

    @property
    def _parts(self) -> tuple[str, ...]:
        return (*self.keys, _SEGMENT) if self.hot_hashes else self.keys

    @property
    def _is_hot(self) -> Column:
        if self.hot_ids:
            return expr(
                f"{self.keys[0]} IN ({', '.join(f'{key}L' for key in self.hot_ids)})"
            )
        return sampling.has_hash_in(self.keys, self.hot_hashes)


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    boundary: Column | None = None,
    distinct: bool = False,
    costly: bool = False,
) -> OrderedGroups:
    """Prepare a DataFrame for per-key window functions, in ascending order with nulls first.

    Keys must not be null. The relative order of rows that tie on `order_by` is nondeterministic.

    Args:
        boundary: marks rows after which a hot key should preferably be split.
        distinct: deduplicate tied rows, which must be exact duplicates.
        costly: `df` is expensive to compute, so materialize it before sampling.
    """
    groups = OrderedGroups(df, tuple(keys), tuple(order_by))
    if not sampling.is_small(df):
        groups = replace(groups, rows=materialize(df)) if costly else groups
        splits = _sample_split_points(groups, boundary)
        if len({split.place for split in splits}) < len(splits):
            groups = _break_ties(groups, distinct)
            splits = _sample_split_points(groups, boundary)
        groups = _assign_segments(groups, splits)
    return groups.without_copies() if distinct else groups


def _place(groups: OrderedGroups) -> Column:
    return struct(struct(*groups.keys).alias("key"), groups.position.alias("position"))


def _sample_split_points(groups: OrderedGroups, boundary: Column | None) -> list[Row]:
    """Return sorted split points, at most one per segment-sized block after each key's first."""
    is_boundary = lit(True) if boundary is None else boundary
    within_size_limit = octet_length(to_json(groups.position)) <= _MAX_POSITION_BYTES
    sample = sampling.bounded_sample(
        groups.rows,
        sampling.key_hash(groups.keys).alias("hash"),
        when(within_size_limit, _place(groups)).alias("place"),
        is_boundary.alias("is_boundary"),
    ).where("place IS NOT NULL")
    key_window = Window.partitionBy("hash")
    lookback = key_window.orderBy("block").rowsBetween(1 - _BOUNDARY_TOLERANCE, 0)
    sample_index = F.row_number().over(key_window.orderBy("place")) - 1
    return (
        sample.withColumn("block", floor(sample_index / sampling.SAMPLES_PER_SEGMENT))
        .groupBy("hash", "block")
        .agg(
            expr(
                "coalesce(min(place) FILTER (WHERE is_boundary), min(place)) AS place"
            ),
            expr("bool_or(is_boundary) AS is_boundary"),
        )
        .withColumn(
            "overdue",
            count_if(~col("is_boundary")).over(lookback) == _BOUNDARY_TOLERANCE,
        )
        .where("block > 0 AND (is_boundary OR overdue)")
        .orderBy("place")
        .select(
            "hash",
            "is_boundary",
            to_json("place", _LOSSLESS_JSON_OPTIONS).alias("place"),
        )
        .collect()
    )


def _break_ties(groups: OrderedGroups, distinct: bool) -> OrderedGroups:
    """Deduplicate or add a random tiebreaker when tied rows alone would overload a task.

    The tiebreaker is materialized so that task retries see the same order.
    """
    if distinct:
        return replace(groups, rows=materialize(groups.rows.distinct()))
    df = materialize(groups.rows.withColumn(_TIE_BREAK, rand()))
    return replace(groups, rows=df, order=(*groups.order, _TIE_BREAK))


def _assign_segments(groups: OrderedGroups, splits: list[Row]) -> OrderedGroups:
    """Assign rows to segments by binary search over the split points (inclusive upper bounds).

    Each search level is a separate projection. This keeps the search in generated code, which is
    much cheaper than a fold over the levels.
    """
    if not splits:
        return groups
    hashes = tuple({split.hash for split in splits})
    hot_sort_key = when(sampling.has_hash_in(groups.keys, hashes), _place(groups))
    df = groups.rows.withColumns({"place": hot_sort_key, _SEGMENT: lit(0)})
    sort_key = col("place")
    segment = col(_SEGMENT)
    array_type = ArrayType(df.schema["place"].dataType)

    def to_split_array(points: list[Row]) -> Column:
        json_items = ",".join(split.place for split in points)
        return from_json(lit(f"[{json_items}]"), array_type, _LOSSLESS_JSON_OPTIONS)

    for level in reversed(range(len(splits).bit_length())):
        midpoint = get(
            to_split_array(splits[2**level - 1 :: 2 ** (level + 1)]), segment
        )
        df = df.withColumn(
            _SEGMENT, 2 * segment + when(midpoint < sort_key, 1).otherwise(0)
        )
    follows_key_split = (
        get(to_split_array(splits), segment - 1)["key"] == sort_key["key"]
    )
    is_bigint_key = [df.schema[key].dataType for key in groups.keys] == [LongType()]
    ids = {
        json.loads(split.place)["key"].get(groups.keys[0])
        for split in splits
        if is_bigint_key
    }
    return replace(
        groups,
        hot_ids=() if None in ids else tuple(ids),
        rows=df.withColumn(
            _SEGMENT, when(follows_key_split, segment).otherwise(0)
        ).drop("place"),
        hot_hashes=hashes,
        cut_at_boundaries=all(split.is_boundary for split in splits),
    )
