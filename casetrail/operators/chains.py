"""Reconstruct click chains for cases interleaved by shared accounts and parallel tabs.

Clicks are shuffled once, by user and time *block* of a few hours, and linked to their parents
within each block. This yields chain *pieces*, most of which are already complete chains. Only the
partial ones are merged with joins.
"""

import functools
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from casetrail.functions.clock import IDLE_MS, LATEST_MS, elapsed_ms, shift_time
from casetrail.operators.clicks import filter_valid_clicks, is_resolving_click
from casetrail.skew import sampling
from casetrail.skew.groups import OrderedGroups, build_ordered_groups
from casetrail.skew.joins import SkewJoiner
from casetrail.skew.tasks import in_bounded_tasks
from casetrail.skew.windows import latest
from casetrail.sources.scratch import ScratchTable, frees_scratch, materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_IDLE_WINDOWS_PER_BLOCK = 8
_SEGMENTS_PER_BLOCK = 4
_PAGES_PER_BATCH = 2**20

_MOVE_ORDER = ("epochtime", "event_id", "arrives")

# Piece columns mapped to their source columns in the piece's last and first click.
_LAST_CLICK_FIELDS = {
    "event_id": "event_id",
    "userid": "userid",
    "path_end": "epochtime",
    "is_resolved": "is_resolved",
    "is_end": "is_end",
}
_FIRST_CLICK_FIELDS = {
    "first_event_id": "event_id",
    "path_start": "epochtime",
    "parent": "parent",
}


@frees_scratch
def untangle(clicks: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Return one path per leaf click by following parent links back to the root.

    A click's parent is the user's latest earlier non-resolving click to its origin page, if that
    click is at most `idle_ms` older. Several clicks may have the same parent, so paths may share a
    prefix. Rows are deduplicated by `event_id`.
    """
    pieces = _pieces(
        filter_valid_clicks(clicks).withColumn("is_resolved", is_resolving_click()),
        idle_ms,
    )
    pieces = materialize(pieces.withColumn("path", array_compact("path")))
    is_complete = expr("is_end AND parent IS NULL")
    partial_pieces = materialize(pieces.where(~is_complete))
    piece_struct = "struct(path_end, event_id, userid, is_resolved, first_event_id, path_start, path)"
    chains = (
        SkewJoiner(_find_ancestor_pieces(partial_pieces), "piece_id")
        .join(
            partial_pieces.selectExpr(
                "event_id AS piece_id", f"{piece_struct} AS piece"
            )
        )
        .groupBy("event_id")
        .agg(expr("sort_array(collect_list(piece)) AS chain"))
        .selectExpr(
            "event_id",
            "chain[0].userid AS userid",
            "chain[0].first_event_id AS first_event_id",
            "flatten(chain.path) AS path",
            "chain[0].path_start AS path_start",
            "element_at(chain, -1).path_end AS path_end",
            "element_at(chain, -1).is_resolved AS is_resolved",
        )
    )
    return pieces.where(is_complete).select(chains.columns).union(materialize(chains))


def _pieces(clicks: DataFrame, idle_ms: int) -> DataFrame:
    """Build chain pieces, each keyed by its last click and linked to its `parent` piece, if any.

    For skewed users, who have a block too large for one task, each click becomes its own piece.
    """
    block_ms = min(max(idle_ms, IDLE_MS) * _IDLE_WINDOWS_PER_BLOCK, LATEST_MS)

    def get_block_id(timestamp: Column) -> Column:
        return call_function("div", timestamp, lit(block_ms))

    clicks = clicks.withColumn("own_block", get_block_id(col("epochtime")))
    skewed_user_hashes = _find_skewed_users(clicks)
    if not skewed_user_hashes:
        return _build_block_pieces(clicks, idle_ms, get_block_id)
    is_skewed = sampling.has_hash_in(["userid"], skewed_user_hashes)
    moves = _unpivot_moves(clicks.where(is_skewed))
    visits = build_ordered_groups(moves, ["userid", "page"], _MOVE_ORDER, distinct=True)
    linked = materialize(_with_parents(visits, idle_ms))
    parents = linked.selectExpr("parent AS event_id", "false AS is_end").distinct()
    single_click_pieces = _clicks_to_pieces(
        linked.join(parents, "event_id", "left").fillna({"is_end": True})
    )
    return _build_block_pieces(clicks.where(~is_skewed), idle_ms, get_block_id).union(
        single_click_pieces
    )


def _find_skewed_users(clicks: DataFrame) -> list[int]:
    """Return the hashes of users with an oversized block. The sample size bounds their number."""
    key = ["userid", "own_block"]
    hot_keys = {} if sampling.is_small(clicks) else sampling.find_hot_keys(clicks, key)
    oversized = [
        key_hash
        for key_hash, segments in hot_keys.items()
        if segments > _SEGMENTS_PER_BLOCK
    ]
    if not oversized:
        return []
    users = clicks.where(sampling.has_hash_in(key, oversized)).select(
        sampling.key_hash(["userid"])
    )
    return [user_hash for (user_hash,) in users.distinct().collect()]


def _unpivot_moves(clicks: DataFrame) -> DataFrame:
    return (
        clicks.selectExpr(
            "*",
            "stack(2, false, pageid_origin, true, pageid_target) AS (arrives, page)",
        )
        .where("NOT arrives OR (page IS NOT NULL AND NOT is_resolved)")
        .withColumn("page", struct("page"))
    )


def _with_parents(
    visits: OrderedGroups, idle_ms: int, *extra_columns: str
) -> DataFrame:
    """Link each click to its `parent`: the latest arrival on its origin page within `idle_ms`.

    A page's departures and arrivals are sorted together. A click's departure sorts before its
    arrival, so a reload cannot be its own parent.
    """
    arrival = expr("if(arrives, struct(epochtime, event_id), NULL)")
    matched = visits.with_windows(arrival=latest(arrival)).rows
    is_recent = elapsed_ms("arrival.epochtime", "epochtime") <= idle_ms
    parent = when(is_recent, col("arrival.event_id")).alias("parent")
    return matched.where("NOT arrives").select(
        "event_id",
        "userid",
        "epochtime",
        "pageid_target",
        "is_resolved",
        parent,
        *extra_columns,
    )


def _clicks_to_pieces(clicks: DataFrame) -> DataFrame:
    fields = (
        f"{field} AS {name}"
        for name, field in (_LAST_CLICK_FIELDS | _FIRST_CLICK_FIELDS).items()
    )
    return clicks.selectExpr(*fields, "array(pageid_target) AS path")


def _build_block_pieces(
    clicks: DataFrame, idle_ms: int, get_block_id: Callable[[Column], Column]
) -> DataFrame:
    """Build pieces per block, with `idle_ms` of overlap each side to cover parents and children."""
    block_range = (
        get_block_id(shift_time("epochtime", lit(sign * max(idle_ms, 0))))
        for sign in (-1, 1)
    )
    replicated = clicks.withColumn("block", explode(sequence(*block_range)))
    replicated = replicated.withColumn("is_own", expr("block = own_block"))
    moves = _unpivot_moves(in_bounded_tasks(replicated, "userid", "block"))
    visits = OrderedGroups(
        moves, ("userid", "block", "page"), _MOVE_ORDER
    ).without_copies()
    linked = _with_parents(visits, idle_ms, "block", "is_own")
    schema = _clicks_to_pieces(linked.withColumn("is_end", lit(True))).schema
    return linked.sortWithinPartitions("userid", "block").mapInArrow(
        _trace_chains_in_batches, schema
    )


def _trace_chains_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Trace chains, buffering each batch's last block because it may continue in the next batch."""
    buffer = []
    for batch in batches:
        in_last_block = pc.and_(
            *(pc.equal(batch[key], batch[key][-1]) for key in ("userid", "block"))
        )
        last_block_start = pc.index(in_last_block, True).as_py()
        if last_block_start:
            yield from _trace_chains(
                pa.Table.from_batches([*buffer, batch[:last_block_start]])
            )
            buffer = []
        buffer.append(batch[last_block_start:])
    if buffer:
        yield from _trace_chains(pa.Table.from_batches(buffer))


def _trace_chains(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
    """Emit a piece for each click that ends a chain or has a child in a later block.

    Uses pointer jumping: the stride doubles on each pass, so a chain of n clicks takes log n passes.
    """
    owned, replicas = blocks.filter(blocks["is_own"]), blocks.filter(
        pc.invert(blocks["is_own"])
    )
    owned = owned.append_column(
        "is_end", pc.invert(pc.is_in(owned["event_id"], blocks["parent"]))
    )
    is_tail = pc.or_(owned["is_end"], pc.is_in(owned["event_id"], replicas["parent"]))
    parents = (
        pc.index_in(owned["parent"], owned["event_id"], skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
    )
    depths = (parents >= 0).astype(np.int64)
    jumps = [np.where(depths, parents, np.arange(len(owned)))]
    while (ancestor_depths := depths[jumps[-1]]).any():
        depths += ancestor_depths
        jumps.append(jumps[-1][jumps[-1]])

    tail_indices = np.flatnonzero(is_tail.to_numpy())
    batch_ids = np.cumsum(depths[tail_indices] + 1) // _PAGES_PER_BATCH
    for batch_tails in np.split(tail_indices, np.flatnonzero(np.diff(batch_ids)) + 1):
        sizes = depths[batch_tails] + 1
        end_offsets = np.cumsum(sizes)
        click_indices = np.repeat(batch_tails, sizes)
        steps_back = np.repeat(end_offsets, sizes) - 1 - np.arange(len(click_indices))
        for level, jump in enumerate(jumps):
            click_indices = np.where(
                steps_back >> level & 1, jump[click_indices], click_indices
            )
        pages = owned["pageid_target"].take(click_indices).combine_chunks()
        yield from pa.table(
            {
                name: owned[field].take(batch_tails)
                for name, field in _LAST_CLICK_FIELDS.items()
            }
            | {
                name: owned[field].take(jumps[-1][batch_tails])
                for name, field in _FIRST_CLICK_FIELDS.items()
            }
            | {"path": pa.ListArray.from_arrays(np.append(0, end_offsets), pages)}
        ).to_batches()


def _find_ancestor_pieces(pieces: DataFrame) -> DataFrame:
    """Map each leaf's `event_id` to every `piece_id` in its chain.

    Uses pointer jumping: each pass finds the ancestors one stride back, then doubles the stride.
    A chain of n pieces takes log n passes, and completed chains drop out of later passes.
    """
    leaves = pieces.where("is_end").selectExpr(
        "event_id", "'known' AS role", "event_id AS piece_id"
    )
    initial_strides = pieces.where("parent IS NOT NULL").selectExpr(
        "event_id", "'stride'", "parent"
    )
    results = [leaves]
    state = leaves.union(initial_strides)
    next_state_expr = """inline(if(
        role = 'stride',
        array(struct(role, further AS piece_id)),
        array(struct('known' AS role, piece_id), struct('new' AS role, further AS piece_id))))"""
    while True:
        strides = (
            state.where("role = 'stride'").drop("role").toDF("piece_id", "further")
        )
        next_state = (
            SkewJoiner(state, "piece_id")
            .join(strides)
            .selectExpr("event_id", next_state_expr)
        )
        state_table = ScratchTable(
            next_state, strides=expr("count_if(role = 'stride')")
        )
        state = state_table.rows
        results.append(state.where("role = 'new'"))
        if not state_table.measured["strides"]:
            return functools.reduce(DataFrame.union, results)
