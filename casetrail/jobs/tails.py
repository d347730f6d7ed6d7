"""Carry each user's open path across click batches.

An open path is stored as one chunk per batch. The chunks are read and concatenated only once, when
a click resolves the path, so a crawler that never resolves adds only its new clicks to each batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from casetrail.operators.paths import split_histories
from casetrail.sources.scratch import materialize
from casetrail.sources.state import Batch, TableSpec, partition_by_key


def _current_chunks(chunks: DataFrame) -> DataFrame:
    """Filter out chunks invalidated by each user's latest reset."""
    resets = (
        chunks.where("path IS NULL")
        .groupBy("userid")
        .agg(expr("max(batch_no) AS reset_at"))
    )
    current = chunks.join(resets, "userid", "left").where(
        "batch_no >= coalesce(reset_at, 0)"
    )
    return current.drop("reset_at")


# A null path is a reset marker: it invalidates the user's chunks from earlier batches.
TAILS = TableSpec(
    "userid bigint, path array<bigint>, path_start bigint, batch_no bigint",
    _current_chunks,
    part=partition_by_key("userid"),
)


def get_open_paths(chunks: DataFrame) -> DataFrame:
    """Return each user's open `path` and `path_start` from the rows of a `TAILS` table."""
    return (
        chunks.where("path IS NOT NULL")
        .groupBy("userid")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(batch_no, path))).path) AS path"
            ),
            expr("min(path_start) AS path_start"),
        )
    )


def resolve_batch_paths(
    batch: Batch,
    clicks: DataFrame,
    reset_users: DataFrame | None = None,
    **metrics: Column
) -> DataFrame:
    """Return the paths resolved by a batch's clicks and save open paths to the `tails` table.

    Clicks must be later than those in earlier batches, except for `reset_users`, whose saved tails
    are discarded. The batch is split into segments independently, then each saved tail is prepended
    to the segment that resolves it. `metrics` are aggregates over a path's clicks in this batch.
    """
    columns = [
        "userid",
        "path",
        "path_start",
        "path_end",
        "is_resolved",
        "is_first",
        *metrics,
    ]
    segments = materialize(split_histories(clicks, **metrics).rows.select(columns))
    resolved = segments.where("is_resolved")
    chunks = segments.where("NOT is_resolved")
    if not batch.before.is_empty:
        first_segments = resolved.where("is_first")
        reset_users = (
            first_segments.select("userid").limit(0)
            if reset_users is None
            else reset_users
        )
        continuing_users = first_segments.select("userid").join(
            reset_users, "userid", "anti"
        )
        tails = materialize(
            get_open_paths(batch.before.look_up("tails", continuing_users))
        )
        resolved = _prepend_open_tails(first_segments, tails).unionByName(
            resolved.where("NOT is_first")
        )
        chunks = chunks.unionByName(
            tails.select("userid").union(reset_users), allowMissingColumns=True
        )
    batch.write("tails", chunks)
    return resolved.where("size(path) > 0").drop("is_first")


def _prepend_open_tails(first_segments: DataFrame, tails: DataFrame) -> DataFrame:
    """Prepend each user's saved tail. Both sides have one row per user, so the join has no skew."""
    saved_tails = tails.selectExpr("userid", "struct(*) AS tail")
    merged_columns = {
        "path": expr("coalesce(concat(tail.path, path), path)"),
        "path_start": expr("coalesce(tail.path_start, path_start)"),
    }
    return (
        first_segments.join(saved_tails, "userid", "left")
        .withColumns(merged_columns)
        .drop("tail")
    )
