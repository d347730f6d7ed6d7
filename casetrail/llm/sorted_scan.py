"""Streaming scan over globally sorted rows, for computations that only need adjacent rows."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from casetrail.sources.scratch import materialize

# Takes a sorted batch and whether it is complete (no rows can precede or follow it). Returns the
# matched rows, and the few boundary rows to defer until their adjacent rows are available.
BatchScanner = Callable[[pa.RecordBatch, bool], tuple[pa.RecordBatch, pa.RecordBatch]]


def scan_sorted(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    examine: BatchScanner,
) -> DataFrame:
    """Return the rows that `examine` selects, scanning each `key_cols` group in `sort_cols` order.

    Rows are range-partitioned on the full sort key, so a hot key is spread over as many tasks as
    needed, and each task streams its partition. Only rows deferred at partition boundaries are
    shuffled by key, in a much smaller second pass.
    """
    order = [*key_cols, *sort_cols]
    schema = f"{df.schema.toDDL()}, is_held boolean"
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    first_pass = materialize(
        sorted_df.mapInArrow(partial(_scan_partition, examine, False), schema)
    )
    deferred = (
        first_pass.where("is_held")
        .drop("is_held")
        .repartition(*key_cols)
        .sortWithinPartitions(*order)
    )
    second_pass = deferred.mapInArrow(partial(_scan_partition, examine, True), schema)
    return first_pass.where("NOT is_held").unionByName(second_pass).drop("is_held")


def _scan_partition(
    examine: BatchScanner, has_whole_keys: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def tag_rows(rows: pa.RecordBatch, is_held: bool) -> pa.RecordBatch:
        return rows.append_column("is_held", pa.repeat(is_held, len(rows)))

    carryover = []
    for batch in batches:
        matched, deferred = examine(pa.concat_batches([*carryover, batch]), False)
        carryover = [deferred]
        yield tag_rows(matched, False)
    for deferred in carryover:
        yield (
            tag_rows(examine(deferred, True)[0], False)
            if has_whole_keys
            else tag_rows(deferred, True)
        )
