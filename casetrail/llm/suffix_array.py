"""Find long substrings duplicated across pages, using a suffix array sorted by Spark.

The token streams of all pages are treated as one text, with page boundaries as separators. Sorting
its suffixes gives the suffix array. A suffix's longest common prefix (LCP) with any other page is
its LCP with the nearest preceding or following suffix from a different page.

Each suffix is compared only as far as needed for the suffix at the next position to reach the
minimum length too. This truncation does not affect token coverage, and it bounds the row size
regardless of page or duplicate length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    expr,
    flatten,
    sort_array,
)

from casetrail.llm.batches import parent_indices
from casetrail.llm.sorted_scan import scan_sorted


def find_covered_positions(token_streams: DataFrame, min_length: int) -> DataFrame:
    """Return `page, covered`: the zero-based positions of tokens in cross-page duplicates.

    `token_streams` has one row per page: `page, tokens, lengths`. A substring qualifies if its
    token `lengths` (each at least 1) sum to `min_length` or more. Pages with no match are omitted.
    """
    # Number of tokens needed to reach `min_length` from each position. If the page ends first,
    # this is the number of remaining tokens plus one.
    min_spans_sql = f"""transform(lengths, (own, i) -> if(own >= {min_length}, 1, aggregate(
        slice(lengths, i + 1, {min_length}),
        struct(1 AS tokens, 0 AS length),
        (so_far, next) -> struct(
            so_far.tokens + int(so_far.length + next < {min_length}) AS tokens,
            so_far.length + next AS length)).tokens))"""
    suffixes_sql = """transform(tokens, (token, i) -> struct(
        token AS head,
        slice(tokens, i + 2, greatest(needed[i], get(needed, i + 1)) - 1) AS tail,
        i AS position,
        needed[i] AS span))"""
    inline_sql = (
        f"inline(transform(array({min_spans_sql}), needed -> {suffixes_sql})[0])"
    )
    candidates = token_streams.selectExpr("page", inline_sql).where(
        "span <= 1 + size(tail)"
    )
    repeats = scan_sorted(
        candidates, ["head"], ["tail", "page", "position"], _find_repeats
    )
    covered = flatten(collect_list(expr("sequence(position, position + span - 1)")))
    return repeats.groupBy("page").agg(
        sort_array(array_distinct(covered)).alias("covered")
    )


def _find_repeats(
    suffixes: pa.RecordBatch, is_whole: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return suffixes whose cross-page LCP is at least `span`, with `span` set to the LCP length.
    Also return the first and last same-page runs, which may have longer matches in other batches.
    """
    pages = suffixes["page"].to_numpy()
    run_offsets = np.flatnonzero(
        np.concatenate([[True], pages[1:] != pages[:-1], [True]])
    )
    run_ids = parent_indices(run_offsets)
    prev_rows = run_offsets[run_ids] - 1
    next_rows = run_offsets[run_ids + 1]

    offsets = suffixes["tail"].offsets.to_numpy()
    sizes = np.append(np.diff(offsets) + 1, 0)
    # An empty sentinel row acts as the out-of-range neighbour at both ends of the batch.
    tokens = np.zeros((len(sizes), sizes.max()), np.int64)
    tokens[:-1, 0] = suffixes["head"].to_numpy()
    tail_mask = np.arange(1, sizes.max()) < sizes[:, None]
    tokens[:, 1:][tail_mask] = suffixes["tail"].flatten().to_numpy()

    def compute_lcp(neighbours: np.ndarray) -> np.ndarray:
        n_equal = np.logical_and.accumulate(
            tokens[:-1] == tokens[neighbours], axis=1
        ).sum(axis=1)
        return np.minimum(n_equal, np.minimum(sizes[:-1], sizes[neighbours]))

    lcp = np.maximum(compute_lcp(prev_rows), compute_lcp(next_rows)).astype(np.int32)
    span_index = suffixes.schema.get_field_index("span")
    with_lcp = suffixes.set_column(
        span_index, suffixes.schema.field(span_index), pa.array(lcp)
    )
    is_boundary = (prev_rows < 0) | (next_rows == len(pages))
    return with_lcp.filter(lcp >= suffixes["span"].to_numpy()), suffixes.filter(
        is_boundary
    )
