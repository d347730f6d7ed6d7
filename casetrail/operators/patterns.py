"""Pattern mining over paths: prefixes, subpaths, sequential patterns and loop-free routes.

The first three operate on steps with positions, so very long paths are never collected in full.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    size,
    when,
)

from casetrail.functions.sequences import path_text
from casetrail.operators.frequency import count_paths
from casetrail.operators.steps import PATH_KEY, collect_ordered_pages
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.scratch import ScratchTable, materialize, scratch_scope

_FIRST_PREFIX_DEPTH = 8

# Long paths are processed in chunks of this many steps.
_CHUNK_SIZE = 4096
_ANY_CHUNK = -1

# Infrequent pages are pruned early if the frequent ones fit in an `isin` filter of this size.
_MAX_LISTED_PAGES = 10_000


def build_prefix_tree(steps: DataFrame, min_paths: int = 10) -> DataFrame:
    """Return every prefix, at any depth, that is shared by at least `min_paths` paths.

    The tree is built iteratively, doubling the depth each time. Only paths with a frequent prefix
    enter the next iteration, which collects only the pages needed for its depth range.
    """
    layers = []
    prev_depth = 0
    depth = _FIRST_PREFIX_DEPTH
    with scratch_scope() as persist:
        while True:
            heads = steps.groupBy(*PATH_KEY).agg(
                collect_ordered_pages(f"position <= {depth + 1}").alias("head"),
                expr("max(position) AS length"),
                expr("bool_or(solves) AS is_resolved"),
            )
            layer = persist(
                _count_prefixes(heads, prev_depth + 1, depth).where(
                    col("path_count") >= min_paths
                )
            )
            layers.append(
                layer.select(
                    path_text("prefix").alias("prefix_text"), *layer.columns[1:]
                )
            )
            if layer.where(f"depth = {depth} AND branches > 0").isEmpty():
                return functools.reduce(DataFrame.union, layers)
            longer_paths = heads.where(col("length") > depth).withColumn(
                "prefix", F.slice("head", 1, depth)
            )
            active_keys = (
                SkewJoiner(longer_paths, "prefix", costly=True)
                .join(layer, "semi")
                .select(*PATH_KEY)
            )
            steps_joiner = SkewJoiner(steps, *PATH_KEY, costly=True)
            steps = materialize(steps_joiner.join(materialize(active_keys), "semi"))
            prev_depth, depth = depth, 2 * depth


def _count_prefixes(heads: DataFrame, first_depth: int, last_depth: int) -> DataFrame:
    by_next_page = (
        heads.selectExpr(
            "*",
            f"explode(sequence({first_depth}, least(size(head), {last_depth}))) AS depth",
        )
        .groupBy(
            expr("slice(head, 1, depth) AS prefix"),
            expr("get(head, depth) AS next_page"),
        )
        .agg(
            expr("count(*) AS paths"),
            expr("count_if(is_resolved) AS resolved"),
            expr("sum(length - depth) AS pages_left"),
        )
    )
    return by_next_page.groupBy("prefix").agg(
        expr("size(prefix) AS depth"),
        expr("sum(paths) AS path_count"),
        expr("sum(if(next_page IS NULL, resolved, 0)) AS resolved_here"),
        expr("count(next_page) AS branches"),
        expr("sum(pages_left) / sum(paths) AS mean_pages_left"),
    )


def frequent_subpaths(
    steps: DataFrame,
    max_length: int = 5,
    min_paths: int = 10,
    chunk_size: int = _CHUNK_SIZE,
) -> DataFrame:
    """Return contiguous subpaths of two to `max_length` pages found in at least `min_paths` paths.

    Each chunk overlaps the start of the next, so a subpath fits in the chunk where it starts.
    """
    chunk_size = max(chunk_size, max_length)
    chunk_numbers = f"sequence(greatest(position - {max_length - 1}, 0) DIV {chunk_size}, own_chunk)"
    chunk_window = Window.partitionBy(*PATH_KEY, "chunk_no").orderBy("position")
    lead_pages = {
        f"page_{offset}": lead("pageid", offset).over(chunk_window)
        for offset in range(max_length)
    }
    solves_after = [
        when(lead("solves", offset).over(chunk_window), offset + 1)
        for offset in range(max_length)
    ]
    subpaths = array(
        *(array(list(lead_pages)[:length]) for length in range(2, max_length + 1))
    )
    return (
        steps.withColumn("own_chunk", expr(f"position DIV {chunk_size}"))
        .withColumn("chunk_no", explode(expr(chunk_numbers)))
        .withColumns(lead_pages)
        .withColumn("solves_after", coalesce(*solves_after))
        .where("chunk_no = own_chunk AND page_1 IS NOT NULL")
        .select(*PATH_KEY, "solves_after", explode(subpaths).alias("pages"))
        .where("element_at(pages, -1) IS NOT NULL")
        .groupBy(*PATH_KEY, "pages")
        .agg(
            expr("count(*) AS occurrences"),
            expr("count_if(solves_after = size(pages)) AS solving"),
        )
        .groupBy("pages")
        .agg(
            expr("sum(occurrences) AS occurrences"),
            expr("count(*) AS path_count"),
            expr("sum(solving) AS solving_count"),
        )
        .where(col("path_count") >= min_paths)
        .select(
            path_text("pages").alias("subpath_text"),
            size("pages").alias("subpath_length"),
            "occurrences",
            "path_count",
            "solving_count",
        )
    )


def sequential_patterns(
    steps: DataFrame,
    max_length: int = 5,
    min_support: int = 10,
    one_in: int = 200,
    chunk_size: int = _CHUNK_SIZE,
) -> DataFrame:
    """Return the page subsequences found in at least `min_support` and 1/`one_in` of all paths.

    `confidence` is the probability of a pattern's last page, given its prefix. As in PrefixSpan,
    patterns are extended one page at a time from their earliest end position in each path. Paths
    shorter than a chunk are searched as arrays, without a shuffle; longer paths use joins.
    """
    is_short_path = expr(f"chunk_no = 0 AND size(pages) < {chunk_size}")
    with scratch_scope() as persist:
        chunks = steps.groupBy(
            *PATH_KEY, expr(f"(position - 1) DIV {chunk_size} AS chunk_no")
        )
        chunk_table = ScratchTable(
            chunks.agg(collect_ordered_pages().alias("pages")).withColumn(
                "is_whole", is_short_path
            ),
            paths=expr("count_if(chunk_no = 0)"),
            long=expr("count_if(NOT is_whole)"),
        )
        support_threshold = max(
            min_support, math.ceil(chunk_table.measured["paths"] / one_in)
        )
        short_paths = chunk_table.rows.where("is_whole").selectExpr(
            "slice(pages, 1, 0) AS pattern", "pages AS rest", "1L AS paths"
        )
        long_path_steps = (
            chunk_table.rows.where("NOT is_whole")
            .selectExpr(*PATH_KEY, "chunk_no", "posexplode(pages) AS (place, pageid)")
            .selectExpr(
                *PATH_KEY, f"chunk_no * {chunk_size} + place + 1 AS position", "pageid"
            )
            .withColumn("pattern", array("pageid"))
        )
        levels, match_ends, candidates = (
            [],
            _earliest_ends(long_path_steps),
            _grow_patterns(short_paths),
        )
        while True:
            matches = candidates.select("pattern", "paths").union(
                match_ends.selectExpr("pattern", "1L")
            )
            supports = matches.groupBy("pattern").agg(expr("sum(paths) AS support"))
            level = ScratchTable(
                supports.where(col("support") >= support_threshold), size=count("*")
            )
            levels.append(level.rows)
            if len(levels) == max_length or not level.measured["size"]:
                break
            if len(levels) == 1:
                candidates = _grow_patterns(_merge_equivalent_paths(short_paths, level))
                step_index = _index_steps_by_chunk(
                    SkewJoiner(long_path_steps, "pattern").join(level.rows), chunk_size
                )
            candidates = _grow_patterns(
                _project_suffixes(
                    SkewJoiner(candidates, "pattern").join(level.rows, "semi")
                )
            )
            if chunk_table.measured["long"]:
                frequent_ends = SkewJoiner(match_ends, "pattern").join(
                    level.rows, "semi"
                )
                match_ends = _extend_chunked_patterns(
                    frequent_ends, step_index, chunk_size
                )

        patterns = functools.reduce(DataFrame.union, levels)
        with_prefix = patterns.selectExpr(
            "*", "slice(pattern, 1, size(pattern) - 1) AS stem"
        )
        return persist(
            with_prefix.join(patterns.toDF("stem", "stem_support"), "stem").select(
                path_text("pattern").alias("pattern_text"),
                "support",
                expr("support / stem_support AS confidence"),
            )
        )


def _merge_equivalent_paths(
    paths: DataFrame, frequent_pages: ScratchTable
) -> DataFrame:
    """Merge paths that differ only in infrequent pages, which cannot be part of any pattern."""
    if frequent_pages.measured["size"] <= _MAX_LISTED_PAGES:
        page_ids = [row.pattern[0] for row in frequent_pages.rows.collect()]
        paths = paths.withColumn(
            "rest", F.filter("rest", lambda page: page.isin(page_ids))
        )
    merged = paths.groupBy("pattern", "rest").agg(expr("sum(paths) AS paths"))
    return materialize(merged)


def _grow_patterns(matches: DataFrame) -> DataFrame:
    """Extend each `pattern` with every distinct `pageid` in its path's suffix, `rest`."""
    exploded = matches.withColumn("pageid", explode(array_distinct("rest")))
    return exploded.withColumn("pattern", expr("concat(pattern, array(pageid))"))


def _project_suffixes(matches: DataFrame) -> DataFrame:
    after_first_visit = "slice(rest, int(array_position(rest, pageid)) + 1, size(rest))"
    return matches.withColumn("rest", expr(after_first_visit))


def _earliest_ends(matches: DataFrame) -> DataFrame:
    return materialize(
        matches.groupBy(*PATH_KEY, "pattern").agg(expr("min(position) AS end"))
    )


def _index_steps_by_chunk(steps: DataFrame, chunk_size: int) -> DataFrame:
    """Key steps by chunk, and add each page's first visit per later chunk under `_ANY_CHUNK`.

    In chunks after the one where a pattern ends, only a first visit can be the earliest match.
    """
    chunk_no = f"position DIV {chunk_size} AS chunk_no"
    chunked = steps.selectExpr(*PATH_KEY, chunk_no, "pageid", "position")
    first_visits = (
        chunked.where("chunk_no > 0")
        .groupBy(*PATH_KEY, "chunk_no", "pageid")
        .min("position")
    )
    return materialize(
        chunked.union(first_visits.withColumn("chunk_no", lit(_ANY_CHUNK)))
    )


def _extend_chunked_patterns(
    match_ends: DataFrame, step_index: DataFrame, chunk_size: int
) -> DataFrame:
    chunk_numbers = expr(f"array(end DIV {chunk_size}, {_ANY_CHUNK})")
    ends_by_chunk = match_ends.withColumn("chunk_no", explode(chunk_numbers))
    later_steps = (
        SkewJoiner(step_index, *PATH_KEY, "chunk_no")
        .join(ends_by_chunk)
        .where("position > end")
    )
    return _earliest_ends(
        later_steps.withColumn("pattern", expr("concat(pattern, array(pageid))"))
    )


def count_loop_free_routes(paths: DataFrame) -> DataFrame:
    """Remove reloads and loops from left to right, then count paths and wasted clicks per route."""
    routes = count_paths(paths).withColumn("route", _erase_loops("path"))
    return routes.groupBy(path_text("route").alias("route_text")).agg(
        expr("sum(path_count) AS path_count"),
        expr("count(*) AS variants"),
        expr("sum(path_count * (size(path) - size(route))) AS wasted_clicks"),
    )


def _erase_loops(path_col: str) -> Column:
    """Remove loops by jumping from each retained page to the step after its last visit.

    Pointer doubling is vectorized over the batch, so a path of n pages takes O(log n) passes.
    """

    @arrow_udf("array<bigint>")
    def erase_loops_udf(paths: pa.Array) -> pa.Array:
        pages = paths.flatten().to_numpy()
        lengths = paths.value_lengths().to_numpy()
        end_offsets = np.cumsum(lengths)
        path_ends = np.repeat(end_offsets, lengths)
        order = np.lexsort((pages, path_ends))
        is_last_visit = np.ones(len(pages), bool)
        is_last_visit[:-1] = (np.diff(pages[order]) != 0) | (
            np.diff(path_ends[order]) != 0
        )
        jumps = np.empty(len(pages), np.int64)
        jumps[order] = (
            order[is_last_visit][np.cumsum(is_last_visit) - is_last_visit] + 1
        )
        jumps = np.append(np.where(jumps < path_ends, jumps, len(pages)), len(pages))

        route_indices = (end_offsets - lengths)[lengths > 0]
        while (
            next_indices := jumps[route_indices][jumps[route_indices] < len(pages)]
        ).size:
            route_indices = np.append(route_indices, next_indices)
            jumps = jumps[jumps]
        route_indices.sort()
        return pa.ListArray.from_arrays(
            np.searchsorted(route_indices, np.append(0, end_offsets)),
            pages[route_indices],
        )

    return erase_loops_udf(path_col)
