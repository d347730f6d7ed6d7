"""Sessionize clicks into browsing paths, the first step of nearly every analysis.

A user's history is split after each resolving click. A *piece* is the clicks between two splits,
and its *path* lists their target pages. The last piece is *open* if it has no resolving click.

Splitting takes one shuffle. Users with very many clicks (hot keys) are distributed across tasks,
partitioned at resolving clicks so that every task still processes complete pieces.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    min_by,
    sort_array,
    struct,
    when,
)

from casetrail.functions.clock import IDLE_MS, elapsed_ms
from casetrail.operators.clicks import (
    ARRIVAL_ORDER,
    filter_valid_clicks,
    is_resolving_click,
)
from casetrail.skew.groups import OrderedGroups, build_ordered_groups
from casetrail.skew.windows import (
    SplitWindow,
    group_size,
    latest,
    lag,
    row_number,
    running_sum,
    group_sum,
)

Numbering = Callable[[OrderedGroups], OrderedGroups]

# Spark prunes unused aggregates. All except `path` have a fixed size, so analyses that don't
# select `path` can handle pieces of any length.
_PIECE_AGGREGATES = {
    "path": "sort_array(collect_list(if(page_no IS NULL, NULL, struct(page_no, page)))).page",
    "path_length": "int(count(page))",
    "first_page": "min_by(page, page_no)",
    "last_page": "max_by(page, page_no)",
    "path_start": "min(epochtime)",
    "path_end": "max(epochtime)",
    "is_resolved": "bool_or(case_status)",
}
PATH_COLUMNS = tuple(_PIECE_AGGREGATES)


def order_histories(
    clicks: DataFrame,
    group_cols: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> OrderedGroups:
    """Order each user's clicks, with resolving clicks as boundaries and non-null `case_status`."""
    flagged = filter_valid_clicks(clicks).withColumn(
        "case_status", is_resolving_click()
    )
    # Put `userid` first: Spark sorts fastest when the leading key has high cardinality.
    return build_ordered_groups(
        flagged, ["userid", *group_cols], order, boundary=col("case_status")
    )


def number_pieces(histories: OrderedGroups, **windows: SplitWindow) -> OrderedGroups:
    """Add an increasing `click_no`, `piece_no` (the count of prior splits) and extra `windows`."""
    boundary_flag = expr("int(case_status)")
    numbered = histories.with_windows(
        click_no=row_number(), cuts=running_sum(boundary_flag), **windows
    )
    return numbered.with_columns(piece_no=col("cuts") - boundary_flag)


def number_positions(histories: OrderedGroups, **windows: SplitWindow) -> OrderedGroups:
    """Apply `number_pieces` and add the 1-based `position` of each page in its path."""
    has_page = expr("int(pageid_target IS NOT NULL)")
    numbered = number_pieces(
        histories,
        pages=running_sum(has_page),
        follows_cut=lag("case_status"),
        **windows,
    )
    page_offset = when(col("follows_cut"), col("pages") - has_page)
    return numbered.with_windows(pages_at_cut=latest(page_offset)).with_columns(
        position=expr("pages - coalesce(pages_at_cut, 0)")
    )


def path_id(page_col: str) -> Column:
    """Return an aggregate that hashes a page sequence to 128 bits, all zero for the empty path.

    Partial hashes are merged with XOR, so no task has to collect the pages. The probability of any
    collision among a trillion distinct paths is about 1e-15.
    """
    hash_exprs = (
        f"bit_xor(if({page_col} IS NULL, 0, xxhash64({seed}, position, {page_col})))"
        for seed in (1, 2)
    )
    return array(*map(expr, hash_exprs))


def split_histories(
    clicks: DataFrame,
    group_cols: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
    numbering: Numbering = number_pieces,
    **measures: Column,
) -> OrderedGroups:
    """Split each user's history into ordered pieces, including pieces with no pages.

    Each piece has `PATH_COLUMNS` and `is_first`, which flags the user's first piece.

    Args:
        group_cols: additional grouping columns, such as a day. Each group is split separately.
        order: columns to sort each user's clicks by.
        numbering: a function with the same contract as `number_pieces`. It may add split points,
            filter out whole pieces, or add columns for the measures.
        measures: additional aggregates over the clicks in a piece.
    """
    return _split_into_pieces(
        order_histories(clicks, group_cols, order), numbering, measures
    )


def _split_into_pieces(
    histories: OrderedGroups, numbering: Numbering, measures: dict[str, Column]
) -> OrderedGroups:
    aggregates = {name: expr(sql) for name, sql in _PIECE_AGGREGATES.items()} | measures

    def aggregate_pieces(segments: OrderedGroups) -> OrderedGroups:
        page = col("pageid_target")
        numbered = numbering(segments).with_columns(
            page=page, page_no=when(page.isNotNull(), col("click_no"))
        )
        return numbered.collapse(
            "piece_no", *(agg.alias(name) for name, agg in aggregates.items())
        )

    pieces = histories.between_boundaries(aggregate_pieces)
    return pieces.with_columns(is_first=expr("piece_no = 0") & pieces.in_first_segment)


def build_ordered_paths(
    clicks: DataFrame, numbering: Numbering = number_pieces, **measures: Column
) -> OrderedGroups:
    """Return each user's paths in order, excluding pieces with no pages."""
    return split_histories(clicks, numbering=numbering, **measures).where(
        "path_length > 0"
    )


def resolve_paths(clicks: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per path, with `userid` and `PATH_COLUMNS`.

    Clicks without a page still contribute to start and end times. Task size is bounded because each
    task buffers its clicks twice: once to sort them and once to collect the pages.
    """

    def number_in_bounded_tasks(histories: OrderedGroups) -> OrderedGroups:
        return number_pieces(histories.in_bounded_tasks())

    return _pieces_to_paths(
        split_histories(clicks, group_cols, numbering=number_in_bounded_tasks)
    )


def build_hashed_paths(clicks: DataFrame) -> DataFrame:
    """Build paths like `resolve_paths`, replacing each `path` with an identifying `path_id` hash."""
    histories = order_histories(clicks).in_bounded_tasks()
    pieces = _split_into_pieces(
        histories, number_positions, {"path_id": path_id("page")}
    )
    return pieces.rows.where("path_length > 0").select(
        "userid", "path_id", *PATH_COLUMNS[1:]
    )


def build_resolved_paths(
    clicks: DataFrame,
    group_cols: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return only resolved paths.

    Open pieces, which can be arbitrarily long for crawlers, are dropped before pages are collected.
    """

    def number_resolved_pieces(histories: OrderedGroups) -> OrderedGroups:
        numbered = number_pieces(
            histories, all_cuts=group_sum(expr("int(case_status)"))
        )
        return numbered.where("piece_no < all_cuts")

    return _pieces_to_paths(
        split_histories(clicks, group_cols, order, number_resolved_pieces)
    )


def _pieces_to_paths(pieces: OrderedGroups) -> DataFrame:
    return pieces.rows.where("path_length > 0").select(*pieces.keys, *PATH_COLUMNS)


def build_numbered_paths(clicks: DataFrame) -> DataFrame:
    """Return paths with a per-user sequence number `path_no` and their initial `origin_page`."""
    origin_agg = {"origin_page": min_by("pageid_origin", "click_no")}
    output_cols = [
        "path",
        "path_length",
        "path_start",
        "path_end",
        "origin_page",
        "is_resolved",
    ]

    def number_paths(histories: OrderedGroups) -> DataFrame:
        paths = _split_into_pieces(histories, number_pieces, origin_agg).where(
            "path_length > 0"
        )
        return paths.numbered("path_no").rows.select("userid", "path_no", *output_cols)

    return order_histories(clicks).hot_keys_apart(number_paths)


def build_user_history(clicks: DataFrame, block_size: int = 1000) -> DataFrame:
    """Collect each user's clicks into four parallel arrays, up to `block_size` clicks per row."""
    click = struct(
        "click_no", "epochtime", "pageid_origin", "pageid_target", "case_status"
    )

    def collect_blocks(histories: OrderedGroups) -> DataFrame:
        blocks = (
            histories.numbered("click_no")
            .with_columns(block_no=expr(f"(click_no - 1) DIV {block_size} + 1"))
            .collapse("block_no", sort_array(collect_list(click)).alias("clicks"))
        )
        return blocks.rows.selectExpr(
            "userid",
            "block_no",
            "size(clicks) AS click_count",
            "clicks.epochtime AS epochtimes",
            "clicks.pageid_origin AS origins",
            "clicks.pageid_target AS targets",
            "clicks.case_status AS statuses",
        )

    return build_ordered_groups(
        filter_valid_clicks(clicks), ["userid"], ARRIVAL_ORDER
    ).hot_keys_apart(collect_blocks)


def sessionize_cases(
    clicks: DataFrame, report_ms: int, idle_ms: int = IDLE_MS
) -> DataFrame:
    """Split histories into cases at resolving clicks and at inactivity gaps over `idle_ms`.

    The timeout keeps an abandoned case from merging into the next. An unresolved case is `open` if
    it is the user's last and was still active at `report_ms`; otherwise it is `abandoned`.
    """

    def number_cases(histories: OrderedGroups) -> OrderedGroups:
        lagged = histories.with_windows(before=lag(struct("epochtime", "case_status")))
        timed_out = elapsed_ms("before.epochtime", "epochtime") > idle_ms
        new_case_flag = when(col("before.case_status") | timed_out, 1).otherwise(0)
        return lagged.with_windows(
            click_no=row_number(), piece_no=running_sum(new_case_flag)
        )

    cases = split_histories(clicks, numbering=number_cases)
    return cases.with_windows(case_no=row_number(), cases=group_size()).rows.selectExpr(
        "userid",
        "case_no",
        "path_start AS case_start",
        "path_end AS case_end",
        "path",
        f"""CASE WHEN is_resolved THEN 'resolved'
                 WHEN case_no = cases AND path_end >= {report_ms - idle_ms} THEN 'open'
                 ELSE 'abandoned' END AS outcome""",
    )
