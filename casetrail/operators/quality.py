"""Data quality checks for malformed, late and missing clicks, truncated paths and bot traffic."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from casetrail.functions.clock import (
    HOUR_MS,
    calendar_fields,
    valid_time_or_null,
    elapsed_ms,
    period_start,
)
from casetrail.functions.text import TRUE_TEXT, is_true_text, parse_flag, parse_integer
from casetrail.operators.clicks import (
    deduplicate_histories,
    filter_valid_clicks,
    is_resolving_click,
)
from casetrail.operators.paths import number_pieces, build_ordered_paths
from casetrail.skew.groups import OrderedGroups
from casetrail.skew.ranks import compute_exact_percentiles
from casetrail.skew.sampling import has_hot_key
from casetrail.skew.tasks import in_bounded_tasks
from casetrail.skew.windows import latest, lag
from casetrail.sources.messages import extract_fields
from casetrail.sources.store import FOLDER_COLUMNS

# Maps each numeric column of a stored click to the string field it is parsed from.
# Time comes first because Spark sorts fastest when the leading key has high cardinality.
_NUMERIC_FIELDS = {
    "time": "epochtime",
    "origin": "pageid_origin",
    "target": "pageid_target",
    "customer": "userid",
}


def build_partition_quality_report(stored_clicks: DataFrame) -> DataFrame:
    """Count data quality issues in each hourly partition of stored clicks.

    `odd_true` counts flags that the ranking reads as true but the archive's count does not.
    `misfiled` counts clicks whose timestamp belongs to another partition.
    """

    def format_partition(parts: Iterable[Column | str]) -> Column:
        return concat_ws("/", *(coalesce(part, lit("none")) for part in parts))

    time = col("time")
    checks = {
        "bad_time": time.isNull(),
        "bad_user": isnull("customer"),
        "bad_origin": isnull("origin"),
        "bad_target": isnull("target"),
        "bad_flag": parse_flag("case_status").isNull(),
        "odd_true": is_true_text("case_status") & (col("case_status") != TRUE_TEXT),
    }
    expected_partition = format_partition(calendar_fields(time).values())
    in_wrong_partition = valid_time_or_null(time).isNotNull() & (
        expected_partition != col("folder")
    )

    def count_clicks_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        _flag_duplicates(
            stored_clicks.withColumn("folder", format_partition(FOLDER_COLUMNS))
        )
        .groupBy("folder")
        .agg(
            expr("sum(count) AS row_count"),
            *(
                count_clicks_where(condition).alias(column)
                for column, condition in checks.items()
            ),
            expr("sum(count) - count_if(is_first) AS repeats"),
            count_clicks_where(in_wrong_partition).alias("misfiled"),
        )
    )


def _encode_numeric_fields(clicks: DataFrame) -> DataFrame:
    """Losslessly encode the numeric fields of stored clicks as integers to reduce shuffle size.

    The raw string is kept as `odd_<column>` only if it doesn't round-trip, e.g. `007` or `12x`.
    """
    parsed = clicks.withColumns(
        {name: parse_integer(source) for name, source in _NUMERIC_FIELDS.items()}
    )
    noncanonical_cols = (
        expr(f"nullif({source}, string({name})) AS odd_{name}")
        for name, source in _NUMERIC_FIELDS.items()
    )
    return parsed.select(*_NUMERIC_FIELDS, "case_status", "folder", *noncanonical_cols)


def _flag_duplicates(clicks: DataFrame) -> DataFrame:
    """Apply `_encode_numeric_fields` and set `is_first` on one row per distinct click.

    Each output row represents `count` clicks. Integers compress so well that Spark would give a
    task too many rows, so tasks are sized explicitly. Clicks with a hot (folder, user) key are
    aggregated instead, which distributes the work across tasks.
    """
    is_hot = has_hot_key(clicks, ["folder", "userid"])
    regular_clicks = _encode_numeric_fields(clicks.where(~is_hot))
    hot_clicks = _encode_numeric_fields(clicks.where(is_hot))
    by_user = in_bounded_tasks(regular_clicks, "folder", "customer", "odd_customer")
    row_number = F.row_number().over(
        Window.partitionBy(*regular_clicks.columns).orderBy("time")
    )
    flagged = by_user.withColumns({"count": lit(1), "is_first": row_number == 1})
    hot_counts = (
        hot_clicks.groupBy(*hot_clicks.columns)
        .count()
        .withColumn("is_first", lit(True))
    )
    return flagged.unionByName(hot_counts)


def find_chain_breaks(clicks: DataFrame) -> DataFrame:
    """Return clicks whose origin differs from the previous click's target in the same case."""
    expected_origin = when(~is_resolving_click(), col("pageid_target")).alias("open_on")
    return (
        deduplicate_histories(clicks)
        .with_windows(before=lag(struct("epochtime", expected_origin)))
        .rows.where("before.open_on <> pageid_origin")
        .select(
            "event_id",
            "userid",
            "epochtime",
            "pageid_origin",
            col("before.open_on").alias("expected_origin"),
            elapsed_ms("before.epochtime", "epochtime").alias("gap_ms"),
        )
    )


def is_late() -> Column:
    """Return whether a click was received after the end of the hour starting at `hour_start`."""
    return expr(f"unix_millis(received_at) - {HOUR_MS} >= hour_start")


def compute_arrival_lags(messages: DataFrame) -> DataFrame:
    """Compute arrival lag percentiles and the number of late messages per event-time hour."""
    arrivals = (
        extract_fields(messages, "msg_value")
        .select(
            valid_time_or_null(parse_integer("epochtime")).alias("epochtime"),
            "received_at",
        )
        .where("epochtime IS NOT NULL")
        .withColumn("hour_start", period_start("epochtime", "hour"))
    )
    lags = arrivals.groupBy(
        "hour_start", expr("unix_millis(received_at) - epochtime AS lag_ms")
    )
    return compute_exact_percentiles(
        lags.agg(expr("count(*) AS count"), count_if(is_late()).alias("late")),
        ["hour_start"],
        "lag_ms",
        {"median_lag_ms": 50, "p99_lag_ms": 99, "max_lag_ms": 100},
        expr("sum(count) AS message_count"),
        expr("sum(late) AS late_count"),
    )


def count_truncated_paths(
    clicks: DataFrame, grains: Sequence[str] = ("hour", "day")
) -> DataFrame:
    """Count the paths started in each time slice that ranking the slice alone would truncate."""

    def with_piece_start(histories: OrderedGroups) -> OrderedGroups:
        numbered = number_pieces(histories, follows_cut=lag("case_status"))
        start_time = expr("if(coalesce(follows_cut, true), epochtime, NULL)")
        return numbered.with_windows(piece_start=latest(start_time))

    def count_truncated_clicks(grain: str) -> Column:
        return count_if(period_start("epochtime", grain) > col("piece_start"))

    def build_truncation_struct(grain: str) -> Column:
        return struct(
            lit(grain).alias("grain"),
            period_start("path_start", grain).alias("slice_start"),
            col(f"beyond_{grain}").alias("cut_off"),
        )

    aggregations = {
        f"beyond_{grain}": count_truncated_clicks(grain) for grain in grains
    }
    paths = build_ordered_paths(clicks, with_piece_start, **aggregations).rows
    return (
        paths.select(inline(array(*map(build_truncation_struct, grains))))
        .groupBy("grain", "slice_start")
        .agg(
            expr("count(*) AS paths_started"),
            expr("count_if(cut_off > 0) AS paths_cut"),
            expr("sum(cut_off) AS clicks_cut_off"),
        )
        .withColumn("cut_share", expr("paths_cut / paths_started"))
    )


def find_robots(
    clicks: DataFrame, per_minute_threshold: int = 30, total_threshold: int = 1000
) -> DataFrame:
    """Find likely crawlers and shared accounts by their clicks per clock minute or in total."""
    return (
        filter_valid_clicks(clicks)
        .groupBy("userid", period_start("epochtime", "minute"))
        .count()
        .groupBy("userid")
        .agg(expr("sum(count) AS click_count"), expr("max(count) AS busiest_minute"))
        .where(
            f"busiest_minute >= {per_minute_threshold} OR click_count >= {total_threshold}"
        )
    )
