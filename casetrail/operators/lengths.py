"""Path length metrics that measure how efficiently the site resolves cases.

Several analyses end with an unpartitioned window over one row per length. Its input is always
small: paths with N pages in total have fewer than sqrt(2N) distinct lengths.
"""

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    inline,
    least,
    lit,
    product,
    size,
    struct,
    xxhash64,
)

from casetrail.functions.clock import period_start
from casetrail.functions.sequences import path_text
from casetrail.operators.frequency import count_paths
from casetrail.sources.scratch import materialize

# Typical shares of paths with lengths 1 through 5.
LENGTH_SHARES = (0.30, 0.21, 0.15, 0.10, 0.07)
MIN_BUCKETS = 10

_PATH_FILTERS = {"all": "true", "resolved": "is_resolved", "open": "NOT is_resolved"}
_USER, _SEQUENCE, _OUTCOME = range(3)


def length_stats(paths: DataFrame) -> DataFrame:
    """Compute the mean, variance and range of path length for all, resolved and open paths."""

    def build_stats_sql(kind: str, length_expr: str) -> str:
        return f"""struct('{kind}' AS path_kind,
                          count({length_expr}) AS path_count,
                          avg({length_expr}) AS mean_length,
                          var_pop({length_expr}) AS population_variance,
                          var_samp({length_expr}) AS sample_variance,
                          min({length_expr}) AS min_length,
                          max({length_expr}) AS max_length)"""

    structs = [
        build_stats_sql(kind, f"if({predicate}, path_length, NULL)")
        for kind, predicate in _PATH_FILTERS.items()
    ]
    return paths.selectExpr(f"array({', '.join(structs)}) AS kinds").select(
        inline("kinds")
    )


def length_distribution(paths: DataFrame) -> DataFrame:
    """Count paths and distinct sequences (`path_id`) for each path length."""
    by_length = paths.groupBy("path_length", "path_id").count().groupBy("path_length")
    return by_length.agg(
        expr("sum(count) AS path_count"), expr("count(*) AS distinct_paths")
    ).selectExpr(
        "*",
        "path_count / sum(path_count) OVER () AS path_share",
        "sum(path_count) OVER (ORDER BY path_length) / sum(path_count) OVER () AS cumulative_share",
    )


def survival_curve(paths: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a case is still unresolved at each path length.

    Open paths are right-censored: they count as at risk only up to their observed length.
    """
    length_counts = paths.groupBy("path_length").agg(
        expr("sum(count(*)) OVER (ORDER BY path_length DESC) AS at_risk"),
        expr("count_if(is_resolved) AS resolved_count"),
        expr("count_if(NOT is_resolved) AS open_count"),
    )
    survival_probability = product(1 - col("hazard")).over(
        Window.orderBy("path_length")
    )
    return length_counts.withColumn(
        "hazard", expr("resolved_count / at_risk")
    ).withColumn("still_unsolved", survival_probability)


def efficiency_by_period(
    paths: DataFrame, grains: Sequence[str] = ("hour", "day", "week")
) -> DataFrame:
    """Compute volume, exact distinct counts, resolved share and length stats by path start period.

    Users, sequences and outcomes are each encoded as two numbers and counted in one narrow
    aggregation. Using several distinct counts in one aggregation would instead keep every measure
    for each user and sequence.
    """

    def build_period_struct(grain: str) -> Column:
        start = period_start("path_start", grain)
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    def build_sum_sql(value_expr: str) -> str:
        return f"sum(cast(if(kind = {_OUTCOME}, count, NULL) AS decimal(19)) * {value_expr})"

    unpivot_expr = f"""stack(3, {_USER}, bigint(userid), 0L,
                         {_SEQUENCE}, path_id[0], path_id[1],
                         {_OUTCOME}, bigint(path_length), bigint(is_resolved))
                AS (kind, value, detail)"""
    count = build_sum_sql("1")
    length_sum = build_sum_sql("value")
    sum_squares = build_sum_sql("value * value")
    return (
        paths.select("*", inline(array(*map(build_period_struct, grains))))
        .selectExpr("grain", "period_start", unpivot_expr)
        .groupBy("grain", "period_start", "kind", "value", "detail")
        .count()
        .groupBy("grain", "period_start")
        .agg(
            expr(f"bigint({count}) AS path_count"),
            expr(f"count(value) FILTER (WHERE kind = {_USER}) AS user_count"),
            expr(f"count(value) FILTER (WHERE kind = {_SEQUENCE}) AS distinct_paths"),
            expr(f"double({build_sum_sql('detail')}) / {count} AS resolved_share"),
            expr(f"double({length_sum}) / {count} AS mean_length"),
            expr(
                f"({count} * {sum_squares} - {length_sum} * {length_sum}) / pow({count}, 2) length_variance"
            ),
        )
    )


def find_long_path_users(paths: DataFrame, percentile: int = 99) -> DataFrame:
    """Return users with a path longer than `length_limit`, the given percentile of path lengths."""
    counts = materialize(paths.groupBy("userid", "path_length", "is_resolved").count())
    cumulative_counts = counts.groupBy("path_length").agg(
        expr("sum(sum(count)) OVER (ORDER BY path_length) AS position"),
        expr("sum(sum(count)) OVER () AS size"),
    )
    upper_tail = cumulative_counts.where(f"position * 100 >= size * {percentile}")
    length_limit = lit(upper_tail.agg(F.min("path_length")).first()[0]).cast("int")
    return (
        counts.withColumn("is_long", col("path_length") > length_limit)
        .groupBy("userid")
        .agg(
            expr("sum(count) AS path_count"),
            expr("sum(count) FILTER (WHERE is_long) AS long_paths"),
            expr("max(path_length) AS max_length"),
            expr("bool_or(is_long AND NOT is_resolved) AS still_open"),
        )
        .where("long_paths > 0")
        .withColumn("length_limit", length_limit)
    )


def bucket_ranges(
    num_buckets: int, shares: Sequence[float] = LENGTH_SHARES
) -> list[tuple[int, int]]:
    """Return an inclusive bucket range for each length in `shares`, plus one for longer paths."""
    num_buckets = max(num_buckets, MIN_BUCKETS)
    starts = [0]
    for share in shares:
        width = (Decimal(str(share)) * num_buckets).to_integral_value(ROUND_HALF_UP)
        starts.append(starts[-1] + max(int(width), 1))
    if starts[-1] >= num_buckets:
        raise ValueError(
            f"The shares leave none of {num_buckets} buckets for longer paths."
        )
    return [(start, end - 1) for start, end in zip(starts, [*starts[1:], num_buckets])]


def bucket_by_length(
    paths: DataFrame, num_buckets: int = 30, shares: Sequence[float] = LENGTH_SHARES
) -> DataFrame:
    """Hash distinct paths into buckets, allocating more buckets to common lengths.

    The output is sorted by bucket. Rows in a bucket are contiguous, but a large bucket can span
    several partitions.
    """
    lower_bounds, upper_bounds = zip(*bucket_ranges(num_buckets, shares))
    range_no = least(size("path"), lit(len(lower_bounds)))
    hashed = count_paths(paths).select(
        path_text().alias("path_text"),
        "path_count",
        element_at(lit(list(lower_bounds)), range_no).alias("bucket_low"),
        element_at(lit(list(upper_bounds)), range_no).alias("bucket_high"),
        xxhash64("path").alias("hash"),
    )
    bucket_no = expr("bucket_low + int(pmod(hash, bucket_high - bucket_low + 1))")
    return (
        hashed.withColumn("bucket_no", bucket_no)
        .orderBy("bucket_no", "hash")
        .drop("hash")
    )
