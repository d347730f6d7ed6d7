"""Top-N, row numbers, exact percentiles and as-of joins that stay parallel on large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number

from casetrail.skew.groups import build_ordered_groups
from casetrail.skew.windows import latest, running_sum, group_sum

_PREFILTER_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_PREFILTER_BUCKETS = 1024


def get_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top `limit` rows by `order_by`, overall or per group, with a 1-based `rank_no`.

    Up to its window group limit threshold, Spark prunes each group within every task before the
    shuffle. For larger limits, groups are first pruned per salt bucket.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank_no", rank).where(col("rank_no") <= limit)

    if not keys:
        return rank_and_limit(df.orderBy(*order_by).limit(limit))
    if limit > int(df.sparkSession.conf.get(_PREFILTER_SETTING)):
        df = rank_and_limit(
            df, *keys, pmod(F.hash(*df.columns), lit(_PREFILTER_BUCKETS))
        )
    return rank_and_limit(df, *keys)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in ascending `order_by` order, for input of any size."""
    groups = build_ordered_groups(
        df.withColumn("everything", lit(0)), ["everything"], order_by
    )
    return groups.numbered(output_col).rows.select(*df.columns, output_col)


def compute_exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
    *aggs: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles per key: rank ceil(n * percent / 100) of n ascending values.

    `value_counts` has one row per key and value with its `count`. `percentiles` maps output column
    names to percentiles; `aggs` are additional aggregates over `value_counts`.
    """
    groups = build_ordered_groups(value_counts, keys, [value_col], costly=True)
    cumulative = groups.with_windows(
        position=running_sum("count"), size=group_sum("count")
    ).rows
    percentile_cols = [
        expr(
            f"min({value_col}) FILTER (WHERE position * 100 >= size * {percent})"
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*aggs, *percentile_cols)


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, tiebreaker: str
) -> DataFrame:
    """Join each event to the `version` of its key that was in effect at its `epochtime`.

    `versions` has the join key, `epochtime`, `tiebreaker` and a non-null `version`. Each event gets
    the latest version at or before its timestamp, with ties resolved by the highest `tiebreaker`. A
    version with a null timestamp is effective from the start. Both sides are unioned and sorted
    once, which avoids join fan-out for keys with many events and many versions.
    """
    combined = events.withColumn("is_event", lit(True)).unionByName(
        versions.select(
            key, "epochtime", tiebreaker, "version", lit(False).alias("is_event")
        ),
        allowMissingColumns=True,
    )
    timeline = build_ordered_groups(
        combined, [key], ["epochtime", "is_event", tiebreaker]
    )
    matched = timeline.with_windows(in_force=latest("version")).rows.where("is_event")
    return matched.select(*events.columns, col("in_force").alias("version"))
