"""Cast, validate and deduplicate raw clicks to build customer histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, when

from casetrail.functions.text import parse_flag, parse_integer
from casetrail.skew import sampling
from casetrail.skew.groups import OrderedGroups, build_ordered_groups
from casetrail.sources.tables import CLICK_FIELDS

# Break timestamp ties by arrival sequence number.
ARRIVAL_ORDER = ("epochtime", "event_id")

# Stored clicks have no sequence number: on ties, sort resolving clicks last, then by target page.
CONTENT_ORDER = ("epochtime", "case_status", "pageid_target")


def is_resolving_click() -> Column:
    """Return whether a typed click resolved its case, treating a null flag as false."""
    return expr("case_status <=> true")


def cast_clicks(raw_clicks: DataFrame) -> DataFrame:
    """Cast the five string fields to their types. Unparseable values become null."""
    integer_columns = {field: parse_integer(field) for field in CLICK_FIELDS[:-1]}
    return raw_clicks.withColumns(
        integer_columns | {"case_status": parse_flag("case_status")}
    )


def get_rejected_clicks(raw_clicks: DataFrame) -> DataFrame:
    """Return raw clicks that lack a valid user or timestamp, with a `reject_reason` added."""
    reason = when(parse_integer("userid").isNull(), "no_user").when(
        parse_integer("epochtime").isNull(), "no_time"
    )
    return raw_clicks.withColumn("reject_reason", reason).where(
        "reject_reason IS NOT NULL"
    )


def has_user_and_time() -> Column:
    """Return whether a typed click has a non-null user and timestamp."""
    return expr("userid IS NOT NULL AND epochtime IS NOT NULL")


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.where(has_user_and_time())


def deduplicate_histories(clicks: DataFrame) -> OrderedGroups:
    """Return each user's valid clicks in order, with duplicate deliveries removed."""
    return build_ordered_groups(
        filter_valid_clicks(clicks), ["userid"], ARRIVAL_ORDER, distinct=True
    )


def quantile_bounds(df: DataFrame, column: str, num_splits: int) -> list[int]:
    """Return ascending quantiles of an integer column that split the rows about evenly."""
    df = df if sampling.is_small(df) else sampling.bounded_sample(df, col(column))
    fractions = [i / num_splits for i in range(1, num_splits)]
    bounds = (
        df.agg(percentile_approx(column, fractions, 100)).first()[0]
        if fractions
        else []
    )
    return bounds or [0] * len(fractions)


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split rows into consecutive ranges of a non-null column. Each row falls in exactly one."""
    splits = []
    for bound in quantile_bounds(df, column, num_splits):
        splits.append(df.where(col(column) < bound))
        df = df.where(col(column) >= bound)
    return [*splits, df]
