"""UTC bucketing of epoch milliseconds. Pure arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    dayofmonth,
    lit,
    lpad,
    month,
    pmod,
    try_add,
    try_subtract,
    when,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
PERIOD_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS, "week": WEEK_MS}

# Inactivity timeout: a longer gap between clicks ends the session.
IDLE_MS = 30 * MINUTE_MS

# Minimum and maximum bigint values, used as sentinels for unbounded time ranges.
EARLIEST_MS, LATEST_MS = -(2**63), 2**63 - 1

_END_OF_YEAR_9999_MS = 253_402_300_799_999
_MONDAY_TO_EPOCH_MS = 3 * DAY_MS


def floor_time(epoch_ms: Column | str, width_ms: int, shift_ms: int = 0) -> Column:
    """Floor a timestamp to a bucket of `width_ms`, with buckets aligned to `-shift_ms`."""
    offset = pmod(epoch_ms, lit(width_ms))
    if shift_ms:
        offset = (offset + shift_ms) % width_ms
    return try_subtract(epoch_ms, offset)


def period_start(epoch_ms: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the minute, hour, day or week. Weeks start on Monday."""
    return floor_time(
        epoch_ms, PERIOD_MS[grain], _MONDAY_TO_EPOCH_MS if grain == "week" else 0
    )


def elapsed_ms(start: str, end: str) -> Column:
    """Return the duration from `start` to a later `end`, capped at the maximum bigint."""
    return coalesce(try_subtract(end, start), when(col(end) > col(start), LATEST_MS))


def shift_time(epoch_ms: str, delta_ms: Column) -> Column:
    """Add a signed offset to a non-null timestamp, clamping to the bigint range."""
    return coalesce(
        try_add(epoch_ms, delta_ms),
        when(delta_ms > 0, LATEST_MS).otherwise(EARLIEST_MS),
    )


def valid_time_or_null(epoch_ms: Column) -> Column:
    """Return the timestamp if it falls within the years 1970 to 9999, otherwise null."""
    return when(epoch_ms.between(0, _END_OF_YEAR_9999_MS), epoch_ms)


def calendar_fields(epoch_ms: Column) -> dict[str, Column]:
    """Return year, month, day and hour as zero-padded strings, or nulls for an invalid time."""
    hours = call_function("div", valid_time_or_null(epoch_ms), lit(HOUR_MS))
    date = date_from_unix_date((hours / 24).cast("int"))
    fields_to_pad = {"month": month(date), "day": dayofmonth(date), "hour": hours % 24}
    return {
        "year": year(date).cast("string"),
        **{
            name: lpad(value.cast("string"), 2, "0")
            for name, value in fields_to_pad.items()
        },
    }
