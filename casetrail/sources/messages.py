"""Encode and decode click messages: JSON objects with five string fields, keyed by user."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    explode_outer,
    from_json,
    get,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from casetrail.functions.text import NULL_TEXT, format_flag, is_true_text, parse_integer
from casetrail.sources.tables import CLICK_FIELDS, TABLE_SCHEMAS, TEXT_CLICK_SCHEMA

DECODED_SCHEMA = f"{TABLE_SCHEMAS['click_log']}, received_at timestamp"

# Matches the exact format produced by `encode_messages`.
_CANONICAL_FIELDS_PATTERN = ", ".join(rf'"{field}": "\w*+"' for field in CLICK_FIELDS)
_CANONICAL_MESSAGE_PATTERN = rf"\A\{{{_CANONICAL_FIELDS_PATTERN}\}}\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def cast_fields_to_string() -> dict[str, Column]:
    """Return expressions that cast each click field to a string, preserving nulls."""
    columns = {field: F.col(field).cast("string") for field in CLICK_FIELDS}
    return columns | {"case_status": format_flag("case_status")}


def encode_messages(clicks_df: DataFrame) -> DataFrame:
    """Serialize typed clicks to `msg_key` and `msg_value`, encoding nulls as the string `None`."""
    columns = {
        field: coalesce(col, lit(NULL_TEXT))
        for field, col in cast_fields_to_string().items()
    }
    json_fields = [
        concat(lit(f'"{field}": "'), col, lit('"')) for field, col in columns.items()
    ]
    payload = concat(lit("{"), concat_ws(", ", *json_fields), lit("}"))
    return clicks_df.select(
        columns["userid"].alias("msg_key"), payload.alias("msg_value")
    )


def extract_fields(df: DataFrame, json_column: str) -> DataFrame:
    """Add `is_object` and the five click fields as raw strings, without dropping any rows.

    If the payload is not exactly one complete JSON object, `is_object` is false and the fields
    are null. Supports streaming DataFrames.
    """
    payload = F.col(json_column)
    fields = when(
        payload.rlike(_CANONICAL_MESSAGE_PATTERN), _split_canonical_fields(payload)
    ).otherwise(_parse_json_fields(payload))
    # Filters on an exploded column are not pushed down, so they don't re-parse the payload.
    parsed_df = df.select("*", explode_outer(array(fields)).alias("members"))
    return parsed_df.selectExpr(
        *df.columns, "members IS NOT NULL AS is_object", "members.*"
    )


def _split_canonical_fields(payload: Column) -> Column:
    """Extract a canonical message's fields by splitting on quotes, far cheaper than parsing."""

    def to_struct(parts: Column) -> Column:
        return struct(
            *(parts[4 * i + 3].alias(field) for i, field in enumerate(CLICK_FIELDS))
        )

    return _evaluate_once(split(payload, '"'), to_struct)


def _parse_json_fields(payload: Column) -> Column:
    """Parse the click fields, or return null unless `payload` is exactly one complete JSON object.

    Spark's parser ignores trailing content. To detect it, the payload is wrapped in an array and
    followed by a sentinel: its own hash, which it cannot contain. If the sentinel is parsed as the
    second element, there was no trailing content.
    """
    sentinel = xxhash64(payload).cast("string")
    json_array = concat(lit("["), payload, lit(',{"userid":"'), sentinel, lit('"}]'))
    parsed = from_json(
        json_array, f"array<struct<{TEXT_CLICK_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )
    return _evaluate_once(
        parsed, lambda arr: when(get(arr, 1)["userid"] == sentinel, arr[0])
    )


def _evaluate_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive column once for an expression that references it multiple times."""
    return transform(array(value), expression)[0]


def decode_clicks(messages_df: DataFrame) -> DataFrame:
    """Deserialize messages to typed clicks, dropping those without a valid user ID and timestamp.

    The offset becomes `event_id`, and `received_at` is preserved. `case_status` is false unless it
    parses as true. Supports streaming DataFrames.
    """
    clicks_df = extract_fields(messages_df, "msg_value").select(
        F.col("msg_offset").alias("event_id"),
        *(parse_integer(field).alias(field) for field in CLICK_FIELDS[:-1]),
        is_true_text("case_status").alias("case_status"),
        "received_at",
    )
    return clicks_df.where("userid IS NOT NULL AND epochtime IS NOT NULL")
