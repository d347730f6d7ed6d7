"""Parse click fields from raw producer strings and format them for output."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Accepted boolean strings. Matching ignores case and surrounding spaces.
TRUE_TEXTS = ("true", "t", "yes", "y", "1")
FALSE_TEXTS = ("false", "f", "no", "n", "0")

# Canonical strings written to messages and exports.
TRUE_TEXT = "True"
FALSE_TEXT = "False"
NULL_TEXT = "None"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?i)\A *(?:{pattern}) *\z")


def parse_integer(name: str) -> Column:
    """Parse ASCII digits with optional sign and surrounding spaces as bigint; null if invalid."""
    text = col(name)
    return when(_matches_pattern(text, "[+-]?[0-9]+"), text).try_cast("bigint")


def is_true_text(name: str) -> Column:
    """Return whether the column matches one of `TRUE_TEXTS`. The result is never null."""
    return _matches_pattern(col(name), "|".join(TRUE_TEXTS)).eqNullSafe(True)


def parse_flag(name: str) -> Column:
    """Parse a string flag as a boolean, returning null for unrecognized values."""
    is_false = _matches_pattern(col(name), "|".join(FALSE_TEXTS))
    return when(is_true_text(name), True).when(is_false, False)


def format_flag(name: str) -> Column:
    """Format a boolean as `True` or `False`, preserving nulls."""
    flag = col(name)
    return when(flag, TRUE_TEXT).when(~flag, FALSE_TEXT)
