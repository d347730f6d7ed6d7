"""Column expressions over page sequences. Each is at most O(n log n) for a path of n pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    concat,
    expr,
    lit,
    try_element_at,
)


def path_text(path: Column | str = "path") -> Column:
    """Format a path as a string such as `[4, 9]`."""
    pages = col(path) if isinstance(path, str) else path
    return concat(lit("["), array_join(pages.cast("array<string>"), ", "), lit("]"))


def first_page(path: str = "path") -> Column:
    """Return the first page, or null for an empty path."""
    return try_element_at(path, lit(1))


def last_page(path: str = "path") -> Column:
    """Return the last page, or null for an empty path."""
    return try_element_at(path, lit(-1))


def lag_array(array_col: str) -> Column:
    """Shift an array right by one position, padding with null and preserving its size."""
    return expr(f"slice(concat(array(NULL), {array_col}), 1, size({array_col}))")


def page_transitions(path: str = "path") -> Column:
    """Return consecutive (`from_page`, `to_page`) pairs. The last pair has a null `to_page`."""
    next_pages = expr(f"slice({path}, 2, size({path}))")
    return arrays_zip(col(path).alias("from_page"), next_pages.alias("to_page"))
