"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from casetrail.operators.steps import build_path_steps
from casetrail.plans.catalog import expand_sql_fragments
from casetrail.sources.ledger import CommitLog
from casetrail.sources.store import add_folder_columns
from casetrail.sources.tables import (
    CLICK_FIELDS,
    TABLE_SCHEMAS,
    TEXT_CLICK_SCHEMA,
    table_path,
)

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def click_log(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a click log from `(epochtime, userid, origin, target, flag)` rows in arrival order."""
    rows_with_ids = [(event_id, *row) for event_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, TABLE_SCHEMAS["click_log"])


def make_clicks_from_histories(spark: SparkSession, *histories: str) -> DataFrame:
    """Build a click log with one user per history string, such as `4 9! _ 2?`.

    `!` marks a resolving click, `?` a null flag and `_` a null page.
    """
    rows = []
    for userid, history in enumerate(histories, start=1):
        origin = None
        for second, click in enumerate(history.split()):
            page = None if click.startswith("_") else int(click.rstrip("!?"))
            flag = {"!": True, "?": None}.get(click[-1], False)
            rows.append((1000 * second, userid, origin, page, flag))
            origin = page
    return click_log(spark, rows)


def make_paths(spark: SparkSession, sequences: Iterable[Sequence[int]]) -> DataFrame:
    """Build resolved paths, one per user."""
    rows = [
        (userid, list(path), len(path), True) for userid, path in enumerate(sequences)
    ]
    schema = "userid bigint, path array<bigint>, path_length int, is_resolved boolean"
    endpoint_exprs = (
        "get(path, 0) AS first_page",
        "get(path, path_length - 1) AS last_page",
    )
    return spark.createDataFrame(rows, schema).selectExpr("*", *endpoint_exprs)


def make_steps(spark: SparkSession, sequences: Iterable[Sequence[int]]) -> DataFrame:
    """Build path steps, including positions, for one open path per user."""
    histories = (" ".join(map(str, pages)) for pages in sequences)
    return build_path_steps(
        make_clicks_from_histories(spark, *histories), with_positions=True
    )


def make_stored_clicks(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build string-typed clicks with partition columns derived from their event time."""
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    return add_folder_columns(spark.createDataFrame(string_rows, TEXT_CLICK_SCHEMA))


@contextmanager
def interrupted(reported_as: type[Exception] = InterruptedError) -> Iterator[None]:
    """Simulate a job failure after all output is written but before it is committed."""
    with patch.object(CommitLog, "finish", side_effect=InterruptedError), pytest.raises(
        reported_as
    ):
        yield


def make_message_json(*values) -> str:
    return json.dumps(dict(zip(CLICK_FIELDS, map(str, values))))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in [*TABLE_SCHEMAS, "events"]:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(expand_sql_fragments(sql)).fetchall()


def collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows and sort by non-float values, so rounding errors cannot affect the order."""
    collected = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        collected, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_dtypes = list(
        zip(expected.columns, (_to_spark_type(str(dtype)) for dtype in expected.types))
    )
    assert result.dtypes == expected_dtypes, f"{result.dtypes} is not {expected_dtypes}"
    assert_same_rows(result, expected.fetchall())


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TYPES.get(duckdb_type, duckdb_type.lower())
