"""Registry of the predefined queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from casetrail.operators.frequency import PATHS_VIEW
from casetrail.plans import estimates, graph, pages, paths, runs, storage, streams
from casetrail.plans.inputs import load_paths
from casetrail.sources import files
from casetrail.sources.tables import TABLE_SCHEMAS, read_table, table_path

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__package__) / "sql"
_SQL_FRAGMENT_PATTERN = re.compile(r"\{(\w+)\}")


def all_queries() -> dict[str, Query]:
    """Return every public function of the query modules, keyed by name."""
    return {
        name: function
        for module in (storage, runs, paths, pages, graph, estimates, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register temporary views for the tables in `data_dir` and for the click log's paths."""
    existing_tables = [
        name
        for name in TABLE_SCHEMAS
        if files.exists(spark, table_path(data_dir, name))
    ]
    for name in existing_tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    if "click_log" in existing_tables:
        load_paths(spark, data_dir).createOrReplaceTempView(PATHS_VIEW)


def sql_definitions() -> dict[str, str]:
    """Return reference DuckDB SQL over the input tables for each query SQL can express exactly.

    The SQL is written for clarity, not for scale, and the tests compare each query against it. In
    a file, `{name}` is a placeholder for the common table expressions in `shared/<name>.sql`.
    """
    return {
        file.name.removesuffix(".sql"): expand_sql_fragments(file.read_text())
        for file in sorted(_SQL_FOLDER.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def expand_sql_fragments(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return expand_sql_fragments(
            (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text()
        )

    return _SQL_FRAGMENT_PATTERN.sub(load_fragment, sql.strip())
