"""Test that each query returns its documented columns and matches its SQL definition."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from casetrail.operators.paths import order_histories
from casetrail.plans.catalog import all_queries, sql_definitions
from casetrail.skew.sampling import SEGMENT_ROWS_SETTING
from casetrail.sources.tables import read_table
from tests.awkward_tables import SHARED_ACCOUNT, generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, collect_sorted_rows

QUERIES = all_queries()
DEFINITIONS = sql_definitions()

# One query per strategy for splitting click histories.
PATH_SPLITTING_QUERIES = [
    "resolve_paths",
    "idle_timeout_cases",
    "turnaround_paths",
    "page_scorecard",
    "step_flows",
    "repeat_contacts",
    "slice_boundary_loss",
    "incremental_path_counts",
    "path_length_distribution",
    "frequent_subpaths",
]
CASES = [
    *(("shared", name) for name in DEFINITIONS),
    *(("awkward", name) for name in DEFINITIONS),
    *(("resolving", name) for name in PATH_SPLITTING_QUERIES),
    *(("empty", name) for name in QUERIES),
]


@pytest.fixture(scope="module")
def inputs(
    spark, data_dir, awkward_dir, empty_dir, tmp_path_factory
) -> dict[str, tuple]:
    """Map each test dataset to its Spark session and data directory."""

    def create_session(segment_rows: int) -> SparkSession:
        session = spark.newSession()
        session.conf.set(SEGMENT_ROWS_SETTING, segment_rows)
        return session

    clicks = [
        click
        for click in generate_edge_case_tables()["click_log"]
        if click[2] in (SHARED_ACCOUNT, 1)
    ]
    resolving_dir = write_tables(
        tmp_path_factory.mktemp("resolving"), {"click_log": clicks}
    )
    return {
        "shared": (spark, data_dir),
        "awkward": (create_session(16), awkward_dir),
        "resolving": (create_session(32), resolving_dir),
        "empty": (spark.newSession(), empty_dir),
    }


def check(name: str, spark: SparkSession, folder: str) -> list[str]:
    """Assert that a query produces the expected rows and return its column names."""
    result_df = QUERIES[name](spark, folder)
    if name in DEFINITIONS:
        assert_matches_sql(result_df, folder, DEFINITIONS[name])
    else:
        assert collect_sorted_rows(result_df) == (
            [("all", 0, 0, 0)] if name == "approx_distinct_paths" else []
        )
    return result_df.columns


@pytest.fixture(scope="module")
def outcomes(request, inputs) -> dict[tuple, Future]:
    """Run the selected cases concurrently, since single-threaded planning dominates small queries."""
    selected_params = [
        item.callspec.params for item in request.session.items if item.obj is test_query
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        return {
            (tables, name): pool.submit(check, name, *inputs[tables])
            for tables, name in cases
        }


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(outcomes, tables, name):
    outcomes[tables, name].result()


def test_documented_columns_match_query_output(outcomes):
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    for (_, name), future in outcomes.items():
        documented_columns = re.search(
            rf"### {name}\n[^#]*- Columns:([^#]*)", query_docs
        )[1]
        assert re.findall(r"\w+", documented_columns) == future.result()


@pytest.mark.parametrize(
    ("tables", "at_resolutions"), [("resolving", True), ("awkward", False)]
)
def test_datasets_cover_both_segmentation_strategies(inputs, tables, at_resolutions):
    histories = order_histories(read_table(*inputs[tables], "click_log"))
    assert histories.hot_hashes and histories.cut_at_boundaries == at_resolutions
