import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from casetrail.skew.sampling import SEGMENT_ROWS_SETTING
from casetrail.sources.scratch import ScratchTable
from tests.awkward_tables import generate_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR on which the ready-made queries are checked",
    )
    parser.addoption(
        "--segment-rows",
        help="treat keys with more rows than this as hot in every test",
    )
    parser.addoption(
        "--awkward-seed", type=int, default=0, help="draw other awkward tables"
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Planning and codegen dominate runtime on small tables. These three settings speed them up.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A zone with daylight saving and a half-hour offset exposes any reliance on UTC sessions.
        .config("spark.sql.session.timeZone", "America/St_Johns")
    )
    if request.config.getoption("--segment-rows"):
        builder = builder.config(
            SEGMENT_ROWS_SETTING, request.config.getoption("--segment-rows")
        )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture(scope="session")
def awkward_dir(spark, request, tmp_path_factory) -> str:
    tables = generate_edge_case_tables(request.config.getoption("--awkward-seed"))
    return write_tables(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_segments(configure):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    configure(SEGMENT_ROWS_SETTING, 16)


@pytest.fixture(params=["shared", "awkward"])
def any_dir(request) -> str:
    """Run the test on the unmodified shared tables and on the edge-case tables with hot keys."""
    if request.param == "shared":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("tiny_segments")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def scratch_rows(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table written during the test."""
    counts, original_init = [], ScratchTable.__init__

    def write_and_count(table, rows, **metrics) -> None:
        original_init(table, rows, **metrics)
        counts.append(table.rows.count())

    monkeypatch.setattr(ScratchTable, "__init__", write_and_count)
    return counts
