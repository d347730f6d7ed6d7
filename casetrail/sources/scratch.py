"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table there truncates lineage and survives executor loss. Unlike a cached
DataFrame, the table is compressed, supports column pruning and has accurate size statistics.
"""

import atexit
import contextlib
import functools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from casetrail.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# No _SUCCESS marker is needed: a table is only read by the process that successfully wrote it.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_owned_folders: dict[str, str] = {}
_owned_folders_lock = threading.Lock()
_tables_in_scope: ContextVar[list["ScratchTable"]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_folder = tempfile.mkdtemp(prefix="casetrail-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when this Python process exits."""
    with _owned_folders_lock:
        shared_folder = get_shared_folder(spark).rstrip("/")
        if shared_folder not in _owned_folders:
            _owned_folders[shared_folder] = (
                f"{shared_folder}/casetrail-{uuid.uuid4().hex}"
            )
            files.make_folder(spark, _owned_folders[shared_folder])
            atexit.register(_clean_up, spark, _owned_folders[shared_folder])
    return f"{_owned_folders[shared_folder]}/{prefix}-{uuid.uuid4().hex[:12]}"


def _clean_up(spark: SparkSession, folder: str) -> None:
    with contextlib.suppress(Py4JError, OSError):  # The JVM may have already shut down.
        files.remove_own(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch table so it can be reused without recomputation."""
    return ScratchTable(rows).rows


@contextlib.contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created in this scope on exit.

    Yields a function like `materialize` for results that must outlive the scope.
    """
    outer_tables = _tables_in_scope.get([])
    local_tables = []

    def materialize_result(rows: DataFrame) -> DataFrame:
        table = ScratchTable(rows)
        local_tables.remove(table)
        outer_tables.append(table)
        return table.rows

    token = _tables_in_scope.set(local_tables)
    try:
        yield materialize_result
    finally:
        _tables_in_scope.reset(token)
        for table in local_tables:
            table.discard()


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `operator` to delete its scratch tables on return, except those its result reads."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_tables = _tables_in_scope.get([])
        with scratch_scope():
            result_df = operator(*args, **kwargs)
            local_tables = _tables_in_scope.get()
            input_names = {file.split("/")[-2] for file in result_df.inputFiles()}
            outer_tables.extend(
                table for table in local_tables if table.name in input_names
            )
            local_tables[:] = [
                table for table in local_tables if table.name not in input_names
            ]
        return result_df

    return wrapper


class ScratchTable:
    """A DataFrame materialized as Parquet, with aggregate metrics observed during the write."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, "table")
        self.name = self._folder.rpartition("/")[2]
        _tables_in_scope.get([]).append(self)
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        rows.write.options(**_WRITE_OPTIONS).parquet(self._folder)
        self.measured = observation.get if metrics else {}
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the table's files early to free space. It cannot be read afterwards."""
        files.remove_own(self._spark, self._folder)
