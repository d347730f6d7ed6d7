"""Atomic commits of output folders, without renames or overwrites.

Output is written to a uniquely named folder and committed by creating an empty marker file with
the same name. This also works on object stores, and partial writes are never visible to readers.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casetrail.sources import files


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


class CommitLog:
    """Tracks the committed subfolders of `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def names(self) -> list[str]:
        return files.list_names(self._spark, f"{self._root}/_finished")

    def folder(self, name: str) -> str:
        return f"{self._root}/{name}"

    def finish(self, name: str) -> None:
        files.create_marker_file(self._spark, f"{self._root}/_finished/{name}")

    def withdraw_own(self, name: str) -> None:
        """Delete a folder that the caller wrote and committed in this run, and its marker."""
        files.remove_own(self._spark, f"{self._root}/_finished/{name}")
        files.remove_own(self._spark, self.folder(name))


class VersionedOutput:
    """An output fully replaced by each write. Old versions are not deleted automatically."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._ledger = CommitLog(spark, root)

    def current(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        names = self._ledger.names()
        return self._ledger.folder(names[-1]) if names else None

    def superseded(self) -> list[str]:
        """List the remaining folders of older versions, which readers no longer need."""
        folders = map(self._ledger.folder, self._ledger.names()[:-1])
        return [folder for folder in folders if files.exists(self._spark, folder)]

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a new folder, commit it as the current version and return it."""
        names = self._ledger.names()
        version = int(names[-1].split("-")[1]) + 1 if names else 1
        name = f"edition-{version:06d}-{unique_suffix()}"
        write_fn(self._ledger.folder(name))
        self._ledger.finish(name)
        return self._ledger.folder(name)


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Write `df` as a new Parquet version under `root` and read it back."""
    folder = VersionedOutput(df.sparkSession, root).publish(df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
