"""Parquet state tables that an incremental job updates batch by batch.

Each batch writes only its own rows and commits all of its tables atomically. Reads combine the rows
of all batches with the table's `merge` function. To limit the number of folders, a batch
periodically compacts recent batches into its own output. Tables used for lookups are partitioned
so that a batch reads only the partitions it needs.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, struct

from casetrail.functions.clock import EARLIEST_MS, HOUR_MS
from casetrail.sources import files
from casetrail.sources.ledger import CommitLog, unique_suffix
from casetrail.sources.scratch import scratch_scope

MergeFunction = Callable[[DataFrame], DataFrame]
Selection = Callable[[DataFrame], DataFrame]

# Eight folders compact into one at the next level, so a row is rewritten at most four times.
_COMPACTION_FAN_IN = 8
_MAX_COMPACTION_LEVEL = 4

# These cap the number of partitions per table. Hours 512 days apart map to the same partition.
_KEY_BUCKETS, _HOUR_PARTS = 16, 512 * 24


@dataclass(frozen=True)
class TableSpec:
    """A state table's schema and write mode: append, merge by key, or overwrite.

    `part` is the partition expression, from `partition_by_key` or `partition_by_hour`.
    """

    schema: str
    merge: MergeFunction | None = None
    replaced_by_each_write: bool = False
    part: str | None = None


def partition_by_key(key: str) -> str:
    return f"pmod(xxhash64({key}), {_KEY_BUCKETS})"


def partition_by_hour(epoch_ms: str) -> str:
    return f"pmod({epoch_ms} DIV {HOUR_MS}, {_HOUR_PARTS})"


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(*sums)

    return merge


def keep_latest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest `batch_no` for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in rows.columns if name not in keys))
        latest_df = rows.groupBy(*keys).agg(max_by(values, "batch_no").alias("newest"))
        return latest_df.select(*keys, "newest.*")

    return merge


class _Folder(NamedTuple):
    """A folder holding batches `first` through `last`. All fields are encoded in its name."""

    last: int
    first: int
    level: int
    mark: int
    suffix: str

    @property
    def name(self) -> str:
        return f"{self.last:012d}_{self.first}_{self.level}_{self.mark}_{self.suffix}"

    @classmethod
    def named(cls, name: str) -> "_Folder":
        *numeric_fields, suffix = name.split("_")
        return cls(*map(int, numeric_fields), suffix)


class Snapshot:
    """A view of the state tables as of a given batch."""

    def __init__(self, state: "SavedState", folders: Sequence[_Folder]):
        self._state = state
        self.folders = list(folders)
        self.batch_no = folders[-1].last if folders else -1
        self.mark = folders[-1].mark if folders else EARLIEST_MS

    @property
    def is_empty(self) -> bool:
        """Whether this is the state before the first batch."""
        return not self.folders

    def read(
        self,
        name: str,
        key_filter: Selection | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to the partitions that the rows of `near` map to.

        `key_filter` runs before the merge to avoid merging unneeded keys. It must keep or drop
        all rows of a key together.
        """
        spec = self._state.tables[name]
        folders = self.folders[-1:] if spec.replaced_by_each_write else self.folders
        partitions = None
        if folders and near is not None:
            partitions = [
                value for (value,) in near.selectExpr(spec.part).distinct().collect()
            ]
        df = self._state.scan(name, folders, partitions)
        df = key_filter(df) if key_filter else df
        return spec.merge(df) if spec.merge and len(folders) > 1 else df

    def look_up(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a partitioned table, semi-joined to `keys` on all of the columns in `keys`."""
        return self.read(
            name, lambda rows: rows.join(keys.distinct(), keys.columns, "semi"), keys
        )


class Batch:
    """An uncommitted batch. `before` is the snapshot that it builds on."""

    def __init__(self, state: "SavedState", before: Snapshot, batch_no: int, mark: int):
        self._state = state
        self.before = before
        self.batch_no = batch_no
        self.mark = mark
        self.unwritten = set(state.tables)

        retained, level = before.folders, 0
        while (
            level < _MAX_COMPACTION_LEVEL
            and [f.level for f in retained].count(level) == _COMPACTION_FAN_IN - 1
        ):
            retained, level = retained[: 1 - _COMPACTION_FAN_IN], level + 1
        self.folded = before.folders[len(retained) :]
        first_batch_no = self.folded[0].first if self.folded else batch_no
        self.folder = _Folder(batch_no, first_batch_no, level, mark, unique_suffix())
        self.after = Snapshot(state, [*retained, self.folder])

    def write(
        self, name: str, rows: DataFrame, still_needed: Column | None = None
    ) -> None:
        """Write `rows` to a table, making them readable through the `after` snapshot.

        Existing rows that fail the `still_needed` predicate may be dropped during compaction.
        """
        spec = self._state.tables[name]
        existing_df = self._state.scan(
            name, [] if spec.replaced_by_each_write else self.folded
        )
        existing_df = (
            existing_df if still_needed is None else existing_df.where(still_needed)
        )
        batch_df = rows.withColumn("batch_no", lit(self.batch_no))
        rows = existing_df.unionByName(batch_df.select(existing_df.columns))
        rows = spec.merge(rows) if spec.merge else rows
        if spec.part:
            rows = rows.withColumn("part", expr(spec.part)).hint("rebalance", "part")
        rows.write.parquet(
            self._state.path(name, self.folder), partitionBy=spec.part and "part"
        )
        self.unwritten.remove(name)


class SavedState:
    """A single-writer store of named state tables under `root`.

    Each batch records a watermark, `mark`: the time up to which input has been processed.
    """

    def __init__(self, spark: SparkSession, root: str, **tables: TableSpec):
        self.spark, self.tables = spark, tables
        self._ledger = CommitLog(spark, root)
        self._written: set[_Folder] = set()
        self._outdated: list[_Folder] = []

    def latest(self) -> Snapshot:
        folders: list[_Folder] = []
        for folder in map(_Folder.named, reversed(self._ledger.names())):
            if not folders or folder.last < folders[-1].first:
                folders.append(folder)
        return Snapshot(self, folders[::-1])

    @contextmanager
    def batch(self, before: Snapshot, batch_no: int, mark: int = 0) -> Iterator[Batch]:
        """Open the batch that follows `before` and commit it only if the block exits normally."""
        if batch_no <= before.batch_no:
            raise ValueError(
                f"Batch {batch_no} does not follow batch {before.batch_no}."
            )
        batch = Batch(self, before, batch_no, mark)
        with scratch_scope():
            yield batch
        for name in sorted(batch.unwritten):
            if self.tables[name].replaced_by_each_write and not before.is_empty:
                batch.write(name, before.read(name))
            elif batch.folded:
                batch.write(name, self.scan(name, []))
            else:
                files.make_folder(self.spark, self.path(name, batch.folder))
        self._ledger.finish(batch.folder.name)
        self._written.add(batch.folder)
        if batch.folded:
            self._tidy_up(batch.folded)

    def path(self, name: str, folder: _Folder) -> str:
        return f"{self._ledger.folder(folder.name)}/{name}"

    def scan(
        self,
        name: str,
        folders: Sequence[_Folder],
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        paths = [self.path(name, folder) for folder in folders]
        if partitions is not None:
            patterns = [
                f"{path}/part={{{','.join(map(str, partitions))}}}" for path in paths
            ]
            paths = [
                pattern
                for pattern in patterns
                if files.matches_any(self.spark, pattern)
            ]
        reader = self.spark.read.schema(self.tables[name].schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _tidy_up(self, compacted_folders: Sequence[_Folder]) -> None:
        """Delete this run's compacted folders one compaction later, once their readers are done."""
        for folder in self._outdated:
            self._ledger.withdraw_own(folder.name)
            self._written.remove(folder)
        self._outdated = [
            folder for folder in compacted_folders if folder in self._written
        ]
