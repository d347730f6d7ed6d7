"""Ranking storage. Each run is saved in `<root>/<run id>` as JSON Lines with `value` and `count`.

The run ID is the store folder being ranked, so daily runs may be nested under a monthly run. Each
run is written atomically as a single file. Readers load all of a run's JSON files, except those
that a manifest marks as replaced by a later save.
"""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, regexp_extract, row_number

from casetrail.sources import files
from casetrail.sources.rewrites import RewriteLog, folder_of, relative_file_path

RUN_SCHEMA = "value array<bigint>, count bigint"

_JSON_FILES = "*.json"
_RUN_ID = re.compile(r"\w[\w=.-]*(/\w[\w=.-]*)*", re.ASCII)


class UnknownRunError(LookupError):
    """Raised when no saved run has the requested ID."""


class RunStore:
    """Stores runs under `root`. Rankings have the columns `rank_no`, `path` and `path_count`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._rewrites = RewriteLog(spark, root)

    def holds(self, run_id: str) -> bool:
        return files.matches_any(self.spark, f"{self._folder(run_id)}/{_JSON_FILES}")

    def run_ids(self) -> set[str]:
        """Return the IDs of runs that have a data file, without opening the files."""
        return set(map(folder_of, self._json_files()))

    def save(self, run_id: str, ranking: DataFrame) -> None:
        # Spark doesn't list empty files, so write a zero-count placeholder for an empty ranking.
        placeholder_df = self.spark.sql(
            "SELECT 0 AS rank_no, array() AS path, 0 AS path_count"
        )
        padded_df = ranking.unionByName(placeholder_df).selectExpr(
            "*", "count(*) OVER () AS lines"
        )
        writer = self._writer(padded_df.where("path_count > 0 OR lines = 1"))
        relative_path = self._folder(run_id).removeprefix(self.root)
        self._publish([run_id], lambda root: writer.json(root + relative_path))

    def save_all(
        self, rankings_df: DataFrame, partition_cols: Sequence[str], run_ids: set[str]
    ) -> None:
        """Save multiple runs in one write. `partition_cols` identify each row's run."""
        # Runs are small but each needs its own file, so balance tasks by run count, not data size.
        partitioned_df = rankings_df.repartition(
            self.spark.sparkContext.defaultParallelism, *partition_cols
        )
        self._publish(
            run_ids,
            self._writer(partitioned_df, *partition_cols)
            .partitionBy(*partition_cols)
            .json,
        )

    def _publish(
        self, run_ids: Collection[str], write_fn: Callable[[str], None]
    ) -> None:
        self._rewrites.resume()
        if existing_files := [
            name for name in self._json_files() if folder_of(name) in run_ids
        ]:
            self._rewrites.replace(existing_files, write_fn)
        else:
            write_fn(self.root)

    def _json_files(self) -> list[str]:
        return [
            name for name in self._rewrites.current_files() if name.endswith(".json")
        ]

    def read(self, run_id: str) -> DataFrame:
        if not self.holds(run_id):
            raise UnknownRunError(f"There is no run {run_id!r} in {self.root}.")
        raw_df = self.spark.read.schema(RUN_SCHEMA).json(
            f"{self._folder(run_id)}/{_JSON_FILES}"
        )
        return self._ranked(raw_df).select("rank_no", "path", "path_count")

    def read_all(self) -> DataFrame:
        """Read the rankings of all runs, with a `run_id` column."""
        paths = [self.root] if files.exists(self.spark, self.root) else []
        reader = self.spark.read.schema(RUN_SCHEMA)
        raw_df = reader.json(
            paths, recursiveFileLookup=True, pathGlobFilter=_JSON_FILES
        )
        return self._ranked(raw_df)

    def summary(self) -> DataFrame:
        """Return one row per non-empty run, with its number of paths and their total count."""
        aggregates = expr("count(*) AS ranked_paths"), expr(
            "sum(path_count) AS total_count"
        )
        return self.read_all().groupBy("run_id").agg(*aggregates)

    def _folder(self, run_id: str) -> str:
        if not _RUN_ID.fullmatch(run_id):
            raise UnknownRunError(f"{run_id!r} is not the id of a run.")
        return f"{self.root}/{run_id}"

    @staticmethod
    def _writer(ranking: DataFrame, *partition_cols: str) -> DataFrameWriter:
        output_df = ranking.sortWithinPartitions(*partition_cols, "rank_no").selectExpr(
            *partition_cols, "path AS value", "path_count AS count"
        )
        return output_df.write.mode("append").options(
            maxRecordsPerFile=0, compression="none"
        )

    def _ranked(self, raw_df: DataFrame) -> DataFrame:
        """Rank paths within each run. Saved runs are limited in size, so the window is bounded."""
        paths_df = self._rewrites.current(raw_df).select(
            regexp_extract(relative_file_path(self.spark, self.root), "(.+)/", 1).alias(
                "run_id"
            ),
            col("value").alias("path"),
            col("count").alias("path_count"),
        )
        run_window = Window.partitionBy("run_id").orderBy(desc("path_count"), "path")
        return paths_df.where(
            "run_id <> '' AND path IS NOT NULL AND path_count > 0"
        ).select(
            "run_id",
            row_number().over(run_window).alias("rank_no"),
            "path",
            "path_count",
        )
