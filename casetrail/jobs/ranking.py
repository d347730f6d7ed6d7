"""Rank paths in time partitions of the master dataset and save each ranking as a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casetrail.operators.clicks import get_rejected_clicks, cast_clicks
from casetrail.operators.frequency import RANKING_SIZE, count_run_paths, rank_paths
from casetrail.sources import files
from casetrail.sources.ledger import publish_table
from casetrail.sources.runs import RunStore
from casetrail.sources.store import (
    ClickStore,
    folder_levels,
    folder_number,
    decode_folder_number,
)

# Backfill batch size. An interruption loses the work on at most this many runs.
RUNS_PER_PASS = {"year": 1, "month": 1, "day": 16, "hour": 16 * 24}


def open_runs(spark: SparkSession, output_dir: str) -> RunStore:
    """Open the store of runs that this module's jobs saved under `output_dir`."""
    return RunStore(spark, f"{output_dir}/results")


def rank_slice(
    store: ClickStore,
    partition: str,
    output_dir: str,
    limit: int = RANKING_SIZE,
    replace: bool = False,
    resolved_only: bool = False,
) -> DataFrame:
    """Rank the paths in one year, month, day or hour partition and return the saved run.

    The run is written to `<output_dir>/results/<partition>`, and clicks without a valid user or
    timestamp to `<output_dir>/rejects/<partition>`. Raises `FileExistsError` if the run exists,
    unless `replace` is set. `resolved_only` excludes open paths and the empty path.
    """
    runs = open_runs(store.spark, output_dir)
    raw_clicks = store.read(partition)
    if runs.holds(partition) and not replace:
        raise FileExistsError(f"The run {partition} exists already in {runs.root}.")
    publish_table(get_rejected_clicks(raw_clicks), f"{output_dir}/rejects/{partition}")
    counts = count_run_paths(cast_clicks(raw_clicks), resolved_only=resolved_only)
    runs.save(partition, rank_paths(counts, limit))
    return runs.read(partition)


def backfill(
    store: ClickStore,
    output_dir: str,
    grain: str = "day",
    limit: int = RANKING_SIZE,
    runs_per_pass: int | None = None,
    only: Sequence[str] | None = None,
) -> RunStore:
    """Save a run under `<output_dir>/results` for each partition at `grain`, or those in `only`.

    Partitions are ranked in batches, and their sizes are recorded in `<output_dir>/receipts` after
    each batch. A partition is skipped if its run exists and its size matches a receipt, so a rerun
    after an interruption or late clicks processes only pending partitions.
    """
    runs = open_runs(store.spark, output_dir)
    receipts_path = f"{output_dir}/receipts"
    # Capture sizes before reading the clicks so that files arriving in between are never missed.
    # There is one row per calendar period.
    candidates = store.folder_sizes(grain).withColumn("limit", lit(limit))
    candidates = (
        candidates if only is None else candidates.where(col("folder").isin(list(only)))
    )
    pending = (
        _find_pending_folders(candidates, runs, receipts_path)
        .toArrow()
        .sort_by("folder")
    )
    batch_size = runs_per_pass or RUNS_PER_PASS[grain]
    for batch in (
        pending.slice(start, batch_size) for start in range(0, len(pending), batch_size)
    ):
        run_ids = set(batch["folder"].to_pylist())
        rankings = _rank_each_folder(store.read_folders(run_ids, grain), grain, limit)
        runs.save_all(rankings, folder_levels(grain), run_ids)
        store.spark.createDataFrame(batch).coalesce(1).write.mode("append").parquet(
            receipts_path
        )
    return runs


def _rank_each_folder(raw_clicks: DataFrame, grain: str, limit: int) -> DataFrame:
    clicks = cast_clicks(raw_clicks).withColumn("period", folder_number(grain))
    rankings = rank_paths(count_run_paths(clicks, ["period"]), limit, ["period"])
    return rankings.withColumns(decode_folder_number("period", grain))


def _find_pending_folders(
    partitions: DataFrame, runs: RunStore, receipts_path: str
) -> DataFrame:
    if not files.exists(runs.spark, receipts_path):
        return partitions
    receipts = runs.spark.read.schema(partitions.schema).parquet(receipts_path)
    valid_receipts = receipts.where(col("folder").isin(runs.run_ids()))
    return partitions.join(valid_receipts, partitions.columns, "anti")
