"""Maintenance jobs for the master dataset: validation, compaction and customer data erasure."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casetrail.functions.text import parse_integer
from casetrail.operators.clicks import (
    filter_valid_clicks,
    get_rejected_clicks,
    cast_clicks,
)
from casetrail.skew.joins import SkewJoiner
from casetrail.sources import files
from casetrail.sources.ledger import publish_table
from casetrail.sources.rewrites import folder_of, relative_file_path
from casetrail.sources.scratch import materialize, scratch_scope
from casetrail.sources.store import (
    FOLDER_COLUMNS,
    ClickStore,
    folder_name,
    add_folder_columns,
)
from casetrail.sources.tables import CLICK_FIELDS

COPIES_COLUMN = "copies bigint"

_NULL_TIME_PARTITION = "/".join(
    f"{column}=__HIVE_DEFAULT_PARTITION__" for column in FOLDER_COLUMNS
)


def validate(raw_clicks: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Cast and write valid clicks to `<output>/typed`, and write the rest to `<output>/quarantine`.

    Returns both tables. Quarantined rows keep their raw strings and get a `reject_reason`.
    """
    return (
        publish_table(filter_valid_clicks(cast_clicks(raw_clicks)), f"{output}/typed"),
        publish_table(get_rejected_clicks(raw_clicks), f"{output}/quarantine"),
    )


def compact(store: ClickStore, target: str) -> ClickStore:
    """Compact `store` into `target`, deduplicating clicks and correcting their hourly partitions.

    Compaction is incremental: it reads only unprocessed source files and atomically rewrites only
    the affected hours, with a few files each. If there are none, nothing is written. `copies` holds
    each row's original occurrence count. A Parquet store can be compacted in place.
    """
    compacted = ClickStore(store.spark, target)
    in_place = files.is_same_path(store.spark, store.root, target)
    if in_place and store.file_format != compacted.file_format:
        raise ValueError("Only a Parquet store can be compacted in place.")
    files.make_folder(store.spark, target)
    compacted.rewrites.resume()
    manifests = [
        manifest
        for manifest in compacted.rewrites.manifests()
        if "taken_in" in manifest
    ]
    source_files = set(store.rewrites.current_files())
    replaced_files = set()
    if in_place:
        pending_files = replaced_files = source_files.difference(
            *(manifest["added"] for manifest in manifests)
        )
        metadata = {"taken_in": [], "let_go": []}
    else:
        ingested_files = set().union(*(manifest["taken_in"] for manifest in manifests))
        ingested_files = ingested_files.difference(
            *(manifest["let_go"] for manifest in manifests)
        )
        pending_files = source_files - ingested_files
        metadata = {
            "taken_in": sorted(pending_files),
            "let_go": sorted(ingested_files & store.rewrites.replaced()),
        }
        if metadata["let_go"]:
            # Rewritten source files repeat ingested clicks, so rebuild to avoid double counting.
            pending_files = source_files
            replaced_files = set(compacted.rewrites.current_files())
    if not pending_files and not replaced_files:
        return compacted

    new_clicks = store.read_files(pending_files, COPIES_COLUMN)
    # Safe to collect: there is at most one row per calendar hour.
    hours = add_folder_columns(new_clicks).select(folder_name()).distinct().collect()
    affected_partitions = {partition or _NULL_TIME_PARTITION for (partition,) in hours}
    existing_files = set(compacted.rewrites.current_files()) - replaced_files
    files_to_merge = {
        name for name in existing_files if folder_of(name) in affected_partitions
    }
    merged = (
        new_clicks.unionByName(compacted.read_files(files_to_merge, COPIES_COLUMN))
        .groupBy(*CLICK_FIELDS)
        .agg(expr("sum(coalesce(copies, 1)) AS copies"))
    )
    compacted.replace_files(
        replaced_files | files_to_merge, add_folder_columns(merged), **metadata
    )
    return compacted


def erase_customers(
    store: ClickStore, requests: DataFrame, delete_file: Callable[[str], None]
) -> set[str]:
    """Erase the clicks of every `userid` in `requests` and return the newly written files.

    Only partitions containing those clicks are rewritten, atomically. All other rows stay unchanged
    in their partition. The old files still contain the erased clicks, and jobs never delete files
    they did not create, so `delete_file` is called with each URI and must remove the file. After an
    interruption, rerunning completes the rewrite and reports the old files that remain.
    """
    store.rewrites.resume()
    original_files = set(store.rewrites.current_files())
    with scratch_scope():
        users = materialize(requests.selectExpr("userid AS user").dropna().distinct())
        user = parse_integer("userid").alias("user")
        file_users = store.read().select(
            relative_file_path(store.spark, store.root).alias("file"), user
        )
        # Safe to collect: at most one row per file, and the driver already holds the file listing.
        affected_files = (
            SkewJoiner(file_users, "user")
            .join(users, "semi")
            .select("file")
            .distinct()
            .collect()
        )
        affected_partitions = {folder_of(row.file) for row in affected_files}
        if replaced_files := {
            name for name in original_files if folder_of(name) in affected_partitions
        }:
            clicks = store.read_files(
                replaced_files, _extra_columns(store, replaced_files)
            ).select("*", user)
            store.replace_files(
                replaced_files,
                SkewJoiner(clicks, "user").join(users, "anti").drop("user"),
            )
    for uri in store.rewrites.superseded():
        delete_file(uri)
    return set(store.rewrites.current_files()) - original_files


def _extra_columns(store: ClickStore, file_names: set[str]) -> str:
    """Return DDL for columns beyond the five click fields, e.g. `copies`. CSV has no header."""
    if store.file_format == "csv":
        return ""
    uris = [store.rewrites.uri(name) for name in file_names]
    df = store.spark.read.load(uris, store.file_format, mergeSchema=True)
    return df.drop(*CLICK_FIELDS).schema.toDDL()
