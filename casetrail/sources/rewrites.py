"""Atomically replace files in a folder tree without deleting the originals.

A manifest lists the files that a rewrite adds and replaces. Readers skip the added files until the
rewrite is committed, and the replaced files afterwards. All other files are visible, regardless of
who wrote them or when. The folder's owner is responsible for deleting replaced files.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from casetrail.sources import files
from casetrail.sources.ledger import CommitLog, unique_suffix


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the URI-encoded path of each row's source file, relative to `root`."""
    return expr(_relative_path_sql(spark, root))


def is_from_files(spark: SparkSession, root: str, names: Iterable[str]) -> Column:
    """Match rows read from the given files. Uses SQL so a long list takes one JVM call."""
    in_list = ", ".join(f"CAST(X'{name.encode().hex()}' AS string)" for name in names)
    return (
        expr(f"{_relative_path_sql(spark, root)} IN ({in_list})")
        if in_list
        else lit(False)
    )


def _relative_path_sql(spark: SparkSession, root: str) -> str:
    pattern = f"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{files.depth(spark, root)}}}/(.+)"
    return f"regexp_extract(_metadata.file_path, '{pattern}', 1)"


def list_files(spark: SparkSession, root: str) -> list[str]:
    """List the data files under `root`, including replaced ones, without opening them."""
    if not files.exists(spark, root):
        return []
    files_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    return sorted(
        name for (name,) in files_df.select(relative_file_path(spark, root)).collect()
    )


def folder_of(name: str) -> str:
    return name.rpartition("/")[0]


class RewriteLog:
    """A single-writer log of the rewrites under `root`. File names are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._log = f"{self._root}/_rewrites"
        self._ledger = CommitLog(spark, self._log)

    def current(self, df: DataFrame) -> DataFrame:
        """Filter a direct file scan under the root to visible files. Others are never opened."""
        excluded = self._hidden()
        return (
            df.where(~is_from_files(self._spark, self._root, excluded))
            if excluded
            else df
        )

    def current_files(self) -> list[str]:
        excluded = self._hidden()
        return [
            name for name in list_files(self._spark, self._root) if name not in excluded
        ]

    def replaced(self) -> set[str]:
        return {name for manifest in self.manifests() for name in manifest["replaced"]}

    def superseded(self) -> list[str]:
        """List the URIs that readers no longer need: replaced files that still exist, and staging
        folders of rewrites that were interrupted before writing a manifest."""
        replaced = self.replaced()
        entries = files.list_names(self._spark, self._log)
        existing = list_files(self._spark, self._root) if replaced else []
        orphaned = [
            name
            for name in entries
            if name.isalnum() and f"{name}.planned" not in entries
        ]
        return [
            *(self.uri(name) for name in existing if name in replaced),
            *map(self._ledger.folder, orphaned),
        ]

    def uri(self, name: str) -> str:
        return f"{self._root}/{unquote(name)}"

    def replace(
        self, replaced: Iterable[str], write_fn: Callable[[str], None], **metadata
    ) -> None:
        """Swap the `replaced` files for those that `write_fn` writes to an empty staging folder."""
        rewrite_id = unique_suffix()
        staging = self._ledger.folder(rewrite_id)
        write_fn(staging)
        added = list_files(self._spark, staging)
        manifest = {
            "rewrite": rewrite_id,
            "added": added,
            "replaced": sorted(replaced),
            **metadata,
        }
        files.write_text(
            self._spark, f"{self._log}/{rewrite_id}.manifest", json.dumps(manifest)
        )
        files.create_marker_file(self._spark, f"{self._log}/{rewrite_id}.planned")
        self.resume()
        files.remove_own(self._spark, staging)

    def resume(self) -> None:
        """Commit any pending rewrites. Writers must call this before listing or reading files."""
        for manifest, is_committed in self._planned():
            if not is_committed:
                staging = self._ledger.folder(manifest["rewrite"])
                added = manifest["added"]
                files.commit_staged_files(
                    self._spark, staging, self._root, map(unquote, added)
                )
                self._ledger.finish(manifest["rewrite"])

    def manifests(self) -> list[dict]:
        """Return the manifests of committed rewrites, including their metadata."""
        return [manifest for manifest, is_committed in self._planned() if is_committed]

    def _planned(self) -> Iterator[tuple[dict, bool]]:
        committed_ids = set(self._ledger.names())
        for name in files.list_names(self._spark, self._log):
            rewrite_id, _, extension = name.partition(".")
            if extension == "planned":
                manifest_json = files.read_text(
                    self._spark, f"{self._log}/{rewrite_id}.manifest"
                )
                yield json.loads(manifest_json), rewrite_id in committed_ids

    def _hidden(self) -> set[str]:
        return {
            name
            for manifest, is_committed in self._planned()
            for name in manifest["replaced" if is_committed else "added"]
        }
