"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any URI Spark can read (hdfs, s3a, file, ...).
"""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or folder."""
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def depth(spark: SparkSession, uri: str) -> int:
    """Return the number of path components in `uri`, counted from the file system root."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.makeQualified(path).depth()


def is_same_path(spark: SparkSession, left_uri: str, right_uri: str) -> bool:
    """Return whether two URIs resolve to the same fully qualified path."""
    fs_paths = [_get_fs_and_path(spark, uri) for uri in (left_uri, right_uri)]
    left_path, right_path = (fs.makeQualified(path) for fs, path in fs_paths)
    return left_path.equals(right_path)


def make_folder(spark: SparkSession, uri: str) -> None:
    fs, path = _get_fs_and_path(spark, uri)
    fs.mkdirs(path)


def create_marker_file(spark: SparkSession, uri: str) -> None:
    """Create an empty file. Fails if it already exists."""
    fs, path = _get_fs_and_path(spark, uri)
    fs.create(path, False).close()


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file. Fails if it already exists."""
    fs, path = _get_fs_and_path(spark, uri)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, uri: str) -> str:
    fs, path = _get_fs_and_path(spark, uri)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def commit_staged_files(
    spark: SparkSession, staging: str, root: str, names: Iterable[str]
) -> None:
    """Move staged files to the same relative paths under `root`, skipping existing targets."""
    fs, staging_path = _get_fs_and_path(spark, staging)
    root_path = _get_fs_and_path(spark, root)[1]
    for name in names:
        src = staging_path.suffix(f"/{name}")
        dst = root_path.suffix(f"/{name}")
        if not (fs.exists(dst) or fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
            raise OSError(f"{name} could not be moved from {staging} to {root}.")


def remove_own(spark: SparkSession, uri: str) -> None:
    """Recursively delete a path. Use only for paths the caller created earlier in this run."""
    fs, path = _get_fs_and_path(spark, uri)
    fs.delete(path, True)
