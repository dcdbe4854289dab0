"""Path, listing, marker file and move utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file in ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, join_path(folder, name))
    file_system.create(path).close()


def move_into(spark: SparkSession, source: str, folder: str) -> None:
    """Move a file or folder into ``folder``, creating the destination if needed."""
    file_system, target = _resolve_hadoop_path(spark, folder)
    if not (
        file_system.mkdirs(target)
        and file_system.rename(_resolve_hadoop_path(spark, source)[1], target)
    ):
        raise OSError(f"could not move {source} into {folder}")


def make_temporary(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = join_path(parent, f"haulwatch-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
