"""File system operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so paths may have any URI scheme the cluster supports.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, glob = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    if not (matches := file_system.globStatus(glob)):
        return []
    # Fetch all paths as a single string, since every call into the JVM is a round trip.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, which must not exist yet."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    file_system, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


def make_application_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, folder = _create_new_folder(spark, path)
    file_system.deleteOnExit(folder)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new directory that is deleted when the context exits."""
    file_system, folder = _create_new_folder(spark, path)
    try:
        yield path
    finally:
        file_system.delete(folder, True)


def _create_new_folder(spark: SparkSession, path: str):
    """Create a directory, failing if the path exists so cleanup never deletes existing data."""
    file_system, folder = _get_fs_and_path(spark, path)
    if file_system.exists(folder):
        raise FileExistsError(path)
    file_system.mkdirs(folder)
    return file_system, folder
