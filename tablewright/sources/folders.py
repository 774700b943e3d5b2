"""File and directory utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

# Empty marker file that Spark creates after a successful write.
SUCCESS_MARKER = "_SUCCESS"


def as_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, in the format used by ``DataFrame.inputFiles``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toString().rstrip("/")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single existing file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def list_directory(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if there is no such directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.isDirectory(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_complete(
    spark: SparkSession, location: str, marker: str = SUCCESS_MARKER
) -> bool:
    """Return whether a directory contains the completion marker."""
    file_system, path = _get_filesystem_and_path(spark, f"{location}/{marker}")
    return file_system.exists(path)


def mark_complete(
    spark: SparkSession, location: str, marker: str = SUCCESS_MARKER
) -> None:
    """Create the completion marker in a directory."""
    file_system, path = _get_filesystem_and_path(spark, f"{location}/{marker}")
    file_system.createNewFile(path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Recursively copy a small file or directory, overwriting files with the same name and keeping all others."""
    if is_file(spark, source):
        src = _get_filesystem_and_path(spark, source)
        dst = _get_filesystem_and_path(spark, target)
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *src, *dst, False, src[0].getConf()
        )
    for name in list_directory(spark, source):
        copy(spark, f"{source}/{name}", f"{target}/{name}")


def validate_output_directory(
    spark: SparkSession, location: str, allowed_patterns: Sequence[str]
) -> list[str]:
    """Validate an output directory and return its entry names (see :func:`list_directory`).

    Raises ``FileExistsError`` if ``location`` is a file or has an entry that matches none of ``allowed_patterns``.
    """
    if is_file(spark, location):
        raise FileExistsError(
            f"{location} is a file, not the folder of an earlier output."
        )
    names = list_directory(spark, location)
    for name in names:
        if not any(fnmatchcase(name, pattern) for pattern in allowed_patterns):
            raise FileExistsError(
                f"{location} holds {name!r}, which is no part of an earlier output."
            )
    return names


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
