"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tablemend.errors import SnapshotError

CHUNK_SIZE_BYTES = 1 << 20


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the names matching a glob pattern in descending order, fetching them lazily from the JVM."""
    fs, path = get_fs_and_path(spark, pattern)
    return (
        status.getPath().getName() for status in reversed(fs.globStatus(path) or [])
    )


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return the modification time of a file or folder, in milliseconds since the epoch."""
    fs, path = get_fs_and_path(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, such as a manifest or a query."""
    fs, path = get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def move(spark: SparkSession, origin: str, destination: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, path = get_fs_and_path(spark, destination)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(get_fs_and_path(spark, origin)[1], path):
        raise SnapshotError(
            f"cannot create {destination}: is another job writing to the same folder?"
        )


def create_file(spark: SparkSession, location: str, data: bytes | memoryview) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = get_fs_and_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        for offset in range(0, len(data), CHUNK_SIZE_BYTES):
            stream.write(bytes(data[offset : offset + CHUNK_SIZE_BYTES]))
    finally:
        stream.close()
    move(spark, temp_location, location)


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 text file using ``create_file``."""
    create_file(spark, location, text.encode("utf-8"))


def require_target_outside_source(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise ``SnapshotError`` if the target is the source folder or is nested inside it."""
    if f"{qualify_path(spark, target)}/".startswith(f"{qualify_path(spark, source)}/"):
        raise SnapshotError(
            f"the target {target} must lie outside the input folder {source}"
        )
