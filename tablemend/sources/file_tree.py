"""Recursively list, read and write the files under a folder, with all of the work distributed across executors.

Spark's built-in file source lists files in a single process and skips empty files and names starting with a dot or an
underscore. This module uses Arrow file systems instead: mounted folders, HDFS, S3, Google Cloud and Azure storage.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import SnapshotError
from tablemend.operators.checks import find_duplicate_keys, require_no_rows
from tablemend.operators.joins import (
    union_with_labels,
    union_tables,
    keep_matching,
    create_literal_df,
)
from tablemend.sources import folders
from tablemend.sources.scratch import materialize

LISTING_SCHEMA = "path string, is_folder boolean, modified timestamp_ntz"

# Matches an empty, "." or ".." path segment, or a NUL character.
UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return quote(folders.qualify_path(spark, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def read_file_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under a folder as (path, content, modified). An unreadable file fails the job.

    Each folder level is listed in parallel and materialized. The paths are then repartitioned across the read tasks.
    """
    uri = _to_arrow_uri(spark, folder)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := filesystem.get_file_info(fs.FileSelector(root + path)):
                yield pa.record_batch(
                    {
                        "path": [f"{path}/{entry.base_name}" for entry in entries],
                        "is_folder": [
                            entry.type == fs.FileType.Directory for entry in entries
                        ],
                        "modified": pa.array(
                            [entry.mtime for entry in entries], pa.timestamp("us")
                        ),
                    }
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with filesystem.open_input_file(root + path) as file:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([file.read()], pa.binary())
                    )

    listings = []
    pending_df = create_literal_df(spark, "path", [""])
    while not pending_df.isEmpty():
        repartitioned_df = pending_df.select("path").repartition(num_partitions, "path")
        listings.append(
            materialize(repartitioned_df.mapInArrow(list_folders, LISTING_SCHEMA))
        )
        pending_df = listings[-1].filter("is_folder")
    files_df = (
        union_tables(listings)
        .filter(~F.col("is_folder"))
        .drop("is_folder")
        .repartition(num_partitions, "path")
    )
    contents_df = files_df.mapInArrow(
        read_files, "path string, modified timestamp_ntz, content binary"
    )
    return contents_df.select(
        F.substr("path", F.lit(2)).alias("path"), "content", "modified"
    )


def find_unwritable_paths(files_df: DataFrame) -> DataFrame:
    """Return (problem, path) for paths that are invalid, duplicated or collide with a folder. No content is read."""
    paths = files_df.select("path")
    path = F.col("path")
    segments = F.split(path, "/")
    parents = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    violations = {
        "not_plain": paths.filter(
            path.isNull() | ~F.is_valid_utf8(path) | path.rlike(UNSAFE_PATH_PATTERN)
        ),
        "repeated": find_duplicate_keys(paths, ["path"]).select("path"),
        "also_a_folder": keep_matching(
            paths.filter(path != ""),
            paths.select(F.explode(parents).alias("path")),
            "path",
        ),
    }
    return union_with_labels("problem", violations)


def write_file_tree(files_df: DataFrame, folder: str) -> None:
    """Write (path, content) rows as files under a new folder. Nothing is written if any path is unwritable.

    Each task writes the files it has read, so no content is shuffled. Task retries are idempotent.
    """
    spark = files_df.sparkSession
    if folders.exists(spark, folder):
        raise SnapshotError(f"files are written to a new folder rather than {folder}")
    require_no_rows(find_unwritable_paths(files_df), "paths cannot be written as files")
    uri = _to_arrow_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for parent in {path.rpartition("/")[0] for path in paths}:
                filesystem.create_dir(parent)
            for path, content in zip(paths, batch["content"]):
                with filesystem.open_output_stream(path, compression=None) as file:
                    file.write(content.as_py())
            yield batch.select(["path"])

    hadoop_fs, root_path = folders.get_fs_and_path(spark, folder)
    hadoop_fs.mkdirs(root_path)
    files_df.select("path", "content").mapInArrow(
        write_files, "path string"
    ).write.format("noop").mode("append").save()
