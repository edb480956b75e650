"""Materialize intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import SnapshotError
from tablemend.sources.folders import get_fs_and_path

# Scratch folders generated by ``materialize`` in this thread's innermost ``temporary_results`` block.
_scratch_folders: ContextVar[list[str]] = ContextVar("own_folders")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise SnapshotError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablemend-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is unique across runs, without creating the folder."""
    return f"{_get_checkpoint_dir(spark)}/tablemend/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def observe_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Observe the total row count and the count for each condition during the next action on the returned DataFrame."""
    observation = Observation()
    metrics = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return rows.observe(observation, F.count("*").alias("rows"), *metrics), observation


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new folder as Parquet and read it back.

    This truncates the lineage, pins non-deterministic values, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = path or new_scratch_path(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(folder)
    if not path:
        _scratch_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that ``materialize`` generated inside the block.

    DataFrames that read those folders must not be used afterwards. Results written to an explicit path are never
    deleted. If the block raises an error, all folders are kept for debugging.
    """
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
    for folder in created_folders:
        fs, path = get_fs_and_path(spark, folder)
        fs.delete(path, True)
