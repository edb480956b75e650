"""Exactly-once stream processing: deduplication of redelivered rows and an idempotent micro-batch sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablemend.session import session_settings
from tablemend.sources import folders
from tablemend.sources.scratch import temporary_results
from tablemend.sources.snapshot import load_latest_version
from tablemend.sources.working_copy import WorkingCopy

LAST_BATCH = "last_batch"

# Number of salt values used to spread the duplicates of one key across tasks.
NUM_SALTS = 64

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local or mounted file system, Spark's default checkpoint file manager spawns several processes per rename.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    A streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so all duplicates of a hot key
    would go to one task. A salted first pass leaves at most ``NUM_SALTS`` rows per key for the second.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % NUM_SALTS)
    return (
        salted.dropDuplicates([*key_columns, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_columns))
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query checkpointed in ``target``, with the trigger interval ``every`` or, if unset, ``availableNow``.

    The state store defaults to RocksDB unless the session overrides it. A query copies the session settings when it
    starts, so the previous settings are restored immediately.
    """
    is_local_fs = folders.qualify_path(spark, target).startswith("file:")
    settings = STATE_STORE_SETTINGS | (MOUNTED_FOLDER_SETTINGS if is_local_fs else {})
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(
        spark, {name: spark.conf.get(name, value) for name, value in settings.items()}
    ):
        return (
            writer.option("checkpointLocation", f"{target}/_stream")
            .trigger(**trigger)
            .start()
        )


def commit_batches(
    stream: DataFrame,
    target: str,
    process_batch: Callable[[WorkingCopy, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch of new or updated rows as one version of ``target``, with its id in the manifest."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        latest_version = load_latest_version(batch.sparkSession, target)
        if (
            latest_version is not None
            and latest_version.properties.get(LAST_BATCH) == batch_id
        ):
            # This batch is already committed, but the query state only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_results(batch.sparkSession), WorkingCopy(
            batch.sparkSession, target, latest_version
        ) as db:
            db.properties.update(
                latest_version.properties if latest_version else {},
                **{LAST_BATCH: batch_id},
            )
            process_batch(db, batch)

    return start(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(commit_batch),
        target,
        every,
    )
