"""Stream incoming Parquet files from an inbox folder, or simulate that stream by replaying a snapshot."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemend.errors import SnapshotError
from tablemend.session import session_settings
from tablemend.sources import folders
from tablemend.sources.schemas import declared_schema
from tablemend.sources.scratch import materialize, new_scratch_path
from tablemend.sources.snapshot import Snapshot

MAX_BATCH_BYTES = 256 * 2**30
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A replay assigns rows to batches in chunks of this size, so adjacent rows often, but not always, share a batch.
RUN_LENGTH = 16

# Starts a query that processes a stream into a target folder.
QueryStarter = Callable[[DataFrame, str], StreamingQuery]


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Recursively read the Parquet files under ``inbox`` as a stream with the declared schema of ``table``."""
    options = {"recursiveFileLookup": "true", "maxBytesPerTrigger": max_batch_bytes}
    return (
        spark.readStream.schema(declared_schema(table))
        .options(**options)
        .parquet(inbox)
    )


def process_available_data(
    db: Snapshot,
    table: str,
    inbox: str | None,
    target: str | None,
    start_query: QueryStarter,
    columns: Sequence[str] = ("*",),
) -> str:
    """Process the files added to ``inbox`` since the last run, or replay the snapshot's table if there is no inbox.

    A replay includes only the ``columns`` that the query reads. Returns the target, which defaults to a new scratch
    folder.
    """
    spark = db.spark
    target = target or new_scratch_path(spark, "stream")
    folders.require_target_outside_source(spark, db.folder, target)
    if inbox is not None:
        folders.require_target_outside_source(spark, inbox, target)
        start_query(read_inbox_stream(spark, inbox, table), target).awaitTermination()
    elif folders.list_names(spark, target):
        raise SnapshotError(
            f"a rehearsal delivers every row again, so it needs a new target rather than {target}"
        )
    else:
        replay_as_stream(db[table].select(*columns), table, target, start_query)
    return target


def replay_as_stream(
    df: DataFrame,
    table: str,
    target: str,
    start_query: QueryStarter,
    num_batches: int = 3,
) -> None:
    """Split ``df`` into batches and replay them as a stream, restarting the query for each batch.

    Spark never adjusts the number of state partitions of a streaming query. The data size is known here, so the
    count is capped at the number of input partitions to avoid over-partitioning a small table.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "deliveries")
    inbox = new_scratch_path(spark, "inbox")
    batched_df = df.withColumn(
        "delivery", F.floor(F.monotonically_increasing_id() / RUN_LENGTH) % num_batches
    )
    staged_df = materialize(batched_df, staging_path, partition_by=["delivery"])
    batch_folders = [
        name
        for name in folders.list_names(spark, staging_path)
        if name.startswith("delivery=")
    ]
    if not batch_folders:
        df.write.parquet(f"{staging_path}/empty")
    num_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        staged_df.rdd.getNumPartitions() or 1,
    )
    for batch_index, name in enumerate(batch_folders or ["empty"]):
        folders.move(spark, f"{staging_path}/{name}", f"{inbox}/{batch_index}")
        with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: num_partitions}):
            query = start_query(read_inbox_stream(spark, inbox, table), target)
        query.awaitTermination()
