"""Upsert a stream of translation edits into a table of current texts, with last-write-wins semantics.

The query state holds the latest edit for every key, including tombstones, so an older edit can never restore a deleted
key. Each micro-batch emits only the keys whose latest edit changed, and merges them into the affected key ranges.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemend.functions.predicates import all_not_null
from tablemend.operators.joins import last_per_key
from tablemend.sources.key_ranges import ROWS_PER_RANGE, RangePartitionedTable
from tablemend.sources.schemas import TRANSLATIONS
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Snapshot, Source, load_snapshot
from tablemend.sources.working_copy import WorkingCopy
from tablemend.streaming.arrivals import process_available_data
from tablemend.streaming.exactly_once import commit_batches
from tablemend.translations.rows import TRANSLATION_KEY

MERGED_EDITS = "translation_text"
REJECTED_EDITS = "translation_edit_quarantine"

RECENCY_COLUMNS = ["write_date", "id"]


def get_current_texts(db: Snapshot) -> DataFrame:
    """Return (name, res_id, lang, id, value, state) for every key that is not deleted."""
    return db[MERGED_EDITS].select(*TRANSLATION_KEY, "id", "value", "state")


def get_latest_edit_updates(edits: DataFrame) -> DataFrame:
    """Return the edits that supersede all earlier ones for their key. Requires non-null keys and update output mode.

    Update mode emits a key's latest edit whenever the key receives any edit. Each edit is therefore tagged with its
    batch timestamp, which is stable across replays, and a key's latest edit is kept only if it is from the current
    batch. Ties go to the earliest batch, so a redelivered edit is not emitted again.
    """
    arrival_priority = -F.unix_micros(F.current_timestamp())
    latest_edits = last_per_key(
        edits.withColumn("seniority", arrival_priority),
        TRANSLATION_KEY,
        [*RECENCY_COLUMNS, "seniority"],
    )
    return latest_edits.filter(F.col("seniority") == arrival_priority).select(
        edits.columns
    )


def merge_edits(
    db: WorkingCopy, edits: DataFrame, range_rows: int = ROWS_PER_RANGE
) -> None:
    """Upsert one batch of latest edits; a null value deletes its key. Edits with an incomplete key are quarantined."""
    edits = materialize(edits)
    has_key = all_not_null(TRANSLATION_KEY)
    db.append(REJECTED_EDITS, edits.filter(~has_key))
    table = RangePartitionedTable(
        db, MERGED_EDITS, edits.schema, TRANSLATION_KEY, range_rows
    )
    table.merge(edits.filter(has_key), deleted=F.isnull("value"))


def follow_edits(
    edits: DataFrame,
    target: str,
    every: str | None = None,
    range_rows: int = ROWS_PER_RANGE,
) -> StreamingQuery:
    """Merge a stream of edits into the tables in ``target``. Read the result with ``get_current_texts``."""
    has_key = all_not_null(TRANSLATION_KEY)
    updates = get_latest_edit_updates(edits.filter(has_key)).union(
        edits.filter(~has_key)
    )
    return commit_batches(
        updates, target, partial(merge_edits, range_rows=range_rows), every
    )


def stream_translation_upserts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    range_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Upsert incoming translation edits, which may arrive out of order. Returns the current text for every key.

    The table is range-partitioned with up to about ``range_rows`` keys per range; a batch rewrites only changed ranges.
    """
    start_query = partial(follow_edits, range_rows=range_rows)
    target = process_available_data(
        load_snapshot(spark, source), TRANSLATIONS, inbox, target, start_query
    )
    return get_current_texts(load_snapshot(spark, target))
