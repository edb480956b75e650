"""Ingest and export attachment files, and sync a stale file store with its backup.

The attachment working copy consists of two tables. The listing maps each path to its file size and SHA-256 digest.
The contents table is append-only and deduplicated by digest. A sync therefore compares the backup against the
listing only, and writes only content that is not already stored. Renamed or copied files need no content writes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import DataError
from tablemend.functions.predicates import is_distinct_from
from tablemend.functions.text import remap_values
from tablemend.operators.checks import require_no_rows
from tablemend.operators.compare import diff_rows, same_rows
from tablemend.operators.joins import (
    union_with_labels,
    drop_matching,
    flag_matching,
    keep_matching,
    lookup,
    sparse_lookup,
)
from tablemend.sources import folders
from tablemend.sources.file_tree import read_file_tree, write_file_tree
from tablemend.sources.key_ranges import ROWS_PER_RANGE, RangePartitionedTable
from tablemend.sources.schemas import ATTACHMENT_CONTENTS, ATTACHMENT_LISTING, FILES
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Snapshot, Source, load_snapshot
from tablemend.sources.working_copy import WorkingCopy, editing

SYNC_ACTIONS = "sync_actions"

# Columns used to compare files for equality. Modification times are ignored.
FILE_IDENTITY_COLUMNS = ["rel_path", "size_bytes", "sha256"]


def ingest_files(
    spark: SparkSession, source: Source, target: str | None = None, *, folder: str
) -> DataFrame:
    """Recursively load a directory as the snapshot's file store and return paths, sizes and modification times."""
    with editing(spark, source, target) as db:
        db.write(FILES, read_file_tree(spark, folder))
    return db[FILES].select("path", F.length("content").alias("size_bytes"), "modified")


def filter_files_by_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Return (rel_path, content, modified) for files whose path starts with ``prefix``, stripping the prefix."""
    rel_path = F.substr("path", F.lit(len(prefix) + 1)).alias("rel_path")
    return files.filter(F.col("path").startswith(prefix)).select(
        rel_path, "content", "modified"
    )


def build_file_listing(files: DataFrame) -> DataFrame:
    """Return (rel_path, size_bytes, sha256, modified). Files are hashed map-side to avoid shuffling their content."""
    size = F.length("content").cast("bigint")
    return files.select(
        "rel_path",
        size.alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        "modified",
    )


def sync_actions(new_listing: DataFrame, old_listing: DataFrame) -> DataFrame:
    """Return the add, replace and delete actions that turn the old listing into the new one, with the new metadata."""
    action = remap_values(
        F.col("change"), {"inserted": "add", "changed": "replace", "deleted": "delete"}
    )
    diff = diff_rows(old_listing, new_listing, ["rel_path"]).filter(
        is_distinct_from(F.col("old.sha256"), F.col("new.sha256"))
    )
    return diff.select(
        "rel_path",
        action.alias("action"),
        "new.size_bytes",
        "new.sha256",
        "new.modified",
    )


def read_attachment_files(db: Snapshot) -> DataFrame:
    """Return (rel_path, content, modified) for the files in the working copy."""
    files = lookup(db[ATTACHMENT_LISTING], db[ATTACHMENT_CONTENTS], "sha256")
    return files.select("rel_path", "content", "modified")


def export_files(
    spark: SparkSession,
    source: Source,
    target: str,
    prefix: str = "",
    synced: bool = False,
) -> DataFrame:
    """Export the file store to a new directory as regular files for the application, and return their listing.

    If ``synced`` is set, export the working copy from ``sync_file_store`` instead. ``prefix`` filters the paths and is
    stripped from them. The job fails before writing if any paths collide or escape the target directory.
    All files are then read back and verified by SHA-256. Modification times are not preserved.
    """
    db = load_snapshot(spark, source)
    folders.require_target_outside_source(spark, db.folder, target)
    files = filter_files_by_prefix(
        (
            read_attachment_files(db).withColumnRenamed("rel_path", "path")
            if synced
            else db[FILES]
        ),
        prefix,
    )
    write_file_tree(files.withColumnRenamed("rel_path", "path"), target)
    exported = materialize(
        build_file_listing(
            filter_files_by_prefix(read_file_tree(spark, target), "")
        ).select(FILE_IDENTITY_COLUMNS)
    )
    if synced:
        listing = db[ATTACHMENT_LISTING].filter(F.col("rel_path").startswith(prefix))
        expected = listing.withColumn(
            "rel_path", F.substr("rel_path", F.lit(len(prefix) + 1))
        )
    else:
        expected = build_file_listing(files)
    if not same_rows(expected.select(FILE_IDENTITY_COLUMNS), exported):
        raise DataError(f"the files in {target} are not those that the store lists")
    return exported


def fetch_contents(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return (sha256, content) for the materialized (path, sha256) rows in ``wanted``. Other files are not shuffled."""
    return sparse_lookup(
        files.select("path", "content"), wanted, "path", "inner"
    ).select("sha256", "content")


def _add_contents(db: WorkingCopy, entries: DataFrame) -> None:
    """Append one file per new digest in ``entries`` (path, sha256, is_local) and verify the written content."""
    preferred_path = F.min_by("path", F.struct(~F.col("is_local"), "path")).alias(
        "path"
    )
    to_fetch = entries.groupBy("sha256").agg(preferred_path)
    existing_paths = (
        db.dataset(ATTACHMENT_CONTENTS).paths if ATTACHMENT_CONTENTS in db else ()
    )
    to_fetch = materialize(
        drop_matching(to_fetch, db[ATTACHMENT_CONTENTS], "sha256", unique=True)
        if existing_paths
        else to_fetch
    )
    if existing_paths and to_fetch.isEmpty():
        return
    db.append(ATTACHMENT_CONTENTS, fetch_contents(db[FILES], to_fetch))
    dataset = db.dataset(ATTACHMENT_CONTENTS)
    appended = db.spark.read.schema(dataset.schema).parquet(
        *dataset.paths[len(existing_paths) :]
    )
    if not same_rows(
        to_fetch.select("sha256"),
        appended.select(F.sha2("content", 256).alias("sha256")),
    ):
        raise DataError("the stored contents are not those that the backup lists")


def _drop_contents(db: WorkingCopy, to_delete: DataFrame) -> DataFrame:
    """Delete the given digests from the contents table and return them. Skip the rewrite if there are none."""
    digests = materialize(to_delete.select("sha256"))
    if not digests.isEmpty():
        flagged = flag_matching(
            db[ATTACHMENT_CONTENTS],
            digests,
            "sha256",
            "unwanted",
            unique=True,
            heavy=True,
        )
        db.update(ATTACHMENT_CONTENTS, flagged, deleted=F.col("unwanted"))
    return digests


def sync_file_store(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    backup: str = "backup/",
    local: str = "local/",
    range_rows: int = ROWS_PER_RANGE,
    recheck: bool = False,
) -> DataFrame:
    """Sync a working copy of the local attachments with the backup, verify it, and return the actions applied.

    The initial sync reuses local files that match the backup. If the source already has a working copy, the sync is
    incremental: existing content is neither read nor rewritten, new content is appended, and only the affected listing
    partitions (ranges of ``range_rows`` paths) are rewritten. Set ``recheck`` to rehash all stored content and refetch
    anything corrupt or missing. Read the working copy with ``read_attachment_files``.
    """
    with editing(spark, source, target) as db:
        is_initial_sync = ATTACHMENT_LISTING not in db
        prefixes = (backup, local) if is_initial_sync else (backup,)
        listings = materialize(
            union_with_labels(
                "side",
                {
                    prefix: build_file_listing(
                        filter_files_by_prefix(db[FILES], prefix)
                    )
                    for prefix in prefixes
                },
            )
        )
        backup_listing, local_listing = (
            listings.filter(F.col("side") == prefix).drop("side")
            for prefix in (backup, local)
        )
        db.write_report(
            SYNC_ACTIONS,
            sync_actions(
                backup_listing,
                local_listing if is_initial_sync else db[ATTACHMENT_LISTING],
            ),
        )

        changes = backup_listing if is_initial_sync else db.report(SYNC_ACTIONS)
        RangePartitionedTable(
            db, ATTACHMENT_LISTING, backup_listing.schema, ["rel_path"], range_rows
        ).merge(changes, F.isnull("sha256"))
        if recheck and not is_initial_sync:
            _drop_contents(
                db,
                db[ATTACHMENT_CONTENTS].filter(
                    is_distinct_from(F.col("sha256"), F.sha2("content", 256))
                ),
            )
        source_files = listings.withColumns(
            {"path": F.concat("side", "rel_path"), "is_local": F.col("side") == local}
        )
        _add_contents(
            db,
            keep_matching(
                source_files, backup_listing if recheck else changes, "sha256"
            ),
        )
        if not same_rows(
            backup_listing.select(FILE_IDENTITY_COLUMNS),
            db[ATTACHMENT_LISTING].select(FILE_IDENTITY_COLUMNS),
        ):
            raise DataError("the working copy still differs from the backup")
    return db.report(SYNC_ACTIONS).drop("modified")


def verify_attachments(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Hash all contents of a synced working copy. Returns the files whose content is missing or damaged."""
    db = load_snapshot(spark, source)
    checksums = db[ATTACHMENT_CONTENTS].select(
        "sha256", F.sha2("content", 256).alias("found")
    )
    mismatches = lookup(db[ATTACHMENT_LISTING], checksums, "sha256").filter(
        is_distinct_from(F.col("sha256"), F.col("found"))
    )
    problem = F.when(F.isnull("found"), "missing").otherwise("damaged")
    invalid_files = mismatches.select("rel_path", "sha256", problem.alias("problem"))
    if strict:
        require_no_rows(invalid_files, "attachments are missing or damaged")
    return invalid_files


def purge_unlisted_contents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rewrite a synced working copy's contents table without unreferenced content and return the deleted digests."""
    with editing(spark, source, target) as db:
        digests = db[ATTACHMENT_CONTENTS].select("sha256")
        return _drop_contents(
            db, drop_matching(digests, db[ATTACHMENT_LISTING], "sha256")
        )
