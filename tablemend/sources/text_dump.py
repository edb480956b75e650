"""Text dumps: one folder of compressed JSON Lines per table, plus a manifest with all the metadata a restore needs.

The format distinguishes nulls, empty strings and empty arrays. The manifest records each table's schema, key, row
count and content digest. It is written last, so an interrupted dump has none. Each table gets a completion marker as
soon as it is written, which allows an interrupted dump to be resumed.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.errors import DataError, SnapshotError
from tablemend.functions.nested import (
    MICROSECOND_TIMESTAMP_OPTIONS,
    converted,
    has_invalid_text,
    json_type,
)
from tablemend.functions.predicates import any_of, is_true
from tablemend.functions.text import UNLIMITED_JSON_OPTIONS
from tablemend.operators.compare import digest, row_hash
from tablemend.operators.names import column_named, unique_column_name
from tablemend.session import parallel_map
from tablemend.sources import folders
from tablemend.sources.layouts import TableLayout, get_table_layout
from tablemend.sources.schemas import TABLE_KEYS, NO_KEY, TableKey
from tablemend.sources.snapshot import Snapshot
from tablemend.sources.working_copy import REPORTS

CONTENTS = "_contents.json"
STARTED = "_started"
RECEIPT = "_receipt.json"

# Compressed files are not splittable (one task reads the whole file), so cap the number of rows per file.
ROWS_PER_FILE = 1 << 17


@dataclass(frozen=True)
class DumpedTable:
    """One entry in a dump's manifest. Row count and digest are unknown for tables dumped by another program.

    Nothing is overwritten, so each write ``attempt`` uses a separate folder.
    """

    name: str
    schema: StructType
    key: TableKey = NO_KEY
    is_report: bool = False
    rows: int | None = None
    digest: str | None = None
    arrangement: TableLayout = field(default_factory=dict)
    attempt: int = 1

    @property
    def label(self) -> str:
        """The name, prefixed for reports to distinguish them from tables."""
        return f"{REPORTS}/{self.name}" if self.is_report else self.name

    @property
    def location(self) -> str:
        """The table's path relative to the dump folder."""
        return (
            dump_name(self.label)
            if self.attempt == 1
            else f"{dump_name(self.label)}-{self.attempt}"
        )

    def rows_in(self, db: Snapshot) -> DataFrame:
        """Read this table from a snapshot, converted to JSON-compatible types."""
        return to_json_types(
            db.report(self.name) if self.is_report else db.stored(self.name)
        )

    def measured(self, json_df: DataFrame) -> "DumpedTable":
        """Return a copy of this entry with the row count and digest of ``json_df``."""
        return replace(self, **json_df.agg(*fingerprint(json_df)).first().asDict())

    def to_json(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue(), "key": asdict(self.key)}

    @classmethod
    def from_json(cls, entry: Mapping) -> "DumpedTable":
        key = TableKey(tuple(entry["key"]["columns"]), entry["key"]["unique"])
        return cls(
            **{**entry, "schema": StructType.fromJson(entry["schema"]), "key": key}
        )


def dump_name(label: str) -> str:
    """Return the file or folder name of a table within a dump."""
    return f"{label}.jsonl"


def to_json_types(df: DataFrame) -> DataFrame:
    """Convert all columns to JSON-compatible types. Digests are computed on this representation."""
    values = (
        converted(
            column_named(column.name), column.dataType, json_type(column.dataType)
        )
        for column in df.schema
    )
    return df.select(*values).toDF(*df.columns)


def from_json_types(json_df: DataFrame, schema: StructType) -> DataFrame:
    """Convert columns back to the types in ``schema``, reversing ``to_json_types``."""
    values = (
        converted(
            column_named(column.name), json_type(column.dataType), column.dataType
        )
        for column in schema
    )
    return json_df.select(*values).toDF(*schema.names)


def fingerprint(json_df: DataFrame) -> list[Column]:
    """Return the aggregate expressions for a table's row count (``rows``) and ``digest``."""
    return [
        F.count("*").alias("rows"),
        digest(row_hash(json_df.schema)).cast("string").alias("digest"),
    ]


def _write_table(
    folder: str, compression: str, table: DumpedTable, json_df: DataFrame
) -> DumpedTable:
    spark = json_df.sparkSession
    observation = Observation()
    has_invalid_utf8 = any_of(
        has_invalid_text(column_named(column.name), column.dataType)
        for column in json_df.schema
    )
    observed_df = json_df.observe(
        observation,
        *fingerprint(json_df),
        F.count_if(has_invalid_utf8).alias("garbled"),
    )
    writer = observed_df.write.options(
        compression=compression,
        maxRecordsPerFile=ROWS_PER_FILE,
        **MICROSECOND_TIMESTAMP_OPTIONS,
    )
    writer.json(f"{folder}/{table.location}")
    metrics = observation.get
    if metrics["garbled"]:
        raise DataError(
            f"{metrics['garbled']} rows of {table.label} hold text that is not UTF-8 and would be altered"
        )
    entry = replace(table, rows=metrics["rows"], digest=metrics["digest"])
    folders.create_text(
        spark, f"{folder}/{table.location}/{RECEIPT}", json.dumps(entry.to_json())
    )
    return entry


def _dump_table(
    folder: str, compression: str, table: DumpedTable, json_df: DataFrame
) -> DumpedTable:
    """Write a table, unless the completion marker of a previous attempt exactly matches its current content."""
    spark = json_df.sparkSession
    completed_attempts = []
    while folders.exists(spark, f"{folder}/{table.location}"):
        if folders.exists(spark, marker_path := f"{folder}/{table.location}/{RECEIPT}"):
            completed_attempts.append(
                DumpedTable.from_json(json.loads(folders.read_text(spark, marker_path)))
            )
        table = replace(table, attempt=table.attempt + 1)
    if completed_attempts:
        current = table.measured(json_df)
        for previous in completed_attempts:
            if previous == replace(current, attempt=previous.attempt):
                return previous
    return _write_table(folder, compression, table, json_df)


def _get_table_key(
    table: str, schema: StructType, keys: Mapping[str, TableKey]
) -> TableKey:
    key = keys.get(table, TABLE_KEYS.get(table, NO_KEY))
    if set(key.columns) <= set(schema.names):
        return key
    if table in keys:
        raise SnapshotError(
            f"table {table} lacks a column of its key {', '.join(key.columns)}"
        )
    return NO_KEY


def list_tables_to_dump(
    db: Snapshot, keys: Mapping[str, TableKey] | None = None
) -> list[DumpedTable]:
    """Return manifest entries for all tables and reports, without row counts or digests.

    ``keys`` extends or overrides the declared keys.
    """
    schemas = {name: db.stored(name).schema for name in db.table_names}
    tables = [
        DumpedTable(
            name,
            schema,
            _get_table_key(name, schema, keys or {}),
            arrangement=get_table_layout(db, name),
        )
        for name, schema in schemas.items()
    ]
    return tables + [
        DumpedTable(name, db.report(name).schema, is_report=True)
        for name in db.report_names
    ]


def write_tables(
    spark: SparkSession,
    folder: str,
    tables: Sequence[tuple[DumpedTable, DataFrame]],
    compression: str = "gzip",
    resume: bool = False,
) -> list[DumpedTable]:
    """Dump (manifest entry, DataFrame) pairs to a new folder in parallel. Column types must be JSON-compatible.

    With ``resume``, the folder may contain an interrupted dump, whose completed tables are reused if unchanged.
    """
    if not folders.list_names(spark, folder):
        folders.create_text(spark, f"{folder}/{STARTED}", "")
    elif not is_dump_incomplete(spark, folder):
        raise SnapshotError(f"a dump needs a new folder rather than {folder}")
    elif not resume:
        raise SnapshotError(
            f"{folder} holds a dump that was stopped: resume it, or take a new folder"
        )
    manifest = parallel_map(
        spark, lambda table: _dump_table(folder, compression, *table), tables
    )
    folders.create_text(
        spark,
        f"{folder}/{CONTENTS}",
        json.dumps([table.to_json() for table in manifest], indent=1),
    )
    return manifest


def write_text_dump(
    db: Snapshot,
    folder: str,
    compression: str = "gzip",
    keys: Mapping[str, TableKey] | None = None,
    resume: bool = False,
) -> list[DumpedTable]:
    """Dump all tables and reports of a snapshot. See ``list_tables_to_dump`` and ``write_tables`` for the options."""
    tables = [(table, table.rows_in(db)) for table in list_tables_to_dump(db, keys)]
    return write_tables(db.spark, folder, tables, compression, resume)


def is_dump_incomplete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a dump that is still running or was interrupted."""
    return folders.exists(spark, f"{folder}/{STARTED}") and not folders.exists(
        spark, f"{folder}/{CONTENTS}"
    )


def read_dump_manifest(spark: SparkSession, folder: str) -> list[DumpedTable] | None:
    """Read a dump's manifest, or return None if the dump is incomplete or was created by another program."""
    if not folders.exists(spark, f"{folder}/{CONTENTS}"):
        return None
    return list(
        map(
            DumpedTable.from_json,
            json.loads(folders.read_text(spark, f"{folder}/{CONTENTS}")),
        )
    )


def read_text_dump(spark: SparkSession, folder: str, table: DumpedTable) -> DataFrame:
    """Read one table without schema inference. An extra last column holds the raw text of malformed records.

    Spark's JSON reader silently drops undeclared columns and anything after the first record on a line. A restore
    must be lossless, so each line is wrapped in an object that must parse to the end, and its keys are validated.
    """
    json_schema = json_type(table.schema)
    wrapper_schema = (
        StructType()
        .add("record", json_schema)
        .add("complete", "boolean")
        .add("_corrupt_record", "string")
    )
    line, parsed = F.col("value"), F.col("parsed")
    wrapped = F.concat(F.lit('{"record":'), line, F.lit(',"complete":true}'))
    options = {"columnNameOfCorruptRecord": "_corrupt_record", **UNLIMITED_JSON_OPTIONS}
    undeclared_keys = F.array_except(F.json_object_keys(line), F.lit(json_schema.names))
    is_valid = (
        parsed["complete"]
        & parsed["_corrupt_record"].isNull()
        & (F.size(undeclared_keys) == 0)
    )
    values = (
        converted(
            parsed["record"][column.name], json_column.dataType, column.dataType
        ).alias(column.name)
        for column, json_column in zip(table.schema, json_schema)
    )
    return (
        spark.read.text(f"{folder}/{table.location}")
        .filter(line != "")
        .withColumn("parsed", F.from_json(wrapped, wrapper_schema, options))
        .select(
            *values,
            F.when(~is_true(is_valid), line).alias(
                unique_column_name("unreadable", json_schema)
            ),
        )
    )
