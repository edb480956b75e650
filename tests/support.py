"""Helpers to build small databases and to compare results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from tablemend.sources.schemas import ALL_TABLES, declared_schema

# Disable automatic broadcast joins so small tables get the same query plans as large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows as one Parquet file with the declared schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(declared_schema(table))), path
    )


def write_database(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a database dump with one Parquet file per table. Omitted tables are empty."""
    for table in ALL_TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def to_multiset(rows: Iterable) -> Counter:
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query, and return the row count."""
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns
    actual_rows = to_multiset(df.collect())
    expected_rows = to_multiset(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])
    return actual_rows.total()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by value with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_by_id(df: DataFrame, column: str, key: str = "id") -> dict:
    return dict(df.select(key, column).collect())


def collect_comparable_rows(df: DataFrame) -> list[str]:
    """Collect rows as sorted ``repr`` strings so that rows with nested values can be compared."""
    return sorted(map(repr, df.collect()))


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, for asserting that nothing was modified."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_file_row(path: str, content: str | bytes) -> dict:
    """Build a row for the file store table."""
    return {
        "path": path,
        "content": content.encode() if isinstance(content, str) else content,
    }


def records(columns: str, *rows: tuple, **common_values) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples, adding ``common_values`` to each."""
    return [
        dict(zip(columns.split(), row, strict=True)) | common_values for row in rows
    ]


def make_model_data_rows(*entries: tuple) -> list[dict]:
    """Build registry rows from (external id, model, res_id) tuples, with sequential ids starting at 1."""
    rows = [
        (row_id, *external_id.split(".", 1), *record)
        for row_id, (external_id, *record) in enumerate(entries, start=1)
    ]
    return records("id module name model res_id", *rows)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute a DataFrame and count the rows written by shuffles whose schema includes ``column``."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        shuffles_column = (
            node_type == "ShuffleExchangeExec" and column in node.schema().fieldNames()
        )
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows_in_writes(
    job: Callable[[], object], column: str, folder: str = ""
) -> int:
    """Run a job and sum ``count_shuffled_rows`` over its Parquet writes whose output path contains ``folder``."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if folder in path:
            counts.append(count_shuffled_rows(writer._df, column))

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        job()
    assert counts
    return sum(counts)


def total_parquet_bytes(folder: str | Path) -> int:
    return sum(path.stat().st_size for path in Path(folder).rglob("*.parquet"))
