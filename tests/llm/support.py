"""Test helpers and small corpora with edge-case rows."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 ?!",
    "It's  Élan's\u00a0café,\u2003 naïve\x1c\x85 ΑΒΓ 東京は晴れ 🙂🙂 \n\n  don't\x00stop <|endoftext|>  ",
    "one two three four five six seven eight nine ten eleven",
    "one two three four five six seven eight nine ten eleven",
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "id",
        "key",
        "count",
        "root",
        "node",
        "bucket",
        "blob",
        "place",
        "digest",
        "size",
        "label",
        "start",
        "shard",
    ),
    *(
        "_id",
        "_key_0",
        "_salt",
        "_blob",
        "_spans",
        "_secrets",
        "_found",
        "_new",
        "_overlap",
        "_TOXICITY",
        "a.b",
    ),
)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Iterable | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS)
    )


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMNS
    )


def collect_column(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect a column's values, sorted by the ``key`` column."""
    return [
        value
        for _, value in sorted(df.select(key, column).collect(), key=lambda row: row[0])
    ]


def generate_text(
    rng: random.Random, words: int, syllables: str = "ka lo mi ne su ta ri po ve da"
) -> str:
    """Generate a text of ``words`` synthetic words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a corpus directory and return its column names and rows."""
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute connected components by brute force, mapping each node to the smallest node in its component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    roots = {
        id(component): min(component)
        for component in {
            id(component): component for component in components.values()
        }.values()
    }
    return {node: roots[id(component)] for node, component in components.items()}


def reference_spelling_variants(counts: Mapping[str, int]) -> list[tuple]:
    """Find spelling variants from word counts by brute force, looking up every single-character edit of each word."""
    vocab = {
        word: count for word, count in counts.items() if len(word) >= 6 and count >= 5
    }
    alphabet = {"", *"".join(vocab)}
    neighbors = {}
    corrections = {}
    for word in vocab:
        positions = range(len(word) + 1)
        edits = {
            word[:pos] + char + word[pos + num_deleted :]
            for pos in positions
            for num_deleted in (0, 1)
            for char in alphabet
        }
        neighbors[word] = (edits & vocab.keys()) - {word}
        candidates = (
            neighbor
            for neighbor in neighbors[word]
            if vocab[neighbor] >= 5 * vocab[word]
        )
        corrections[word] = min(
            candidates,
            key=lambda candidate: (-vocab[candidate], candidate),
            default=None,
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    stats = {
        word: (count, len(neighbors[word]), vocab.get(corrections[word]))
        for word, count in vocab.items()
    }
    return sorted(
        (word, corrections[word], find_root(word), *stats[word]) for word in vocab
    )
