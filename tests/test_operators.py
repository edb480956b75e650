"""Test table operators against DuckDB UPDATE, INSERT and DELETE statements and brute-force implementations."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tablemend.errors import DataError
from tablemend.operators import joins, mutate, numbering
from tablemend.operators.hierarchy import (
    find_nearest_marked_ancestor,
    compute_subtree_sizes,
)
from tablemend.session import session_settings
from tests.support import to_multiset, collect_by_id, collect_sorted_rows

TARGET_VALUES = "VALUES (1, 7, 'a', 'x'), (2, 7, 'b', NULL), (3, NULL, NULL, 'z'), (4, 8, 'a', NULL), (5, 9, '', 'y')"
SOURCE_VALUES = "VALUES (7, 'seven'), (9, NULL), (NULL, 'none'), (10, 'ten')"
RECORDS_SQL = f"SELECT * FROM ({TARGET_VALUES}) AS records (id, link, code, name)"
NAMES_SQL = f"SELECT * FROM ({SOURCE_VALUES}) AS names (link, name)"

STATEMENTS = {
    "UPDATE records SET code = 'b', name = code WHERE code <> 'b'": lambda records_df, _: mutate.update_where(
        records_df, F.col("code") != "b", {"code": "b", "name": F.col("code")}
    ),
    "UPDATE records SET name = names.name FROM names WHERE names.link = records.link": (
        lambda records_df, names_df: mutate.update_from(records_df, names_df, "link")
    ),
    "UPDATE records SET name = names.name FROM names WHERE names.link = records.link AND code = 'a'": (
        lambda records_df, names_df: mutate.update_from(
            records_df, names_df, "link", where=F.col("code") == "a"
        )
    ),
    "UPDATE records SET name = names.name FROM names WHERE names.link = records.link AND records.name IS NULL": (
        lambda records_df, names_df: mutate.backfill_nulls(
            records_df, "name", names_df, "link"
        )
    ),
    "DELETE FROM records WHERE code = 'a'": lambda records_df, _: mutate.delete_where(
        records_df, F.col("code") == "a"
    ),
    "DELETE FROM records WHERE link IN (SELECT link FROM names)": (
        lambda records_df, names_df: joins.drop_matching(
            records_df, names_df.union(names_df), "link"
        )
    ),
    "DELETE FROM records WHERE NOT EXISTS (FROM names WHERE names.link = records.link)": (
        lambda records_df, names_df: joins.keep_matching(
            records_df, names_df.union(names_df), "link"
        )
    ),
    "INSERT OR IGNORE INTO records SELECT id + 3, link, code, name FROM records": (
        lambda records_df, _: mutate.insert_if_absent(
            records_df, records_df.withColumn("id", F.col("id") + 3), "id"
        )
    ),
    "INSERT OR REPLACE INTO records SELECT id + 3, link, code, name FROM records": (
        lambda records_df, _: mutate.upsert(
            records_df, records_df.withColumn("id", F.col("id") + 3), ["id"]
        )
    ),
}


@pytest.mark.parametrize("statement", STATEMENTS)
def test_operator_matches_equivalent_sql_statement(spark, statement):
    connection = duckdb.connect()
    connection.sql(
        "CREATE TABLE records (id INT PRIMARY KEY, link INT, code TEXT, name TEXT)"
    )
    connection.sql(
        f"INSERT INTO records {RECORDS_SQL}; CREATE TABLE names AS {NAMES_SQL}; {statement}"
    )
    records_df = spark.sql(RECORDS_SQL)
    result_df = STATEMENTS[statement](records_df, spark.sql(NAMES_SQL)).select(
        records_df.columns
    )
    assert result_df.dtypes == records_df.dtypes
    assert to_multiset(result_df.collect()) == to_multiset(
        connection.sql("FROM records").fetchall()
    )


def test_patches_set_clear_or_keep_each_field(spark):
    patches_df = spark.sql(
        "VALUES (1, 'name', NULL), (1, 'link', '5'), (3, 'name', 'n'), (3, 'id', '0'), (9, 'name', '')"
    )
    patched_df = mutate.patch_by_key(
        spark.sql(RECORDS_SQL),
        patches_df.toDF("id", "field", "value"),
        "id",
        ["link", "name"],
    )
    assert collect_sorted_rows(patched_df)[:3] == [
        (1, 5, "a", None),
        (2, 7, "b", None),
        (3, None, None, "n"),
    ]
    assert patched_df.count() == 5


def test_join_keys_of_different_integer_types_match(spark):
    assert collect_sorted_rows(
        joins.keep_matching(spark.sql(RECORDS_SQL), spark.range(8), {"link": "id"}),
        "id",
    ) == [(1,), (2,)]


def test_first_and_last_per_key_sort_nulls_first(spark):
    records_df = spark.sql(RECORDS_SQL).filter("link = 7")
    assert collect_sorted_rows(
        joins.first_per_key(records_df, "link", ["name"]), "id"
    ) == [(2,)]
    assert collect_sorted_rows(
        joins.last_per_key(records_df, "link", ["name"]), "id"
    ) == [(1,)]


def test_collect_single_row_allows_empty_input_and_rejects_multiple_rows(spark):
    assert joins.collect_single_row(spark.range(0), "nothing") is None
    with pytest.raises(DataError, match="ambiguous"):
        joins.collect_single_row(spark.range(2), "the journal")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (row_id, rng.choice([None, 1, 1, 1, 2]), rng.randint(0, 5))
        for row_id in range(300)
    ]
    df = spark.createDataFrame(rows, "id int, team int, rank int")
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        global_numbers = collect_by_id(
            numbering.number_rows(df, ["rank", "id"], "number", start=2**40), "number"
        )
        team_numbers = collect_by_id(
            numbering.number_rows_within_group(df, ["team"], ["rank", "id"], "number"),
            "number",
        )
        successor_ids = collect_by_id(
            numbering.with_successor(df, ["rank", "id"], "next"), "next.id"
        )
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    assert [global_numbers[row[0]] for row in sorted_rows] == list(
        range(2**40, 2**40 + 300)
    )
    assert [successor_ids[row[0]] for row in sorted_rows] == [
        row[0] for row in sorted_rows[1:]
    ] + [None]
    for team in (None, 1, 2):
        numbers = [team_numbers[row[0]] for row in sorted_rows if row[1] == team]
        assert numbers == list(range(1, len(numbers) + 1))


def test_ids_start_at_one_in_an_empty_table(spark):
    result_df = numbering.insert_with_ids(
        spark.sql(RECORDS_SQL).limit(0), spark.sql(NAMES_SQL), ["link"]
    )
    assert collect_sorted_rows(result_df, "id", "link", "code") == [
        (1, None, None),
        (2, 7, None),
        (3, 9, None),
        (4, 10, None),
    ]


def make_edge_case_hierarchy() -> dict[int, int | None]:
    """Build a parent map with a deep chain, a long cycle with a tail, a self-loop, an orphan and random edges."""
    rng = random.Random(1)
    parents = {0: None, **{node: node - 1 for node in range(1, 150)}}
    parents |= {200 + node: 200 + (node + 1) % 37 for node in range(37)}
    parents |= {300: 200, **{node: node - 1 for node in range(301, 320)}}
    parents |= {400: 400, 401: 999, 402: 401}
    return parents | {node: rng.randint(490, 600) for node in range(500, 600)}


def get_ancestor_path(parents: dict[int, int | None], node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_nearest_marked_ancestor_matches_brute_force_traversal(spark):
    parents = make_edge_case_hierarchy()
    marked = {0, 20, 230, 555}
    nodes = [
        (node, parent, "here" if node in marked else None)
        for node, parent in parents.items()
    ]
    expected = []
    for node in sorted(parents):
        expected += [
            (node, ancestor, depth)
            for depth, ancestor in enumerate(get_ancestor_path(parents, node))
            if ancestor in marked
        ][:1]
    result_df = find_nearest_marked_ancestor(
        spark.createDataFrame(nodes, "id long, parent_id long, mark string")
    )
    assert collect_sorted_rows(result_df, "id", "ancestor_id", "depth") == expected


@pytest.mark.parametrize(
    "lowest", [0, 200], ids=["with a deep tree", "cycles last longest"]
)
def test_subtree_sizes_match_brute_force_traversal(spark, lowest):
    parents = {
        node: parent
        for node, parent in make_edge_case_hierarchy().items()
        if node >= lowest
    }
    paths = [get_ancestor_path(parents, node) for node in parents]
    result_df = compute_subtree_sizes(
        spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    )
    assert collect_by_id(result_df, "size") == {
        node: sum(node in path for path in paths) for node in parents
    }
