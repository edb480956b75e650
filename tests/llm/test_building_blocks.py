import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemend.llm.batches import map_texts, text_slices
from tablemend.llm.components import LINK_SCHEMA, connected_components, local_components
from tablemend.llm.sampling import SampleLimit, collect_training_sample
from tablemend.llm.tiling import compare_within_buckets
from tablemend.llm.workers import SharedArrays
from tablemend.session import session_settings
from tests.llm.support import make_documents, reference_connected_components

SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def test_text_slices_preserve_order_without_splitting_texts():
    slices = [
        part.to_pylist()
        for part in text_slices(
            pa.array(["?", "ab", "", "c", "defghi", "j"])[1:], limit=3
        )
    ]
    assert slices == [["ab", "", "c"], ["defghi"], ["j"]]


def test_invalid_bytes_are_read_as_replacement_characters(spark):
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert (
        df.select(map_texts(spark, "text", pa.compute.utf8_upper, "string")).first()[0]
        == "A\ufffdB"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_components_match_brute_force(edges):
    nodes, roots = local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(nodes, edges)


def test_connected_components_of_path_and_star_graphs_across_batches(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(1, 100), range(99)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((5000, leaf) for leaf in range(-60, -10)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], LINK_SCHEMA
    )
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        actual = connected_components(edges_df).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_tiling_skips_pairs_within_large_resolved_group(spark):
    def emit_pairs(tiles):
        members = tiles.rows["member"].to_numpy()
        yield from (
            pa.record_batch([members[left], members[right]], ["one", "other"])
            for left, right in tiles.pairs()
        )

    rows = [
        (0, member, 1 if member < 100 else 2 if member < 110 else None)
        for member in range(125)
    ]
    postings_df = spark.createDataFrame(
        rows + [(1, *row[1:]) for row in rows[:50]],
        "bucket long, member long, kin long",
    )
    actual = compare_within_buckets(
        postings_df, "member", 10, emit_pairs, "one long, other long", settled="kin"
    ).collect()
    expected = [pair for pair in combinations(range(125), 2) if pair[1] >= 100]
    assert sorted(tuple(sorted(row)) for row in actual) == expected


def test_workers_read_shared_arrays_and_operators_preserve_session_config(spark):
    shared_arrays = SharedArrays(
        spark,
        {"numbers": np.arange(5), "names": pa.array(["a", "b"]), "none": np.zeros(0)},
    )

    @F.udf("string")
    def describe():
        return repr(
            {name: values.to_pylist() for name, values in shared_arrays.open().items()}
        )

    initial_config = spark.conf.getAll, dict(spark.sparkContext.environment)
    upper_text = map_texts(spark, "text", pa.compute.utf8_upper, "string")
    actual, _ = make_documents(spark, ["x"]).select(describe(), upper_text).first()
    assert actual == repr({"numbers": [0, 1, 2, 3, 4], "names": ["a", "b"], "none": []})
    assert (spark.conf.getAll, spark.sparkContext.environment) == initial_config


def test_tiling_emits_each_pair_once_and_splits_skewed_bucket(spark):
    def emit_pairs(tiles):
        members = tiles.rows["member"].to_numpy()
        tile_sizes = np.diff(tiles.bounds)
        for left, right in tiles.pairs():
            columns = [
                members[left],
                members[right],
                np.repeat(tile_sizes, tile_sizes)[left],
            ]
            yield pa.record_batch(columns, ["one", "other", "tile_size"])

    buckets = {0: range(150), 1: range(5), 2: [7], 3: range(100, 111)}
    rows = [
        (bucket, member) for bucket, members in buckets.items() for member in members
    ]
    postings_df = spark.createDataFrame(rows, "bucket bigint, member bigint")
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        actual = compare_within_buckets(
            postings_df,
            "member",
            10,
            emit_pairs,
            "one long, other long, tile_size long",
        ).collect()
    expected = Counter(
        pair for members in buckets.values() for pair in combinations(members, 2)
    )
    assert Counter(tuple(sorted(row[:2])) for row in actual) == expected
    assert max(row.tile_size for row in actual) < 50


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(f"common {n}", "a") for n in range(500)] + [
        (f"rare {n}", "b") for n in range(10)
    ] * 30
    rows += [
        (None, "b"),
        ("", "b"),
        ("unlabelled", None),
        ("disputed", "a"),
        ("disputed", "b"),
    ]
    documents_df = spark.createDataFrame(rows, "text string, kind string")
    texts, labels = collect_training_sample(documents_df, "kind", SampleLimit(rows=50))
    assert Counter(labels) == {"a": 40, "b": 10}
    assert len(set(texts.to_pylist())) == 50
    assert all(
        text.startswith({"a": "common", "b": "rare"}[label])
        for text, label in zip(texts.to_pylist(), labels)
    )
    assert (
        collect_training_sample(
            documents_df.repartition(5), "kind", SampleLimit(rows=50)
        )[0]
        == texts
    )
    byte_limited_texts, _ = collect_training_sample(
        documents_df, "kind", SampleLimit(rows=50, text_bytes=100)
    )
    assert 80 < sum(map(len, byte_limited_texts.to_pylist())) <= 100


def test_training_sample_excludes_conflicting_labels_from_label_table(spark):
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 1), (9, 0)],
        "doc_id long, y int",
    )
    texts, labels = collect_training_sample(
        make_documents(spark, list("abcd"), [0, 1, 2, None]),
        "y",
        SampleLimit(),
        labels_df,
    )
    assert (texts.to_pylist(), labels) == (["a"], [1])
