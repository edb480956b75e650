import math

import numpy as np
import pyarrow as pa
import pytest

from tablemend.llm import embedding_dedup
from tablemend.llm.embedding_dedup import (
    CrossPolytopeIndex,
    group_similar_vectors,
    hadamard,
)
from tablemend.llm.queries import embedding_components
from tablemend.session import session_settings
from tablemend.sources.scratch import materialize
from tests.llm.support import (
    reference_connected_components,
    read_parquet_rows,
    with_colliding_columns,
)
from tests.support import (
    collect_sorted_rows,
    count_shuffled_rows_in_writes,
    count_shuffled_rows,
)


def make_embeddings(spark, vectors, ids=None):
    rows = list(zip(range(len(vectors)) if ids is None else ids, vectors))
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (noise * vectors).sum(-1, keepdims=True)
    )


def reference_deduplication(ids, vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return sorted(
        (key, int(n_similar) - 1, roots[key], roots[key] == key)
        for key, n_similar in zip(ids, adjacency.sum(axis=1))
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert np.allclose(hadamard(np.eye(16)), signs / 4)


@pytest.mark.parametrize(
    "dimension, table_size", [(8, 1000), (64, 1000), (300, 1000), (64, 10**9)]
)
def test_recall_at_threshold_holds_across_dimensions_and_table_sizes(
    dimension, table_size
):
    rng = np.random.default_rng(1)
    index = CrossPolytopeIndex.for_recall(table_size, 0.9, 0.995)
    vectors = l2_normalize(rng.standard_normal((1000, dimension)))
    left_buckets, right_buckets = (
        index.buckets(pa.array(list(side)))
        for side in (vectors, random_vectors_at_cosine(rng, vectors, 0.9))
    )
    assert (
        np.mean(
            [np.intersect1d(a, b).size > 0 for a, b in zip(left_buckets, right_buckets)]
        )
        >= 0.98
    )
    assert (index.buckets(pa.array(list(vectors[5:6]))) == left_buckets[5]).all()


def test_groups_match_brute_force_with_skewed_cluster_sizes(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((300, 48)))
    cluster = random_vectors_at_cosine(rng, np.tile(base_vectors[0], (200, 1)), 0.99)
    angles = np.arange(10)[:, None] * 0.3
    chain = np.cos(angles) * base_vectors[1] + np.sin(
        angles
    ) * random_vectors_at_cosine(rng, base_vectors[1], 0)
    above_threshold = random_vectors_at_cosine(rng, base_vectors[100:150], 0.96)
    below_threshold = random_vectors_at_cosine(rng, base_vectors[150:200], 0.9 - 1e-9)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            np.tile(cluster[:5], (10, 1)),
            chain,
            1000 * above_threshold,
            below_threshold,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result_df = group_similar_vectors(
        make_embeddings(spark, vectors.tolist(), ids), block_size=32
    )
    assert collect_sorted_rows(result_df) == reference_deduplication(ids, vectors)


def test_shuffled_rows_scale_linearly_with_near_duplicates(spark):
    def measure_shuffled_rows(size):
        rng, actual = np.random.default_rng(4), []
        base_vectors = l2_normalize(rng.standard_normal((20, 48)))
        # Vectors on a cluster's boundary meet the similarity threshold with only some of its members.
        boundary_vectors = random_vectors_at_cosine(
            rng, np.tile(base_vectors[0], (3, 1)), 0.91
        )
        vectors = np.vstack(
            [
                base_vectors,
                boundary_vectors,
                random_vectors_at_cosine(
                    rng, np.tile(base_vectors[:2], (size // 2, 1)), 0.99
                ),
            ]
        )
        df = make_embeddings(spark, vectors.tolist())
        index = CrossPolytopeIndex(tables=16)

        def run_grouping():
            actual.extend(
                collect_sorted_rows(
                    group_similar_vectors(df, index=index, block_size=64)
                )
            )

        n_shuffled = count_shuffled_rows_in_writes(run_grouping, "block")
        assert actual == reference_deduplication(range(len(vectors)), vectors)
        return n_shuffled

    assert measure_shuffled_rows(2000) < 2.3 * measure_shuffled_rows(1000)


def test_loose_clusters_with_different_dimensions_link_only_similar_pairs(spark):
    rng, expected, vectors = np.random.default_rng(5), [], []
    for dimension in (16, 48):
        centres = np.tile(l2_normalize(rng.standard_normal(dimension)), (60, 1))
        cluster = np.vstack(
            [
                random_vectors_at_cosine(rng, centres, cosine)
                for cosine in (0.99, 0.97, 0.95)
            ]
        )
        expected += reference_deduplication(
            range(len(vectors), len(vectors) + len(cluster)), cluster
        )
        vectors += cluster.tolist()
    assert (
        collect_sorted_rows(
            group_similar_vectors(make_embeddings(spark, vectors), block_size=64)
        )
        == expected
    )
    assert min(degree for _, degree, *_ in expected) < 170


def test_edge_case_vectors_and_keys(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_vectors = {
        10: [1e300, 1e300],
        11: [1e-300, 1.1e-300],
        12: [1.0, 1.0, 0.0],
        None: [2.0, 2.0],
        13: [-1.0, -1.0],
    }
    df = make_embeddings(
        spark,
        [*invalid_vectors, *valid_vectors.values(), [-1.0, -1.0]],
        [*range(9), *valid_vectors, 13],
    )
    expected = [(None, 2, 10, False), *((key, 0, key, True) for key in range(9))]
    expected += [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 0, 12, True),
        (13, 1, 13, True),
        (13, 1, 13, True),
    ]
    assert (
        collect_sorted_rows(group_similar_vectors(with_colliding_columns(df)))
        == expected
    )


def test_vectors_without_duplicates_or_neighbours_are_not_shuffled(spark, monkeypatch):
    rng, shuffle_counts = np.random.default_rng(3), []

    def record_shuffle_and_materialize(df):
        shuffle_counts.append(count_shuffled_rows(df, "vector"))
        return materialize(df)

    monkeypatch.setattr(embedding_dedup, "materialize", record_shuffle_and_materialize)
    base_vectors = l2_normalize(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[0],
            random_vectors_at_cosine(rng, base_vectors[1], 0.97),
        ]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = record_shuffle_and_materialize(
            group_similar_vectors(make_embeddings(spark, vectors.tolist()))
        )
    assert collect_sorted_rows(result_df) == reference_deduplication(
        range(len(vectors)), vectors
    )
    assert 0 < sum(shuffle_counts) < 100


def test_empty_table(spark):
    assert group_similar_vectors(make_embeddings(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_tables):
    rows = read_parquet_rows(medium_tables, "embeddings")
    expected = reference_deduplication(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert collect_sorted_rows(embedding_components(spark, medium_tables)) == expected
