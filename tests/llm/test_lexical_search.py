import math
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemend.llm import lexical_search
from tablemend.llm.duckdb_sql import CLOSEST_DOCUMENTS
from tablemend.llm.lexical_search import rank_documents
from tablemend.llm.queries import find_top_matching_documents
from tablemend.llm.query_sharing import SharingGraph, mine_shared_sets
from tablemend.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    run_duckdb_query,
    with_colliding_columns,
)
from tests.support import to_multiset, collect_sorted_rows, count_shuffled_rows


def make_queries(spark, items, id_type="long"):
    return with_colliding_columns(
        spark.createDataFrame(items, f"item_id {id_type}, text string")
    )


def split_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def reference_search(documents, items, top_k=10):
    doc_stats = [
        (key, counts, counts.total())
        for key, text in documents
        if (counts := Counter(split_terms(text)))
    ]
    n_docs = len(doc_stats)
    total_length = sum(length for *_, length in doc_stats)
    doc_freqs = Counter(term for _, counts, _ in doc_stats for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(split_terms(text))

    def compute_bm25(terms, counts, length):
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        length_norm = 8 * (10 + 90 * length * n_docs // total_length)
        return sum(
            idf[term] * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in terms
        )

    for item_id, terms in query_terms.items():
        ranking = sorted(
            (-compute_bm25(terms, *stats), key)
            for key, *stats in doc_stats
            if key is not None
        )
        yield from (
            (item_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranking[:top_k], 1)
            if neg_score < 0
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 39), max_size=40), max_size=12), st.integers(0, 99)
)
def test_sharing_graph_sums_term_impacts_per_query(queries, seed):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 10**12, (40, 5)) * (rng.random((40, 5)) < 0.5)
    postings = np.nonzero(impacts)
    scores = SharingGraph.of(queries, rng.random(40)).scores(
        *postings, impacts[postings], 5
    )
    assert scores.tolist() == [
        impacts[list(query)].sum(axis=0).tolist() for query in queries
    ]


def test_shared_term_sets_are_summed_once_and_can_be_nested():
    terms_a = set(range(8))
    terms_b = set(range(8, 12))
    queries = [
        terms | {12 + n}
        for n, terms in enumerate(
            [terms_a] * 20 + [terms_b] * 20 + [terms_a | terms_b] * 20
        )
    ]
    nodes = mine_shared_sets(queries, np.full(72, 0.5))
    assert Counter(
        child for children in nodes for child in children if child < 72
    ) == dict.fromkeys(range(72), 1)
    assert {len(children) for children in nodes[-60:]} == {2}


@pytest.mark.parametrize(("query_count", "block_bytes"), [(1100, 1 << 20), (30, 400)])
def test_rankings_match_brute_force_over_many_batches_graphs_and_blocks(
    spark, query_count, block_bytes
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60), "ka lo MI é") for _ in range(80)),
    ]
    documents = [
        *enumerate(texts),
        *((key, texts[20]) for key in range(-40, 0)),
        (9, texts[9]),
        (None, texts[10]),
    ]
    items = [
        (f"q{n}", generate_text(rng, rng.randint(1, 9), "ka lo mi é"))
        for n in range(query_count)
    ]
    items += [
        *((f"odd {n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "ka"),
        items[0],
        ("q1", "x X"),
    ]
    rng.shuffle(documents)
    keys, texts = zip(*documents)
    documents_df = with_colliding_columns(
        make_documents(spark, texts, keys)
    ).repartition(3)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        actual = rank_documents(
            documents_df, make_queries(spark, items, "string"), block_bytes=block_bytes
        ).collect()
    assert to_multiset(actual) == to_multiset(reference_search(documents, items))


@pytest.mark.parametrize(("vocabulary_bytes", "readings"), [(1 << 20, 1), (1, 3)])
def test_query_blocks_share_one_document_scan_when_vocabulary_fits(
    spark, vocabulary_bytes, readings
):
    texts = [f"t{n:02} t{n // 2:02} all" for n in range(40)]
    items = [(n, f"t{n:02} all") for n in range(30)]
    documents_df = make_documents(spark, texts)
    queries_df = make_queries(spark, items)
    with patch.object(
        lexical_search, "map_texts", wraps=lexical_search.map_texts
    ) as map_texts_spy:
        result_df = rank_documents(
            documents_df, queries_df, block_bytes=70, vocabulary_bytes=vocabulary_bytes
        )
    assert map_texts_spy.call_count == readings
    assert collect_sorted_rows(result_df) == sorted(
        reference_search(enumerate(texts), items)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_query_terms_are_deduplicated_before_collect(spark, hot_key):
    rng = random.Random(3)
    words = ["ka", "KA", "é😀", "mi7", "lo"]
    items = [
        *((hot_key, ", ".join(rng.choices(words, k=200))) for _ in range(100)),
        (1, "lo hay"),
        (2, "mi7"),
    ]
    texts = ["ka ka lo", "é😀", "MI7 hay", "hay"]
    documents_df = make_documents(spark, texts)
    queries_df = make_queries(spark, items)
    result_df = rank_documents(
        documents_df, queries_df, block_bytes=100, max_block_bytes=100
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_search(enumerate(texts), items)
    )
    with pytest.raises(ValueError, match="max_block_bytes"):
        rank_documents(documents_df, queries_df, block_bytes=10, max_block_bytes=10)


def test_long_documents_and_queries_are_not_truncated(spark):
    rng = random.Random(2)
    texts = [f"{generate_text(rng, 700_000)} needle", "needle", "hay"]
    items = [(1, "Needle!"), (2, f"{generate_text(rng, 50_000, 'zu xi ka')} hay")]
    result_df = rank_documents(
        make_documents(spark, texts), make_queries(spark, items), top=2
    )
    assert (
        collect_sorted_rows(result_df)
        == sorted(reference_search(enumerate(texts), items, 2))
        and result_df.count() == 4
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a")]), (["a"], []), ([None, ""], [(1, "a")]), (["a"], [(1, "?")])],
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(spark, texts, items):
    assert (
        rank_documents(
            make_documents(spark, texts), make_queries(spark, items)
        ).collect()
        == []
    )


def test_query_matches_sql_without_shuffling_postings(spark, medium_tables):
    columns, expected = run_duckdb_query(medium_tables, CLOSEST_DOCUMENTS)
    result_df = find_top_matching_documents(spark, medium_tables)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        columns,
        sorted(expected),
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert count_shuffled_rows(result_df, "terms") == 0
