import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemend.errors import DataError
from tablemend.llm.aho_corasick import WindowAutomaton
from tablemend.llm.batches import sizes_to_offsets
from tablemend.llm.decontamination import drop_contaminated, find_benchmark_passages
from tablemend.llm.duckdb_sql import BENCHMARK_OVERLAP
from tablemend.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_column,
    make_documents,
    get_final_plan,
    generate_text,
    run_duckdb_query,
    with_colliding_columns,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=8),
    st.integers(1, 6),
    st.integers(0, 99),
)
def test_automaton_reports_all_matches_and_their_source_texts(texts, window, seed):
    words = np.array([word for text in texts for word in text], np.int32)
    automaton = WindowAutomaton.build(
        words, sizes_to_offsets(list(map(len, texts))), window
    )
    document = random.Random(seed).choices(words.tolist(), k=150 if len(words) else 0)
    matches = automaton.scan(
        np.array(document, np.int32), np.array([0]), np.array([len(document)])
    )
    match_indices, text_indices = np.hstack(list(automaton.texts_with(matches.pattern)))
    assert set(
        zip(matches.first[match_indices], matches.last[match_indices], text_indices)
    ) == {
        (first, first + size - 1, text_index)
        for text_index, text in enumerate(texts)
        if (size := min(window, len(text)))
        for start in range(len(text) - size + 1)
        for first in range(len(document))
        if document[first : first + size] == text[start : start + size]
    }


def test_hits_and_passages_match_brute_force(spark):
    rng = random.Random(1)

    def text(size):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(size)
        )

    items = [(n, text(rng.randint(3, 12))) for n in range(5, 20)]
    items += [
        (1, None),
        (2, "?!"),
        (None, "x"),
        (3, "seven eight"),
        items[0],
        (100, items[1][1]),
    ]
    texts = [*EDGE_CASE_TEXTS, *(text(rng.randint(1, 150)) for _ in range(60))]
    overlaps = collect_column(
        find_benchmark_passages(
            make_documents(spark, texts), make_benchmark(spark, items), 4
        ),
        "overlap",
    )
    assert [(row.n_words, row.n_hit, row["items"]) for row in overlaps] == [
        reference_contamination(text, items, 4) for text in texts
    ]
    for text, row in zip(texts, overlaps):
        assert all(
            left.end_word < right.first_word
            for left, right in zip(row.passages, row.passages[1:])
        )
        for passage in row.passages:
            assert (
                split_words(text[passage.start : passage.end])
                == split_words(text)[passage.first_word : passage.end_word]
            )


def test_finds_question_and_answer_at_end_of_long_text(spark):
    benchmark = spark.createDataFrame(
        [("q1", "Où est la gare?", "Near the river")],
        "name string, question string, answer string",
    )
    text = f"🙂 {generate_text(random.Random(2), 300_000)} -- Où EST,\nla gare! No: near the_river."
    result_df = find_benchmark_passages(
        make_documents(spark, [text]),
        benchmark,
        fields=["question", "answer"],
        item="name",
    )
    (overlap,) = collect_column(result_df, "overlap")
    assert [text[passage.start : passage.end] for passage in overlap.passages] == [
        "Où EST,\nla gare",
        "near the_river",
    ]
    assert overlap["items"] == ["q1"]


def test_filter_keeps_clean_rows_and_their_columns(spark):
    documents = with_colliding_columns(
        make_documents(spark, EDGE_CASE_TEXTS, [None, 1, 1, 3, 4, 5, 6, 6])
    )
    clean_df = drop_contaminated(documents, make_benchmark(spark, [(1, "Ten, eleven")]))
    assert clean_df.columns == documents.columns
    assert [row.text for row in clean_df.collect()] == EDGE_CASE_TEXTS[:6]
    assert_colliding_columns_preserved(clean_df.collect())


def test_large_benchmark_uses_one_scan_and_raises_only_above_size_limit(spark):
    rng = np.random.default_rng(3)
    items = [
        (n, " ".join(f"word{word_id}" for word_id in row))
        for n, row in enumerate(rng.zipf(1.2, (20_000, 40)))
    ]
    item_words = [items[n][1].split() for n in (0, 9_999, 19_999)]
    texts = [
        " ".join(
            item_words[0][:9]
            + ["x"]
            + item_words[1][5:20]
            + ["x"]
            + item_words[2][-10:]
        ),
        " ".join(item_words[0][::-1]),
    ]
    documents = make_documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    result_df = find_benchmark_passages(documents, benchmark)
    assert [
        (row.n_hit, row["items"]) for row in collect_column(result_df, "overlap")
    ] == [(25, ["19999", "9999"]), (0, [])]
    assert get_final_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_final_plan(result_df)
    with pytest.raises(DataError, match="more than max_benchmark_bytes"):
        find_benchmark_passages(documents, benchmark, max_benchmark_bytes=5 << 20)


def test_passages_per_document_are_not_capped(spark):
    items = [(n, f"w{n} w{n + 1}") for n in range(12)]
    contaminated_text = "w0 w1 w2 w3 w4 w5 é w9 w10 w11 w12 é " * 20_000
    documents = with_colliding_columns(
        make_documents(spark, [contaminated_text, *["w1 w2 w3"] * 50, *EDGE_CASE_TEXTS])
    )
    rows = (
        find_benchmark_passages(documents, make_benchmark(spark, items))
        .sort("doc_id")
        .collect()
    )
    expected = [
        (40_000, 200_000, 8),
        *[(1, 3, 2)] * 50,
        *[(0, 0, 0)] * len(EDGE_CASE_TEXTS),
    ]
    assert [
        (len(row.overlap.passages), row.overlap.n_hit, len(row.overlap["items"]))
        for row in rows
    ] == expected
    assert_colliding_columns_preserved(rows)


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_benchmark_passages(
            make_documents(spark, []), make_benchmark(spark, [(1, "x")])
        ).collect()
        == []
    )


def test_query_matches_sql_in_one_scan(spark, medium_tables):
    columns, expected = run_duckdb_query(medium_tables, BENCHMARK_OVERLAP)
    result_df = benchmark_overlap(spark, medium_tables)
    assert (result_df.columns, sorted(map(tuple, result_df.collect()))) == (
        columns,
        sorted(expected),
    )
    assert 0 < sum(row[-1] for row in expected) < len(expected)
    plan = get_final_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
