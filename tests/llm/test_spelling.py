import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemend.llm import spelling
from tablemend.llm.queries import spelling_variants
from tablemend.llm.spelling import (
    choose_pivots,
    group_spelling_variants,
    find_similar_word_pairs,
    extract_word_occurrences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_spelling_variants,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def edit_distance(word: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def collect_variants(spark, counts: dict, **options):
    documents = with_colliding_columns(
        make_documents(spark, [f"{word} " * count for word, count in counts.items()])
    )
    return collect_sorted_rows(
        group_spelling_variants(
            with_colliding_columns(extract_word_occurrences(documents)), **options
        )
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 9), st.integers(0, 20)), st.integers(1, 3))
def test_pivots_are_min_cost_non_overlapping_bigrams(costs, count):
    positions = sorted(costs)
    candidates = [
        pivots
        for pivots in combinations(positions, count)
        if all(b - a >= 2 for a, b in zip(pivots, pivots[1:]))
    ]
    chosen = choose_pivots(
        positions, [costs[position] for position in positions], count
    )
    assert chosen in candidates or not (chosen or candidates)
    assert all(
        sum(map(costs.get, chosen)) <= sum(map(costs.get, pivots))
        for pivots in candidates
    )


@pytest.mark.parametrize(("block_size", "counted_grams"), [(1024, 1 << 16), (16, 3)])
def test_finds_all_similar_pairs_with_repeated_bigrams_or_long_posting_lists(
    spark, monkeypatch, block_size, counted_grams
):
    monkeypatch.setattr(spelling, "COUNTED_GRAMS", counted_grams)
    rng = random.Random(1)
    words = {
        "".join(chars)
        for length in (4, 5, 6, 7)
        for chars in product("ab", repeat=length)
    }
    words |= {
        "".join(rng.choices("aaaaaaé😀b", k=rng.randint(4, 11))) for _ in range(250)
    }
    actual = find_similar_word_pairs(
        spark.createDataFrame(zip(words), "word string"), block_size
    ).collect()
    expected = [
        pair for pair in combinations(sorted(words), 2) if edit_distance(*pair) == 1
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_canonical_forms_with_ties_chains_and_thresholds(spark):
    counts = {
        "spelling": 125,
        "Speling": 25,
        "spelng": 5,
        "spellings": 26,
        "spellin": 4,
        "short": 99,
        "shorts": 5,
    }
    counts |= {"grüner": 5, "grünes": 25, "grünem": 25, "GRÜNEM": 5}
    assert collect_variants(spark, counts) == [
        ("grÜnem", "grünem", "grünem", 5, 1, 25),
        ("grünem", None, "grünem", 25, 3, None),
        ("grüner", "grünem", "grünem", 5, 2, 25),
        ("grünes", None, "grünes", 25, 2, None),
        ("shorts", None, "shorts", 5, 0, None),
        ("speling", "spelling", "spelling", 25, 2, 125),
        ("spelling", None, "spelling", 125, 2, None),
        ("spellings", None, "spellings", 26, 1, None),
        ("spelng", "speling", "spelling", 5, 1, 25),
    ]


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 50_000
    counts = {
        long_word: 5,
        long_word[:-1]: 1,
        f"{long_word[:70_000]}é{long_word[70_001:]}": 1,
        f"x{long_word}": 1,
        f"{long_word[:-2]}xy": 1,
    }
    actual = collect_variants(spark, counts, min_count=1)
    expected = dict(
        zip(counts, [(False, 3), (True, 1), (True, 1), (True, 1), (False, 0)])
    )
    assert [
        (form == long_word, n_neighbors) for _, form, _, _, n_neighbors, _ in actual
    ] == [expected[word] for word in sorted(counts)]


def test_extracts_all_occurrences_from_edge_case_duplicate_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(random.Random(2), 100_000, 'k l')} naïveté_RÉSUMÉ9Straße×x",
    ]
    occurrences_df = extract_word_occurrences(
        make_documents(spark, texts, [None] * len(texts))
    )
    assert Counter(row.word for row in occurrences_df.collect()) == {
        "eleven": 2
    } | dict.fromkeys(["endoftext", "naïveté", "rÉsumÉ", "straße×x"], 1)


def test_empty_table_null_words_and_invalid_settings(spark):
    assert collect_variants(spark, {}) == []
    assert (
        group_spelling_variants(
            spark.createDataFrame([(None,), ("",)] * 5, "word string")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="dominance"):
        collect_variants(spark, {}, dominance=1)


def test_query_matches_brute_force(spark, medium_tables):
    texts = (
        row["text"].encode().lower().decode()
        for row in read_parquet_rows(medium_tables, "documents")
    )
    expected = reference_spelling_variants(
        Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", text))
    )
    assert collect_sorted_rows(spelling_variants(spark, medium_tables)) == expected
    assert any(form not in (None, root) for _, form, root, *_ in expected)
