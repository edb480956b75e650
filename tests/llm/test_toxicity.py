"""The "abusive" words in this file are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemend.llm.queries import document_toxicity
from tablemend.llm.recurrent import backward, forward, init_weights
from tablemend.llm.sampling import is_held_out
from tablemend.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tablemend.llm.words import Words
from tests.conftest import get_test_data_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_column,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def make_labels(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)

    def make_text(toxic):
        words = generate_text(rng, rng.randint(3, 200)).split()
        for _ in range(2 * toxic):
            words.insert(
                rng.randint(0, len(words)),
                "zgrux" + rng.choice(["", "a", "en", "ost", "ig"]),
            )
        return " ".join(words)

    labels = [int(n % 4 == 0) for n in range(400)]
    texts = [*map(make_text, labels), None, "", "?!", make_text(1), make_text(1)]
    documents = with_colliding_columns(make_documents(spark, texts))
    return fit_toxicity_model(
        documents, make_labels(spark, [*labels, 1, 1, 1, None, 7])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    gradients, d_inputs = backward(
        weights, forward(weights, inputs, mask, for_training=True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward(weights, inputs, mask).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                forward(weights, inputs, mask).logits @ d_logits - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aBé1 ,\n“", max_size=60), min_size=1, max_size=5))
def test_windows_overlap_and_cover_every_word_of_every_text(texts):
    vocab: dict[str, int] = {}
    windows, offsets = Words.of(pa.array(texts)).windows(4, 3)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        tokens = [
            vocab.setdefault(word, len(vocab))
            for word in re.findall(r"\w+", text.lower())
        ]
        last_start = max(len(tokens) - 4, 0)
        expected = [
            (tokens + [-1] * 4)[i : i + 4]
            for i in [*range(0, last_start, 3), last_start]
            if tokens
        ]
        assert windows[start:end].tolist() == expected


def dot(vector, other) -> float:
    return sum(a * b for a, b in zip(vector, other, strict=True))


def logistic(value: float) -> float:
    return 1 / (1 + math.exp(-value))


def reference_hidden_states(weights: dict, direction: int, inputs: list) -> list:
    """Compute the GRU hidden states for one direction using scalar arithmetic."""
    hidden_size = len(weights["state"][direction][0])
    states = [[0.0] * hidden_size]
    for embedding in inputs:
        input_proj = [
            dot(row, embedding) + bias
            for row, (bias,) in zip(
                weights["input"][direction], weights["bias"][direction]
            )
        ]
        hidden_proj, state = [
            dot(row, states[-1]) for row in weights["state"][direction]
        ], []
        for unit, previous in enumerate(states[-1]):
            reset, update = (
                logistic(input_proj[row] + hidden_proj[row])
                for row in (unit, hidden_size + unit)
            )
            candidate = math.tanh(
                input_proj[2 * hidden_size + unit]
                + reset * hidden_proj[2 * hidden_size + unit]
            )
            state.append(update * previous + (1 - update) * candidate)
        states.append(state)
    return states[1:]


def reference_score(model, text: str) -> float:
    weights = {name: value.tolist() for name, value in model.weights.items()}
    window_size = model.settings.window
    embeddings = [
        model.inputs(Words.of(pa.array([word])), np.arange(1))[0].tolist()
        for word in text.split()
    ]
    last_start = max(len(embeddings) - window_size, 0)
    logits = []
    for window in (
        embeddings[i : i + window_size]
        for i in [*range(0, last_start, model.settings.stride), last_start]
    ):
        padded = window + [[0.0] * len(window[0])] * (window_size - len(window))
        state_pairs = zip(
            reference_hidden_states(weights, 0, window),
            reversed(reference_hidden_states(weights, 1, padded[::-1])),
        )
        outputs = [
            forward_state + backward_state
            for forward_state, backward_state in state_pairs
        ]
        attention = [math.exp(dot(weights["attention"], output)) for output in outputs]
        token_logits = [dot(weights["output"], output) for output in outputs]
        logits.append(
            dot(attention, token_logits) / sum(attention) + weights["intercept"][0]
        )
    return logistic(max(logits))


def test_scores_match_scalar_reference_over_all_windows(spark, model):
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, size)} {word}"
        for size in (1, 63, 64, 170)
        for word in ("kalo", "zgru", "zgruxost")
    ]
    scores = collect_column(
        score_toxicity(make_documents(spark, texts), model), "toxicity"
    )
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-3
    )


def test_held_out_labels_do_not_affect_results(spark, small_tables, tmp_path):
    documents, labels = (
        spark.read.parquet(f"{small_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_df = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents.select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_rows(document_toxicity(spark, str(tmp_path)))
    assert actual == collect_sorted_rows(
        document_toxicity(spark, small_tables)
    ) and any(predicted for *_, predicted in actual)


def test_detects_toxicity_anywhere_in_long_text_and_in_unseen_word_forms(spark, model):
    clean = generate_text(random.Random(3), 50_000)
    texts = [
        clean,
        f"zgrux zgruxa {clean}",
        f"{clean} zgruxen, zgrux {clean}",
        f"{clean} “ZGRUX” Zgruxig!",
        "ka zgruxumi lo",
    ]
    scores = collect_column(
        score_toxicity(make_documents(spark, texts), model), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == [False, True, True, True, True]


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    scores = collect_column(
        score_toxicity(make_documents(spark, EDGE_CASE_TEXTS), model), "toxicity"
    )
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-1] == pytest.approx(scores[-2])
    documents = with_colliding_columns(
        make_documents(
            spark, [None, "", "kalo", "kalo", "zgrux zgruxa"], [None, 1, 2, 2, 3]
        )
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns
    assert [row.text for row in filtered_df.collect()] == [None, "", "kalo", "kalo"]
    assert_colliding_columns_preserved(filtered_df.collect())
    assert drop_toxic(documents, model, threshold=0.0).collect() == []


@pytest.mark.parametrize("labels", [[], [0, 0], [1, None]])
def test_scores_are_zero_without_both_label_classes(spark, labels):
    documents = make_documents(spark, ["kalo mine", "zgrux"])
    untrained_model = fit_toxicity_model(documents, make_labels(spark, labels))
    assert collect_column(score_toxicity(documents, untrained_model), "toxicity") == [
        0,
        0,
    ]


def test_empty_table_and_only_empty_texts(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert collect_column(
        score_toxicity(make_documents(spark, [None, ""]), model), "toxicity"
    ) == [0, 0]


@pytest.mark.parametrize(("scale", "recall"), [("sf0.01", 0.5), ("sf0.1", 0.9)])
def test_held_out_accuracy(spark, scale, recall):
    folder = get_test_data_path(scale)
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(folder, "labels")
    }
    rows = document_toxicity(spark, folder).collect()
    assert len(rows) == len(read_parquet_rows(folder, "documents"))
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert outcomes.count((0, 1)) <= 0.03 * len(outcomes)
    assert outcomes.count((1, 1)) > recall * (
        outcomes.count((1, 1)) + outcomes.count((1, 0))
    )
