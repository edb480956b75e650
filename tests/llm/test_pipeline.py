"""The toxic keyword and the password in this file are synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablemend.llm.bpe import decode_ids, read_ranks
from tablemend.llm.pretokens import get_tokenizer_path
from tablemend.llm.queries import RANK_FILE
from tests.llm.support import (
    COLLIDING_COLUMNS,
    assert_colliding_columns_preserved,
    generate_text,
)


def write_corpus(corpus_dir, documents, labels, benchmark) -> str:
    def write(name, rows, **types):
        schema = pa.schema(types)
        pq.write_table(
            pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema),
            corpus_dir / f"{name}.parquet",
        )

    colliding_values = [f"own {name}" for name in COLLIDING_COLUMNS]
    rows = [
        (doc_id, text, text and len(text) or None, *colliding_values)
        for doc_id, text in documents
    ]
    write(
        "documents",
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        n_chars=pa.int64(),
        **dict.fromkeys(COLLIDING_COLUMNS, pa.string()),
    )
    write("labels", labels, doc_id=pa.int64(), toxic=pa.int32())
    write("benchmark", benchmark, item_id=pa.int64(), text=pa.string())
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, target):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 80) for doc_id in range(100)} | {
        100: generate_text(rng, 40_000)
    }
    toxic = {
        doc_id: f"{generate_text(rng, 30)} zgrux {generate_text(rng, 50)} zgrux"
        for doc_id in range(200, 240)
    }
    benchmark_text = generate_text(rng, 20)
    text_before_secret = generate_text(rng, 30)
    edge_cases = [
        (-1, f"{clean[100]} zgrux zgrux"),
        (300, clean[0]),
        (1, clean[1]),
        (301, f"{clean[100]} kalo"),
        (302, f"{generate_text(rng, 50)} {benchmark_text}"),
        (303, f"{text_before_secret} password=made-up-for-the-test"),
        (304, None),
        (305, ""),
        (None, null_id_text := generate_text(rng, 40)),
    ]
    labels = (
        [(doc_id, 0) for doc_id in range(100)]
        + [(doc_id, 1) for doc_id in toxic]
        + [(None, 1), (304, None)]
    )
    corpus_dir = write_corpus(
        tmp_path,
        [*clean.items(), *toxic.items(), *edge_cases],
        labels,
        [(1, benchmark_text), (2, None)],
    )
    result_df = corpus_pipeline.run(spark, corpus_dir, target)

    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_ids = {*clean, *toxic, *dict(edge_cases)}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*toxic, -1}, {300, 301, 305}, {302}, set()]
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{target}/{stage_name}"),
            remaining_ids - dropped_ids,
        )
        assert stage_df.dtypes == documents_df.dtypes
        assert {
            row.doc_id for row in stage_df.select("doc_id").collect()
        } == remaining_ids

    rows = decode_ids(
        result_df, read_ranks(get_tokenizer_path(RANK_FILE)), "token_ids"
    ).collect()
    expected = clean | {
        303: f"{text_before_secret} [REDACTED]",
        304: "",
        None: null_id_text,
    }
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.decoded.decode() for row in rows} == expected
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    assert all((row.n_chars or 0) == len(expected[row.doc_id]) for row in rows)
    assert_colliding_columns_preserved(rows)


def test_tokenize_preserves_input_columns_on_name_collision(spark):
    documents_df = spark.sql(
        "SELECT 'a' AS text, 'x' AS token_ids, 'y' AS n_tokens, 'z' AS round_trip"
    )
    row = corpus_pipeline.tokenize(spark, documents_df, "unused").first()
    assert (row.input_token_ids, row.input_n_tokens, row.input_round_trip) == (
        "x",
        "y",
        "z",
    )
    assert (len(row.token_ids), row.n_tokens, row.round_trip) == (1, 1, True)


@pytest.mark.parametrize("documents, kept", [([], 0), ([(None, None)] * 3, 1)])
def test_empty_and_all_null_tables(spark, tmp_path, documents, kept):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents, [], [])).count()
        == kept
    )
