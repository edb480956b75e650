import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablemend.llm import pretokens, token_files
from tablemend.llm.pretokens import get_tokenizer_path
from tablemend.llm.queries import TOKENIZER_FILE, stored_tokens
from tablemend.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tablemend.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_final_plan,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)


def reference_token_ids(texts, name=TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def compute_start_offsets(sequences) -> list[int]:
    return list(accumulate(map(len, sequences), initial=0))[:-1]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_key_order(spark, target, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 60_000)]
    keys = [None, -4, 0, 1, 2, 3, 7, 7, 2**40]
    documents = with_colliding_columns(
        make_documents(spark, texts[::-1], keys[::-1])
    ).repartition(4)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents,
            target,
            get_tokenizer_path(name),
            2,
            ["key", "start", "shard", "a.b"],
        )
    rows = read_token_files(spark, target).orderBy("start").collect()
    expected = reference_token_ids(texts, name)
    assert [(row.doc_id, row.start, row.tokens) for row in rows] == list(
        zip(keys, compute_start_offsets(expected), expected)
    )
    metadata = {(row.key, row.meta_start, row.meta_shard, row["a.b"]) for row in rows}
    assert metadata == {("own key", "own start", "own shard", "own a.b")}
    assert len(list(Path(target, "shards").glob("*.parquet"))) > 1


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, target, encoding, stored_as
):
    rng = random.Random(2)
    texts = [generate_text(rng, 200) for _ in range(600)]
    layout = TokenFileLayout(
        encoding, row_group_bytes=64 << 10, page_bytes=8 << 10, page_rows=8
    )
    write_token_files(
        make_documents(spark, texts),
        target,
        get_tokenizer_path(TOKENIZER_FILE),
        2,
        layout=layout,
    )

    footers = [
        pq.ParquetFile(path).metadata
        for path in Path(target, "shards").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > 3
    for row_group in row_groups:
        key_column, tokens_column = row_group.column(0), row_group.column(
            row_group.num_columns - 1
        )
        assert any(
            stored_as in column_encoding for column_encoding in tokens_column.encodings
        )
        assert key_column.has_column_index and tokens_column.has_offset_index

    tokens_df = read_token_files(spark, target)
    filtered_df = tokens_df.filter(F.col("doc_id") == 321)
    assert [row.tokens for row in filtered_df.collect()] == reference_token_ids(
        texts[321:322]
    )
    assert "EqualTo(doc_id,321)" in get_final_plan(filtered_df)
    assert "tokens:array" not in get_final_plan(
        tokens_df.select("doc_id", "start", "n_tokens")
    )


@pytest.mark.parametrize("hashes", [3, 2**32])
def test_cached_and_accented_words_match_reference_ids_despite_hash_collisions(
    monkeypatch, hashes
):
    monkeypatch.setattr(
        pretokens, "xxh32_intdigest", lambda chunk: zlib.crc32(chunk) % hashes
    )
    encoder = token_files._Encoder(
        Path(get_tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    texts = [f"{char}{char} é{char}é {char}s'{char}" for char in map(chr, range(0x250))]
    for batch in (texts[:300], texts, texts[::-1]):
        assert [
            [*ids, 2] for ids in encoder(pa.array(batch)).to_pylist()
        ] == reference_token_ids(batch)


def test_shard_count_scales_with_text_size(spark, target):
    expected_shards = 5 * spark.sparkContext.defaultParallelism
    documents = make_documents(spark, ["x" * 10] * 10 * expected_shards)
    write_token_files(
        documents,
        target,
        get_tokenizer_path(TOKENIZER_FILE),
        layout=TokenFileLayout(shard_text_bytes=100),
    )
    assert (
        pq.read_table(Path(target, "index"))["n_documents"].to_pylist()
        == [10] * expected_shards
    )


def test_empty_table_writes_empty_dataset_that_cannot_be_overwritten(spark, target):
    write_token_files(
        make_documents(spark, []), target, get_tokenizer_path(TOKENIZER_FILE)
    )
    tokens_df = read_token_files(spark, target)
    assert (tokens_df.columns, tokens_df.collect()) == (
        ["doc_id", "start", "n_tokens", "tokens"],
        [],
    )
    with pytest.raises(AnalysisException):
        write_token_files(
            make_documents(spark, ["x"]), target, get_tokenizer_path(TOKENIZER_FILE)
        )


def test_query_returns_expected_offsets_and_checksums(spark, medium_tables):
    keys, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(medium_tables, "documents")
        )
    )
    ids = reference_token_ids(texts)
    expected = zip(
        keys,
        compute_start_offsets(ids),
        map(len, ids),
        (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids),
    )
    assert sorted(map(tuple, stored_tokens(spark, medium_tables).collect())) == list(
        expected
    )
