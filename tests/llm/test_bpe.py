import hashlib
import random
from functools import partial

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemend.errors import PlanError
from tablemend.llm.bpe import (
    RankQueue,
    decode_ids,
    encode_chunks,
    encode_texts,
    merge_pairs,
    read_ranks,
)
from tablemend.llm.pretokens import SPLIT_PATTERN, ChunkEncoder, get_tokenizer_path
from tablemend.llm.queries import RANK_FILE, bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_column,
    make_documents,
    get_final_plan,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            *"aZé東5 ,.\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b🙂’",
            "  ",
            "'s",
            "'",
            "ll",
            "the",
        ]
    )
)


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


def test_rank_queue_orders_by_rank_then_position():
    queue, popped = RankQueue(), []
    for entry in [(70_000, 1), (256, 9), (255, 4), (256, 2)]:
        queue.push(*entry)
    for entry in queue.drain():
        popped.append(entry)
        if entry == (256, 2):
            queue.push(0, 5)
    assert popped == [(255, 4), (256, 2), (0, 5), (256, 9), (70_000, 1)]


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY.map("".join), min_size=1, max_size=4))
def test_encoding_matches_tiktoken_on_edge_case_texts(ranks, expected_ids, texts):
    assert ChunkEncoder(partial(encode_chunks, ranks))(
        pa.array(texts)
    ).to_pylist() == list(map(expected_ids, texts))


def test_merge_pairs_matches_tiktoken_for_random_rank_orders():
    rng = random.Random(3)
    for _ in range(20):
        tokens = sorted(
            {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
        )
        vocab = [
            *(bytes([byte]) for byte in range(256)),
            *rng.sample(tokens, len(tokens)),
        ]
        ranks = {token: rank for rank, token in enumerate(vocab)}
        encoding = make_tiktoken_encoding(ranks)
        texts = ["".join(rng.choices("ab", k=size)) for size in range(60)]
        pretokens, expected = list(map(str.encode, texts)), list(
            map(encoding.encode_ordinary, texts)
        )
        assert list(merge_pairs(pretokens, ranks)) == expected
        assert [
            next(merge_pairs([pretoken], ranks)) for pretoken in pretokens
        ] == expected


def test_full_cache_does_not_change_token_ids(ranks, expected_ids, monkeypatch):
    monkeypatch.setattr("tablemend.llm.pretokens.CACHE_BYTES", 2000)
    encode = ChunkEncoder(partial(encode_chunks, ranks))
    rng = random.Random(4)
    for text in (generate_text(rng, 40) for _ in range(10)):
        assert encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_round_trip_preserves_edge_case_texts_and_long_pretokens(
    spark, ranks, expected_ids
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_000,
        generate_text(rng, 6000).replace(" ", ""),
        " " * 5000,
        generate_text(rng, 100_000),
    ]
    result_df = decode_ids(
        encode_texts(with_colliding_columns(make_documents(spark, texts)), ranks), ranks
    )
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert [row.ids for row in rows] == [expected_ids(text or "") for text in texts]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert_colliding_columns_preserved(rows)


def test_encoding_matches_tiktoken_with_alternate_vocabulary(spark):
    ranks = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert collect_column(
        encode_texts(make_documents(spark, EDGE_CASE_TEXTS), ranks), "ids"
    ) == [encode(t or "") for t in EDGE_CASE_TEXTS]


def test_invalid_id_lists_decode_to_null(spark, ranks):
    id_lists = [None, [], [ranks[b"a"]], [1, None], [], [-1], [10**6], [ranks[b"\xe6"]]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    assert collect_column(decode_ids(df, ranks), "decoded") == [
        None,
        b"",
        b"a",
        None,
        b"",
        None,
        None,
        b"\xe6",
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark, ranks):
    assert (
        decode_ids(encode_texts(make_documents(spark, []), ranks), ranks).collect()
        == []
    )
    with pytest.raises(PlanError):
        encode_texts(make_documents(spark, []), {b"a": 0})


def test_round_trip_query_returns_expected_digests_without_shuffle(
    spark, medium_tables, expected_ids
):
    def compute_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    result_df = bpe_round_trip(spark, medium_tables)
    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_parquet_rows(medium_tables, "documents")
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    # Match the operator prefix too: the plan embeds the vocabulary, which contains "Exchange" as a token.
    assert "- Exchange " not in get_final_plan(result_df)
