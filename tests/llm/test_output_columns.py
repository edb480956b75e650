"""Check that operators preserve input columns whose names collide with their output columns."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablemend.llm.bpe import decode_ids, encode_texts
from tablemend.llm.decontamination import find_benchmark_passages
from tablemend.llm.html_extraction import extract_main_text
from tablemend.llm.language_id import LanguageModel, identify_languages
from tablemend.llm.pseudonyms import pseudonymize, restore_originals
from tablemend.llm.secret_scan import find_secrets
from tablemend.llm.simhash import add_fingerprints
from tablemend.llm.toxicity import score_toxicity, train_network
from tablemend.llm.url_filter import classify_urls

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
SECRET_KEY = b"made up for the test"

OPERATORS = {
    "language": lambda df: identify_languages(
        df, LanguageModel(np.ones(0), np.ones(0), (), {})
    ),
    "judgement": lambda df: classify_urls(df, [], url="body"),
    "ids": lambda df: encode_texts(df, BYTE_RANKS),
    "decoded": lambda df: decode_ids(encode_texts(df, BYTE_RANKS), BYTE_RANKS),
    "overlap": lambda df: find_benchmark_passages(df, df, item="doc_id"),
    "fingerprint": add_fingerprints,
    "secrets": find_secrets,
    "toxicity": lambda df: score_toxicity(
        df, train_network(pa.array(["a"]), np.zeros(1, int))
    ),
    "pseudonymized": lambda df: pseudonymize(df, SECRET_KEY),
    "original": lambda df: restore_originals(pseudonymize(df, SECRET_KEY), SECRET_KEY),
    "text": lambda df: extract_main_text(df, html="body"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_colliding_input_column_is_preserved_with_prefix(spark, name):
    df = spark.sql("SELECT 1L AS doc_id, 'some words' AS text, 'some words' AS body")
    colliding_df = df.withColumns(
        {name.upper(): F.lit("own"), f"input_{name}": F.lit("also own")}
    )
    (actual,), (expected,) = (
        OPERATORS[name](colliding_df).collect(),
        OPERATORS[name](df).collect(),
    )
    assert (actual[f"input_input_{name.upper()}"], actual[f"input_{name}"]) == (
        "own",
        "also own",
    )
    assert actual[name] == expected[name]
