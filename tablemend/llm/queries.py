"""Queries that run each operator with production settings on a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
Large outputs are reduced to hashes so that two runs can be compared.
"""

import logging
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm.batches import flatten_lists, map_lists
from tablemend.llm.bpe import decode_ids, encode_texts, read_ranks
from tablemend.llm.decontamination import find_benchmark_passages
from tablemend.llm.embedding_dedup import group_similar_vectors
from tablemend.llm.html_extraction import extract_main_text
from tablemend.llm.language_id import fit_language_model, identify_languages
from tablemend.llm.lexical_search import rank_documents
from tablemend.llm.pretokens import get_tokenizer_path
from tablemend.llm.pseudonyms import pseudonymize
from tablemend.llm.sampling import is_held_out
from tablemend.llm.secret_scan import BASE_RULES, find_secrets
from tablemend.llm.simhash import group_near_duplicates
from tablemend.llm.spelling import group_spelling_variants, extract_word_occurrences
from tablemend.llm.token_files import read_token_files, write_token_files
from tablemend.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tablemend.llm.url_filter import UrlRule, classify_urls
from tablemend.llm.workers import prepare_session
from tablemend.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tablemend.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "a public key, fit only for rehearsals"

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a table from a corpus directory. Also configures the session, since every job here calls this first."""
    return prepare_session(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit on the training split and return each document's nearest language, flagged as rejected if too distant."""
    documents = read_table(spark, corpus_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language.nearest").alias("lang_pred"),
        "language.score",
        "language.rejected",
        F.col("language.lang").alias("lang_accepted"),
    )


def page_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    return classify_urls(read_table(spark, corpus_dir, "pages"), URL_RULES).select(
        "page_id", "judgement.*"
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded bytes."""
    ranks = read_ranks(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    return decode_ids(
        encode_texts(read_table(spark, corpus_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a hash of the matched item IDs."""
    overlaps = find_benchmark_passages(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(lists)
    ids = ids.astype("<u4")
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def stored_tokens(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, token count and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    documents = read_table(spark, corpus_dir, "documents")
    metadata_cols = [
        column for column in ("lang", "source") if column in documents.columns
    ]
    write_token_files(
        documents,
        output_dir,
        get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        metadata_cols,
    )
    checksum = map_lists(spark, "tokens", _crc32_of_ids, "bigint").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest document ID in its near-duplicate cluster."""
    clusters = group_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_spans(spans_col: str, kind: str) -> Column:
    return (
        F.size(F.filter(spans_col, lambda span: span.kind == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def document_secrets(
    spark: SparkSession, corpus_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, plus counts and a hash of the base-rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span.kind.isin(base_kinds))
    return find_secrets(read_table(spark, corpus_dir, "documents"), ledger).select(
        "doc_id",
        *(_count_spans("secrets", kind) for kind in base_kinds),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's neighbour count at a cosine similarity threshold of 0.9, and its cluster's first vector."""
    return group_similar_vectors(read_table(spark, corpus_dir, "embeddings"))


def corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents in the training split."""
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(read_table(spark, corpus_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    model = corpus_toxicity_model(spark, corpus_dir)
    scored = score_toxicity(
        read_table(spark, corpus_dir, "documents"), model, output="score"
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def pseudonymized_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document with its PII replaced by pseudonyms, and their spans as ``kind:start:end``.

    The key is read from the session config ``spark.tablemend.pseudonym.secret``. If it is unset, a publicly known demo
    key is used: anyone can reverse the pseudonyms, and ``rehearsal_key`` is true on every row.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        log.warning(
            "%s is not set: these pseudonyms use a public key and protect nothing",
            PSEUDONYM_KEY_SETTING,
        )
    return pseudonymize(
        read_table(spark, corpus_dir, "documents"), key.encode()
    ).select(
        "doc_id",
        "pseudonymized.text",
        F.size("pseudonymized.spans").cast("bigint").alias("n_pii"),
        _format_spans(F.col("pseudonymized.spans")).alias("spans"),
        F.lit(key == DEMO_PSEUDONYM_KEY).alias("rehearsal_key"),
    )


def spelling_variants(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each frequent word in the documents to its canonical (much more frequent) spelling."""
    return group_spelling_variants(
        extract_word_occurrences(read_table(spark, corpus_dir, "documents"))
    )


def get_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def find_top_matching_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by lexical relevance."""
    return rank_documents(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
