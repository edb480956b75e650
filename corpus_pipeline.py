"""Corpus preprocessing: filter toxic documents, remove near-duplicates, decontaminate, redact secrets and tokenise.

Each stage takes a Spark session, the previous stage's output and the corpus directory, which holds the labels and
the benchmark. Every stage except the last preserves the input columns. Null and empty texts are neither toxic nor
contaminated, but they count as duplicates of each other, so only one is kept. An empty input yields an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm.batches import valid_text, with_output
from tablemend.llm.bpe import decode_ids, encode_texts, read_ranks
from tablemend.llm.decontamination import drop_contaminated
from tablemend.llm.pretokens import get_tokenizer_path
from tablemend.llm.queries import RANK_FILE, corpus_toxicity_model, read_table
from tablemend.llm.secret_scan import redact_secrets
from tablemend.llm.simhash import drop_near_duplicates
from tablemend.llm.toxicity import drop_toxic
from tablemend.llm.workers import prepare_session
from tablemend.operators.names import unique_column_name
from tablemend.sources.scratch import materialize, new_scratch_path, temporary_results


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity classifier trained on the corpus's labelled documents."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster (linked at Hamming distance <= 4) and drop duplicate rows."""
    prepare_session(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. No documents are dropped."""
    prepare_session(spark)
    return redact_secrets(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    An input column that collides with one of these three names is kept with the prefix ``input_``.
    """
    prepare_session(spark)
    ranks = read_ranks(get_tokenizer_path(RANK_FILE))
    decoded_col = unique_column_name("decoded", docs)
    encoded_df = decode_ids(
        encode_texts(docs, ranks, output="token_ids"), ranks, "token_ids", decoded_col
    )
    round_trip = F.col(decoded_col) == valid_text("text").cast("binary")
    with_counts_df = with_output(
        encoded_df, "n_tokens", F.size("token_ids").cast("bigint")
    )
    return with_output(with_counts_df, "round_trip", round_trip).drop(
        "text", decoded_col
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the corpus. Each stage writes Parquet to ``<target>/<stage>``, which the next stage reads.

    ``target`` defaults to a new directory under the session's checkpoint directory. A stage's intermediate results
    are cleaned up as soon as its output is written.
    """
    target = target or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_results(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{target}/{name}")
    return docs
