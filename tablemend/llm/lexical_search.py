"""Batch BM25 ranking of documents for many queries, using integer arithmetic for deterministic scores.

Texts are scanned once to materialize the query terms in each document, and corpus statistics are computed from those
lists. Each task then scores its documents for all queries using a graph of shared term sets (see ``query_sharing``) and
keeps the top k per query. Only term counts and per-task top-k results are shuffled, never texts or postings.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.llm.batches import (
    bounded_ranges,
    flatten_lists,
    list_array,
    list_offsets,
    map_texts,
    sizes_to_offsets,
    valid_text,
)
from tablemend.llm.query_sharing import SharingGraph
from tablemend.llm.terms import TERM_PATTERN, UNKNOWN_TERM_ID, Terms, encode_terms
from tablemend.operators.joins import union_tables, drop_matching, keep_matching
from tablemend.sources.scratch import materialize

QUERY_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
VOCABULARY_BYTES = 16 << 20

# Performance tuning only; these do not affect the results.
QUERIES_PER_GRAPH = 1024
MAX_CELLS_PER_BATCH = 1 << 22
MAX_POSTINGS_PER_BATCH = 1 << 18
TASKS_PER_MERGE = 1024

_TERM_COUNTS_SCHEMA = "struct<length: bigint, terms: array<int>, counts: array<int>>"


@dataclass(frozen=True)
class Bm25:
    """Standard BM25 parameters as fixed-point integers: k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    @staticmethod
    def weight(doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, scaled by 1,000."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_factor(self, length: int, num_docs: int, total_terms: int) -> int:
        """Return the document length normalization factor in percent (100 for an average-length document)."""
        return 100 - self.b_percent + self.b_percent * length * num_docs // total_terms

    def saturated(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return saturated term frequencies, scaled by 1,000,000."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    """Return each text's length in terms, plus the ids and counts of its in-vocabulary terms."""
    terms = Terms.of(texts)
    term_ids = terms.numbers_in(vocabulary)
    lengths = np.diff(terms.offsets)
    vocab_size = max(len(vocabulary), 1)
    doc_term_keys = (np.repeat(np.arange(len(texts)) * vocab_size, lengths) + term_ids)[
        term_ids != UNKNOWN_TERM_ID
    ]
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    offsets = sizes_to_offsets(
        np.bincount(doc_term_keys // vocab_size, minlength=len(texts))
    )
    list_arrays = (
        list_array(values.astype(np.int32), offsets)
        for values in (doc_term_keys % vocab_size, counts)
    )
    return pa.StructArray.from_arrays(
        [lengths, *list_arrays], ["length", "terms", "counts"]
    )


def _select_top_k(candidates: np.ndarray, top: int) -> np.ndarray:
    """Select the ``top`` candidates per query from an array with one (query, key, score) column per candidate."""
    query, key, score = candidates
    ranked = candidates[:, np.lexsort((key, -score, query))]
    return ranked[
        :, np.arange(len(query)) - np.searchsorted(ranked[0], ranked[0]) < top
    ]


@dataclass(frozen=True)
class _Ranker:
    """Broadcast state that a task uses to score documents for one query block.

    ``own_numbers`` maps each term id in the postings to its block-local id, or ``UNKNOWN_TERM_ID``.
    """

    query_ids: pa.Array
    own_numbers: np.ndarray
    graphs: Sequence[SharingGraph]
    weights: np.ndarray
    documents: int
    terms: int
    scoring: Bm25
    top: int

    def leaders_of(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = np.zeros((3, 0), np.int64)
        # Each document also needs a cell in every accumulator. Express that cost as an equivalent number of postings.
        overhead = (
            max((graph.nodes for graph in self.graphs), default=0)
            * MAX_POSTINGS_PER_BATCH
            // MAX_CELLS_PER_BATCH
            + 1
        )
        for batch in batches:
            cumulative_cost = list_offsets(batch["terms"]) + overhead * np.arange(
                len(batch) + 1
            )
            for start, end in bounded_ranges(cumulative_cost, MAX_POSTINGS_PER_BATCH):
                top_hits = _select_top_k(
                    np.hstack([top_hits, *self._candidates(batch[start:end])]), self.top
                )
        query, key, score = top_hits
        yield pa.record_batch(
            {"query": self.query_ids.take(query), "key": key, "score": score}
        )

    def _candidates(self, rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield (query, key, score) for each query's top-k documents in the batch, including ties at the cutoff."""
        (term_ids, offsets), (counts, _) = flatten_lists(rows["terms"]), flatten_lists(
            rows["counts"]
        )
        keys = rows["key"].to_numpy()
        doc_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))
        term_ids = self.own_numbers[term_ids]
        is_query_term = term_ids != UNKNOWN_TERM_ID
        term_ids = term_ids[is_query_term]
        counts = counts[is_query_term]
        doc_indices = doc_indices[is_query_term]
        norms = [
            self.scoring.length_factor(length, self.documents, self.terms)
            for length in rows["length"].to_pylist()
        ]
        impacts = self.weights[term_ids] * self.scoring.saturated(
            counts.astype(np.int64), np.array(norms)[doc_indices]
        )
        cutoff_index = max(len(rows) - self.top, 0)
        for graph_index, graph in enumerate(self.graphs):
            scores = graph.scores(term_ids, doc_indices, impacts, len(rows))
            query, document = np.nonzero(
                scores
                >= np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]].clip(1)
            )
            yield np.stack(
                [
                    graph_index * QUERIES_PER_GRAPH + query,
                    keys[document],
                    scores[query, document],
                ]
            )


def _build_term_sets(queries: pa.Table) -> tuple[pa.Array, pa.Array, list[set[int]]]:
    """Return the distinct query ids, their vocabulary, and each query's set of term ids in that vocabulary."""
    query_ids = pc.unique(queries["query"])
    vocabulary, term_ids, offsets = encode_terms(queries["text"].combine_chunks())
    term_sets = [set() for _ in query_ids]
    for query_index, start, end in zip(
        pc.index_in(queries["query"], query_ids).to_pylist(), offsets, offsets[1:]
    ):
        term_sets[query_index].update(term_ids[start:end].tolist())
    return query_ids, vocabulary, term_sets


@dataclass(frozen=True)
class _Postings:
    """Materialized per-document (key, length, terms, counts) rows for a vocabulary, with corpus statistics."""

    rows: DataFrame
    vocabulary: pa.Array
    holders: np.ndarray
    documents: int
    terms: int

    @classmethod
    def of(cls, texts: DataFrame, vocabulary: pa.Array) -> "_Postings":
        term_counts = map_texts(
            texts.sparkSession,
            "text",
            partial(_count_terms, vocabulary),
            _TERM_COUNTS_SCHEMA,
        )
        postings_df = materialize(
            texts.select("key", term_counts.alias("counted")).select("key", "counted.*")
        )
        doc_freq_table = (
            postings_df.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table[
            "count"
        ].to_numpy()
        return cls(
            postings_df,
            vocabulary,
            doc_freqs,
            *postings_df.agg(F.count_if(F.col("length") > 0), F.sum("length")).first(),
        )


def _total_text_bytes() -> Column:
    return F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")


def _compact_oversized_queries(queries: DataFrame, block_bytes: int) -> DataFrame:
    """Return materialized (query, text, hash) rows, reducing queries over ``block_bytes`` to a row per distinct term."""
    oversized_df = (
        queries.groupBy("hash")
        .agg(_total_text_bytes())
        .filter(F.col("bytes") > block_bytes)
    )
    if oversized_df.isEmpty():
        return queries
    terms = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0))
    )
    compacted_df = (
        keep_matching(queries, oversized_df, "hash", unique=True)
        .withColumn("text", terms)
        .distinct()
    )
    return materialize(
        drop_matching(queries, oversized_df, "hash", unique=True).unionByName(
            compacted_df
        )
    )


def _split_query_blocks(
    queries: DataFrame, block_bytes: int, max_block_bytes: int
) -> list[DataFrame]:
    """Hash-partition (query, text) rows into blocks by query id, checking all block sizes before any is collected."""
    queries = _compact_oversized_queries(
        materialize(queries.distinct().withColumn("hash", F.xxhash64("query"))),
        block_bytes,
    )
    num_blocks = max(
        1, math.ceil(queries.agg(_total_text_bytes()).first()[0] / block_bytes)
    )
    block_id = F.pmod("hash", F.lit(num_blocks))
    largest_block_bytes = (
        queries.groupBy(block_id)
        .agg(_total_text_bytes())
        .agg(F.max("bytes"))
        .first()[0]
        or 0
    )
    if largest_block_bytes > max_block_bytes:
        raise ValueError(
            f"a block of queries has {largest_block_bytes} bytes of text, more than max_block_bytes"
        )
    return [queries.filter(block_id == i).drop("hash") for i in range(num_blocks)]


def _group_blocks_by_vocabulary(
    blocks: Iterable[DataFrame], limit: int
) -> Iterator[tuple[pa.Array, list[DataFrame]]]:
    """Yield (vocabulary, consecutive blocks) groups. Only a single-block vocabulary can exceed ``limit`` bytes."""
    group, vocabulary = [], None
    for block in blocks:
        block_vocabulary, _, _ = encode_terms(block.toArrow()["text"].combine_chunks())
        merged_vocabulary = (
            pc.unique(pa.concat_arrays([vocabulary, block_vocabulary]))
            if group
            else block_vocabulary
        )
        if group and merged_vocabulary.nbytes > limit:
            yield vocabulary, group
            group, merged_vocabulary = [], block_vocabulary
        group = [*group, block]
        vocabulary = merged_vocabulary
    yield vocabulary, group


def _top_k_per_task(
    postings: _Postings, queries: DataFrame, scoring: Bm25, top: int
) -> DataFrame:
    """Return each task's top-k (query, key, score) rows per query for a size-limited query block."""
    spark, (query_ids, vocabulary, term_sets) = queries.sparkSession, _build_term_sets(
        queries.toArrow()
    )
    term_ids = pc.index_in(vocabulary, postings.vocabulary).to_numpy()
    local_ids = np.full(len(postings.vocabulary), UNKNOWN_TERM_ID, np.int32)
    local_ids[term_ids] = np.arange(len(vocabulary))
    doc_freqs = postings.holders[term_ids]
    num_docs = postings.documents
    total_terms = postings.terms
    idf = np.array(
        [scoring.weight(doc_freq, num_docs) for doc_freq in doc_freqs.tolist()],
        np.int64,
    )

    selectivities = doc_freqs / max(num_docs, 1)
    starts = range(0, len(term_sets), QUERIES_PER_GRAPH)
    graphs = [
        SharingGraph.of(term_sets[start : start + QUERIES_PER_GRAPH], selectivities)
        for start in starts
    ]
    ranker = spark.sparkContext.broadcast(
        _Ranker(query_ids, local_ids, graphs, idf, num_docs, total_terms, scoring, top)
    )
    output_schema = (
        StructType()
        .add("query", queries.schema["query"].dataType)
        .add("key", "long")
        .add("score", "long")
    )
    matching_df = postings.rows.filter(F.isnotnull("key") & (F.size("terms") > 0))
    return matching_df.mapInArrow(
        lambda batches: ranker.value.leaders_of(batches), output_schema
    )


def _rank_top_k(
    candidates: DataFrame, top: int, *partition_cols: Column | str
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("score"), "key")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= top)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 10,
    scoring: Bm25 = Bm25(),
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    block_bytes: int = QUERY_BLOCK_BYTES,
    vocabulary_bytes: int = VOCABULARY_BYTES,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top`` documents with a positive BM25 score for each query.

    The output columns are the query key, a 1-based ``rank``, the document key and ``score``. Ties are broken by
    ascending document key, which must be an integer. Query terms are deduplicated. Texts are never truncated; null and
    empty queries or documents have no terms and never match. Documents with a null key contribute to the corpus
    statistics but are not returned. Duplicate documents are counted and ranked separately. Query rows that share a key,
    including a null key, are merged into one query with the union of their terms. Other columns are neither read nor
    returned. If either input is empty, so is the result.

    Queries are broadcast in blocks of about ``block_bytes``. Blocks share one scan of the documents as long as their
    combined vocabulary fits in ``vocabulary_bytes`` (over a million terms by default); further blocks share additional
    scans. Neither limit affects the result. A query larger than a block is first reduced to its distinct terms in
    Spark. Raises ``ValueError`` if a block still exceeds ``max_block_bytes``.
    """
    if top < 1:
        raise ValueError("a ranking has at least one place")
    texts_df = documents.select(F.col(key).cast("bigint"), F.col(text)).toDF(
        "key", "text"
    )
    queries = (
        queries.select(F.col(query_key), valid_text(query_text))
        .toDF("query", "text")
        .filter(F.col("text") != "")
    )
    blocks = _split_query_blocks(queries, block_bytes, max_block_bytes)
    block_results = []
    for vocabulary, group in _group_blocks_by_vocabulary(blocks, vocabulary_bytes):
        postings = _Postings.of(texts_df, vocabulary)
        block_results += [
            _top_k_per_task(postings, block, scoring, top) for block in group
        ]

    # Merge in two stages: with many tasks, even one query's per-task top-k rows are too many to merge at once.
    candidates_df = union_tables(block_results).withColumn(
        "merge", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    )
    ranked_df = _rank_top_k(
        _rank_top_k(candidates_df, top, "query", "merge"), top, "query"
    )
    return ranked_df.select("query", "rank", "key", "score").toDF(
        query_key, "rank", key, "score"
    )
