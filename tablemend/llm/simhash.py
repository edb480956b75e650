"""Near-duplicate detection with 64-bit SimHash, using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance k differ in at most k of their 8 bytes, so they share at least 8 - k bytes at the
same positions. The index maps each (position, byte) to a posting list of fingerprints. Candidate pairs from a list
that share at least 8 - k bytes are verified by Hamming distance. There are no false negatives.

A posting list for a single byte would hold 1/256 of the corpus. However, a pair with 8 - k shared bytes has m of them
among its first k + m positions. The index therefore stores the intersections of m lists for those positions, and m
grows with the corpus to keep them short. Identical fingerprints are indexed once, and tasks emit only the edges needed
to span the components they find.

Large near-duplicate clusters produce skewed posting lists. These are first compared within random blocks, which
connects most of the cluster. Each list's largest component is then compared only with the fingerprints outside it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablemend.llm.batches import as_bytes, map_texts, with_output
from tablemend.llm.components import (
    LINK_SCHEMA,
    connected_components,
    build_spanning_links,
)
from tablemend.llm.tiling import (
    TileBatch,
    compare_within_blocks,
    compare_within_buckets,
    find_skewed_buckets,
)
from tablemend.operators.joins import keep_matching, lookup, sparse_lookup
from tablemend.operators.names import unique_column_name
from tablemend.sources.scratch import materialize

SEED = 42
FINGERPRINT_BYTES = 8

# Performance tuning parameters. They do not affect the result.
TYPICAL_POSTING_LIST_LENGTH = 16
BLOCK_SIZE = 1024
SHINGLE_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                _compute_fingerprint(text, shingle_words) for text in as_bytes(texts)
            ),
            "<i8",
        )
    )


def add_fingerprints(
    documents: DataFrame,
    shingle_words: int = 4,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add the SimHash of each document's full text as a signed 64-bit integer column.

    Text is ASCII-lowercased and split on ASCII whitespace. Every shingle, including repeats, is hashed with XXH64, and
    a bit is set if it is set in more than half of the hashes; a tie gives 0. A text shorter than ``shingle_words`` words
    forms a single shingle. Null, empty and blank texts have fingerprint 0. Duplicate rows get identical results, empty
    input gives empty output, and an existing ``output`` column becomes ``input_<output>``.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprints = map_texts(
        documents.sparkSession,
        text,
        partial(_compute_fingerprints, shingle_words),
        "bigint",
    )
    return with_output(documents, output, fingerprints)


def _build_postings(
    fingerprints: DataFrame, max_distance: int, key_bytes: int
) -> DataFrame:
    """Index each fingerprint under every combination of byte positions. A bucket key packs the bytes and position mask."""

    def build_bucket_key(positions: tuple[int, ...]) -> Column:
        bucket_key = F.lit(sum(1 << position for position in positions)).cast("bigint")
        for slot, position in enumerate(positions, 1):
            bucket_key = bucket_key.bitwiseOR(
                F.shiftleft(
                    F.shiftright("fingerprint", 8 * position).bitwiseAND(255), 8 * slot
                )
            )
        return bucket_key

    bucket_keys = map(
        build_bucket_key, combinations(range(max_distance + key_bytes), key_bytes)
    )
    return fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )


def _verify_candidate_pairs(
    max_distance: int, node: str, tiles: TileBatch
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges between the ``node`` column values of rows with fingerprints within ``max_distance`` bits."""
    nodes = tiles.rows[node].to_numpy()
    fingerprints = tiles.rows["fingerprint"].to_numpy()
    position_masks = tiles.rows["bucket"].to_numpy() & 255
    for left, right in tiles.pairs():
        diff_bits = (fingerprints[left] ^ fingerprints[right]).astype("<u8")
        shared_masks = np.packbits(diff_bits.view(np.uint8) == 0, bitorder="little")
        candidates = np.flatnonzero(
            np.bitwise_count(shared_masks) >= FINGERPRINT_BYTES - max_distance
        )
        # A pair can appear in several posting lists. Verify it only in the list for its lowest shared byte positions.
        extra_masks = shared_masks[candidates] ^ position_masks[left[candidates]]
        candidates = candidates[
            (extra_masks == 0)
            | (extra_masks & -extra_masks > position_masks[left[candidates]])
        ]
        matches = candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        yield build_spanning_links(nodes[left[matches]], nodes[right[matches]])


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_bytes: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (node, root) for each ``fingerprint`` value connected, directly or transitively, to a smaller one."""
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"only a distance from 0 to {FINGERPRINT_BYTES - 1} bits guarantees a shared byte"
        )
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    if key_bytes is None:
        key_bytes = max(
            2, -(-(distinct.count() // TYPICAL_POSTING_LIST_LENGTH).bit_length() // 8)
        )
    postings = _build_postings(
        distinct,
        max_distance,
        min(key_bytes, FINGERPRINT_BYTES - max_distance, FINGERPRINT_BYTES - 1),
    )
    skewed_buckets = find_skewed_buckets(postings, block_size)
    verify = partial(_verify_candidate_pairs, max_distance)
    block_edges = compare_within_blocks(
        postings,
        "fingerprint",
        skewed_buckets,
        partial(verify, "fingerprint"),
        LINK_SCHEMA,
    )
    roots = connected_components(block_edges)
    if skewed_buckets.isEmpty():
        return roots

    skewed_postings = lookup(
        keep_matching(postings, skewed_buckets, "bucket", unique=True),
        roots,
        {"fingerprint": "node"},
    )
    skewed_postings = materialize(
        skewed_postings.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    cross_edges = compare_within_buckets(
        skewed_postings,
        "fingerprint",
        block_size,
        partial(verify, "root"),
        LINK_SCHEMA,
        settled="root",
    )
    cross_edges = materialize(cross_edges.distinct())
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(roots))
    )


def _assign_components(
    documents: DataFrame,
    row_id: Column,
    text: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return (id, fingerprint, root) for each row. The texts are read once and never shuffled."""
    texts = documents.select(row_id.alias("id"), F.col(text).alias("text"))
    fingerprints = materialize(add_fingerprints(texts, shingle_words).drop("text"))
    joined = lookup(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance),
        {"fingerprint": "node"},
    )
    return materialize(joined.withColumn("root", F.coalesce("root", "fingerprint")))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, including fingerprint 0 for null and empty
    texts. Duplicate rows are preserved. Rows with null keys are clustered too, but ``component_id`` is null only if
    all keys in the component are. Other columns are neither read nor returned, and empty input gives empty output.
    """
    clustered = _assign_components(
        documents, F.col(key), text, shingle_words, max_distance
    )
    canonical_ids = (
        clustered.groupBy("root")
        .agg(F.min("id").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    component_id = F.coalesce("first", "id").alias("component_id")
    return lookup(clustered, canonical_ids, "root").select(
        F.col("id").alias(key), "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by ``group_near_duplicates``.

    The row with the smallest key is kept, with nulls last. Ties are broken by a hash of the text; among rows with the
    same key and text, an arbitrary one is kept. All null, empty and blank texts belong to the same cluster.
    """
    row_id = F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("digest"),
    )
    members = (
        _assign_components(documents, row_id, text, shingle_words, max_distance)
        .groupBy("root", "id")
        .count()
    )
    canonical_ids = (
        members.groupBy("root")
        .agg(F.min("id").alias("first"), F.sum("count").alias("size"))
        .filter("size > 1")
    )
    flagged = lookup(members, canonical_ids, "root", "inner").withColumn(
        "stays", F.col("id") == F.col("first")
    )
    id_col = unique_column_name("id", documents)
    keep_col = unique_column_name("stays", documents)
    duplicates = materialize(
        flagged.filter(~F.col("stays") | (F.col("count") > 1))
        .select("id", "stays")
        .toDF(id_col, keep_col)
    )

    joined = sparse_lookup(documents.withColumn(id_col, row_id), duplicates, id_col)
    deduplicated = joined.filter(F.isnull(keep_col))
    if not duplicates.filter(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(keep_col).dropDuplicates([id_col])
        )
    return deduplicated.drop(id_col, keep_col)
