"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each vector is rotated by three rounds
of random sign flips and a fast Hadamard transform, then hashed to the nearest signed axis. Each hash table concatenates
several hashes into a bucket ID, and a vector probes its few most likely buckets per table. Vectors that share a bucket
are candidate pairs, which are linked only after their cosine similarity is verified in double precision.

Identical vectors are hashed once. To avoid replicating a vector to all of its buckets, a 256-bit sign sketch is
shuffled first, and the full vector is sent only to buckets that contain a similar sketch. Vectors with no duplicates or
neighbours are therefore not shuffled. Each pair is counted only in its first shared bucket, so tasks can return link
counts and spanning edges instead of every pair.

A cluster of near-duplicates would skew all of its buckets and be compared pairwise in each one. Vectors in skewed
buckets are therefore clustered around pivots first, and bucket comparisons skip pairs from the same cluster. Vectors
within half the threshold angle of a pivot form the cluster's core. They are all within the threshold angle of each
other, so their link counts follow from the core size. Only pairs with a member outside the core need to be compared,
and each is compared once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_groups,
    map_lists,
)
from tablemend.llm.components import connected_components, local_components
from tablemend.llm.tiling import (
    PAIR_BATCH_SIZE,
    TileBatch,
    compare_within_buckets,
    find_skewed_buckets,
)
from tablemend.operators.joins import (
    union_tables,
    flag_possible_matches,
    lookup,
    sparse_lookup,
)
from tablemend.sources.scratch import materialize

# Number of rotated coordinates used per hash. Fixed so that collision probability is independent of the dimension.
AXES = 64
HASH_BITS = 7
MAX_HASHES = 5

SKETCH_BITS = 4 * AXES
# Maximum false negative rate of the sketch filter for pairs at the similarity threshold.
SKETCH_MISS_RATE = 1e-5

TARGET_BUCKET_SIZE = 256
BLOCK_SIZE = 1024

PIVOTS_PER_BUCKET = 8
# Safety margin that keeps core pairs above the similarity threshold despite floating-point rounding.
ANGLE_MARGIN = 1e-6

_PIVOTS_SCHEMA = "bucket bigint, pivots array<array<double>>"
_COUNTED_LINKS_SCHEMA = "node bigint, parent bigint, links bigint"


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    num_rows, num_cols = columns.shape
    stride = 1
    while stride < num_rows:
        pairs = columns.reshape(-1, 2, stride * num_cols)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(num_rows, num_cols) / math.sqrt(num_rows)


def _select_probe_buckets(rotations: Iterator[np.ndarray], probes: int) -> np.ndarray:
    """Return each row's lowest-cost bucket codes. An axis costs its squared magnitude gap to the nearest axis."""
    codes = np.zeros((1, 1), np.int64)
    costs = np.zeros((1, 1), np.float32)
    for rotated in rotations:
        axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :probes]
        nearest = np.take_along_axis(rotated, axes, axis=1)
        gaps = (np.abs(nearest[:, :1]) - np.abs(nearest)) ** 2
        codes = (
            codes[:, :, None] << HASH_BITS | (2 * axes + (nearest < 0))[:, None, :]
        ).reshape(len(axes), -1)
        costs = (costs[:, :, None] + gaps[:, None, :]).reshape(len(axes), -1)
        best = np.argsort(costs, axis=1, kind="stable")[:, :probes]
        codes = np.take_along_axis(codes, best, axis=1)
        costs = np.take_along_axis(costs, best, axis=1)
    return codes


@cache
def _random_signs(seed: int, table: int, number: int, size: int) -> np.ndarray:
    return np.random.default_rng([seed, table, number]).choice(
        np.float32([-1, 1]), (3, size, 1)
    )


def _rows_intersect(codes: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (codes[:, :, None] == other[:, None, :]).any(axis=(1, 2))


def _sketch_radius(threshold: float) -> int:
    """Return the Hamming distance cutoff for a pair at the threshold. Each bit differs with probability angle / pi."""
    flip_prob = math.acos(threshold) / math.pi
    cdf = 0.0
    for radius in range(SKETCH_BITS):
        cdf += (
            math.comb(SKETCH_BITS, radius)
            * flip_prob**radius
            * (1 - flip_prob) ** (SKETCH_BITS - radius)
        )
        if cdf >= 1 - SKETCH_MISS_RATE:
            return radius
    return SKETCH_BITS


def _pad_columns(matrix: np.ndarray) -> np.ndarray:
    padded = np.zeros(
        (max(AXES, 1 << (matrix.shape[1] - 1).bit_length()), len(matrix)), np.float32
    )
    padded[: matrix.shape[1]] = matrix.T
    return padded


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) for each vector dimension, with vectors rescaled to prevent overflow."""
    values, offsets = flatten_lists(vectors)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            values[np.repeat(dims == dim, dims)].reshape(-1, dim).astype(np.float64)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index with ``tables`` hash tables, each using ``hashes`` hash functions and ``probes`` probes."""

    tables: int
    hashes: int = 2
    probes: int = 3
    seed: int = 0

    @classmethod
    def for_recall(
        cls, num_vectors: int, threshold: float, recall: float, probes: int = 3
    ) -> "CrossPolytopeIndex":
        """Size the index to keep buckets small and find a pair at ``threshold`` with probability ``recall``.

        After a random rotation, the per-table collision probability depends only on the angle between two vectors,
        so it is estimated from random pairs.
        """
        bits = (num_vectors * probes // TARGET_BUCKET_SIZE).bit_length()
        hashes = min(max(2, math.ceil(bits / HASH_BITS)), MAX_HASHES)
        left, noise = np.random.default_rng(0).standard_normal(
            (2, hashes, 4000, AXES), np.float32
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        hit_rate = _rows_intersect(
            _select_probe_buckets(left, probes), _select_probe_buckets(right, probes)
        ).mean()
        if hit_rate < 0.01:
            raise ValueError(
                f"hashing cannot find pairs as far apart as cosine {threshold} among {num_vectors} vectors"
            )
        return cls(
            math.ceil(math.log(1 - recall) / math.log(1 - min(hit_rate, 0.999))),
            hashes,
            probes,
        )

    def buckets(self, vectors: pa.Array) -> np.ndarray:
        """Return bucket IDs indexed by (vector, table, probe). Each ID encodes the dimension, table and hashes.

        Only elementwise arithmetic is used, so the result is deterministic across batches and machines.
        """
        buckets = np.empty((len(vectors), self.tables, self.probes), np.int64)
        for rows, matrix in _group_by_dimension(vectors):
            dimension = matrix.shape[1]
            columns = _pad_columns(matrix)
            for table in range(self.tables):
                codes = _select_probe_buckets(
                    self._rotations(columns, table, self.hashes), self.probes
                )
                buckets[rows, table] = (dimension * self.tables + table) << (
                    HASH_BITS * self.hashes
                ) | codes
        return buckets

    def sketches(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's sketch: the sign bits of additional rotations, packed into bytes."""
        sketches = np.empty((len(vectors), SKETCH_BITS // 8), np.uint8)
        for rows, matrix in _group_by_dimension(vectors):
            rotations = self._rotations(
                _pad_columns(matrix), self.tables, SKETCH_BITS // AXES
            )
            sketches[rows] = np.packbits(np.hstack(list(rotations)) < 0, axis=1)
        return sketches

    def _rotations(
        self, columns: np.ndarray, table: int, num_rotations: int
    ) -> Iterator[np.ndarray]:
        for rotation_idx in range(num_rotations):
            rotated = columns
            for signs in _random_signs(self.seed, table, rotation_idx, len(columns)):
                rotated = hadamard(rotated * signs)
            yield rotated[:AXES].T

    def __call__(self, vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1)
        buckets = list_array(
            self.buckets(vectors).ravel(), offsets * self.tables * self.probes
        )
        sketches = binary_array(
            self.sketches(vectors).ravel(), offsets * SKETCH_BITS // 8
        ).cast(pa.binary())
        return pa.StructArray.from_arrays([buckets, sketches], ["buckets", "sketch"])


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    ((_, matrix),) = _group_by_dimension(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_pivots(
    threshold: float, sample: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's pivots: the normalized centroids of the densest neighbourhoods in its sample."""
    for start, end in zip(bounds, bounds[1:]):
        unit_vectors = _normalize_vectors(sample["vector"][start:end])
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        pivots = []
        while len(pivots) < PIVOTS_PER_BUCKET and is_similar.sum(axis=1).max() > 1:
            neighbours = is_similar[is_similar.sum(axis=1).argmax()]
            centroid = unit_vectors[neighbours].mean(axis=0)
            pivots.append(centroid / np.linalg.norm(centroid))
            is_similar &= ~neighbours & (unit_vectors @ pivots[-1] < threshold)
        if pivots:
            yield pa.record_batch(
                {"bucket": sample["bucket"][start : start + 1], "pivots": [pivots]}
            )


def _assign_clusters(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to the ``cluster`` of its bucket's nearest pivot, or drop it if beyond the threshold angle."""
    for batch in batches:
        for bucket in pc.unique(batch["bucket"]).to_pylist():
            rows = batch.filter(pc.equal(batch["bucket"], bucket))
            cosines = (
                _normalize_vectors(rows["vector"])
                @ np.array(rows["pivots"][0].as_py()).T
            )
            angles = np.arccos(cosines.max(axis=1).clip(-1, 1))
            # Cluster IDs are negative to avoid colliding with node IDs. Like bucket IDs, they sort by dimension.
            cluster_ids = -1 - PIVOTS_PER_BUCKET * bucket - cosines.argmax(axis=1)
            core_ids = pa.array(
                cluster_ids, mask=angles > math.acos(threshold) / 2 - ANGLE_MARGIN
            )
            assigned = rows.select(["node", "copies", "vector"]).append_column(
                "cluster", pa.array(cluster_ids)
            )
            yield assigned.append_column("core", core_ids).filter(
                angles <= math.acos(threshold)
            )


def _assign_home_buckets(
    distinct: DataFrame, skewed: DataFrame, block_size: int
) -> DataFrame:
    """Assign one home bucket to each vector in a skewed bucket, returning (node, bucket, blocks).

    Each vector picks its largest bucket, then adopts the most common pick among that bucket's vectors. This co-locates
    the members of a cluster where possible.
    """
    postings = lookup(
        distinct.select("node", F.explode("hashed.buckets").alias("bucket")),
        skewed,
        "bucket",
        "inner",
    )
    largest_bucket = F.max(F.struct("size", "bucket"))["bucket"].alias("choice")
    choices = materialize(
        postings.groupBy("node").agg(
            largest_bucket, F.collect_list("bucket").alias("buckets")
        )
    )
    votes = (
        choices.select(F.explode("buckets").alias("voter"), "choice")
        .groupBy("voter", "choice")
        .count()
    )
    top_choices = votes.groupBy("voter").agg(
        F.max(F.struct("count", "choice"))["choice"].alias("bucket")
    )
    home_buckets = materialize(
        lookup(choices, top_choices, {"choice": "voter"}).select("node", "bucket")
    )
    block_counts = home_buckets.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return materialize(lookup(home_buckets, block_counts, "bucket"))


def _cluster_vectors(
    distinct: DataFrame, home_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return the vectors near a pivot of their home bucket. For core members, ``core`` equals ``cluster``.

    Pivots are computed from a one-block sample of each home bucket. They affect only performance, never whether a pair
    is linked.
    """
    vectors = distinct.select("node", "copies", "vector")
    members = materialize(sparse_lookup(vectors, home_buckets, "node", "inner"))
    sample = members.filter(F.hash("node") % F.col("blocks") == 0)
    pivots = materialize(
        map_groups(
            sample,
            ["bucket"],
            partial(_compute_pivots, threshold),
            _PIVOTS_SCHEMA,
            ["node"],
        )
    )
    joined = lookup(members, pivots, "bucket", "inner")
    schema = f"{vectors.schema.toDDL()}, cluster long, core long"
    return materialize(joined.mapInArrow(partial(_assign_clusters, threshold), schema))


def _find_intra_cluster_links(
    clustered: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Find links within each cluster. Core links are counted from the core size; all other pairs are verified."""
    core_members = clustered.dropna(subset="core").drop("vector")
    core_stats = core_members.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("size")
    )
    core_links = lookup(core_members, core_stats, "core").select(
        "node", "parent", F.col("size") - F.col("copies")
    )
    members = clustered.withColumnRenamed("cluster", "bucket")
    verify = partial(_find_non_core_links, threshold)
    return compare_within_buckets(
        members, "node", block_size, verify, _COUNTED_LINKS_SCHEMA, "core"
    ).union(core_links)


def _assign_group_ids(tiles: TileBatch, settled: str) -> np.ndarray:
    """Return each row's group ID from the column named by ``settled``, falling back to its node ID when null."""
    return pc.coalesce(tiles.rows[settled], tiles.rows["node"]).to_numpy()


def _filter_candidate_postings(
    radius: int, tiles: TileBatch
) -> Iterator[pa.RecordBatch]:
    """Yield rows whose tile contains a sketch from outside their cluster within Hamming distance ``radius``."""
    words = (
        flatten_bytes(tiles.rows["sketch"])[0]
        .view(np.uint64)
        .reshape(len(tiles.rows), -1)
        .T.copy()
    )
    is_candidate = np.zeros(len(tiles.rows), bool)
    group_ids = _assign_group_ids(tiles, "cluster")
    for left, right in tiles.pairs():
        is_similar = (
            sum(
                np.bitwise_count(word[left] ^ word[right]).astype(np.uint16)
                for word in words
            )
            <= radius
        )
        is_similar &= group_ids[left] != group_ids[right]
        is_candidate[left[is_similar]] = is_candidate[right[is_similar]] = True
    yield tiles.rows.select(["bucket", "node", "cluster"]).filter(is_candidate)


def _find_similar_pairs(
    tiles: TileBatch, threshold: float, settled: str
) -> Iterator[np.ndarray]:
    """Yield bounded batches of row index pairs whose cosine similarity is at least ``threshold``.

    Pairs that share a non-null value in the column named by ``settled`` are skipped.
    """
    buffer = []
    num_buffered = 0
    group_ids = _assign_group_ids(tiles, settled)
    for rows, matrix in _group_by_dimension(tiles.rows["vector"]):
        # Buckets are sorted by dimension, so rows with the same dimension are contiguous.
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        offset = rows[0]
        bounds = (
            tiles.bounds[
                (offset <= tiles.bounds) & (tiles.bounds <= offset + len(rows))
            ]
            - offset
        )
        first_partner = tiles.first_partner[rows] - offset
        for start, right_start, end in zip(
            bounds.tolist(), first_partner[bounds[:-1]].tolist(), bounds[1:].tolist()
        ):
            if right_start == end:
                continue
            left_end = right_start if first_partner[right_start] == end else end
            left, right = np.nonzero(
                unit_vectors[start:left_end] @ unit_vectors[right_start:end].T
                >= threshold
            )
            mask = right + right_start >= first_partner[left + start]
            mask &= (
                group_ids[left + start + offset]
                != group_ids[right + right_start + offset]
            )
            if mask.any():
                buffer.append(
                    np.stack([left[mask] + start, right[mask] + right_start]) + offset
                )
                num_buffered += buffer[-1].shape[1]
            if num_buffered >= PAIR_BATCH_SIZE:
                yield np.concatenate(buffer, axis=1)
                buffer, num_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _build_counted_links(
    tiles: TileBatch, indices: np.ndarray, other: np.ndarray
) -> pa.RecordBatch:
    node_ids = tiles.rows["node"].to_numpy()
    copies = tiles.rows["copies"].to_numpy()
    linked_nodes, roots = local_components(node_ids[indices], node_ids[other])
    link_counts = np.zeros(len(linked_nodes), np.int64)
    np.add.at(
        link_counts,
        linked_nodes.searchsorted(node_ids[np.r_[indices, other]]),
        copies[np.r_[other, indices]],
    )
    return pa.record_batch(
        {"node": linked_nodes, "parent": roots, "links": link_counts}
    )


def _find_non_core_links(
    threshold: float, tiles: TileBatch
) -> Iterator[pa.RecordBatch]:
    return (
        _build_counted_links(tiles, *pairs)
        for pairs in _find_similar_pairs(tiles, threshold, "core")
    )


def _verify_candidate_links(
    index: CrossPolytopeIndex, threshold: float, tiles: TileBatch
) -> Iterator[pa.RecordBatch]:
    bucket_ids = tiles.rows["bucket"].to_numpy()
    for pairs in _find_similar_pairs(tiles, threshold, "cluster"):
        rows, (left, right) = np.unique(pairs, return_inverse=True)
        probed_buckets = index.buckets(tiles.rows["vector"].take(rows))
        earlier_buckets = np.where(
            probed_buckets < bucket_ids[rows, None, None], probed_buckets, -1
        )
        for table in range(index.tables):
            is_new = ~_rows_intersect(
                earlier_buckets[left, table], probed_buckets[right, table]
            )
            left, right = left[is_new], right[is_new]
        yield _build_counted_links(tiles, rows[left], rows[right])


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def _split_by_uniqueness(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split rows into those with null, definitely unique and possibly duplicated vectors. Only hashes are shuffled."""
    rows = rows.withColumn(
        "digest", F.when(F.isnotnull("vector"), F.xxhash64("vector"))
    )
    digests = materialize(rows.drop("vector"))
    duplicate_digests = materialize(
        digests.dropna(subset="digest").groupBy("digest").count().filter("count > 1")
    )
    flagged = flag_possible_matches(
        rows.dropna(subset="vector"), duplicate_digests, "digest", "shared"
    )
    unique, possible_dups = (
        flagged.filter(F.col("shared") == flag).select("id", "vector")
        for flag in (False, True)
    )
    return digests.filter(F.isnull("digest")), unique, possible_dups


def _find_links(
    distinct: DataFrame, index: CrossPolytopeIndex, threshold: float, block_size: int
) -> DataFrame:
    """Return rows with a ``node``, a ``parent`` in the same component, and a partial count of verified ``links``."""
    bucket = F.explode("hashed.buckets").alias("bucket")
    skewed = find_skewed_buckets(distinct.select(bucket), block_size)
    intra_cluster_links = []
    if skewed.isEmpty():
        labelled = distinct.withColumn("cluster", F.lit(None).cast("bigint"))
    else:
        clustered = _cluster_vectors(
            distinct, _assign_home_buckets(distinct, skewed, block_size), threshold
        )
        skewed = None
        labelled = lookup(
            distinct, clustered.select("node", "cluster"), "node", one_to_one=True
        )
        intra_cluster_links.append(
            _find_intra_cluster_links(clustered, threshold, block_size)
        )

    sketches = labelled.select("node", "cluster", "hashed.sketch", bucket)
    prefilter = partial(_filter_candidate_postings, _sketch_radius(threshold))
    schema = "bucket bigint, node bigint, cluster bigint"
    sketch_matches = compare_within_buckets(
        sketches, "node", block_size, prefilter, schema, "cluster", skewed
    )
    node_buckets = materialize(
        sketch_matches.groupBy("node", "cluster").agg(
            F.collect_set("bucket").alias("buckets")
        )
    )
    candidates = materialize(
        sparse_lookup(
            distinct.select("node", "copies", "vector"), node_buckets, "node", "inner"
        )
    )
    postings = candidates.withColumn("bucket", F.explode("buckets")).drop("buckets")
    verify = partial(_verify_candidate_links, index, threshold)
    verified_links = compare_within_buckets(
        postings, "node", block_size, verify, _COUNTED_LINKS_SCHEMA, "cluster"
    )
    return materialize(union_tables([verified_links, *intra_cluster_links]))


def _summarize_linked_nodes(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``links`` and the smallest key in its connected ``component``."""
    roots = connected_components(
        links.filter(F.col("node") != F.col("parent"))
        .select("node", "parent")
        .distinct()
    )
    linked = lookup(
        links.groupBy("node").agg(F.sum("links").alias("links")),
        roots,
        "node",
        one_to_one=True,
    )
    linked = lookup(linked, distinct.select("node", "id"), "node", one_to_one=True)
    linked = materialize(linked.withColumn("root", F.coalesce("root", "node")))
    component_ids = linked.groupBy("root").agg(F.min("id").alias("component"))
    return materialize(lookup(linked.drop("id"), component_ids, "root").drop("root"))


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    index: CrossPolytopeIndex | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near-duplicate vectors into connected components by cosine similarity.

    Returns one row per input row with its key, ``n_links``, ``component_id`` (the smallest key in its component) and
    ``kept``. Other columns are neither read nor returned, and empty input produces empty output.

    Pairs below ``threshold`` are never linked. A pair exactly at the threshold is found with probability ``recall``
    regardless of table size, and more similar pairs with higher probability. Identical vectors are always linked. Pass
    ``index`` to override the automatic index sizing.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Vectors of different
    dimensions are not linked to each other. Duplicate rows are all returned and linked to each other. A component's ID
    is null only if all of its keys are null.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    rows = embeddings.select(
        F.col(key).alias("id"),
        F.when(_is_finite_nonzero(vector), F.col(vector)).alias("vector"),
    )
    index = index or CrossPolytopeIndex.for_recall(rows.count(), threshold, recall)
    invalid, unique, possible_dups = _split_by_uniqueness(rows)
    deduplicated = possible_dups.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct = deduplicated.unionByName(unique.withColumn("copies", F.lit(1)))
    hashed = map_lists(
        embeddings.sparkSession,
        "vector",
        index,
        "struct<buckets: array<bigint>, sketch: binary>",
    )
    distinct = materialize(
        distinct.withColumn("hashed", hashed).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    linked = _summarize_linked_nodes(
        distinct, _find_links(distinct, index, threshold, block_size)
    )

    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    output_cols = n_links, F.coalesce("component", "id").alias("component_id")
    unique_results = lookup(
        distinct.filter("copies = 1"), linked, "node", one_to_one=True
    ).select("id", *output_cols)
    dup_groups = lookup(
        distinct.filter("copies > 1"), linked, "node", one_to_one=True
    ).select("vector", *output_cols)
    dup_results = lookup(
        possible_dups, materialize(dup_groups), "vector", "inner"
    ).drop("vector")
    invalid_results = invalid.select(
        "id", F.lit(0).alias("n_links"), F.col("id").alias("component_id")
    )
    is_representative = F.col("component_id").eqNullSafe(F.col("id")).alias("kept")
    return union_tables([unique_results, dup_results, invalid_results]).select(
        F.col("id").alias(key), "n_links", "component_id", is_representative
    )
