"""Size-limited training samples and the train/holdout split."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.llm.batches import valid_text
from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a classifier's training sample. Caps how much data is collected to the driver."""

    rows: int = 4000
    text_bytes: int = 24 << 20


def is_held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Flag holdout rows: one in ``folds``, by the CRC-32 of the key cast to string, plus all rows with a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(True))


def collect_training_sample(
    documents: DataFrame,
    label: str,
    limit: SampleLimit,
    labels: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[pa.Array, list]:
    """Collect distinct, untruncated texts and their labels, class-balanced as far as the minority classes allow.

    ``label`` is a column of ``documents``, or of a ``labels`` table joined on ``key``. Unlabelled rows, null and empty
    texts, and texts or keys with conflicting labels are excluded. The sample depends only on the texts and labels, not
    on keys or partitioning. Sampling uses hashes and sizes; only the selected texts are collected.
    """

    def deduplicate_labels(df: DataFrame, *keys: str) -> DataFrame:
        grouped = df.groupBy(*keys).agg(
            F.min("label").alias("label"), F.max("label").alias("last")
        )
        return grouped.filter(F.col("label") == F.col("last")).drop("last")

    digest = F.xxhash64(text).alias("digest")
    size = F.octet_length(text).alias("size")
    if labels is None:
        labelled = documents.select(digest, size, F.col(label).alias("label"))
    else:
        unique_labels = deduplicate_labels(
            labels.select(F.col(key).alias("key"), F.col(label).alias("label")), "key"
        )
        labelled = lookup(
            documents.select(digest, size, F.col(key).alias("key")),
            unique_labels,
            "key",
            "inner",
        )
    candidates = materialize(
        deduplicate_labels(
            labelled.filter(F.col("size").between(1, limit.text_bytes)),
            "digest",
            "size",
        )
    )

    # Estimate each text's rank within its class: scale its hash to [0, 1] and multiply by the class size.
    with_class_counts = lookup(
        candidates, materialize(candidates.groupBy("label").count()), "label"
    )
    rank = (F.col("digest") / 2.0**64 + 0.5) * F.col("count")
    label_by_digest = {}
    remaining_bytes = limit.text_bytes
    for row in with_class_counts.orderBy(rank, "digest").limit(limit.rows).collect():
        if row["size"] <= remaining_bytes:
            label_by_digest[row["digest"]], remaining_bytes = (
                row["label"],
                remaining_bytes - row["size"],
            )

    sampled_digests = documents.sparkSession.createDataFrame(
        pa.table({"digest": pa.array(label_by_digest.keys(), pa.int64())})
    )
    sampled_texts = documents.select(digest, F.col(text).alias("text")).join(
        F.broadcast(sampled_digests), "digest", "semi"
    )
    sample = (
        sampled_texts.distinct()
        .select("digest", valid_text("text").alias("text"))
        .toArrow()
        .sort_by("digest")
    )
    return sample["text"].combine_chunks(), [
        label_by_digest[digest] for digest in sample["digest"].to_pylist()
    ]
