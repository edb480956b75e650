"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1-, 2- and 3-grams. Spherical k-means
clusters each language's training vectors, so different scripts, registers and short texts can have their own centroids.
A text is assigned the language of the centroid with the highest cosine similarity. The prediction is rejected if the
distance exceeds that of nearly all training texts in that language. Prediction takes a single pass with no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.errors import DataError
from tablemend.llm.batches import map_texts, sizes_to_offsets, valid_text, with_output
from tablemend.llm.sampling import SampleLimit, collect_training_sample

UNDETERMINED = "und"
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
DISTANCE_BINS = 1000
CHARACTERS_AT_ONCE = 1 << 20

MAX_CENTROIDS = 2048

_PREDICTION_SCHEMA = (
    "struct<nearest: string, score: double, rejected: boolean, lang: string>"
)
_PREDICTION_TYPE = pa.struct(
    {
        "nearest": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "lang": pa.string(),
    }
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")

SparseVector = tuple[np.ndarray, np.ndarray]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ),
        "<u4",
    )


def _term_frequencies(text: str) -> SparseVector:
    """Return the feature indices and square-root-scaled counts of a text containing at least one letter."""
    counts = np.zeros(NUM_FEATURES, np.int64)
    overlap = np.uint32([_SPACE])
    text = f"{text} "
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        chunk = np.frombuffer(
            text[start : start + CHARACTERS_AT_ONCE].encode("utf-32-le"), "<u4"
        )
        characters = np.concatenate([overlap, _build_case_fold_table()[chunk]])
        non_space = characters != _SPACE
        characters = characters[np.r_[True, non_space[1:] | non_space[:-1]]]
        hashes = characters * _HASH_MULTIPLIER
        chunk_slice = slice(len(overlap), None)
        ngrams = [hashes[chunk_slice][characters[chunk_slice] != _SPACE]]
        for shift in range(1, MAX_NGRAM_LENGTH):
            hashes = (
                (hashes[:-1] >> 7) + hashes[:-1] + characters[shift:]
            ) * _HASH_MULTIPLIER
            ngrams.append(hashes[max(len(overlap) - shift, 0) :])
        counts += np.bincount(
            np.concatenate(ngrams) >> (32 - FEATURE_BITS), minlength=NUM_FEATURES
        )
        overlap = characters[1 - MAX_NGRAM_LENGTH :]
    features = np.flatnonzero(counts > 0)
    return features, np.sqrt(counts[features], dtype=np.float32)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _tfidf_vector(frequencies: SparseVector, idf: np.ndarray) -> SparseVector:
    features, weights = frequencies
    weights = weights * idf[features]
    return features, weights / np.linalg.norm(weights)


def _fit_spherical_kmeans(
    vectors: list[SparseVector], k: int, num_iterations: int = 8
) -> np.ndarray:
    """Run spherical k-means and return at most ``k`` unit-length centroids."""
    features, weights = map(np.concatenate, zip(*vectors))
    sizes = np.array([len(indices) for indices, _ in vectors])
    starts = sizes_to_offsets(sizes)[:-1]

    def compute_centroid(member_mask: np.ndarray) -> np.ndarray:
        total = np.bincount(
            features, weights * np.repeat(member_mask, sizes), NUM_FEATURES
        )
        return (total / np.linalg.norm(total)).astype(np.float32)

    def compute_similarities(centroids: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                np.add.reduceat(centroid[features] * weights, starts)
                for centroid in centroids
            ]
        )

    # k-means++ style initialization: start from the mean, then sample by squared distance to the nearest centroid.
    rng, centroids = np.random.default_rng(0), [
        compute_centroid(np.ones(len(vectors), bool))
    ]
    for _ in range(k - 1):
        sq_distances = (
            1 - compute_similarities(centroids).max(axis=0).astype(float)
        ) ** 2 + 1e-12
        centroids.append(
            compute_centroid(
                np.arange(len(vectors))
                == rng.choice(len(vectors), p=sq_distances / sq_distances.sum())
            )
        )
    for _ in range(num_iterations):
        assignments = compute_similarities(centroids).argmax(axis=0)
        centroids = [
            compute_centroid(assignments == cluster)
            for cluster in np.unique(assignments)
        ]
    return np.array(centroids)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted IDF weights, centroids (one per column) with their languages, and per-language distance thresholds."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: dict[str, float]

    def guess(self, text: str) -> tuple[str, float, bool, str]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, True, UNDETERMINED
        features, weights = _tfidf_vector(_term_frequencies(text), self.idf)
        similarities = weights @ self.centroids.take(features, axis=0)
        best_index = int(similarities.argmax())
        nearest = self.languages[best_index]
        score = min(float(similarities[best_index]), 1.0)
        rejected = 1 - score > self.radii.get(nearest, 0)
        return nearest, score, rejected, UNDETERMINED if rejected else nearest

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.guess(text) for text in texts.to_pylist()], _PREDICTION_TYPE
        )


def _count_features(
    weights: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted document frequencies. Index ``NUM_FEATURES`` holds the weighted document total."""
    counts = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in batches:
        for text, language in zip(
            batch["text"].to_pylist(), batch["label"].to_pylist()
        ):
            if _has_letter(text):
                counts[np.r_[_term_frequencies(text)[0], NUM_FEATURES]] += weights[
                    language
                ]
    yield pa.record_batch(
        {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
    )


def _compute_idf(labelled_df: DataFrame, label_counts: dict[str, int]) -> np.ndarray:
    """Compute IDF with languages weighted about equally, so the majority language's n-grams are not down-weighted."""
    count_fn = partial(
        _count_features,
        {
            language: round(max(label_counts.values()) / count)
            for language, count in label_counts.items()
        },
    )
    totals = (
        labelled_df.mapInArrow(count_fn, "feature bigint, texts bigint")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    doc_freqs = np.ones(NUM_FEATURES + 1)
    doc_freqs[totals[0].to_numpy()] += totals[1].to_numpy()
    return (1 + np.log(doc_freqs[NUM_FEATURES] / doc_freqs[:NUM_FEATURES])).astype(
        np.float32
    )


def _compute_distance_thresholds(
    labelled_df: DataFrame, model: LanguageModel, coverage: float
) -> dict[str, float]:
    """Return each language's ``coverage`` quantile of cosine distance over its correctly classified texts."""
    predictions_df = identify_languages(labelled_df, model).select(
        "label", "language.nearest", "language.score"
    )
    distance_bin = F.ceil((1 - F.col("score")) * DISTANCE_BINS).alias("step")
    histogram_df = predictions_df.groupBy("nearest", distance_bin).agg(
        F.count_if(F.col("label") == F.col("nearest")).alias("texts")
    )
    threshold = F.percentile("step", coverage, F.col("texts")) / DISTANCE_BINS
    return dict(
        histogram_df.groupBy("nearest")
        .agg(threshold.alias("distance"))
        .dropna()
        .collect()
    )


def fit_language_model(
    documents: DataFrame,
    centroids_per_language: int = 4,
    coverage: float = 0.995,
    margin: float = 0.25,
    sample_limit: SampleLimit = SampleLimit(),
    label: str = "lang",
    text: str = "text",
    max_centroids: int = MAX_CENTROIDS,
) -> LanguageModel:
    """Fit centroids on a language-balanced sample capped by ``sample_limit``, and IDF and thresholds on all rows.

    One pass computes document frequencies. A second finds the ``coverage`` quantile of cosine distance for each
    language. The rejection threshold is then ``distance + margin * (1 - distance)``. Rows with a null label or no
    letters are ignored. If no rows remain, the model predicts ``und`` for every text.

    The model is sent to every worker and takes 128 KB per centroid. Raises ``DataError`` if the languages would need
    more than ``max_centroids`` in total; the default allows 256 MB.
    """
    labelled_df = documents.select(
        valid_text(text).alias("text"), F.col(label).cast("string").alias("label")
    )
    labelled_df = labelled_df.filter(F.col("label").isNotNull())
    label_counts = dict(labelled_df.groupBy("label").count().take(max_centroids + 1))
    if len(label_counts) * centroids_per_language > max_centroids:
        raise DataError(
            f"so many languages would need more centroids than max_centroids={max_centroids}"
        )
    idf = _compute_idf(labelled_df, label_counts)
    vectors_by_language: dict[str, list[SparseVector]] = {}
    for value, language in zip(
        *collect_training_sample(labelled_df, "label", sample_limit)
    ):
        if _has_letter(sample := value.as_py()):
            features, weights = _tfidf_vector(_term_frequencies(sample), idf)
            vectors_by_language.setdefault(language, []).append(
                (features.astype(np.int32), weights)
            )

    clusters = {
        language: _fit_spherical_kmeans(
            vectors_by_language[language], centroids_per_language
        )
        for language in sorted(vectors_by_language)
    }
    centroids = np.concatenate(
        [np.empty((0, NUM_FEATURES), np.float32), *clusters.values()]
    )
    languages = tuple(
        language
        for language, language_centroids in clusters.items()
        for _ in language_centroids
    )
    model = LanguageModel(idf, np.ascontiguousarray(centroids.T), languages, {})
    thresholds = _compute_distance_thresholds(labelled_df, model, coverage)
    return replace(
        model,
        radii={
            language: radius + margin * (1 - radius)
            for language, radius in thresholds.items()
        },
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct column with the language predicted from each document's full text.

    The struct contains ``nearest`` (the nearest centroid's language), ``score`` (its cosine similarity, from 0 to 1),
    ``rejected`` (whether the distance exceeds the threshold) and ``lang`` (``nearest``, or ``und`` if rejected). Null
    texts and texts without letters are rejected, with ``nearest`` set to ``und`` and a score of 0. Ties are broken by
    language name in ascending order.

    Duplicate rows get identical results, and empty input produces empty output. An existing column with the same name
    as ``output`` is preserved as ``input_<output>``.
    """
    return with_output(
        documents,
        output,
        map_texts(documents.sparkSession, text, model, _PREDICTION_SCHEMA),
    )
