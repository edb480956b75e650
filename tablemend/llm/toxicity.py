"""Toxicity scoring using a bidirectional gated recurrent network with attention pooling.

Each text is split into overlapping windows of words and gets the maximum window score. A few abusive words therefore
affect the score regardless of their position or the length of the text.

Each word is represented by both a whole-word feature and its character n-grams, so that unseen inflections are
recognised. Both have a learned embedding and an *evidence* score: how strongly the feature is associated with toxic
training texts. Labels apply to whole texts, in which most words are harmless, so the evidence directs training to the
relevant words. It is cross-fitted to avoid label leakage: a training text sees only out-of-fold evidence, just as an
unseen text would.

Scoring is a single pass over the rows, with no shuffle.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.llm.batches import map_texts, sizes_to_offsets, with_output
from tablemend.llm.recurrent import (
    Adam,
    ForwardCache,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from tablemend.llm.sampling import SampleLimit, collect_training_sample
from tablemend.llm.words import Words
from tablemend.operators.names import unique_column_name

EMBEDDING_BITS = 16
EVIDENCE_BITS = 17
NUM_FOLDS = 8
WINDOW_BATCH_SIZE = 512

# The evidence tests whether a feature is a toxicity marker, meaning only this fraction of texts with it are clean.
MARKER_EXCEPTION_RATE = 0.1
EVIDENCE_SCALE = 16.0

_WORD, _GRAM = 0, 1


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    window: int = 64
    stride: int = 48
    embedding: int = 4
    hidden: int = 8
    rounds: int = 5
    steps_per_round: int = 96
    batch: int = 64
    rate: float = 0.02
    embedding_rate: float = 0.5
    word_dropout: float = 0.15
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError(
                "windows overlap only if the stride lies between 0 and their size"
            )


def _to_hash_buckets(features: np.ndarray, bits: int) -> np.ndarray:
    return (features >> 32 - bits).astype(np.intp)


class Evidence:
    """Per-feature log-likelihood ratio of being a toxicity marker versus being unrelated, squashed into [0, 1).

    It is computed from each feature's document frequency in clean and toxic texts. On a hash collision, the feature
    with the highest ratio is kept; a lookup never returns another feature's evidence.
    """

    def __init__(self, features: np.ndarray, counts: np.ndarray):
        clean_counts, toxic_counts = counts
        base_rate = np.clip(
            toxic_counts.sum() / max(counts.sum(), 1),
            0.01,
            1 - 2 * MARKER_EXCEPTION_RATE,
        )
        log_ratios = toxic_counts * math.log(
            (1 - MARKER_EXCEPTION_RATE) / base_rate
        ) + clean_counts * math.log(MARKER_EXCEPTION_RATE / (1 - base_rate))
        marker_indices = np.flatnonzero(log_ratios > 0)
        marker_indices = marker_indices[
            np.argsort(-log_ratios[marker_indices], kind="stable")
        ]
        buckets, best_per_bucket = np.unique(
            _to_hash_buckets(features[marker_indices], EVIDENCE_BITS), return_index=True
        )
        self._features = np.zeros(1 << EVIDENCE_BITS, np.uint32)
        self._values = np.zeros(1 << EVIDENCE_BITS, np.float32)
        self._features[buckets] = features[marker_indices[best_per_bucket]]
        self._values[buckets] = np.tanh(
            log_ratios[marker_indices[best_per_bucket]] / EVIDENCE_SCALE
        )

    def of(self, features: np.ndarray) -> np.ndarray:
        buckets = _to_hash_buckets(features, EVIDENCE_BITS)
        return self._values.take(buckets) * (self._features.take(buckets) == features)


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, plus embeddings and evidence for word and character n-gram features (about 3 MB in total)."""

    settings: TrainingConfig
    weights: Weights
    embeddings: np.ndarray
    evidence: Evidence

    def inputs(self, words: Words, word_ids: np.ndarray) -> np.ndarray:
        """Build the input matrix: one row for each of the distinct ``word_ids``, plus a final zero row for padding.

        Each row holds the word embedding, n-gram embedding, word evidence, and maximum and mean n-gram evidence.
        """
        word_features, (grams, counts) = words.word_features[word_ids], words.grams_of(
            word_ids
        )
        starts = sizes_to_offsets(counts)[:-1]
        dim = self.settings.embedding
        inputs = np.zeros((len(word_ids) + 1, 2 * dim + 3), np.float32)
        inputs[:-1, :dim] = self.embeddings[_WORD].take(
            _to_hash_buckets(word_features, EMBEDDING_BITS), axis=0
        )
        gram_vectors = self.embeddings[_GRAM].take(
            _to_hash_buckets(grams, EMBEDDING_BITS), axis=0
        )
        gram_evidence = self.evidence.of(grams)
        inputs[:-1, dim:-3] = (
            np.add.reduceat(gram_vectors, starts)
            / np.sqrt(counts, dtype=np.float32)[:, None]
        )
        inputs[:-1, -3] = self.evidence.of(word_features)
        inputs[:-1, -2] = np.maximum.reduceat(gram_evidence, starts)
        inputs[:-1, -1] = np.add.reduceat(gram_evidence, starts) / counts
        return inputs

    def read(
        self, inputs: np.ndarray, windows: np.ndarray, for_training: bool = False
    ) -> ForwardCache:
        """Run the forward pass over windows whose tokens are row indices into ``inputs``."""
        return forward(
            self.weights,
            inputs.take(windows.T, axis=0).mT,
            windows.T >= 0,
            for_training,
        )

    def window_logits(self, words: Words, windows: np.ndarray) -> np.ndarray:
        inputs = self.inputs(words, np.arange(len(words.word_features)))
        logits = np.empty(len(windows))
        for start in range(0, len(windows), WINDOW_BATCH_SIZE):
            batch = slice(start, start + WINDOW_BATCH_SIZE)
            logits[batch] = self.read(inputs, windows[batch]).logits
        return logits

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        windows, offsets = words.windows(self.settings.window, self.settings.stride)
        scores = np.zeros(len(texts))
        has_words = np.diff(offsets) > 0
        scores[has_words] = sigmoid(
            np.maximum.reduceat(
                self.window_logits(words, windows), offsets[:-1][has_words]
            )
        )
        return pa.array(scores)


def _count_texts_per_feature(
    words: Words, toxic: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Count the clean and toxic texts that contain each feature. ``features`` must be sorted."""
    indexed_words = replace(
        words,
        word_features=features.searchsorted(words.word_features),
        gram_features=features.searchsorted(words.gram_features),
    )
    counts = np.zeros((2, len(features)), np.int32)
    for label, start, end in zip(toxic, words.text_offsets, words.text_offsets[1:]):
        word_ids = np.unique(words.tokens[start:end])
        counts[label][
            np.r_[
                indexed_words.word_features[word_ids],
                indexed_words.grams_of(word_ids)[0],
            ]
        ] += 1
    return counts


class _Fold:
    """One fold of training texts, with a view of the model that uses out-of-fold evidence and shares all else."""

    def __init__(self, words: Words, toxic: np.ndarray, model: ToxicityModel):
        self.words, self.model = words, model
        self.windows, offsets = words.windows(
            model.settings.window, model.settings.stride
        )
        has_words = np.diff(offsets) > 0
        self.toxic = toxic[has_words]
        self.offsets = np.r_[offsets[:-1][has_words], offsets[-1]]
        evidence = model.inputs(words, np.arange(len(words.word_features)))[:, -3:].sum(
            axis=1
        )
        self._focus_on(evidence[self.windows].max(axis=1))

    def _focus_on(self, scores: np.ndarray) -> None:
        """Select each text's highest-scoring window for training, since that window determines the text's score."""
        top_indices = [
            start + scores[start:end].argmax()
            for start, end in zip(self.offsets, self.offsets[1:])
        ]
        self.worst = self.windows[top_indices]

    def refocus(self) -> None:
        self._focus_on(self.model.window_logits(self.words, self.windows))

    def train(self, optimiser: Adam, lr_scale: float, rng: np.random.Generator) -> None:
        """Run one mini-batch step on the cross-entropy loss, using Adam for the network and SGD for the embeddings."""
        model = self.model
        config = self.model.settings
        dim = self.model.settings.embedding
        batch_indices = rng.integers(len(self.toxic), size=config.batch)
        windows = self.worst[batch_indices]
        word_ids = np.unique(windows[windows >= 0])
        windows = np.where(windows >= 0, word_ids.searchsorted(windows), -1)
        inputs = model.inputs(self.words, word_ids)
        # Word dropout simulates unseen inflections: the word is out of vocabulary and its n-grams only partly known.
        dropped = np.flatnonzero(rng.random(len(word_ids)) < config.word_dropout)
        inputs[dropped, :dim] = inputs[dropped, -3] = 0
        inputs[dropped, -1] *= 0.5
        cache = model.read(inputs, windows, for_training=True)
        errors = sigmoid(cache.logits) - self.toxic[batch_indices].astype(np.float32)
        gradients, d_inputs = backward(
            model.weights, cache, errors / len(batch_indices)
        )
        optimiser.step(gradients, lr_scale * config.rate)

        rows = windows.T.ravel() % len(inputs)
        updates = np.stack(
            [
                np.bincount(rows, d_inputs[:, i].ravel(), len(inputs))[:-1]
                for i in range(2 * dim)
            ],
            axis=1,
        )
        updates *= -lr_scale * config.embedding_rate
        updates[dropped, :dim] = 0
        grams, counts = self.words.grams_of(word_ids)
        gram_updates = np.repeat(
            updates[:, dim:] / np.sqrt(counts)[:, None], counts, axis=0
        )
        for kind, features, feature_updates in (
            (_WORD, self.words.word_features[word_ids], updates),
            (_GRAM, grams, gram_updates),
        ):
            buckets = _to_hash_buckets(features, EMBEDDING_BITS)
            for i in range(dim):
                model.embeddings[kind, :, i] += np.bincount(
                    buckets, feature_updates[:, i], 1 << EMBEDDING_BITS
                )


def train_network(
    texts: pa.Array, toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on texts labelled 0 or 1, reselecting each text's top-scoring window between rounds of gradient steps."""
    rng = np.random.default_rng(config.seed)
    weights = init_weights(2 * config.embedding + 3, config.hidden, rng)
    embeddings = np.zeros((2, 1 << EMBEDDING_BITS, config.embedding), np.float32)
    by_label = np.argsort(toxic, kind="stable")
    splits = [
        (Words.of(texts.take(rows)), toxic[rows])
        for rows in (by_label[fold::NUM_FOLDS] for fold in range(NUM_FOLDS))
    ]
    features = np.unique(
        np.concatenate(
            [np.r_[words.word_features, words.gram_features] for words, _ in splits]
        )
    )
    counts_per_fold = [_count_texts_per_feature(*split, features) for split in splits]
    total_counts = sum(counts_per_fold)
    model = ToxicityModel(config, weights, embeddings, Evidence(features, total_counts))
    if not total_counts.any(axis=1).all():
        weights["intercept"][:] = -np.inf
        return model

    folds = [
        _Fold(
            words,
            labels,
            replace(model, evidence=Evidence(features, total_counts - fold_counts)),
        )
        for (words, labels), fold_counts in zip(splits, counts_per_fold)
        if fold_counts.any()
    ]
    optimiser = Adam(weights)
    total_steps = config.rounds * config.steps_per_round
    for step in range(total_steps):
        if step and step % config.steps_per_round == 0:
            for fold in folds:
                fold.refocus()
        folds[step % len(folds)].train(optimiser, 1 - step / total_steps, rng)
    return model


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    sample_limit: SampleLimit = SampleLimit(),
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit the model on a sample of the labelled documents, capped at ``sample_limit``.

    The sample is class-balanced as far as the number of toxic documents allows. Null labels, labels other than 0 and 1,
    and texts without words are ignored, and duplicates count once. If either class is then missing, the model scores
    every text 0.
    """
    valid_labels = labels.select(key, F.col(label).try_cast("int").alias(label)).filter(
        F.col(label).isin(0, 1)
    )
    texts, toxic = collect_training_sample(
        documents, label, sample_limit, valid_labels, key, text
    )
    return train_network(texts, np.array(toxic, np.int64), config)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a toxicity score from 0 to 1, the maximum over all windows of the full text.

    Null texts and texts without words score 0. Duplicate rows get the same score, and empty input produces no rows.
    An existing column that collides with ``output`` is preserved as ``input_<output>``.
    """
    return with_output(
        documents, output, map_texts(documents.sparkSession, text, model, "double")
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, unchanged. Null and empty texts are retained."""
    score_column = unique_column_name("toxicity", documents)
    return (
        score_toxicity(documents, model, text, score_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )
