"""Word tokenization with 32-bit hashed word and character n-gram features, and overlapping token windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from tablemend.llm.batches import (
    as_bytes,
    binary_array,
    concatenated_ranges,
    flatten_bytes,
    sizes_to_offsets,
)

NGRAM_LENGTHS = (4, 5)

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's UTF-8 byte n-grams, including boundary markers. Return flattened hashes and per-word offsets."""
    prefix, suffix, separator = (
        pa.scalar(marker, pa.large_binary())
        for marker in (b"<", b">" * (max(NGRAM_LENGTHS) - 2), b"")
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(prefix, words, suffix, separator)
    )
    counts = np.diff(offsets) - max(NGRAM_LENGTHS) + 1
    starts = concatenated_ranges(offsets[:-1], counts)
    hashes = np.zeros(len(starts), np.uint32)
    ngram_hashes = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (
            (hashes >> 9) + hashes + data[length - 1 :][starts]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngram_hashes.append(hashes)
    return np.stack(ngram_hashes, axis=1).ravel(), sizes_to_offsets(counts) * len(
        NGRAM_LENGTHS
    )


@dataclass(frozen=True)
class Words:
    """A batch of lowercased, tokenized texts. ``tokens`` holds vocabulary indices; features are per distinct word."""

    tokens: np.ndarray
    text_offsets: np.ndarray
    word_features: np.ndarray
    gram_features: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = flatten_bytes(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            )
        )
        in_word = _IS_WORD_BYTE[data]
        prev_in_word = np.r_[False, in_word]
        prev_in_word[offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_bytes = data[in_word]
        encoded = binary_array(
            word_bytes, np.r_[np.flatnonzero(is_word_start[in_word]), len(word_bytes)]
        ).dictionary_encode()
        hashes = np.fromiter(
            map(xxh32_intdigest, as_bytes(encoded.dictionary)), np.uint32
        )
        text_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
        return cls(
            encoded.indices.to_numpy(),
            text_offsets,
            hashes,
            *_hash_ngrams(encoded.dictionary)
        )

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened n-gram features and per-word feature counts for the given vocabulary indices."""
        counts = self.gram_offsets[words + 1] - self.gram_offsets[words]
        return (
            self.gram_features[concatenated_ranges(self.gram_offsets[words], counts)],
            counts,
        )

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over all tokens, as rows padded with -1, and each text's offset into those rows.

        A text's last window ends at its last word. Texts without words produce no windows.
        """
        lengths = np.diff(self.text_offsets)
        max_starts = np.maximum(lengths - size, 0)
        counts = np.where(lengths > 0, 1 - max_starts // -stride, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        window_starts = np.minimum(
            concatenated_ranges(np.zeros_like(counts), counts) * stride,
            max_starts[text_indices],
        )
        padded = np.r_[self.tokens, np.full(size, -1, self.tokens.dtype)]
        windows = np.lib.stride_tricks.sliding_window_view(padded, size)[
            self.text_offsets[text_indices] + window_starts
        ]
        windows[np.arange(size) >= lengths[text_indices, None]] = -1
        return windows, sizes_to_offsets(counts)
