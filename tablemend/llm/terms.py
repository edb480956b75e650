"""Vectorised tokenization into terms: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemend.llm.batches import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    text_slices,
)

UNKNOWN_TERM_ID = -1

# Spark regex that matches a term before lowercasing.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"

# Approximate ratio of total to distinct terms in a few megabytes of text.
TYPICAL_REPEAT_COUNT = 10

_SPACE = ord(" ")
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces. Byte offsets are preserved.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Terms:
    """A batch's flattened ``terms``, each text's ``offsets`` into them, and each term's byte offset (``starts``)."""

    terms: pa.Array
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        data, text_starts = flatten_bytes(texts)
        normalised = data.tobytes().translate(_NORMALISATION_TABLE)
        in_term = np.frombuffer(normalised, np.uint8) != _SPACE
        # Whether a term continues across each byte boundary. Terms never span two texts.
        continues = np.r_[False, in_term] & np.r_[in_term, False]
        continues[text_starts] = False
        starts = np.flatnonzero(in_term & ~continues[:-1])
        inclusive_ends = np.flatnonzero(in_term & ~continues[1:])
        terms = binary_array(
            normalised.translate(None, b" "),
            sizes_to_offsets(inclusive_ends - starts + 1),
        )
        return cls(terms, np.searchsorted(starts, text_starts), starts)

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each term's vocabulary index, or ``UNKNOWN_TERM_ID``. The hash table is built on the smaller side."""
        if len(vocabulary) * TYPICAL_REPEAT_COUNT < len(self.terms):
            return (
                pc.index_in(self.terms, vocabulary)
                .fill_null(UNKNOWN_TERM_ID)
                .to_numpy()
            )
        encoded = self.terms.dictionary_encode()
        term_ids = np.full(len(encoded.dictionary) + 1, UNKNOWN_TERM_ID, np.int32)
        term_ids[
            pc.index_in(vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(vocabulary))
        return term_ids[encoded.indices.to_numpy()]

    def text_of(self, term_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given term."""
        return np.searchsorted(self.offsets, term_indices, "right") - 1


def encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the terms of ``texts``, returning the vocabulary, term ids and per-text offsets into them."""
    chunks, term_counts = [], []
    for batch in map(Terms.of, text_slices(texts) if len(texts) else [texts]):
        chunks.append(batch.terms.dictionary_encode())
        term_counts.append(np.diff(batch.offsets))
    encoded = pa.concat_arrays(chunks)
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(np.concatenate(term_counts)),
    )
