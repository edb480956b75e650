"""Encode each distinct word in a batch only once, for tokenizers that pre-tokenize with ``SPLIT_PATTERN``."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from tablemend.errors import PlanError
from tablemend.llm.batches import as_bytes, binary_array, flatten_bytes, list_array

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker cache limit for chunks and their token ids, enough for over a million typical words.
CACHE_BYTES = 56 << 20

# Lookup table of bytes that can start a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise PlanError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries so that each chunk can be encoded independently.

    Splits occur before a space followed by a non-whitespace character, and between an ASCII letter and a following
    ASCII non-letter. Returns a flat array of chunks and each text's offset into it.
    """
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices[~_MAY_BEGIN_SPACE[data[space_indices + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class _ChunkCache:
    """Cache of packed token ids by chunk. Lookups binary-search the sorted hashes, then check chunk equality."""

    def __init__(self):
        # Sentinel entry: the empty chunk has no ids, and giving it the maximum hash keeps every search in bounds.
        self.chunks = self.ids = pa.array([b""], pa.large_binary())
        self._hashes = np.uint32([2**32 - 1])
        self._entries = np.int32([0])

    def find(self, chunks: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each chunk's entry index, or -1 on a miss. On a hash collision, only the newer chunk is found."""
        order = np.argsort(hashes)
        entries = np.empty(len(hashes), np.int64)
        entries[order] = self._entries[self._hashes.searchsorted(hashes[order])]
        return np.where(pc.equal(self.chunks.take(entries), chunks), entries, -1)

    def add(self, chunks: pa.Array, hashes: np.ndarray, ids: pa.Array) -> np.ndarray:
        """Add chunks to the cache and return their entry indices."""
        order = np.argsort(hashes)
        entries = len(self.chunks) + np.arange(len(chunks))
        insert_positions = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._entries = np.insert(self._entries, insert_positions, entries[order])
        self.chunks = pa.concat_arrays([self.chunks, chunks])
        self.ids = pa.concat_arrays([self.ids, ids])
        return entries


class ChunkEncoder:
    """Encodes texts via their deduplicated chunks. ``encode_chunks`` returns each chunk's token ids as packed int32."""

    def __init__(self, encode_chunks: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode_chunks = encode_chunks
        self._cache = _ChunkCache()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        ids, chunk_offsets = flatten_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return list_array(ids.view(np.int32), chunk_offsets[text_offsets] // 4)

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return token ids for distinct chunks. A full cache is reset to these chunks, which include the frequent ones."""
        hashes = np.fromiter(map(xxh32_intdigest, as_bytes(chunks)), np.uint32)
        entries = self._cache.find(chunks, hashes)
        miss_indices = np.flatnonzero(entries < 0)
        new_chunks = chunks.take(miss_indices)
        new_ids = pa.array(
            list(self._encode_chunks(as_bytes(new_chunks))), pa.large_binary()
        )
        entries[miss_indices] = self._cache.add(
            new_chunks, hashes[miss_indices], new_ids
        )
        packed_ids = self._cache.ids.take(entries)
        if self._cache.chunks.nbytes + self._cache.ids.nbytes > CACHE_BYTES:
            self._cache = _ChunkCache()
            self._cache.add(chunks, hashes, packed_ids)
        return packed_ids
