"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Encoding and decoding each take a single pass over the rows, without a shuffle. Decoding needs no Python UDF.
"""

import base64
import json
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from heapq import heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.errors import PlanError
from tablemend.llm.batches import (
    bounded_ranges,
    map_texts,
    sizes_to_offsets,
    with_output,
)
from tablemend.llm.pretokens import SPLIT_PATTERN, ChunkEncoder
from tablemend.operators.names import unique_column_name

Ranks = Mapping[bytes, int]

# Approximate bytes of pre-tokens per queue: large enough to fill its buckets, small enough to fit in the CPU cache.
QUEUE_BYTES = 1 << 13

_split = regex.compile(SPLIT_PATTERN).findall


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class RankQueue:
    """A priority queue of positions, ordered by merge rank and then from left to right.

    Each rank in use has a bucket of positions. A bitmap with one bit per rank marks the non-empty buckets, and a
    summary bitmap has one bit per 256-bit word, so two find-first-set operations locate the lowest rank.
    """

    __slots__ = ("_buckets", "_least", "_summary", "_words")

    def __init__(self) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._words: dict[int, int] = {}
        self._summary = self._least = 0

    def push(self, rank: int, position: int) -> None:
        if (bucket := self._buckets.get(rank)) is not None:
            heappush(bucket, position)
            return
        self._buckets[rank] = [position]
        self._least = min(self._least, rank)
        index = rank >> 8
        self._words[index] = self._words.get(index, 0) | 1 << (rank & 255)
        self._summary |= 1 << index

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the smallest (rank, position) until the queue is empty. Entries may be pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            index = (summary & -summary).bit_length() - 1
            bit = words[index] & -words[index]
            self._least = rank = index << 8 | bit.bit_length() - 1
            bucket = buckets[rank]
            while bucket and self._least == rank:
                yield rank, heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[index] ^= bit
                if not words[index]:
                    self._summary ^= 1 << index


def merge_pairs(pretokens: Sequence[bytes], ranks: Ranks) -> Iterator[list[int]]:
    """Yield each pre-token's ids, merging the lowest-ranked adjacent pair (leftmost first) until no pair is a token.

    Pre-tokens are concatenated and share one queue, but pairs never cross their boundaries. Their parts form a linked
    list indexed by start position. A merge leaves stale entries for its neighbours in the queue, which are skipped when
    popped. A pre-token of n bytes therefore takes O(n log n) steps rather than O(n^2).
    """
    data = b"".join(pretokens)
    offsets = list(accumulate(map(len, pretokens), initial=0))
    get_rank = ranks.get
    size = len(data)
    boundaries = set(offsets)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size - 1))
    pair_ranks: list[int | None] = [None] * size
    queue = RankQueue()

    def enqueue_pair(start: int, end: int) -> None:
        pair_ranks[start] = rank = get_rank(data[start:end])
        if rank is not None:
            queue.push(rank, start)

    for pretoken_start, pretoken_end in pairwise(offsets):
        if data[pretoken_start:pretoken_end] in ranks:
            next_start[pretoken_start] = pretoken_end
            continue
        for start in range(pretoken_start, pretoken_end - 1):
            enqueue_pair(start, start + 2)
    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        right_start = next_start[start]
        next_start[start] = end = next_start[right_start]
        pair_ranks[start] = pair_ranks[right_start] = None
        if end not in boundaries:
            prev_start[end] = start
            enqueue_pair(start, next_start[end])
        if start not in boundaries:
            enqueue_pair(prev_start[start], end)

    for start, pretoken_end in pairwise(offsets):
        ids = []
        while start < pretoken_end:
            ids.append(ranks[data[start : next_start[start]]])
            start = next_start[start]
        yield ids


def encode_chunks(ranks: Ranks, chunks: list[bytes]) -> Iterator[bytes]:
    """Yield the token ids of each text chunk as packed int32 values."""
    for start, end in bounded_ranges(
        sizes_to_offsets(list(map(len, chunks))), QUEUE_BYTES
    ):
        pretokens_by_chunk = [_split(chunk.decode()) for chunk in chunks[start:end]]
        merged_ids = merge_pairs(
            [
                pretoken.encode()
                for pretokens in pretokens_by_chunk
                for pretoken in pretokens
            ],
            ranks,
        )
        for pretokens in pretokens_by_chunk:
            ids = array("i")
            for _ in pretokens:
                ids.fromlist(next(merged_ids))
            yield ids.tobytes()


def encode_texts(
    documents_df: DataFrame, ranks: Ranks, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add a column with the token ids of each full text, merging each match of the split pattern independently.

    Null and empty texts produce an empty array. Special tokens are encoded as ordinary text. The vocabulary must
    contain all 256 single bytes so that any text can be encoded. Duplicate rows get identical results, empty input
    produces empty output, and an existing ``output`` column is kept as ``input_<output>``.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise PlanError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    encoder = ChunkEncoder(partial(encode_chunks, dict(ranks)))
    return with_output(
        documents_df,
        output,
        map_texts(documents_df.sparkSession, text, encoder, "array<int>"),
    )


def decode_ids(
    documents_df: DataFrame, ranks: Ranks, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add a column with the decoded bytes of each token id array. A truncated array may decode to invalid UTF-8.

    An empty array decodes to empty bytes. A null array, or one with a null or unknown id, decodes to null. Duplicate
    rows, empty input and an existing ``output`` column are handled as in ``encode_texts``.
    """
    tokens_by_id = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    vocabulary_json = json.dumps(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id, default=0) + 1)]
    )
    # Spark stores strings as raw bytes, so concatenating tokens as strings is lossless even if they split a character.
    vocabulary = F.from_json(F.lit(vocabulary_json), "array<binary>").cast(
        "array<string>"
    )
    tokens_col = unique_column_name("pieces", documents_df)
    decoded = F.array_join(tokens_col, "").cast("binary")
    tokens_df = documents_df.withColumn(
        tokens_col, F.transform(ids, lambda token_id: F.get(vocabulary, token_id))
    )
    # Tokens are never empty, so array_contains returns false when all ids are known and null otherwise.
    return with_output(
        tokens_df, output, F.when(~F.array_contains(tokens_col, ""), decoded)
    ).drop(tokens_col)
