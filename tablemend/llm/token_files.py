"""Store token ids as Parquet list columns, laid out for selective reads.

A token dataset has two tables. ``shards`` holds the documents in ascending key order, one file per key range, with
the key, metadata, ``n_tokens`` and the ``tokens`` list. ``index`` holds one row per shard, with its global token
offset. Row groups and pages are small and indexed, so a filter on the key reads only the matching pages, and a query
on metadata or lengths reads no token ids.
"""

import codecs
import math
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer, pre_tokenizers

from tablemend.llm.batches import flatten_lists, list_array, text_slices, valid_text
from tablemend.llm.pretokens import ChunkEncoder
from tablemend.operators.names import column_named

SHARDS_PER_CORE = 4

_RESERVED_COLUMNS = (
    StructField("shard", IntegerType()),
    StructField("offset", LongType()),
    StructField("n_tokens", LongType()),
    StructField("tokens", ArrayType(IntegerType(), containsNull=False), nullable=False),
)
_RESERVED_NAMES = tuple(column.name for column in _RESERVED_COLUMNS)

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n)) if n in _NON_PRINTABLE_BYTES else chr(n)
    for n in range(256)
)

# Matches a UTF-8 word of Latin letters up to U+01FF, which the pre-tokenizer regex does not split.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[^\x97\xb7]|[\xc4-\xc7].)+")


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet storage options for token ids.

    ``dictionary`` encoding suits natural text, while ``delta`` allows reading a page without a dictionary page. The
    shard count is chosen so that each shard gets at most about ``shard_text_bytes`` of text.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"
    shard_text_bytes: int = 256 << 20

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"unknown encoding {self.encoding!r}: use dictionary or delta"
            )
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            # Parquet v2 pages fall back to delta encoding, whereas v1 pages store plain-encoded integers.
            "parquet.writer.version": "v1" if self.encoding == "dictionary" else "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary widely, so the writer must check its buffer size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class _Encoder:
    """Encodes texts with a JSON-serialized tokenizer that is loaded once per worker."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_chunks(self) -> ChunkEncoder | None:
        """A chunk encoder for plain byte-level tokenizers, otherwise None.

        These tokenizers encode words independently, so each distinct word only needs to be encoded once.
        """
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        return ChunkEncoder(self._encode_chunks) if is_plain_byte_level else None

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        for chunk in chunks:
            if chunk.removeprefix(b" ").isalpha() or _LATIN_WORD.fullmatch(chunk):
                tokens = tokenize(
                    codecs.charmap_decode(chunk, "strict", _BYTE_TO_UNICODE)[0]
                )
            else:
                tokens = [
                    token
                    for pretoken, _ in pre_tokenize(chunk.decode())
                    for token in tokenize(pretoken)
                ]
            yield array("i", [token.id for token in tokens]).tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_chunks:
            return self._by_chunks(texts)
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _resolve_column_name(column: str, columns: Sequence[str]) -> str:
    if column.lower() not in (*_RESERVED_NAMES, "start"):
        return column
    while column.lower() in map(str.lower, columns):
        column = f"meta_{column}"
    return column


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int | None = None,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text with a ``tokenizers`` JSON file, append ``eos_token_id``, and write a new token dataset.

    Texts are not truncated, and a null or empty text yields only the EOS token. No other special tokens are added, and
    special token strings are encoded as ordinary text. Null keys sort first; rows with duplicate keys are all written,
    ordered by text hash. Only the key and ``metadata`` columns are retained, and any with a reserved name is prefixed
    with ``meta_``. Empty input produces a readable, empty dataset.

    After a pass to compute their total size, the texts are range-partitioned by key in a single shuffle and encoded on
    write. The index is written last, so its presence marks the dataset as complete.
    """
    spark = documents.sparkSession
    columns = [key, *metadata]
    encoder = spark.sparkContext.broadcast(
        _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    passthrough_columns = [
        column_named(column).alias(_resolve_column_name(column, columns))
        for column in columns
    ]
    df = documents.select(
        F.col(key).alias("key"),
        F.struct(*passthrough_columns).alias("kept"),
        F.col(text).alias("text"),
    )
    schema = StructType([*df.schema["kept"].dataType, *_RESERVED_COLUMNS])

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in text_slices(batch["text"]):
                ids, offsets = flatten_lists(encoder.value(texts))
                if eos_token_id is not None:
                    ids = np.insert(ids, offsets[1:], eos_token_id)
                    offsets = offsets + np.arange(len(offsets))
                reserved_arrays = [
                    np.full(len(texts), shard_id, np.int32),
                    token_offset + offsets[:-1],
                    np.diff(offsets),
                ]
                passthrough_arrays = (
                    batch["kept"].slice(row_offset, len(texts)).flatten()
                )
                yield pa.record_batch(
                    [*passthrough_arrays, *reserved_arrays, list_array(ids, offsets)],
                    schema.names,
                )
                row_offset = row_offset + len(texts)
                token_offset = token_offset + len(ids)

    sort_keys = ["key", F.xxhash64("text")]
    min_shards = math.ceil(
        (df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        / layout.shard_text_bytes
    )
    # Use several shards per core even for small inputs, so that cores do not sit idle waiting for a straggler.
    shard_count = max(
        min_shards, SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    sorted_df = df.repartitionByRange(shard_count, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = sorted_df.withColumn("text", valid_text("text")).mapInArrow(
        encode_shard, schema
    )
    shards.write.options(**layout.writer_options()).parquet(f"{path}/shards")

    shard_sizes = spark.read.schema(schema).parquet(f"{path}/shards").groupBy("shard")
    shard_sizes = shard_sizes.agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.withColumn("start", shard_start).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset: key, metadata, ``start`` (global token offset), ``n_tokens`` and ``tokens`` per document.

    Predicate pushdown and column pruning still apply. Only the index, which has one row per file, is broadcast.
    """
    shards = spark.read.parquet(f"{path}/shards")
    index = spark.read.parquet(f"{path}/index").select("shard", "start")
    passthrough_columns = [
        column_named(column)
        for column in shards.columns
        if column not in _RESERVED_NAMES
    ]
    start = (F.col("start") + F.col("offset")).alias("start")
    return shards.join(F.broadcast(index), "shard").select(
        *passthrough_columns, start, "n_tokens", "tokens"
    )
