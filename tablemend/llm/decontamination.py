"""Detect benchmark contamination in a corpus with a single Aho-Corasick automaton.

Documents and benchmark items use the same normalisation, described in ``terms``. The automaton operates on word ids and
is stored in flat arrays shared by an executor's workers. The corpus is scanned once, without a shuffle, regardless of
the benchmark's size.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.errors import DataError
from tablemend.llm.aho_corasick import Matches, WindowAutomaton
from tablemend.llm.batches import (
    flatten_bytes,
    list_array,
    map_texts,
    sizes_to_offsets,
    valid_text,
    with_output,
)
from tablemend.llm.terms import UNKNOWN_TERM_ID, Terms, encode_terms
from tablemend.llm.workers import SharedArrays
from tablemend.operators.names import unique_column_name

MAX_BENCHMARK_BYTES = 256 << 20

_PASSAGE_FIELDS = ("first_word", "end_word", "start", "end")
_PASSAGES_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_OVERLAP_SCHEMA = f"struct<n_words: bigint, passages: {_PASSAGES_SCHEMA}, items: array<string>, n_hit: bigint>"


def _find_flagged_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of flagged words. Runs never cross text boundaries."""
    continues_run = np.r_[False, flags] & np.r_[flags, False]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def _group_by_text(values: pa.Array, text_idx: np.ndarray, num_texts: int) -> pa.Array:
    return list_array(
        values, sizes_to_offsets(np.bincount(text_idx, minlength=num_texts))
    )


def _distinct_pairs(text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    stride = values.max(initial=0) + 1
    pair_keys = np.sort(text_idx * stride + values)
    return np.stack(np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) != 0], stride))


def _extract_passages(
    texts: pa.Array, words: Terms, matches: Matches
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's maximal runs of matched words, with original code point offsets, and their total length."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(words.terms) + 1)
        for bounds in (matches.first, matches.last + 1)
    )
    starts, ends = _find_flagged_runs(
        np.cumsum(start_counts - end_counts)[:-1] > 0, words.offsets
    )
    (data, text_starts), text_idx = flatten_bytes(texts), words.text_of(starts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
        text_start = text_starts[text_idx]
        return (
            byte_offset
            - text_start
            - (
                continuations.searchsorted(byte_offset)
                - continuations.searchsorted(text_start)
            )
        )

    end_byte = (
        words.starts[ends - 1] + pc.binary_length(words.terms.take(ends - 1)).to_numpy()
    )
    word_ranges = starts - words.offsets[text_idx], ends - words.offsets[text_idx]
    spans = pa.StructArray.from_arrays(
        [*word_ranges, to_char_offset(words.starts[starts]), to_char_offset(end_byte)],
        _PASSAGE_FIELDS,
    )
    return _group_by_text(spans, text_idx, len(texts)), np.bincount(
        text_idx, ends - starts, len(texts)
    ).astype(np.int64)


class _BenchmarkScanner:
    """Scans texts using a benchmark's automaton, vocabulary, sorted item ids and text-to-item index."""

    def __init__(self, items_df: DataFrame, window: int):
        table = items_df.toArrow().sort_by(
            [("item", "ascending"), ("text", "ascending")]
        )
        item_ids = pc.unique(table["item"].drop_null()).cast(pa.string())
        text_to_item = (
            pc.index_in(table["item"], item_ids).fill_null(UNKNOWN_TERM_ID).to_numpy()
        )
        vocabulary, words, offsets = encode_terms(table["text"].combine_chunks())
        del table
        arrays = vars(WindowAutomaton.build(words, offsets, window))
        self._shared = SharedArrays(
            items_df.sparkSession,
            dict(arrays, vocabulary=vocabulary, ids=item_ids, places=text_to_item),
        )

    @cached_property
    def _parts(self) -> tuple[pa.Array, pa.Array, np.ndarray, WindowAutomaton]:
        arrays = self._shared.open()
        lookups = (
            arrays.pop("vocabulary"),
            arrays.pop("ids"),
            arrays.pop("places").to_numpy(),
        )
        return *lookups, WindowAutomaton(
            **{name: values.to_numpy() for name, values in arrays.items()}
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        vocabulary, item_ids, text_to_item, automaton = self._parts
        words = Terms.of(texts)
        word_ids = words.numbers_in(vocabulary)
        # An out-of-vocabulary word resets the automaton to its root, so the runs between such words are independent.
        starts, ends = _find_flagged_runs(word_ids != UNKNOWN_TERM_ID, words.offsets)
        matches = automaton.scan(word_ids, starts, ends - starts)

        text_idx, patterns = _distinct_pairs(
            words.text_of(matches.last), matches.pattern
        )
        hits = (
            (text_idx[pattern_idx], text_to_item[source_idx])
            for pattern_idx, source_idx in automaton.texts_with(patterns)
        )
        hits_with_ids = [
            _distinct_pairs(
                hit_texts[item_idx != UNKNOWN_TERM_ID],
                item_idx[item_idx != UNKNOWN_TERM_ID],
            )
            for hit_texts, item_idx in hits
        ]
        text_idx, item_idx = _distinct_pairs(*np.hstack(hits_with_ids))
        passages, n_hit = _extract_passages(texts, words, matches)
        columns = [
            np.diff(words.offsets),
            passages,
            _group_by_text(item_ids.take(item_idx), text_idx, len(texts)),
            n_hit,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "passages", "items", "n_hit"]
        )


def find_benchmark_passages(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    item: str = "item_id",
    text: str = "text",
    output: str = "overlap",
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add a column of passages that match ``window`` consecutive words of a benchmark item, or an entire shorter item.

    Each document is scanned in full. ``fields`` lists the benchmark's text columns, such as a question and an answer.
    The output struct contains ``n_words``; ``passages``, the maximal runs of matched words, with word and code point
    offsets into the original text (end-exclusive); ``items``, the distinct matched item ids as sorted strings; and
    ``n_hit``, the number of matched words.

    Null and empty texts have no words and no matches. Benchmark texts without words are ignored, so an empty benchmark
    matches nothing. All items that share a matched window are reported; an item with a null id matches but is omitted
    from ``items``. Duplicate rows get identical results, empty input produces empty output, and an existing ``output``
    column is kept as ``input_<output>``.

    The automaton is built on the driver, using about 15 times the size of the benchmark text in memory; each executor
    then holds 3 to 4 times that size. The size is therefore checked first, and ``DataError`` is raised if it exceeds
    ``max_benchmark_bytes``.
    """
    item_id = F.make_valid_utf8(F.col(item).cast("string"))
    texts = F.array(*map(valid_text, fields))
    items_df = (
        benchmark_df.select(item_id, F.explode(texts))
        .toDF("item", "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat_ws(" ", "item", "text")))).first()[0]
        or 0
    )
    if total_bytes > max_benchmark_bytes:
        raise DataError(
            f"the benchmark has {total_bytes} bytes, more than max_benchmark_bytes={max_benchmark_bytes}"
        )
    return with_output(
        documents_df,
        output,
        map_texts(
            documents_df.sparkSession,
            text,
            _BenchmarkScanner(items_df, window),
            _OVERLAP_SCHEMA,
        ),
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop rows matched by ``find_benchmark_passages``. All others, including null and empty texts, are unchanged."""
    overlap_col = unique_column_name("overlap", documents_df)
    scanned_df = find_benchmark_passages(
        documents_df, benchmark_df, output=overlap_col, **options
    )
    return scanned_df.filter(F.col(overlap_col)["n_hit"] == 0).drop(overlap_col)
