"""Helpers for processing columns with NumPy inside Spark tasks, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ArrayFunction = Callable[[pa.Array], pa.Array]

# Target slice sizes for text and list columns. An oversized value gets its own slice and is never split.
SLICE_BYTES = 4 << 20
SLICE_ELEMENTS = 1 << 18


def with_output(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an output column. An existing column with that name (case-insensitive) is kept with the prefix ``input_``."""
    existing_names = {column.lower() for column in df.columns}

    def make_unique_name(column: str) -> str:
        return (
            make_unique_name(f"input_{column}")
            if column.lower() in existing_names
            else column
        )

    input_names = (
        make_unique_name(column) if column.lower() == name.lower() else column
        for column in df.columns
    )
    return df.select("*", value).toDF(*input_names, name)


def valid_text(text: Column | str) -> Column:
    """Sanitize a text column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _make_sliced_udf(
    spark: SparkSession, function: ArrayFunction, iter_slices: Callable, returns: str
) -> Callable[..., Column]:
    broadcast_function = spark.sparkContext.broadcast(function)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_function.value, iter_slices(batch))

    return F.arrow_udf(apply, returns)


def map_texts(
    spark: SparkSession, text: Column | str, function: ArrayFunction, returns: str
) -> Column:
    """Apply ``function`` to slices of a text column, treating nulls as empty strings.

    The function is broadcast once to each worker, so a callable object keeps its caches across tasks.
    """
    return _make_sliced_udf(spark, function, text_slices, returns)(valid_text(text))


def map_lists(
    spark: SparkSession, lists: Column | str, function: ArrayFunction, returns: str
) -> Column:
    """Apply ``function`` to slices of an array column."""
    return _make_sliced_udf(spark, function, _iter_list_slices, returns)(lists)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    returns: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to batches of complete groups, also passing it the row offsets of the group boundaries.

    Keys must be non-null integers. The caller is responsible for limiting group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in filter(len, batches):
            batch = pa.concat_batches([*pending, input_batch])
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            bounds = np.flatnonzero(np.r_[True, key_changed])
            pending = [batch.slice(bounds[-1])]
            if bounds[-1]:
                yield from function(batch.slice(0, bounds[-1]), bounds)
        for batch in pending:
            yield from function(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply, returns)
    )


def bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive item ranges spanning at most ``limit`` offset units. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about ``limit`` bytes without splitting any text."""
    return (
        texts[start:end]
        for start, end in bounded_ranges(flatten_bytes(texts)[1], limit)
    )


def _iter_list_slices(lists: pa.Array) -> Iterator[pa.Array]:
    return (
        lists[start:end]
        for start, end in bounded_ranges(list_offsets(lists), SLICE_ELEMENTS)
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of Python byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists within their flattened elements, treating null lists as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all lists, and the offsets of the lists within them."""
    return lists.flatten().to_numpy(zero_copy_only=False), list_offsets(lists)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. The inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
