"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-row overhead in bytes, so that rows with empty text still count toward the chunk size.
ROW_BYTES = 64
_SLICE_BYTES = 4 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with at most a few MB of ``column``, not counting their first row."""
    for batch in batches:
        cum_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + np.int64(ROW_BYTES)
        )
        starts = np.flatnonzero(np.diff(cum_bytes // _SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def slice_text_arrays(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Apply :func:`slice_batches` to arrays of texts."""
    for batch in slice_batches(pa.record_batch({"text": texts}) for texts in arrays):
        yield batch["text"]


def rows_of(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[dict]:
    """Yield rows as dicts, converting one slice at a time, sized by the large ``column``."""
    for batch in slice_batches(batches, column):
        yield from batch.to_pylist()


def chunk_rows_by_bytes(
    rows: Iterable[dict], column: str, max_bytes: int
) -> Iterator[list[dict]]:
    """Chunk rows, flushing once ``column`` totals ``max_bytes``, regardless of batch boundaries."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += len(row[column]) + ROW_BYTES
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def sum_partition_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors that ``vector_fn`` yields for each partition, collecting only the total."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for vector in vector_fn(batches):
            total += vector
        indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": indices.astype(np.int32), "value": total[indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "place int, value double")
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    return np.bincount(totals["place"].to_numpy(), totals["value"].to_numpy(), size)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_aranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(size)`` for each of ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the bytes of ``values``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
