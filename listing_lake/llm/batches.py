"""Run NumPy code on a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from listing_lake.session import limit_worker_memory, add_library_to_worker_path

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 * 1024 * 1024
BATCH_BYTES = CHUNK_BYTES // 2


def configure_workers(spark: SparkSession) -> None:
    """Make the library importable on Python workers and limit their off-heap memory use."""
    add_library_to_worker_path(spark)
    limit_worker_memory(spark, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Configure the workers to run this library's code, then apply `func` with `mapInArrow`."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def rechunk_batches(
    batches: Batches, column: str = "text", target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `target_bytes` in `column`, exceeding that by at most one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(chunk_ids)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. This is several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
