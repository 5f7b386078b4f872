"""Split the rows of each partition into size-bounded buffers, such as output files or service requests."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from listing_lake.session import limit_worker_memory, add_library_to_worker_path

_KEY, _SIZE = "buffer_key", "buffered_size"
_CHUNK_BYTES = 2 * 1024 * 1024


def pack_buffers(
    df: DataFrame,
    keys: Sequence[Column | str],
    sort_cols: Sequence[str],
    size: Column,
    max_size: int,
    pack: Callable[[Iterator[pa.RecordBatch]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group rows into buffers without a shuffle and apply `pack` to each, returning rows of `schema`.

    Rows in a buffer share the same `keys` and are ordered by `sort_cols`. A buffer is flushed before its total `size`
    would exceed `max_size`, so only a single-row buffer can be larger. Each boundary depends on the previous one,
    which a window function cannot express. Rows are streamed to `pack` in small chunks, so a task's memory use is
    bounded by what `pack` retains.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = None
        for _, buffer in groupby(_iter_buffer_chunks(batches, max_size), itemgetter(0)):
            if packed is not None and packed.get_total_buffer_size() > _CHUNK_BYTES:
                # The consumer holds each batch until the next arrives, so yield an empty one to free its memory.
                yield (packed := pa.RecordBatch.from_pylist([], packed.schema))
            yield (packed := pack(chunk for _, chunk in buffer))

    add_library_to_worker_path(df.sparkSession)
    limit_worker_memory(df.sparkSession, _CHUNK_BYTES)
    ordered = df.withColumns(
        {_KEY: xxhash64(*keys), _SIZE: size.cast("long")}
    ).sortWithinPartitions(_KEY, *sort_cols)
    return ordered.mapInArrow(pack_partition, schema)


def _iter_buffer_chunks(
    batches: Iterable[pa.RecordBatch], max_size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    buffer_id = 0
    current_key = None
    remaining = max_size
    for batch in batches:
        keys = batch[_KEY].to_numpy()
        sizes = batch[_SIZE].to_numpy()
        rows = batch.drop_columns([_KEY, _SIZE])
        offsets, start = np.append(0, np.cumsum(sizes)), 0
        while start < len(keys):
            if keys[start] != current_key or sizes[start] > remaining:
                buffer_id = buffer_id + 1
                current_key = keys[start]
                remaining = max_size
            max_end = offsets.searchsorted(offsets[start] + remaining, side="right") - 1
            end = max(
                start + 1, min(max_end, keys.searchsorted(current_key, side="right"))
            )
            yield buffer_id, rows.slice(start, end - start)
            remaining = remaining - (offsets[end] - offsets[start])
            start = end
