"""Batch records into processor invocations bounded by size and time interval.

The built-in processors are column expressions and need no batching. It is intended for processors that cannot
accept single records or unbounded batches, such as a function that sends records to a service.
"""

from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    transform,
)

from listing_lake.functions.clock import floor_to_interval
from listing_lake.functions.payload import stamp_payload
from listing_lake.operators.buffers import pack_buffers
from listing_lake.operators.parsing import with_parsed
from listing_lake.operators.processors import BatchProcessor, unpack_decision

MAX_INVOCATION_BYTES = 1024 * 1024
BUFFER_SECONDS = 60


def batch_into_invocations(
    records: DataFrame,
    max_bytes: int = MAX_INVOCATION_BYTES,
    seconds: int = BUFFER_SECONDS,
) -> DataFrame:
    """Return one row per invocation, with a `call_id` and `records` from one `clock` interval in arrival order.

    The encoded payloads total at most `max_bytes`, unless the batch has a single record. A record without a
    payload is sized by the length of its ID. Each task batches its records independently.
    """

    def to_invocation(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        buffer = pa.concat_batches(list(batches))
        return pa.record_batch(
            {
                "records": pa.ListArray.from_arrays(
                    [0, buffer.num_rows], buffer.to_struct_array()
                )
            }
        )

    size = greatest(octet_length("data_b64"), octet_length("record_id"), lit(1))
    interval = floor_to_interval(col("clock"), seconds)
    schema = f"records array<struct<{records.schema.toDDL()}>>"
    invocations = pack_buffers(
        records,
        [interval],
        ["clock", "record_id"],
        size,
        max_bytes,
        to_invocation,
        schema,
    )
    call_id = concat_ws(
        "-", col("records")[0]["record_id"], monotonically_increasing_id()
    )
    return invocations.select(call_id.alias("call_id"), "records")


def in_calls(
    name: str,
    build_decisions: Callable[[], Column],
    max_bytes: int = MAX_INVOCATION_BYTES,
    seconds: int = BUFFER_SECONDS,
) -> BatchProcessor:
    """Create a processor that batches records into invocations and adds `call_id`.

    `build_decisions` must return an array with one decision per element of the `records` array column.
    """

    def apply(records: DataFrame) -> DataFrame:
        invocations = batch_into_invocations(
            records.drop("call_id"), max_bytes, seconds
        )
        processed = with_parsed(invocations, "decision", build_decisions())
        pairs = processed.select("call_id", inline(arrays_zip("records", "decision")))
        return unpack_decision(pairs.select("records.*", "call_id", "decision"))

    return BatchProcessor(name, apply)


def buffered_transform(
    max_bytes: int = MAX_INVOCATION_BYTES, seconds: int = BUFFER_SECONDS
) -> BatchProcessor:
    """Create a processor that applies the default transform in batched invocations."""
    return in_calls("transform", _transform_invocation, max_bytes, seconds)


@cache
def _transform_invocation() -> Column:
    return transform(
        "records", lambda record: stamp_payload(record["data_b64"], record["clock"])
    )
