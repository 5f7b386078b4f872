"""Delivery job: run stream records through the processors and write them to the raw zone or the error zone."""

from collections.abc import Iterator
from contextlib import nullcontext

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listing_lake.lake import Lake
from listing_lake.operators.reuse import cached_compressed
from listing_lake.plans.landing import Landing
from listing_lake.sources.commits import BatchCommitLog
from listing_lake.streaming.schedule import EVERY_MINUTE, Schedule, start_foreach_batch

_JOB_NAME = "delivery"

# The deduplication state outgrows the heap, so it is stored in RocksDB.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_delivery(
    records: DataFrame,
    lake: Lake,
    landing: Landing = Landing(),
    schedule: Schedule = EVERY_MINUTE,
    *,
    drop_redeliveries: bool = False,
) -> StreamingQuery:
    """Write each streamed record to the raw zone or the error zone of `lake` exactly once, even across restarts.

    A record is shuffled and parsed once for both zones. It is read twice, since each batch is sized first.

    With `drop_redeliveries`, records are deduplicated by ID and only the first is delivered. Duplicates may
    arrive arbitrarily late, so there is no watermark and every ID stays in the state store. This option cannot
    be changed once the job has a checkpoint.
    """
    state_dir = lake.state(_JOB_NAME)
    commit_log = BatchCommitLog(records.sparkSession, lake, _JOB_NAME)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        # Without the cache, sizing the batch would repeat the state store lookup and update for every ID.
        with cached_compressed(batch_df) if drop_redeliveries else nullcontext():
            landing.write(batch_df, lake, tag)

    def deliver_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = commit_log.append(
            str(batch_id), lambda tag: write_batch(batch_df, tag)
        )
        if drop_redeliveries and not is_new:
            # Force evaluation, since a batch's IDs reach the state store only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    if not drop_redeliveries:
        return start_foreach_batch(records, deliver_batch, state_dir, schedule)
    deduplicated_df = _deduplicate_within_arrow_batches(records).dropDuplicates(
        ["record_id"]
    )
    return start_foreach_batch(
        deduplicated_df,
        deliver_batch,
        state_dir,
        schedule,
        settings=_STATE_STORE_CONFIG,
    )


def _deduplicate_within_arrow_batches(records: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by record_id, so that a heavily duplicated record does not overload one task.

    Streaming deduplication has no map-side step before its shuffle, and no built-in operator can provide one.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("record_id")
            yield batch.take(pc.index_in(ids.unique(), ids))

    return records.mapInArrow(deduplicate, records.schema)
