"""Landing logic shared by delivery, backfill and replay: process a batch of records and write the output lines."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, when

from listing_lake.functions.clock import DAY_SECONDS, floor_to_interval, now
from listing_lake.lake import RAW_ZONE, Lake
from listing_lake.operators.processors import DEFAULT_PROCESSORS, Processor, processed
from listing_lake.operators.reuse import cached_compressed
from listing_lake.operators.shares import repartition_by_group_size
from listing_lake.sources.line_files import (
    FILE_BYTES,
    pack_file_contents,
    write_contents,
)
from listing_lake.sources.zones import (
    PARTITION_COLUMNS,
    ReceiptLog,
    partition_names_by_zone,
    route_outcomes,
)

# Per-task limits within a time window: about one file of typical listings, or a few files of large ones.
TASK_RECORDS = 200_000
TASK_BYTES = 4 * FILE_BYTES


@dataclass(frozen=True)
class Landing:
    """Settings for processing records and writing them to files.

    processors: the steps that a record must pass, in order.
    clock: the processing timestamp, which also determines the date partition; defaults to the batch start time.
    file_bytes: the maximum file size. Only a single-line file may exceed it.
    buffer_seconds: the maximum time window covered by a raw file. A file never spans multiple batches.
    receipts: what to log about each record, if anything.
    """

    processors: Sequence[Processor] = DEFAULT_PROCESSORS
    clock: Column | None = None
    file_bytes: int = FILE_BYTES
    buffer_seconds: int = DAY_SECONDS
    receipts: ReceiptLog | None = None

    def write(self, records: DataFrame, lake: Lake, file_prefix: str) -> None:
        """Process `records` and append the output to the lake's zones, in files prefixed with `file_prefix`."""
        with self.process(records) as outcomes:
            self.write_outcomes(outcomes, lake, file_prefix)

    def process(self, records: DataFrame) -> AbstractContextManager[DataFrame]:
        """Repartition `records` by time window and return a context manager for their processing outcomes.

        This is the only shuffle of the records. Co-locating each window keeps processor calls and files full, however
        many tasks read the batch. Windows are measured first, and any that are too large for one task are split.
        """
        timestamped = records.withColumn(
            "clock", now() if self.clock is None else self.clock
        )
        record_bytes = octet_length("data_b64")
        repartitioned = repartition_by_group_size(
            timestamped,
            self._span(),
            "record_id",
            record_bytes,
            TASK_RECORDS,
            TASK_BYTES,
        )
        return processed(repartitioned, self.processors, col("clock"))

    def files(self, outcomes: DataFrame) -> DataFrame:
        """Return the file contents for all zones, as built by `pack_file_contents`."""
        time_window = when(col("zone") == RAW_ZONE, self._span())
        return pack_file_contents(
            route_outcomes(outcomes, self.receipts),
            PARTITION_COLUMNS,
            self.file_bytes,
            [time_window],
            ["clock", "record_id"],
        )

    def write_outcomes(self, outcomes: DataFrame, lake: Lake, file_prefix: str) -> None:
        # Cache one row per batch: each row is a whole file, and a partition sized in compressed bytes may hold many.
        with cached_compressed(self.files(outcomes), batch_rows=1) as contents:
            for zone, partition_names in partition_names_by_zone(self.receipts).items():
                zone_contents = contents.filter(col("zone") == zone).withColumnsRenamed(
                    partition_names
                )
                write_contents(
                    zone_contents,
                    lake.path(zone),
                    list(partition_names.values()),
                    file_prefix,
                )

    def _span(self) -> Column:
        return floor_to_interval(col("clock"), self.buffer_seconds)
