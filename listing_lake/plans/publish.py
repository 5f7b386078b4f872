"""Publish each listing in the uploaded files as a stream record keyed by brand."""

import logging
from contextlib import nullcontext
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp
from pyspark.sql.types import StructType

from listing_lake.operators.publishing import (
    WHOLE_FILE_ELEMENT_NO,
    build_stream_records,
)
from listing_lake.operators.reuse import cached_compressed
from listing_lake.sources import files
from listing_lake.sources.input_files import read_input_files

log = logging.getLogger(__name__)

REJECTS_SCHEMA = (
    "file_id bigint, element_no int, file_name string, reason string, file_text string"
)


@dataclass(frozen=True)
class PublishTotals:
    """Counts of array elements in readable files, listings published, and unreadable files."""

    offered: int
    sent: int
    unreadable_files: int


def publish_folder(
    spark: SparkSession,
    input_folder: str,
    stream_path: str,
    *,
    bundled: bool = False,
    clock: Column | None = None,
    rejects: str | None = None,
) -> PublishTotals:
    """Publish the JSON array files in `input_folder`. See `publish_uploads`."""
    return publish_uploads(
        read_input_files(spark, input_folder, bundled), stream_path, clock, rejects
    )


def publish_uploads(
    uploads: DataFrame,
    stream_path: str,
    clock: Column | None = None,
    rejects: str | None = None,
) -> PublishTotals:
    """Append the listings in `uploads` to `stream_path`, with `clock` (default: now) as their arrival time.

    Files that are not a single JSON array and elements that are not objects are rejected without failing the job.
    Rejects are counted, logged as a warning, and stored with their reasons if a `rejects` folder is given.
    """
    candidates = build_stream_records(
        uploads, uuid4().hex, current_timestamp() if clock is None else clock
    )
    with cached_compressed(candidates) if rejects else nullcontext():
        totals = _publish_records(
            candidates.drop("file_name", "reason", "file_text"), stream_path
        )
        log.info("Sent %d of %d offered records", totals.sent, totals.offered)
        if totals.unreadable_files or totals.sent < totals.offered:
            skipped_count = totals.offered - totals.sent
            log.warning(
                "Rejected %d unreadable files and %d other elements",
                totals.unreadable_files,
                skipped_count,
            )
            if rejects:
                rejected = candidates.dropna(subset=["reason"]).select(
                    StructType.fromDDL(REJECTS_SCHEMA).names
                )
                rejected.hint("rebalance").write.parquet(rejects, mode="append")
    return totals


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    return files.read_folder(spark, rejects, REJECTS_SCHEMA, recursiveFileLookup=True)


def _publish_records(candidates: DataFrame, stream_path: str) -> PublishTotals:
    """Write the valid records, clustered by partition key and in source file order, and return the counts.

    Rebalancing, unlike repartitioning, lets Spark split a skewed brand across tasks.
    """
    is_unreadable_file = col("element_no") == WHOLE_FILE_ELEMENT_NO
    metrics = {
        "offered": count_if(~is_unreadable_file),
        "sent": count("data_b64"),
        "unreadable_files": count_if(is_unreadable_file),
    }
    # Observe after the shuffle so that retried tasks are not double-counted.
    observation = Observation()
    rebalanced = candidates.hint("rebalance", "partition_key")
    observed = rebalanced.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    valid_records = observed.filter(col("data_b64").isNotNull())
    sorted_records = valid_records.sortWithinPartitions(
        "partition_key", "arrived_at", "file_id", "element_no"
    )
    sorted_records.write.mode("append").parquet(stream_path)
    return PublishTotals(**observation.get)
