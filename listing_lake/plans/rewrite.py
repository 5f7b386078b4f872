"""Compaction and Parquet conversion of stored listings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from listing_lake.functions.clock import parse_stamp
from listing_lake.functions.listing import (
    ALL_FIELDS,
    FIELD_TYPES,
    STAMP_FIELD,
    price_of,
)
from listing_lake.lake import Lake
from listing_lake.operators.parsing import with_listing
from listing_lake.operators.reuse import cached_compressed
from listing_lake.sources import catalog, files, zones
from listing_lake.sources.commits import PartitionSwap
from listing_lake.sources.line_files import FILE_BYTES, write_packed_lines

STORED = "stored"
QUARANTINED = "quarantined"

_TYPED_FIELDS = {name.lower(): data_type for name, data_type in FIELD_TYPES.items()} | {
    STAMP_FIELD: "timestamp"
}
_STORED_SCHEMA = (
    f"object_name string, line_no bigint, {', '.join(map(' '.join, _TYPED_FIELDS.items()))}, "
    "price double, line_text string, processing_date date"
)


def compact_zone(
    spark: SparkSession,
    lake: Lake,
    first_date: date = date.min,
    last_date: date = date.max,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Compact each raw zone partition in the date range in place into a few large files. Lines are unchanged.

    Delivery must have finished for those dates. If the job is interrupted, each partition is either untouched or
    fully compacted, except that one may be missing until the next job that rewrites partitions.
    """

    def write_staged(staged: Lake) -> None:
        days = [
            day
            for day in zones.dates(spark, lake.raw_zone)
            if first_date <= day <= last_date
        ]
        file_snapshot, raw_lines = zones.read_for_rewrite(spark, lake.raw_zone, days)
        with cached_compressed(raw_lines) as lines:
            write_packed_lines(lines, staged.raw_zone, "processing_date", file_bytes)
        zones.require_unchanged(spark, lake.raw_zone, days, file_snapshot)

    with zones.small_file_reads(spark):
        PartitionSwap(spark, lake).replace(write_staged)


def convert_to_parquet(lines: DataFrame, target: str) -> None:
    """Write numbered raw zone lines to the new folder `target` as typed, date-partitioned Parquet.

    A single pass writes two tables. `outcome=stored` has a column for every known field, and `line_text`
    preserves the rest. `outcome=quarantined` holds the lines that are not JSON objects, unchanged.
    """
    listing = col("listing")
    outcome = when(listing.isNotNull(), STORED).otherwise(QUARANTINED).alias("outcome")
    typed = with_listing(lines, ALL_FIELDS).select(
        "object_name",
        "line_no",
        "listing.*",
        price_of(listing),
        "line_text",
        outcome,
        "processing_date",
    )
    timestamped = typed.withColumn(STAMP_FIELD, parse_stamp(col(STAMP_FIELD)))
    timestamped.write.parquet(
        target, partitionBy=["outcome", "processing_date"], compression="snappy"
    )


def read_converted(spark: SparkSession, target: str) -> DataFrame:
    """Read both outputs of `convert_to_parquet`, distinguished by the `outcome` column."""
    return files.read_folder(spark, target, f"{_STORED_SCHEMA}, outcome string")


def register_converted(spark: SparkSession, name: str, target: str) -> None:
    """Register the listings stored by `convert_to_parquet` as the table `name`, for reports and SQL."""
    folder = f"{target}/outcome={STORED}"
    files.make_folder(spark, folder)
    catalog.register_parquet(spark, name, folder, _STORED_SCHEMA, partitioned=True)


def write_by_date(rows: DataFrame, target: str) -> None:
    """Write `rows` to the new folder `target` as date-partitioned Parquet, rebalanced for even file sizes."""
    rebalanced = rows.hint("rebalance", "processing_date")
    rebalanced.write.parquet(
        target, partitionBy="processing_date", compression="snappy"
    )
