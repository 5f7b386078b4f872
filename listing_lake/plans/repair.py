"""Repair the raw zone: move each line to the date partition of its timestamp and quarantine malformed lines."""

from collections import Counter
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from listing_lake.functions.clock import parse_date_prefix
from listing_lake.functions.listing import STAMP_FIELD
from listing_lake.lake import Lake
from listing_lake.operators.parsing import with_listing
from listing_lake.operators.reuse import cached_compressed
from listing_lake.sources import files, zones
from listing_lake.sources.commits import PartitionSwap
from listing_lake.sources.line_files import FILE_BYTES, write_packed_lines
from listing_lake.sources.literals import create_local_df

_DATE_COLUMN = "processing_date"
_TOTALS_SCHEMA = f"{_DATE_COLUMN} date, lines_before bigint, moved_out bigint, moved_in bigint, quarantined bigint"


def repair_zone(
    spark: SparkSession, lake: Lake, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Repair the raw zone in place and return per-date counts of original, moved and quarantined lines.

    Lines that are not a single JSON object are quarantined unchanged. An object whose timestamp starts with a valid
    date moves to that date's partition; other objects stay in place. Only partitions that lose or gain a line are
    rewritten, so the repair is idempotent. An interrupted repair is completed by the next run.

    Opening small files dominates the cost, so each is read once and its lines are cached until the repair ends.
    """

    def write_staged(staged: Lake) -> None:
        affected_lines = lines.filter(
            col(_DATE_COLUMN).cast("string").isin(*map(str, affected_dates))
        )
        valid_lines = affected_lines.dropna(subset=["home"]).withColumn(
            _DATE_COLUMN, col("home")
        )
        write_packed_lines(valid_lines, staged.raw_zone, _DATE_COLUMN, file_bytes)
        malformed_lines = affected_lines.filter(col("home").isNull())
        write_packed_lines(
            malformed_lines,
            f"{staged.quarantine}/repair={uuid4().hex}",
            _DATE_COLUMN,
            file_bytes,
        )
        for day in affected_dates:
            files.make_folder(spark, zones.date_partition_path(staged.raw_zone, day))
        zones.require_unchanged(spark, lake.raw_zone, affected_dates, file_snapshot)

    swap = PartitionSwap(spark, lake)
    swap.finish_pending()
    with zones.small_file_reads(spark):
        file_snapshot, raw_lines = zones.read_for_rewrite(spark, lake.raw_zone)
        with cached_compressed(_with_target_date(raw_lines)) as lines:
            line_counts = lines.groupBy(_DATE_COLUMN, "home").count().collect()
            if affected_dates := {
                day
                for source, target, _ in line_counts
                if source != target
                for day in (source, target)
                if day
            }:
                swap.replace(write_staged)
    return create_local_df(spark, _summarize_repairs(line_counts), _TOTALS_SCHEMA)


def _with_target_date(lines: DataFrame) -> DataFrame:
    """Add each line's target partition date as `home`, which is null for malformed lines."""
    listing = col("listing")
    target_date = when(
        listing.isNotNull(),
        coalesce(parse_date_prefix(listing[STAMP_FIELD]), _DATE_COLUMN),
    )
    return with_listing(lines, (STAMP_FIELD,)).select(
        _DATE_COLUMN, "line_text", target_date.alias("home")
    )


def _summarize_repairs(line_counts: list[tuple[date, date | None, int]]) -> list[tuple]:
    lines_before = Counter()
    moved_out = Counter()
    moved_in = Counter()
    quarantined = Counter()
    for source, target, count in line_counts:
        lines_before[source] += count
        if target is None:
            quarantined[source] += count
        elif target != source:
            moved_out[source] += count
            moved_in[target] += count
    return [
        (day, lines_before[day], moved_out[day], moved_in[day], quarantined[day])
        for day in sorted(lines_before | moved_in)
    ]
