"""Routing and readers for the raw zone, the error zone and the receipt logs."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from listing_lake.functions.clock import utc_date
from listing_lake.lake import ERROR_ZONE, RAW_ZONE, RECEIPTS, Lake
from listing_lake.session import fallback_settings
from listing_lake.sources import files
from listing_lake.sources.line_files import split_content_lines
from listing_lake.sources.literals import create_local_df

ERROR_SCHEMA = (
    "record_id string, result string, failed_in string, failed_at timestamp, data_b64 string, "
    "error_type string, failed_date date"
)

# The columns that determine a routed line's output directory.
PARTITION_COLUMNS = ["zone", "error_type", "day"]

_DATE_PREFIX = "processing_date="
_LISTING_TASKS = 200
_SMALL_FILE_BYTES = files.MEGABYTE
_TEXT_SCHEMA = "line_text string, processing_date date"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class ReceiptLog:
    """An audit log, stored under `name`, with one JSON line per record holding the selected outcome `columns`.

    A raw line contains only the listing, so this log is what links a record ID to its outcome.
    """

    name: str
    columns: Sequence[str | Column]


def route_outcomes(
    outcomes: DataFrame, receipts: ReceiptLog | None = None
) -> DataFrame:
    """Convert processor outcomes to output lines, each with its `PARTITION_COLUMNS`."""

    def build_line(zone: str, text: Column, error_type: Column | None = None) -> Column:
        error_type_col = lit(error_type).cast("string").alias("error_type")
        return struct(lit(zone).alias("zone"), error_type_col, text.alias("line_text"))

    # Processors define their own error types, so sanitize them to prevent path traversal out of the zone.
    error_type = regexp_replace("error_type", r"^\z|[^\w-]", "_")
    error_record = struct(
        "record_id", "result", "failed_in", col("clock").alias("failed_at"), "data_b64"
    )
    error_line = build_line(
        ERROR_ZONE, to_json(error_record, _JSON_OPTIONS), error_type
    )
    lines = [
        when(
            col("error_type").isNull(), build_line(RAW_ZONE, col("line_text"))
        ).otherwise(error_line)
    ]
    if receipts:
        lines.append(
            build_line(
                f"{RECEIPTS}/{receipts.name}",
                to_json(struct(*receipts.columns), _JSON_OPTIONS),
            )
        )
    return outcomes.select(
        "record_id", "clock", utc_date(col("clock")).alias("day"), inline(array(*lines))
    )


def partition_names_by_zone(
    receipts: ReceiptLog | None = None,
) -> dict[str, dict[str, str]]:
    """For each target zone of `route_outcomes`, map the routing columns to the zone's partition column names."""
    names = {
        RAW_ZONE: {"day": "processing_date"},
        ERROR_ZONE: {"error_type": "error_type", "day": "failed_date"},
    }
    return names | (
        {f"{RECEIPTS}/{receipts.name}": {"day": "clock_date"}} if receipts else {}
    )


def date_partition_path(zone: str, day: date) -> str:
    return f"{zone}/{_DATE_PREFIX}{day}"


def dates(spark: SparkSession, zone: str) -> list[date]:
    """Return the sorted partition dates of a raw zone."""
    partition_dirs = (
        name for name in files.names(spark, zone) if name.startswith(_DATE_PREFIX)
    )
    return sorted(
        date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in partition_dirs
    )


def list_files(
    spark: SparkSession, zone: str, days: Iterable[date] | None = None
) -> DataFrame:
    """List a raw zone's files, optionally limited to `days`. No file is opened, so a few tasks are enough."""
    return (
        _read_binary_files(spark, zone, days).drop("content").coalesce(_LISTING_TASKS)
    )


def compute_fingerprints(
    spark: SparkSession, zone: str, days: Iterable[date] | None = None
) -> dict[date, int]:
    """Hash the file paths, sizes and modification times from `list_files` into one value per date partition."""
    return dict(
        list_files(spark, zone, days)
        .groupBy("processing_date")
        .agg(_fingerprint())
        .collect()
    )


def require_unchanged(
    spark: SparkSession, zone: str, days: Collection[date], before: Mapping[date, int]
) -> None:
    """Raise if the fingerprints of `days` differ from `before`, since changed partitions are unsafe to overwrite."""
    if compute_fingerprints(spark, zone, days) != {
        day: before[day] for day in days if day in before
    }:
        raise RuntimeError(
            "Files are still landing under these dates, so they were left as they are."
        )


def small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost from its 4 MB default so that a task can read many small files."""
    return fallback_settings(spark, {"spark.sql.files.openCostInBytes": "64k"})


def read_lines(spark: SparkSession, zone: str) -> DataFrame:
    """Read object_name, processing_date and line_text for every line in a raw zone, including malformed ones."""
    return _read_zone_lines(spark, zone).select(
        "object_name", "processing_date", "line_text"
    )


def read_numbered_lines(spark: SparkSession, zone: str) -> DataFrame:
    """Like `read_lines`, but add line_no, the 1-based position in the file. Large files are numbered split by split."""
    file_keys = ["processing_date", "object_name"]
    lines = _read_zone_lines(spark, zone)
    lines_before = F.sum("count").over(
        Window.partitionBy(file_keys).orderBy("block")
    ) - col("count")
    offsets = (
        lines.groupBy(*file_keys, "block")
        .count()
        .withColumn("lines_before", lines_before)
    )

    split_window = Window.partitionBy(*file_keys, "block").orderBy("read_order")
    joined_df = lines.withColumn("read_order", monotonically_increasing_id()).join(
        offsets, [*file_keys, "block"]
    )
    line_no = (col("lines_before") + row_number().over(split_window)).alias("line_no")
    return joined_df.select("object_name", line_no, "processing_date", "line_text")


def read_dates(spark: SparkSession, zone: str, days: Iterable[date]) -> DataFrame:
    """Read processing_date and line_text for `days`, without listing files in any other partition."""
    return _read_lines_from_paths(spark, zone, _folders(spark, zone, days)).select(
        "processing_date", "line_text"
    )


def read_for_rewrite(
    spark: SparkSession, zone: str, days: Iterable[date] | None = None
) -> tuple[dict[date, int], DataFrame]:
    """Return the results of `compute_fingerprints` and `read_dates` from a single file listing.

    Partitions may hold many small files. Initializing a line reader costs far more than reading a small file,
    so those are read whole and then split. Large or possibly compressed files use the line reader, and only
    their partitions are listed again.
    """
    binary_files = _read_binary_files(spark, zone, days)
    is_small = _is_small_text(substring_index("path", "/", -1), col("length"))
    by_date = (
        binary_files.drop("content").coalesce(_LISTING_TASKS).groupBy("processing_date")
    )
    partition_stats = by_date.agg(_fingerprint(), bool_and(is_small)).collect()

    lines = split_content_lines(binary_files.filter(is_small), ["processing_date"])
    if paths := [
        date_partition_path(zone, day)
        for day, _, all_small in partition_stats
        if not all_small
    ]:
        remaining_lines = _read_lines_from_paths(spark, zone, paths).filter(
            ~_is_small_text(col("object_name"), col("file_size"))
        )
        lines = lines.union(remaining_lines.select(lines.columns))
    return {day: fingerprint for day, fingerprint, _ in partition_stats}, lines


def read_files(spark: SparkSession, zone: str, paths: Iterable[str]) -> DataFrame:
    """Read processing_date and line_text from the given `paths`, as returned by `list_files`."""
    return _read_lines_from_paths(spark, zone, list(map(files.escaped, paths))).select(
        "processing_date", "line_text"
    )


def read_lines_stream(spark: SparkSession, zone: str) -> DataFrame:
    """Stream line_text from files as they land in a raw zone."""
    return files.create_stream_reader(spark, "line_text string", "text").load(
        zone, lineSep="\n"
    )


def read_errors(spark: SparkSession, lake: Lake) -> DataFrame:
    # A replay rolls back the error files of an incomplete replay, possibly after they were listed here.
    return files.read_folder(
        spark, lake.error_zone, ERROR_SCHEMA, "json", ignoreMissingFiles=True
    )


def read_receipts(
    spark: SparkSession,
    lake: Lake,
    name: str,
    schema: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Read the receipt log `name`, optionally limited to the clock_date partitions in `days`."""
    receipts = files.read_folder(
        spark, lake.path(RECEIPTS, name), f"{schema}, clock_date date", "json"
    )
    return (
        receipts if days is None else receipts.filter(col("clock_date").isin(*days))
    ).drop("clock_date")


def _folders(spark: SparkSession, zone: str, days: Iterable[date] | None) -> list[str]:
    """Return the existing partition paths for `days`, or for all dates if `days` is None.

    Return an empty list if they are all empty, since Spark cannot discover the partition column in that case.
    """
    zone_days = set(dates(spark, zone))
    paths = [
        date_partition_path(zone, day)
        for day in sorted(zone_days if days is None else zone_days.intersection(days))
    ]
    return paths if any(files.has_data(spark, path) for path in paths) else []


def _read_binary_files(
    spark: SparkSession, zone: str, days: Iterable[date] | None
) -> DataFrame:
    schema = f"{files.BINARY_FILE_SCHEMA}, processing_date date"
    if not (paths := _folders(spark, zone, days)):
        return create_local_df(spark, [], schema)
    return spark.read.load(paths, "binaryFile", schema, basePath=zone)


def _fingerprint() -> Column:
    return bit_xor(xxhash64("path", "length", "modificationTime"))


def _is_small_text(name: Column, size: Column) -> Column:
    """Match small files with no extension or a plain-text one. Any other extension may imply a compression codec."""
    return (size <= _SMALL_FILE_BYTES) & name.rlike(r"^[^.]*\z|\.(txt|jsonl?)\z")


def _read_zone_lines(spark: SparkSession, zone: str) -> DataFrame:
    return _read_lines_from_paths(spark, zone, _folders(spark, zone, None))


def _read_lines_from_paths(
    spark: SparkSession, zone: str, paths: list[str]
) -> DataFrame:
    if not paths:
        return create_local_df(
            spark,
            [],
            f"{_TEXT_SCHEMA}, object_name string, block bigint, file_size bigint",
        )
    lines = (
        spark.read.schema(_TEXT_SCHEMA)
        .option("basePath", zone)
        .text(paths, lineSep="\n")
    )
    return lines.selectExpr(
        "*",
        "_metadata.file_name AS object_name",
        "_metadata.file_block_start AS block",
        "_metadata.file_size",
    )
