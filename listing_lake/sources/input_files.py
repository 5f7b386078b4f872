"""Readers for shop uploads: UTF-8 files that each contain one JSON array of listings.

A folder contains either individual files or bundles, which are Parquet files with one upload per row.
Bundles avoid the small files problem with billions of uploads. Both layouts produce the same rows. A JSON
array is not splittable, so read parallelism depends on the number of uploads rather than their size.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, xxhash64

from listing_lake.functions.encoding import decode_utf8
from listing_lake.sources import files
from listing_lake.sources.literals import create_local_df

UPLOAD_SCHEMA = (
    "file_id bigint, file_name string, uploaded_at timestamp, json_text string"
)


def read_input_files(
    spark: SparkSession, folder: str, bundled: bool = False
) -> DataFrame:
    """Read `folder` into a DataFrame with one row per upload."""
    if bundled:
        return spark.read.schema(UPLOAD_SCHEMA).parquet(folder)
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return _uploads_from_binary_files(
        files_df.unionByName(_find_empty_files(files_df), allowMissingColumns=True)
    )


def stream_input_files(
    spark: SparkSession, folder: str, bundled: bool = False
) -> DataFrame:
    """Stream one row per upload as it arrives in `folder`. Unbundled zero-byte files produce no rows."""
    if bundled:
        return files.create_stream_reader(spark, UPLOAD_SCHEMA, "parquet").load(folder)
    return _uploads_from_binary_files(
        files.create_stream_reader(spark, files.BINARY_FILE_SCHEMA, "binaryFile").load(
            folder
        )
    )


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but returns no rows for. They must be reported as failed uploads."""
    listed_df = create_local_df(
        files_df.sparkSession,
        [(unquote(path),) for path in files_df.inputFiles()],
        "path string",
    )
    path_without_scheme = regexp_replace("path", r"^\w+:/+", "").alias("name")
    empty_files_df = listed_df.select("path", path_without_scheme).join(
        files_df.select(path_without_scheme), "name", "anti"
    )
    return empty_files_df.select("path", lit(b"").alias("content"))


def _uploads_from_binary_files(files_df: DataFrame) -> DataFrame:
    """Convert binary files to uploads keyed by path. Invalid UTF-8 yields null text, marking the upload unreadable."""
    return files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("uploaded_at"),
        decode_utf8(col("content")).alias("json_text"),
    )
