"""The file-based stream between publishing and delivery: a directory that receives Parquet files of records.

The streaming jobs accept any streaming DataFrame that matches `RECORD_SCHEMA`, so a message
broker can replace the directory.
"""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.sources import files

RECORD_SCHEMA = (
    "record_id string, partition_key string, arrived_at timestamp, data_b64 string"
)

# The publisher adds provenance columns to each record.
PUBLISHED_SCHEMA = f"{RECORD_SCHEMA}, file_id bigint, element_no int"


def watch_stream(
    spark: SparkSession,
    stream_dir: str,
    batch_bytes: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Read the records in `stream_dir` as a streaming DataFrame.

    `batch_bytes` spreads a backlog over several micro-batches. If `archive_dir` is set, consumed files are
    moved there, which is safe only when the stream has a single consumer.
    """
    reader = files.create_stream_reader(spark, RECORD_SCHEMA, "parquet", archive_dir)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.load(stream_dir)


def read_records_batch(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Read all records currently in a stream or archive directory as a batch DataFrame."""
    return files.read_folder(
        spark, stream_dir, PUBLISHED_SCHEMA, recursiveFileLookup=True
    )
