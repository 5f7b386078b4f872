"""Lake snapshots: a directory with one Parquet table for the pending data at each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listing_lake.lake import RAW_TABLE, Lake
from listing_lake.operators.parsing import listings_from_table
from listing_lake.sources import catalog, files
from listing_lake.sources.input_files import UPLOAD_SCHEMA
from listing_lake.sources.line_files import (
    pack_file_contents,
    write_contents,
    write_small_contents,
)
from listing_lake.sources.scratch import new_scratch_path
from listing_lake.sources.stream import RECORD_SCHEMA

SCHEMAS = {
    "listing_files": UPLOAD_SCHEMA,
    "stream_records": RECORD_SCHEMA,
    "surge_records": "record_id bigint, partition_key string, arrived_at timestamp, data_b64 string",
    "transform_events": (
        "invocation_id string, invoked_at timestamp, records array<struct<record_id:string,data_b64:string>>"
    ),
    "error_records": "record_id string, error_folder string, failed_at timestamp, data_b64 string",
    "raw_lines": "object_name string, line_no bigint, processing_date date, line_text string",
    "imported_lines": "object_id bigint, line_no bigint, processing_date date, line_text string",
    RAW_TABLE: (
        "laptop_id bigint, company string, product string, typename string, inches double, cpu string, "
        "ram string, drive string, opsys string, weight string, price_euros string, notes string, "
        "extra struct<tags:array<string>,warranty_months:bigint>, processed_at string, processing_date date"
    ),
}

_DATE_PARTITION_COLUMNS = ["processing_date"]


def table_path(snapshot: str, table: str) -> str:
    return f"{snapshot.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, snapshot: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(snapshot, table))


def read_listings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the cataloged listings, with `price` parsed as a double."""
    return listings_from_table(read_table(spark, snapshot, RAW_TABLE))


def read_records_stream(
    spark: SparkSession, snapshot: str, table: str = "stream_records"
) -> DataFrame:
    """Read a table of undelivered records as a streaming DataFrame."""
    # A streaming source path must be a directory or a glob pattern, and the table may be a single file.
    records = files.create_stream_reader(spark, SCHEMAS[table], "parquet").load(
        table_path(snapshot, f"{{{table}}}")
    )
    return records.withColumn("record_id", col("record_id").cast("string"))


def create_scratch_lake(
    spark: SparkSession, purpose: str, database: str | None = None
) -> Lake:
    """Create an empty lake in scratch storage. `database` defaults to `snapshot_<purpose>`."""
    return Lake(new_scratch_path(spark, purpose), database or f"snapshot_{purpose}")


def create_cataloged_lake(spark: SparkSession, snapshot: str, purpose: str) -> Lake:
    """Create a scratch lake and register the snapshot's listings in place as its raw table."""
    lake = create_scratch_lake(spark, purpose)
    table_name = catalog.qualify_lake_table(spark, lake, RAW_TABLE)
    catalog.register_parquet(
        spark, table_name, table_path(snapshot, RAW_TABLE), SCHEMAS[RAW_TABLE]
    )
    return lake


def restore_lines(lines: DataFrame, lake: Lake) -> None:
    """Restore snapshot lines to the raw zone's date partitions, packing them regardless of their source file."""
    write_contents(
        pack_file_contents(
            lines.select(*_DATE_PARTITION_COLUMNS, "line_text"), _DATE_PARTITION_COLUMNS
        ),
        lake.raw_zone,
        _DATE_PARTITION_COLUMNS,
    )


def restore_files(lines: DataFrame, lake: Lake) -> None:
    """Restore snapshot lines to the raw zone's date partitions, writing one file per `object_name`."""
    rebalanced_df = lines.hint("rebalance", "object_name")
    contents = pack_file_contents(
        rebalanced_df, _DATE_PARTITION_COLUMNS, apart=["object_name"], order=["line_no"]
    )
    write_small_contents(contents, lake.raw_zone, "processing_date")
