"""Queries that scan uploaded files and publish them to the stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, unbase64

from listing_lake.functions.clock import utc_midnight
from listing_lake.functions.json_values import field_count
from listing_lake.operators.latest import compare_feed
from listing_lake.operators.publishing import (
    reconcile_uploads,
    describe_uploads,
    scan_uploads,
)
from listing_lake.plans.publish import publish_folder, read_rejects
from listing_lake.queries import common_sql as sql
from listing_lake.queries.dates import RESTART_DATE
from listing_lake.sources.input_files import read_input_files
from listing_lake.sources.scratch import materialize
from listing_lake.sources.snapshot import read_listings, create_scratch_lake, table_path
from listing_lake.sources.stream import read_records_batch
from listing_lake.streaming.publisher import start_publisher
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP


def _read_uploads(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_input_files(spark, table_path(snapshot, "listing_files"), bundled=True)


def _publish_and_read_stream(spark: SparkSession, snapshot: str) -> DataFrame:
    lake = create_scratch_lake(spark, "publish")
    publish_folder(
        spark, table_path(snapshot, "listing_files"), lake.stream, bundled=True
    )
    return read_records_batch(spark, lake.stream)


def scan_listing_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse the uploaded files into typed listings, each with its source file and array position."""
    return scan_uploads(_read_uploads(spark, snapshot)).drop("uploaded_at")


SCAN_LISTING_FILES_SQL = f"SELECT file_id, element_no, laptop_id, company, opsys, price FROM {sql.UPLOADED_LISTINGS}"


def publish_listings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the uploaded files and return the messages written to the stream."""
    messages = _publish_and_read_stream(spark, snapshot).withColumn(
        "message", unbase64("data_b64").cast("string")
    )
    field_count_col = field_count(col("message")).alias("field_count")
    return messages.select(
        "file_id", "element_no", "partition_key", "message", field_count_col
    )


def publish_accounting(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the uploaded files, reconcile input and sent counts per file, and identify duplicate files."""
    upload_summaries = materialize(
        describe_uploads(_read_uploads(spark, snapshot)), "uploads"
    )
    return reconcile_uploads(
        upload_summaries, _publish_and_read_stream(spark, snapshot)
    )


PUBLISH_ACCOUNTING_SQL = f"""
    SELECT file_id, elements IS NOT NULL AS is_readable, coalesce(len(elements), 0) AS offered,
           coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']), 0) AS sent,
           nullif(first(file_id) OVER (PARTITION BY json_text ORDER BY uploaded_at, file_id), file_id) AS repeat_of
    FROM {sql.UPLOADS}
"""


def rejected_uploads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the uploaded files and return each rejected file or array element with its rejection reason."""
    lake = create_scratch_lake(spark, "publish")
    uploads_path = table_path(snapshot, "listing_files")
    publish_folder(
        spark, uploads_path, lake.stream, bundled=True, rejects=lake.rejected_uploads
    )
    return read_rejects(spark, lake.rejected_uploads)


REJECTED_UPLOADS_SQL = f"""
    SELECT file_id, 0 AS element_no, file_name, if(parsed IS NULL, 'invalid_json', 'not_an_array') AS reason,
           json_text AS file_text
    FROM {sql.UPLOADS} WHERE elements IS NULL
    UNION ALL
    SELECT file_id, place::INT, file_name, 'not_an_object', NULL
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM {sql.UPLOADS})
    WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
"""


def stream_publish_new_files(
    spark: SparkSession, snapshot: str, restart_on: date = RESTART_DATE
) -> DataFrame:
    """Publish files incrementally across a restart and count the messages per partition key."""
    lake = create_scratch_lake(spark, "publisher")
    inbox_dir = lake.path("inbox")
    is_before_restart = col("uploaded_at") < utc_midnight(restart_on)
    for upload_filter in (is_before_restart, ~is_before_restart):
        _read_uploads(spark, snapshot).filter(upload_filter).write.parquet(
            inbox_dir, mode="append"
        )
        start_publisher(
            spark, inbox_dir, lake, UNTIL_CAUGHT_UP, bundled=True
        ).awaitTermination()
    by_partition_key = read_records_batch(spark, lake.stream).groupBy("partition_key")
    return by_partition_key.agg(
        count("*").alias("message_count"), count_distinct("file_id").alias("file_count")
    )


STREAM_PUBLISH_NEW_FILES_SQL = f"""
    SELECT brand_key AS partition_key, count(*) AS message_count, count(DISTINCT file_id) AS file_count
    FROM {sql.UPLOADED_LISTINGS} GROUP BY brand_key
"""


def feed_catalog_diff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare pending uploads with the catalog and classify each laptop as new, repriced, unchanged or absent."""
    return compare_feed(
        scan_uploads(_read_uploads(spark, snapshot)), read_listings(spark, snapshot)
    )


FEED_CATALOG_DIFF_SQL = f"""
    WITH feed AS (
        SELECT DISTINCT ON (laptop_id) laptop_id, price FROM {sql.UPLOADED_LISTINGS} WHERE laptop_id IS NOT NULL
        ORDER BY uploaded_at DESC, file_id DESC, element_no DESC
    ), stored AS (
        SELECT DISTINCT ON (laptop_id) laptop_id, price FROM {sql.LISTINGS} WHERE laptop_id IS NOT NULL
        ORDER BY processed_at DESC, price DESC NULLS LAST
    )
    SELECT laptop_id,
           CASE WHEN stored.laptop_id IS NULL THEN 'new' WHEN feed.laptop_id IS NULL THEN 'absent'
                WHEN feed.price IS NOT DISTINCT FROM stored.price THEN 'unchanged'
                ELSE 'repriced' END AS change_kind,
           feed.price AS feed_price, stored.price AS catalog_price
    FROM feed FULL JOIN stored USING (laptop_id)
"""
