"""The end-to-end lake pipeline, in which each stage reads the stored output of the previous one."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from listing_lake.lake import Lake
from listing_lake.plans.crawl import crawl_folders, crawl_raw_zone
from listing_lake.plans.landing import Landing
from listing_lake.plans.publish import publish_folder
from listing_lake.plans.reports import REPORTS, run_both_reports
from listing_lake.sources.stream import watch_stream
from listing_lake.streaming.delivery import start_delivery
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP


def run_lake_pipeline(
    spark: SparkSession,
    input_folder: str,
    lake: Lake,
    *,
    bundled: bool = False,
    clock: Column | None = None,
    run_date: date | None = None,
) -> list[str]:
    """Run the publish, delivery, crawl and report stages, then register the report tables and return their names.

    `clock` is an expression over an upload's columns. It sets both the arrival time and the processing
    timestamp of the listings. By default, each stage uses the current time.
    """
    publish_folder(
        spark,
        input_folder,
        lake.stream,
        bundled=bundled,
        clock=clock,
        rejects=lake.rejected_uploads,
    )
    landing = Landing(clock=None if clock is None else col("arrived_at"))
    start_delivery(
        watch_stream(spark, lake.stream), lake, landing, UNTIL_CAUGHT_UP
    ).awaitTermination()
    if crawl_raw_zone(spark, lake).dates:
        run_both_reports(spark, lake, run_date)
    return _crawl_reports(spark, lake)


def crawl_lake(spark: SparkSession, lake: Lake) -> None:
    """Register the raw table and both report tables, skipping any that have no files."""
    crawl_raw_zone(spark, lake)
    _crawl_reports(spark, lake)


def _crawl_reports(spark: SparkSession, lake: Lake) -> list[str]:
    return crawl_folders(
        spark, lake.database, [lake.processed(report.table) for report in REPORTS]
    )
