"""Queries that return the state of each live table after it has consumed the entire stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listing_lake.lake import BRAND_TABLE, RAW_TABLE
from listing_lake.plans.reports import BRAND_REPORT, run_report
from listing_lake.queries import common_sql as sql
from listing_lake.queries.dates import REPORT_DATE, UPDATE_DATE
from listing_lake.sources.snapshot import (
    create_cataloged_lake,
    create_scratch_lake,
    read_records_stream,
)
from listing_lake.streaming.live_table import LiveTable
from listing_lake.streaming.monitoring import DeliveryHealth, PublishBursts
from listing_lake.streaming.prices import CurrentPrices, PriceAlerts, PriceChanges
from listing_lake.streaming.reports import HourlyOpsysReport, LiveBrandReport
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP

_PRICE_OBSERVATIONS_SQL = f"""(
    SELECT DISTINCT laptop_id, company, opsys, price, arrived_at, record_id
    FROM {sql.VALID_RECORDS} WHERE laptop_id IS NOT NULL AND price IS NOT NULL
)"""


def _catch_up_and_read(
    spark: SparkSession, snapshot: str, table_cls: type[LiveTable], **settings
) -> DataFrame:
    table = table_cls(spark, create_scratch_lake(spark, table_cls.name), **settings)
    table.start(
        read_records_stream(spark, snapshot), UNTIL_CAUGHT_UP
    ).awaitTermination()
    return table.read()


def stream_brand_report(
    spark: SparkSession, snapshot: str, run_date: date = UPDATE_DATE
) -> DataFrame:
    """Compute the brand report incrementally from the stream."""
    return _catch_up_and_read(spark, snapshot, LiveBrandReport, run_date=run_date)


STREAM_BRAND_REPORT_SQL = f"""
    SELECT company, {sql.BRAND_METRICS}, DATE '{UPDATE_DATE}' AS fecha_analisis
    FROM {sql.VALID_RECORDS} GROUP BY company
"""


def stream_opsys_hourly(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the operating system report over one-hour tumbling windows."""
    return _catch_up_and_read(spark, snapshot, HourlyOpsysReport)


STREAM_OPSYS_HOURLY_SQL = f"""
    SELECT timezone('UTC', date_trunc('hour', {sql.to_utc("arrived_at")})) AS hour_start, opsys, {sql.OPSYS_METRICS}
    FROM {sql.VALID_RECORDS} GROUP BY ALL
"""


def stream_delivery_health(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute per-minute throughput and failure metrics for the stream."""
    return _catch_up_and_read(spark, snapshot, DeliveryHealth)


STREAM_DELIVERY_HEALTH_SQL = f"""
    SELECT timezone('UTC', date_trunc('minute', {sql.to_utc("arrived_at")})) AS minute_start, count(*) AS record_count,
           sum(coalesce(strlen(data_b64), 0))::BIGINT AS encoded_bytes,
           count(error_type) AS failed_count, count(error_type) / count(*) AS failed_share
    FROM {sql.RECORDS} GROUP BY 1
"""


def stream_publish_bursts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sessionize each partition key's records into bursts separated by gaps of more than one minute."""
    return _catch_up_and_read(spark, snapshot, PublishBursts)


STREAM_PUBLISH_BURSTS_SQL = """
    WITH marked AS (
        SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER timeline > 60000000 AS follows_gap
        FROM stream_records WINDOW timeline AS (PARTITION BY partition_key ORDER BY arrived_at)
    ), numbered AS (
        SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY partition_key ORDER BY arrived_at) AS burst
        FROM marked
    )
    SELECT partition_key, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS record_count
    FROM numbered GROUP BY partition_key, burst
"""


def stream_current_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest price in the stream for each laptop."""
    return _catch_up_and_read(spark, snapshot, CurrentPrices)


STREAM_CURRENT_PRICES_SQL = f"""
    SELECT DISTINCT ON (laptop_id) * FROM {_PRICE_OBSERVATIONS_SQL} ORDER BY arrived_at DESC, record_id DESC
"""


def stream_price_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every laptop price change in the stream."""
    return _catch_up_and_read(spark, snapshot, PriceChanges)


STREAM_PRICE_CHANGES_SQL = f"""
    SELECT record_id, laptop_id, arrived_at,
           lag(price) OVER (PARTITION BY laptop_id ORDER BY arrived_at, record_id) AS old_price, price AS new_price
    FROM {_PRICE_OBSERVATIONS_SQL} QUALIFY old_price <> price
"""


def stream_price_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the brand report, then use it to flag streamed listings with an unknown brand or an outlier price."""
    lake = create_cataloged_lake(spark, snapshot, "price_alerts")
    report_dir = lake.processed(BRAND_TABLE)
    run_report(
        spark, BRAND_REPORT, lake.database, RAW_TABLE, report_dir, run_date=REPORT_DATE
    )
    alerts = PriceAlerts(spark, lake)
    alerts.start(
        read_records_stream(spark, snapshot),
        BRAND_REPORT.read(spark, report_dir),
        UNTIL_CAUGHT_UP,
    ).awaitTermination()
    return alerts.read()


STREAM_PRICE_ALERTS_SQL = f"""
    SELECT record_id, laptop_id, records.company, price, brand_mean,
           CASE WHEN brand_mean IS NULL THEN 'unknown_brand' WHEN price > 4 * brand_mean THEN 'too_high'
                WHEN price < brand_mean / 4 THEN 'too_low' END AS alert
    FROM {sql.VALID_RECORDS} records
    LEFT JOIN (SELECT company, avg(price) AS brand_mean FROM {sql.LISTINGS} GROUP BY company) brands
        ON records.company IS NOT DISTINCT FROM brands.company
    WHERE price IS NOT NULL AND alert IS NOT NULL
"""
