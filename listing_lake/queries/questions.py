"""Spark SQL queries over the registered raw and report tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listing_lake.lake import RAW_TABLE
from listing_lake.plans import sql as ask
from listing_lake.plans.crawl import crawl_raw_zone
from listing_lake.plans.reports import (
    BRAND_REPORT,
    OPSYS_REPORT,
    REPORTS,
    Report,
    refresh_report,
)
from listing_lake.plans.rewrite import write_by_date
from listing_lake.queries import common_sql as sql
from listing_lake.queries.dates import LAST_WEEK, REPORT_DATE
from listing_lake.queries.reports import BRAND_REPORT_SQL, OPSYS_REPORT_SQL
from listing_lake.sources import catalog
from listing_lake.sources.snapshot import (
    SCHEMAS,
    create_cataloged_lake,
    read_table,
    restore_lines,
    create_scratch_lake,
)

# Daily counts of listings priced above twice the reported mean for their brand and for their operating system.
EXAMPLE_STATEMENT = """
    SELECT processing_date, count(*) AS listings,
           count_if(price > 2 * precio_promedio) AS dear_for_brand,
           count_if(price > 2 * coste_promedio) AS dear_for_opsys
    FROM (SELECT *, parse_price(price_euros) AS price FROM laptops_json) listings
    JOIN laptops_by_brand brands ON listings.company <=> brands.company
    JOIN laptops_by_opsys systems ON listings.opsys <=> systems.opsys
    GROUP BY processing_date
"""


def _prepare_database(
    spark: SparkSession, snapshot: str, lake_name: str, *reports: Report
) -> str:
    lake = create_cataloged_lake(spark, snapshot, lake_name)
    for report in reports:
        refresh_report(spark, lake, report, run_date=REPORT_DATE)
    return lake.database


def any_statement(
    spark: SparkSession, snapshot: str, statement: str = EXAMPLE_STATEMENT
) -> DataFrame:
    """Run an ad hoc SQL statement against the laptops_json, laptops_by_brand and laptops_by_opsys tables."""
    return ask.run_sql(
        spark, _prepare_database(spark, snapshot, "adhoc", *REPORTS), statement
    )


ANY_STATEMENT_SQL = f"""
    SELECT processing_date, count(*) AS listings,
           count(*) FILTER (price > 2 * precio_promedio) AS dear_for_brand,
           count(*) FILTER (price > 2 * coste_promedio) AS dear_for_opsys
    FROM {sql.LISTINGS} listings
    JOIN ({BRAND_REPORT_SQL}) brands ON listings.company IS NOT DISTINCT FROM brands.company
    JOIN ({OPSYS_REPORT_SQL}) systems ON listings.opsys IS NOT DISTINCT FROM systems.opsys
    GROUP BY processing_date
"""


def priciest_brands(spark: SparkSession, snapshot: str) -> DataFrame:
    """Query the brand report table for the ten most expensive brands with at least twenty listings."""
    return ask.priciest_brands(
        spark, _prepare_database(spark, snapshot, "priciest_brands", BRAND_REPORT)
    )


PRICIEST_BRANDS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY precio_promedio DESC, company NULLS LAST))::INT AS price_rank,
           * EXCLUDE (fecha_analisis)
    FROM ({BRAND_REPORT_SQL}) WHERE precio_promedio IS NOT NULL AND total_modelos >= 20
    ORDER BY price_rank LIMIT 10
"""


def opsys_share(spark: SparkSession, snapshot: str) -> DataFrame:
    """Query the report table for each operating system's device share and price range."""
    return ask.opsys_share(
        spark, _prepare_database(spark, snapshot, "opsys_share", OPSYS_REPORT)
    )


OPSYS_SHARE_SQL = f"""
    SELECT opsys, cantidad_dispositivos, cantidad_dispositivos / total AS device_share,
           sum(cantidad_dispositivos) OVER (ORDER BY cantidad_dispositivos DESC) / total AS cumulative_share,
           coste_maximo - coste_minimo AS price_range
    FROM (SELECT *, nullif(sum(cantidad_dispositivos) OVER (), 0) AS total FROM ({OPSYS_REPORT_SQL}))
"""


def listings_against_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the ratio of each listing's price to the reported means for its brand and operating system."""
    return ask.compare_listings_to_reports(
        spark, _prepare_database(spark, snapshot, "against_reports", *REPORTS)
    )


LISTINGS_AGAINST_REPORTS_SQL = f"""
    SELECT laptop_id, processed_at, company, opsys, price,
           price / nullif(avg(price) OVER (PARTITION BY company), 0) AS brand_ratio,
           price / nullif(avg(price) OVER (PARTITION BY opsys), 0) AS opsys_ratio
    FROM {sql.LISTINGS}
"""


def crawled_listings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Crawl inconsistently formatted external files and aggregate the listings by date, brand and operating system."""
    lake = create_scratch_lake(spark, "imported")
    restore_lines(read_table(spark, snapshot, "imported_lines"), lake)
    crawl_raw_zone(spark, lake)
    return ask.query_listing_totals(spark, lake.database)


CRAWLED_LISTINGS_SQL = f"""
    SELECT processing_date, company, opsys, count(*) AS row_count, count(laptop_id) AS id_count,
           count(price) AS price_count, avg(price::DOUBLE) AS mean_price
    FROM (
        SELECT processing_date, min(fit) FILTER (spelling = 'laptop_ID') AS laptop_id,
               min(fit) FILTER (spelling = 'Company') AS company, min(fit) FILTER (spelling = 'OpSys') AS opsys,
               min(fit) FILTER (spelling = 'Price_euros') AS price
        FROM {sql.IMPORTED_OBJECTS} LEFT JOIN {sql.IMPORTED_FIELDS} USING (line) GROUP BY line, processing_date
    )
    GROUP BY ALL
"""


def last_week_by_opsys(
    spark: SparkSession, snapshot: str, date_range: tuple[date, date] = LAST_WEEK
) -> DataFrame:
    """Register the listings as a date-partitioned table and compute the operating system report for a date range."""
    lake = create_scratch_lake(spark, "last_week")
    write_by_date(read_table(spark, snapshot, RAW_TABLE), lake.raw_zone)
    table_name = catalog.qualify_lake_table(spark, lake, RAW_TABLE)
    catalog.register_parquet(
        spark, table_name, lake.raw_zone, SCHEMAS[RAW_TABLE], partitioned=True
    )
    return ask.query_opsys_report(spark, lake.database, *date_range)


LAST_WEEK_BY_OPSYS_SQL = f"""
    SELECT opsys, {sql.OPSYS_METRICS} FROM {sql.LISTINGS}
    WHERE processing_date BETWEEN DATE '{LAST_WEEK[0]}' AND DATE '{LAST_WEEK[1]}' GROUP BY opsys
"""
