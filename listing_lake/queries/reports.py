"""Brand and operating system report queries: batch runs, reruns, incremental updates, crawling and end-to-end runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from listing_lake.lake import BRAND_TABLE, DATABASE, OPSYS_TABLE, RAW_TABLE, Lake
from listing_lake.operators.latest import deduplicate_listings
from listing_lake.operators.parsing import listings_from_table
from listing_lake.operators.reports import (
    brand_metrics,
    by_usual_spelling,
    run_changes,
    subtotals,
)
from listing_lake.plans.crawl import crawl_folders
from listing_lake.plans.incremental import RunningBrandReport
from listing_lake.plans.reports import (
    BRAND_REPORT,
    OPSYS_REPORT,
    REPORTS,
    RUN_NAME_SQL,
    Report,
    refresh_report,
    run_report,
)
from listing_lake.plans.rewrite import write_by_date
from listing_lake.plans.sql import union_latest_reports, profile_column_completeness
from listing_lake.plans.whole_lake import run_lake_pipeline
from listing_lake.queries import common_sql as sql
from listing_lake.queries.dates import MONTHLY_RUN_DATES, REPORT_DATE, UPDATE_DATE
from listing_lake.sources import catalog, files
from listing_lake.sources.snapshot import (
    create_cataloged_lake,
    read_listings,
    read_table,
    restore_lines,
    create_scratch_lake,
    table_path,
)


def _write_report_run(
    spark: SparkSession, lake: Lake, report: Report, run_date: date = REPORT_DATE
) -> str:
    report_dir = lake.processed(report.table)
    run_report(spark, report, lake.database, RAW_TABLE, report_dir, run_date=run_date)
    return report_dir


def _run_brand_reports(
    spark: SparkSession, lake: Lake, run_dates: Sequence[date]
) -> DataFrame:
    for run_date in run_dates:
        refresh_report(spark, lake, BRAND_REPORT, run_date=run_date, before=run_date)
    return spark.table(catalog.qualified_name(lake.database, BRAND_TABLE))


def brand_report(
    spark: SparkSession, snapshot: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Run the brand report and return listing count, mean price and maximum price, sorted by descending mean price."""
    report_dir = _write_report_run(
        spark,
        create_cataloged_lake(spark, snapshot, "brand_report"),
        BRAND_REPORT,
        run_date,
    )
    return BRAND_REPORT.dearest_first(BRAND_REPORT.read(spark, report_dir))


BRAND_REPORT_SQL = f"""
    SELECT company, {sql.BRAND_METRICS}, DATE '{REPORT_DATE}' AS fecha_analisis
    FROM {sql.LISTINGS} GROUP BY company ORDER BY precio_promedio DESC NULLS LAST
"""


def opsys_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the operating system report and return device count and price metrics, sorted by descending mean price."""
    report_dir = _write_report_run(
        spark, create_cataloged_lake(spark, snapshot, "opsys_report"), OPSYS_REPORT
    )
    return OPSYS_REPORT.dearest_first(OPSYS_REPORT.read(spark, report_dir))


OPSYS_REPORT_SQL = f"""
    SELECT opsys, {sql.OPSYS_METRICS} FROM {sql.LISTINGS} GROUP BY opsys ORDER BY coste_promedio DESC NULLS LAST
"""


def report_reruns_append(
    spark: SparkSession, snapshot: str, run_dates: Sequence[date] = MONTHLY_RUN_DATES
) -> DataFrame:
    """Run the brand report over the listings processed before each run date, and return all appended runs."""
    return _run_brand_reports(
        spark, create_cataloged_lake(spark, snapshot, "report_reruns"), run_dates
    )


REPORT_RERUNS_APPEND_SQL = f"""
    SELECT company, {sql.BRAND_METRICS}, fecha_analisis
    FROM {sql.LISTINGS} JOIN unnest({[str(day) for day in MONTHLY_RUN_DATES]}::DATE[]) runs(fecha_analisis)
        ON processing_date < fecha_analisis
    GROUP BY company, fecha_analisis
"""


def brand_report_run_changes(
    spark: SparkSession, snapshot: str, run_dates: Sequence[date] = MONTHLY_RUN_DATES
) -> DataFrame:
    """Run the brand report for each date and return run-over-run changes in each brand's count and mean price."""
    runs = _run_brand_reports(
        spark, create_cataloged_lake(spark, snapshot, "run_changes"), run_dates
    )
    return run_changes(runs.withColumn("run", expr(RUN_NAME_SQL)))


BRAND_REPORT_RUN_CHANGES_SQL = f"""
    SELECT company, fecha_analisis, lag(fecha_analisis) OVER runs AS previous_run,
           total_modelos - lag(total_modelos, 1, 0) OVER runs AS added_modelos,
           precio_promedio / nullif(lag(precio_promedio) OVER runs, 0) AS mean_price_ratio
    FROM ({REPORT_RERUNS_APPEND_SQL}) WINDOW runs AS (PARTITION BY company ORDER BY fecha_analisis)
"""


def crawl_reports(
    spark: SparkSession, snapshot: str, database: str = DATABASE
) -> DataFrame:
    """Write and crawl both reports, and return each registered table's columns with their non-null counts."""
    lake = create_cataloged_lake(spark, snapshot, "crawl_reports")
    catalog.ensure_database(spark, database, lake.state("catalog"))
    crawl_folders(
        spark, database, [_write_report_run(spark, lake, report) for report in REPORTS]
    )
    return profile_column_completeness(spark, database, BRAND_TABLE).union(
        profile_column_completeness(spark, database, OPSYS_TABLE)
    )


def _column_completeness_sql(report: Report, report_sql: str) -> str:
    columns = [column.split() for column in report.schema.split(", ")]
    column_structs = ", ".join(
        f"{{column_name: '{name}', column_no: {position}, data_type: '{data_type}', "
        f"table_rows: count(*), filled_rows: count({name})}}"
        for position, (name, data_type) in enumerate(columns, start=1)
    )
    return f"""
        SELECT '{report.table}' AS table_name, unnest([{column_structs}], recursive := true)
        FROM ({report_sql}) HAVING count(*) > 0
    """


CRAWL_REPORTS_SQL = f"""
    {_column_completeness_sql(BRAND_REPORT, BRAND_REPORT_SQL)} UNION ALL {_column_completeness_sql(OPSYS_REPORT, OPSYS_REPORT_SQL)}
"""


def lake_end_to_end(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the full pipeline on the uploaded files in a new lake and query both reports with SQL."""
    lake = create_scratch_lake(spark, "whole_lake")
    run_lake_pipeline(
        spark,
        table_path(snapshot, "listing_files"),
        lake,
        bundled=True,
        clock=col("uploaded_at"),
    )
    return union_latest_reports(spark, lake.database)


LAKE_END_TO_END_SQL = f"""
    WITH listings AS {sql.UPLOADED_LISTINGS}
    SELECT '{BRAND_TABLE}' AS table_name, company AS group_key, count(laptop_id) AS id_count,
           avg(price) AS mean_price, NULL::DOUBLE AS min_price, max(price) AS max_price
    FROM listings GROUP BY company
    UNION ALL
    SELECT '{OPSYS_TABLE}', opsys, {sql.OPSYS_METRICS} FROM listings GROUP BY opsys
"""


def incremental_brand_report(
    spark: SparkSession, snapshot: str, run_date: date = UPDATE_DATE
) -> DataFrame:
    """Seed the brand report from the cataloged listings, then add raw zone files without rescanning the listings."""
    lake = create_scratch_lake(spark, "running_report")
    report = RunningBrandReport(spark, lake)
    report.start_from(read_listings(spark, snapshot))
    restore_lines(read_table(spark, snapshot, "raw_lines"), lake)
    report.add_new_files()
    report.write(lake.processed(BRAND_TABLE), run_date)
    return spark.read.parquet(lake.processed(BRAND_TABLE))


INCREMENTAL_BRAND_REPORT_SQL = f"""
    SELECT company, count(laptop_id) AS total_modelos, count(laptop_id) FILTER (added) AS added_modelos,
           avg(price) AS precio_promedio, max(price) AS precio_mas_alto, DATE '{UPDATE_DATE}' AS fecha_analisis
    FROM (
        SELECT laptop_id, company, price, false AS added FROM {sql.LISTINGS}
        UNION ALL
        SELECT laptop_id, company, price, true FROM {sql.OBJECT_LINES}
    )
    GROUP BY company
"""


def brand_report_without_repeats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate republished listings, write them to a table, and compute brand metrics from it."""
    output_dir = create_scratch_lake(spark, "without_repeats").processed(
        "distinct_listings"
    )
    deduplicated = deduplicate_listings(read_table(spark, snapshot, RAW_TABLE))
    write_by_date(deduplicated, output_dir)
    by_brand = listings_from_table(
        files.read_folder(spark, output_dir, deduplicated.schema)
    ).groupBy("company")
    return by_brand.agg(
        F.sum("copies").alias("rows_before"),
        count("*").alias("rows_kept"),
        *brand_metrics(),
    )


BRAND_REPORT_WITHOUT_REPEATS_SQL = f"""
    SELECT company, sum(copies)::BIGINT AS rows_before, count(*) AS rows_kept, {sql.BRAND_METRICS}
    FROM (SELECT * EXCLUDE (processed_at, processing_date), count(*) AS copies FROM {sql.LISTINGS} GROUP BY ALL)
    GROUP BY company
"""


def brand_report_merged_spellings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute brand metrics after normalizing brand names for case, surrounding spaces and Unicode form."""
    return by_usual_spelling(read_listings(spark, snapshot))


BRAND_REPORT_MERGED_SPELLINGS_SQL = f"""
    SELECT first(spelling ORDER BY row_count DESC, spelling) AS company, count(DISTINCT [spelling]) AS spellings,
           {sql.BRAND_METRICS}
    FROM (
        SELECT company AS spelling, laptop_id, price, count(*) OVER (PARTITION BY company) AS row_count
        FROM {sql.LISTINGS}
    )
    GROUP BY {sql.normalize_text("spelling")}
"""


def brand_opsys_subtotals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute a cube of price metrics by brand and operating system, including subtotals and a grand total."""
    return subtotals(read_listings(spark, snapshot))


BRAND_OPSYS_SUBTOTALS_SQL = f"""
    SELECT ['both', 'company', 'opsys', 'total'][grouping(company, opsys) + 1] AS grain, company, opsys,
           count(laptop_id) AS id_count, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
    FROM {sql.LISTINGS} GROUP BY CUBE (company, opsys) HAVING count(*) > 0
"""
