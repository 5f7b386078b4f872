"""Ad hoc SQL and common queries over the registered tables."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from listing_lake.functions.prices import register_parse_price
from listing_lake.lake import BRAND_TABLE, OPSYS_TABLE, RAW_TABLE
from listing_lake.plans.reports import RUN_NAME_SQL
from listing_lake.sources.catalog import list_columns, qualified_name, quote_identifier
from listing_lake.sources.literals import create_local_df

_LISTINGS_SQL = f"""(
    SELECT laptop_id, processed_at, company, opsys, parse_price(price_euros) AS price, processing_date FROM {RAW_TABLE}
)"""

_BOTH_REPORTS_SCHEMA = "table_name string, group_key string, id_count bigint, mean_price double, min_price double, max_price double"
_LISTING_TOTALS_SCHEMA = (
    "processing_date date, company string, opsys string, row_count bigint, id_count bigint, price_count bigint, "
    "mean_price double"
)
_COLUMN_COMPLETENESS_SCHEMA = "table_name string, column_name string, column_no int, data_type string, table_rows bigint, filled_rows bigint"


def run_sql(
    spark: SparkSession,
    database: str,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run `statement`, resolving unqualified table names in `database` and binding `:name` from `parameters`.

    The SQL function `parse_price` is available to parse the raw table's price column as the reports do.
    """
    register_parse_price(spark)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement, dict(parameters or {}))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def latest_run_sql(table: str) -> str:
    """Return a subquery for the last run on the latest run date. Report tables retain the rows of all runs."""
    return f"(SELECT * FROM {table} WHERE {RUN_NAME_SQL} = (SELECT max({RUN_NAME_SQL}) FROM {table}))"


def priciest_brands(
    spark: SparkSession, database: str, count: int = 10, min_listings: int = 20
) -> DataFrame:
    """Return the top `count` brands by mean price, among those with at least `min_listings` listings."""
    order = "precio_promedio DESC, company NULLS LAST"
    statement = f"""
        WITH dearest AS (
            SELECT company, total_modelos, precio_promedio, precio_mas_alto
            FROM {latest_run_sql(BRAND_TABLE)}
            WHERE precio_promedio IS NOT NULL AND total_modelos >= :min_listings
            ORDER BY {order} LIMIT :count
        )
        SELECT row_number() OVER (ORDER BY {order}) AS price_rank, * FROM dearest
    """
    return run_sql(
        spark, database, statement, {"count": count, "min_listings": min_listings}
    )


def opsys_share(spark: SparkSession, database: str) -> DataFrame:
    """Return each operating system's device share, cumulative share (largest first, ties included) and price range.

    The running total is computed over distinct counts, so the window has at most sqrt(2n) + 1 rows for n devices.
    """
    statement = f"""
        WITH systems AS {latest_run_sql(OPSYS_TABLE)},
        counts AS (
            SELECT cantidad_dispositivos,
                   sum(sum(cantidad_dispositivos)) OVER (ORDER BY cantidad_dispositivos DESC) AS so_far,
                   sum(sum(cantidad_dispositivos)) OVER () AS total
            FROM systems GROUP BY cantidad_dispositivos
        )
        SELECT opsys, cantidad_dispositivos,
               try_divide(cantidad_dispositivos, total) AS device_share,
               try_divide(so_far, total) AS cumulative_share,
               coste_maximo - coste_minimo AS price_range
        FROM systems JOIN counts USING (cantidad_dispositivos)
    """
    return run_sql(spark, database, statement)


def compare_listings_to_reports(spark: SparkSession, database: str) -> DataFrame:
    """Return the ratio of each listing's price to the reported means for its brand and operating system.

    Spark broadcasts the reports if their files are small enough; otherwise it shuffles and splits skewed join keys.
    """
    statement = f"""
        SELECT listings.* EXCEPT (processing_date),
               try_divide(price, precio_promedio) AS brand_ratio,
               try_divide(price, coste_promedio) AS opsys_ratio
        FROM {_LISTINGS_SQL} listings
        LEFT JOIN {latest_run_sql(BRAND_TABLE)} brands ON listings.company <=> brands.company
        LEFT JOIN {latest_run_sql(OPSYS_TABLE)} systems ON listings.opsys <=> systems.opsys
    """
    return run_sql(spark, database, statement)


def query_opsys_report(
    spark: SparkSession, database: str, first_date: date, last_date: date
) -> DataFrame:
    """Compute the operating system report for a range of processing dates, pruning all other partitions."""
    statement = f"""
        SELECT opsys, count(laptop_id) AS cantidad_dispositivos,
               avg(price) AS coste_promedio, min(price) AS coste_minimo, max(price) AS coste_maximo
        FROM {_LISTINGS_SQL}
        WHERE processing_date BETWEEN :first_date AND :last_date
        GROUP BY opsys
    """
    return run_sql(
        spark, database, statement, {"first_date": first_date, "last_date": last_date}
    )


def query_listing_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return counts and mean price by date, brand and operating system, or no rows if the raw table is missing."""
    if not spark.catalog.tableExists(qualified_name(database, RAW_TABLE)):
        return create_local_df(spark, [], _LISTING_TOTALS_SCHEMA)
    statement = f"""
        SELECT processing_date, company, opsys, count(*) AS row_count, count(laptop_id) AS id_count,
               count(price) AS price_count, avg(price) AS mean_price
        FROM {_LISTINGS_SQL} GROUP BY ALL
    """
    return run_sql(spark, database, statement)


def union_latest_reports(spark: SparkSession, database: str) -> DataFrame:
    """Union the latest runs of both reports under a common schema."""
    if not spark.catalog.tableExists(qualified_name(database, BRAND_TABLE)):
        return create_local_df(spark, [], _BOTH_REPORTS_SCHEMA)
    statement = f"""
        SELECT '{BRAND_TABLE}' AS table_name, company AS group_key, total_modelos AS id_count,
               precio_promedio AS mean_price, double(NULL) AS min_price, precio_mas_alto AS max_price
        FROM {latest_run_sql(BRAND_TABLE)}
        UNION ALL
        SELECT '{OPSYS_TABLE}', opsys, cantidad_dispositivos, coste_promedio, coste_minimo, coste_maximo
        FROM {latest_run_sql(OPSYS_TABLE)}
    """
    return run_sql(spark, database, statement)


def profile_column_completeness(
    spark: SparkSession, database: str, table: str
) -> DataFrame:
    """Return the total and non-null row counts for each column of `table`, or no rows if it is not registered."""
    name = qualified_name(database, table)
    if not spark.catalog.tableExists(name):
        return create_local_df(spark, [], _COLUMN_COMPLETENESS_SCHEMA)
    counts = ", ".join(
        f"count({quote_identifier(column)})" for column in spark.table(name).columns
    )
    statement = f"""
        SELECT index + 1 AS column_no, table_rows, filled_rows
        FROM (SELECT count(*) AS table_rows, array({counts}) AS filled FROM {name})
        LATERAL VIEW posexplode(filled) AS index, filled_rows
    """
    columns = list_columns(spark, name).join(spark.sql(statement), "column_no")
    return columns.withColumn("table_name", lit(table)).select(
        StructType.fromDDL(_COLUMN_COMPLETENESS_SCHEMA).names
    )
