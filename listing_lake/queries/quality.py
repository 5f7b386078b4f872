"""Data quality and duplicate detection queries over the cataloged listings."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.model_groups import group_models
from listing_lake.operators.quality import (
    brand_spellings,
    conflicting_ids,
    faults_by_date,
)
from listing_lake.queries import common_sql as sql
from listing_lake.sources.snapshot import read_listings


def listing_quality_by_date(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count listings missing an ID, brand, operating system or valid price for each processing date."""
    return faults_by_date(read_listings(spark, snapshot))


LISTING_QUALITY_BY_DATE_SQL = f"""
    SELECT processing_date, count(*) AS row_count, count(*) - count(laptop_id) AS no_id,
           count(*) - count(brand) AS no_company, count(*) - count(system) AS no_opsys,
           count(*) - count(price_euros) AS no_price, count(price_euros) - count(price) AS unreadable_price,
           count(*) FILTER (price <= 0) AS nonpositive_price,
           count(laptop_id) FILTER (brand IS NOT NULL AND system IS NOT NULL AND price > 0) AS clean_rows
    FROM (
        SELECT *, nullif(trim(company, ' '), '') AS brand, nullif(trim(opsys, ' '), '') AS system
        FROM {sql.LISTINGS}
    )
    GROUP BY processing_date
"""


def brand_spelling_variants(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the spelling variants that split a brand across report rows, along with its most frequent spelling."""
    return brand_spellings(read_listings(spark, snapshot))


BRAND_SPELLING_VARIANTS_SQL = f"""
    SELECT company, brand_key, first(company) OVER (brands ORDER BY row_count DESC, company) AS usual_spelling,
           row_count, (sum(row_count) OVER brands)::BIGINT AS brand_rows
    FROM (
        SELECT company, {sql.normalize_text("company")} AS brand_key, count(*) AS row_count
        FROM laptops_json WHERE company IS NOT NULL GROUP BY company
    )
    WINDOW brands AS (PARTITION BY brand_key)
"""


def conflicting_listing_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find laptop IDs that the reports count under more than one brand or operating system."""
    return conflicting_ids(read_listings(spark, snapshot))


def _mode_sql(column: str) -> str:
    return f"""(
        SELECT laptop_id, sum(n)::BIGINT AS row_count, count(value) AS {column}_count,
               first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS main_{column}
        FROM (SELECT laptop_id, nullif({sql.normalize_text(column)}, '') AS value, count(*) AS n FROM laptops_json GROUP BY ALL)
        GROUP BY laptop_id
    )"""


CONFLICTING_LISTING_IDS_SQL = f"""
    SELECT laptop_id, row_count, company_count, opsys_count, main_company, main_opsys
    FROM {_mode_sql("company")} JOIN {_mode_sql("opsys")} USING (laptop_id, row_count)
    WHERE company_count > 1 OR opsys_count > 1
"""


def same_model_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group laptop IDs that refer to the same relisted or renamed model."""
    return group_models(read_listings(spark, snapshot))
