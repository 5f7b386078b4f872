"""Price analysis queries over the cataloged listings."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.functions.listing import REPORT_FIELDS
from listing_lake.operators import price_profiles
from listing_lake.operators.clipping import clip_brand_prices
from listing_lake.operators.history import price_periods
from listing_lake.operators.parsing import listings_from_lines
from listing_lake.operators.tiers import split_into_tiers
from listing_lake.plans.incremental import CurrentListings
from listing_lake.queries import common_sql as sql
from listing_lake.sources.snapshot import read_listings, read_table, create_scratch_lake


def top_models_per_brand(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the three most expensive laptops for each brand."""
    return price_profiles.dearest_models(read_listings(spark, snapshot))


TOP_MODELS_PER_BRAND_SQL = f"""
    SELECT company, (row_number() OVER (PARTITION BY company ORDER BY max(price) DESC, laptop_id))::INT AS price_rank,
           laptop_id, max(price) AS top_price, first(processed_at ORDER BY price DESC, processed_at) AS first_seen_at,
           count(*) AS row_count
    FROM {sql.LISTINGS} WHERE laptop_id IS NOT NULL AND price IS NOT NULL
    GROUP BY company, laptop_id QUALIFY price_rank <= 3
"""


def price_bands_by_opsys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute a price histogram with 250-euro bands for each operating system."""
    return price_profiles.price_bands(read_listings(spark, snapshot))


PRICE_BANDS_BY_OPSYS_SQL = f"""
    SELECT *, row_count / sum(row_count) OVER systems AS band_share,
           sum(row_count) OVER (systems ORDER BY band_from) / sum(row_count) OVER systems AS cumulative_share
    FROM (
        SELECT opsys, floor(price / 250) * 250 AS band_from, count(*) AS row_count
        FROM {sql.LISTINGS} WHERE price IS NOT NULL GROUP BY ALL
    )
    WINDOW systems AS (PARTITION BY opsys)
"""


def brand_daily_price_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each brand's daily mean price, seven-day rolling mean and previous-day mean."""
    return price_profiles.daily_trend(read_listings(spark, snapshot))


BRAND_DAILY_PRICE_TREND_SQL = f"""
    SELECT DISTINCT ON (company, processing_date) company, processing_date,
           count(*) OVER (days RANGE CURRENT ROW) AS row_count,
           avg(price) OVER (days RANGE CURRENT ROW) AS mean_price,
           avg(price) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS mean_price_7d,
           avg(price) OVER (days RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
               AS previous_mean_price
    FROM {sql.LISTINGS} WINDOW days AS (PARTITION BY company ORDER BY processing_date)
"""


def weekly_price_index(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute a chained price index from laptops listed in consecutive weeks."""
    return price_profiles.weekly_price_index(read_listings(spark, snapshot))


WEEKLY_PRICE_INDEX_SQL = f"""
    WITH weekly AS (
        SELECT laptop_id, date_trunc('week', processing_date)::DATE AS week_start,
               min(price) FILTER (price > 0) AS price
        FROM {sql.LISTINGS} WHERE laptop_id IS NOT NULL GROUP BY ALL
    ), weeks AS (
        SELECT now.week_start, count(now.price / before.price) AS matched_laptops,
               geomean(now.price / before.price) AS price_ratio
        FROM weekly now
        LEFT JOIN weekly before ON before.laptop_id = now.laptop_id AND before.week_start = now.week_start - 7
        GROUP BY now.week_start
    )
    SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (ORDER BY week_start) AS price_index FROM weeks
"""


def price_by_type_and_ram(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the mean and exact median price by laptop type and RAM size."""
    return price_profiles.by_type_and_memory(read_listings(spark, snapshot))


PRICE_BY_TYPE_AND_RAM_SQL = rf"""
    SELECT typename,
           CASE WHEN regexp_full_match(ram, '(?i) *\d{{1,9}} *(GB|MB)? *')
                THEN regexp_extract(ram, '\d+')::DOUBLE / if(ram ILIKE '%MB%', 1024, 1) END AS ram_gb,
           count(*) AS row_count, avg(price) AS mean_price, median(price) AS median_price
    FROM {sql.LISTINGS} GROUP BY ALL
"""


def price_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return listings priced above eight times or below one eighth of their brand's median."""
    return price_profiles.outliers(read_listings(spark, snapshot))


PRICE_OUTLIERS_SQL = f"""
    SELECT laptop_id, processed_at, company, price,
           median(price) FILTER (price > 0) OVER (PARTITION BY company) AS brand_median,
           if(price > brand_median, 'high', 'low') AS direction
    FROM {sql.LISTINGS} QUALIFY price > 8 * brand_median OR price < brand_median / 8
"""


def clipped_brand_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize each brand's prices after iteratively removing outliers until none remain."""
    return clip_brand_prices(read_listings(spark, snapshot))


def price_tiers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Derive five price tiers from the price distribution."""
    return split_into_tiers(read_listings(spark, snapshot))


def price_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each laptop's price history as validity intervals (SCD Type 2)."""
    return price_periods(read_listings(spark, snapshot))


PRICE_HISTORY_SQL = f"""
    WITH sightings AS (
        SELECT laptop_id, processed_at, max(price) AS price FROM {sql.LISTINGS}
        WHERE laptop_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL
    ), marked AS (
        SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY laptop_id ORDER BY processed_at) AS opens
        FROM sightings
    ), numbered AS (
        SELECT *, (sum(opens::INT) OVER (PARTITION BY laptop_id ORDER BY processed_at))::INT AS version_no
        FROM marked
    )
    SELECT laptop_id, version_no, price, min(processed_at) AS valid_from,
           lead(min(processed_at)) OVER (PARTITION BY laptop_id ORDER BY version_no) AS valid_to,
           count(*) AS sightings
    FROM numbered GROUP BY laptop_id, version_no, price
"""


def upsert_current_listings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load each laptop's latest cataloged listing, upsert the raw lines, and return the resulting table."""
    current_listings = CurrentListings(
        spark, create_scratch_lake(spark, "current_listings")
    )
    current_listings.merge(read_listings(spark, snapshot))
    current_listings.merge(
        listings_from_lines(read_table(spark, snapshot, "raw_lines"), REPORT_FIELDS)
    )
    return current_listings.read()


def _latest_listings_sql(listings_sql: str) -> str:
    return f"""(
        SELECT DISTINCT ON (laptop_id) laptop_id, company, opsys, price, processed_at FROM {listings_sql}
        WHERE laptop_id IS NOT NULL AND processed_at IS NOT NULL
        ORDER BY processed_at DESC, price DESC NULLS LAST, company DESC NULLS LAST, opsys DESC NULLS LAST
    )"""


UPSERT_CURRENT_LISTINGS_SQL = f"""
    WITH stored AS {_latest_listings_sql(sql.LISTINGS)}, applied AS (
        SELECT changes.*, if(stored.laptop_id IS NULL, 'inserted', 'updated') AS merge_action
        FROM {_latest_listings_sql(sql.OBJECT_LINES)} changes LEFT JOIN stored USING (laptop_id)
        WHERE (changes.processed_at > stored.processed_at) IS NOT FALSE
    )
    FROM applied UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN applied USING (laptop_id)
"""
