"""Deduplicate republished records to one row per listing or laptop.

Rows are selected with `min` or `max` of a struct rather than a window. This allows partial aggregation
before the shuffle, so a laptop with a large share of the rows does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, xxhash64

_TIME_COLUMNS = ("processed_at", "processing_date")


def get_max_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Return each key with the `order_cols` of its highest-sorting row. Nulls sort lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def deduplicate_listings(table: DataFrame) -> DataFrame:
    """Keep the earliest of the rows that differ only in processing time, with their row count as `copies`."""
    content_cols = [name for name in table.columns if name not in _TIME_COLUMNS]
    earliest = F.min(struct(*_TIME_COLUMNS)).alias("earliest")
    # Group by the hash first so the sort distinguishes rows by one integer. Only duplicates are compared in full.
    listings = table.groupBy(xxhash64(*content_cols), *content_cols).agg(
        earliest, count("*").alias("copies")
    )
    return listings.select(*content_cols, "copies", "earliest.*")


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return each laptop's latest timestamped listing. Ties go to the greatest price, then brand, then operating system."""
    valid_listings = listings.dropna(subset=["laptop_id", "processed_at"])
    return get_max_per_key(
        valid_listings, ["laptop_id"], ["processed_at", "price", "company", "opsys"]
    )


def compare_feed(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare `feed` with the catalog and classify each laptop as new, repriced, unchanged or absent.

    `feed` holds scanned uploads. The latest listing on each side is used, even if it has no price.
    """
    # A union of both sides needs only one aggregation and avoids a join.
    feed_df = feed.select(
        "laptop_id",
        struct("uploaded_at", "file_id", "element_no", "price").alias("feed"),
    )
    catalog_df = listings.select(
        "laptop_id", struct("processed_at", "price").alias("catalog")
    )
    combined = feed_df.unionByName(catalog_df, allowMissingColumns=True).dropna(
        subset=["laptop_id"]
    )
    laptops = combined.groupBy("laptop_id").agg(
        F.max("feed").alias("feed"), F.max("catalog").alias("catalog")
    )

    feed_price = col("feed.price")
    catalog_price = col("catalog.price")
    change_kind = (
        when(col("catalog").isNull(), "new")
        .when(col("feed").isNull(), "absent")
        .when(feed_price.eqNullSafe(catalog_price), "unchanged")
        .otherwise("repriced")
    )
    return laptops.select(
        "laptop_id",
        change_kind.alias("change_kind"),
        feed_price.alias("feed_price"),
        catalog_price.alias("catalog_price"),
    )
