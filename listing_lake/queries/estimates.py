"""Queries for sketch-based approximations and machine learning estimates."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.learning.features import is_holdout
from listing_lake.learning.opsys_model import known_opsys, predict_opsys
from listing_lake.learning.price_effects import price_effects
from listing_lake.learning.price_model import predict_prices
from listing_lake.learning.segments import segment_market
from listing_lake.operators import sketches
from listing_lake.sources.scratch import materialize
from listing_lake.sources.snapshot import read_listings


def approx_distinct_models(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the number of distinct laptops per brand."""
    return sketches.distinct_models(read_listings(spark, snapshot))


def approx_rolling_models(spark: SparkSession, snapshot: str) -> DataFrame:
    """Materialize a sketch per date, then estimate daily, weekly and cumulative distinct laptop counts."""
    daily_sketches = materialize(
        sketches.daily_sketches(read_listings(spark, snapshot)), "daily-sketches"
    )
    return sketches.estimate_rolling_distinct_models(daily_sketches)


def approx_price_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate five price percentiles for each operating system."""
    return sketches.price_percentiles(read_listings(spark, snapshot))


def approx_hot_listings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find heavy hitters: laptops that each account for more than 0.1% of the listings."""
    return sketches.hot_listings(read_listings(spark, snapshot))


def brand_opsys_price_effects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the multiplicative effect of each brand and operating system on price."""
    return price_effects(read_listings(spark, snapshot))


def learn_listing_price(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict every listing's price, excluding the `held_out` laptops from training."""
    listings = read_listings(spark, snapshot).withColumn("held_out", is_holdout())
    predictions = predict_prices(listings.filter("NOT held_out"), listings)
    return predictions.select(
        "laptop_id", "processed_at", "price", "held_out", "predicted_price"
    )


def learn_missing_opsys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict every listing's operating system, excluding the `held_out` laptops from training."""
    listings = read_listings(spark, snapshot).withColumn("held_out", is_holdout())
    predictions = predict_opsys(listings.filter("NOT held_out"), listings)
    return predictions.select(
        "laptop_id", "processed_at", known_opsys(), "held_out", "predicted_opsys"
    )


def learn_market_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster listings into market segments by hardware and price, and summarize each segment by brand."""
    return segment_market(read_listings(spark, snapshot))
