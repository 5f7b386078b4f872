"""A registry of named analyses over a listings table, and a job that runs one and writes its result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from listing_lake.learning.opsys_model import predict_opsys
from listing_lake.learning.price_effects import price_effects
from listing_lake.learning.price_model import predict_prices
from listing_lake.learning.segments import segment_market
from listing_lake.operators import price_profiles, quality, sketches
from listing_lake.operators.clipping import clip_brand_prices
from listing_lake.operators.history import price_periods
from listing_lake.operators.model_groups import group_models
from listing_lake.operators.reports import by_usual_spelling, subtotals
from listing_lake.operators.tiers import split_into_tiers
from listing_lake.sources import catalog
from listing_lake.sources.raw_table import scan_listings

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "subtotals": subtotals,
    "merged-spellings": by_usual_spelling,
    "dearest-models": price_profiles.dearest_models,
    "price-bands": price_profiles.price_bands,
    "daily-trend": price_profiles.daily_trend,
    "price-index": price_profiles.weekly_price_index,
    "type-and-memory": price_profiles.by_type_and_memory,
    "outliers": price_profiles.outliers,
    "clipped-prices": clip_brand_prices,
    "price-tiers": split_into_tiers,
    "price-history": price_periods,
    "faults": quality.faults_by_date,
    "brand-spellings": quality.brand_spellings,
    "conflicting-ids": quality.conflicting_ids,
    "model-groups": group_models,
    "distinct-models": sketches.distinct_models,
    "daily-sketches": sketches.daily_sketches,
    "percentiles": sketches.price_percentiles,
    "hot-listings": sketches.hot_listings,
    "price-effects": price_effects,
    "segments": segment_market,
    "predicted-prices": lambda listings: predict_prices(listings, listings),
    "predicted-opsys": lambda listings: predict_opsys(listings, listings),
}


def run_analysis(
    spark: SparkSession, name: str, database: str, table: str, output_path: str
) -> None:
    """Run analysis `name` on `database.table` and write Snappy Parquet to `output_path`, which must not exist."""
    listings = scan_listings(spark, catalog.qualified_name(database, table))
    ANALYSES[name](listings).write.parquet(output_path, compression="snappy")
