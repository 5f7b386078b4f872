"""Data-driven price tiers: k-means on log price with deterministic initialization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    ceil,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    transform,
)

from listing_lake.operators.ranks import (
    price_histogram,
    get_prices_at_ranks,
    weighted_mean,
)
from listing_lake.sources.scratch import materialize


def split_into_tiers(
    listings: DataFrame, tiers: int = 5, max_passes: int = 20
) -> DataFrame:
    """Return one row per non-empty tier with its row count, geometric mean price and price range.

    Centroids are initialized at evenly spaced exact quantiles, so the result is deterministic. The
    listings are read once; each iteration aggregates only the distinct positive prices.
    """
    histogram_df = materialize(price_histogram(listings, []), "price-histogram").filter(
        col("price") > 0
    )
    log_price = log("price")

    def get_initial_ranks(size: Column) -> list[Column]:
        return [
            ceil(size * (2 * tier - 1) / (2 * tiers)) for tier in range(1, tiers + 1)
        ]

    tier_metrics = [
        F.sum("weight").alias("row_count"),
        # Clamp so rounding cannot shift a single-price tier's centroid, or an equal centroid would take its rows.
        least(
            greatest(weighted_mean(log_price), F.min(log_price)), F.max(log_price)
        ).alias("center"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]
    nearest_tier = (
        array_position("distances", array_min("distances")).cast("int").alias("tier")
    )

    def assign_tiers(centroids: dict[int, float]) -> DataFrame:
        centroid_array = lit([centroids[tier] for tier in sorted(centroids)]).cast(
            "array<double>"
        )
        distances = transform(
            centroid_array, lambda centroid: F.abs(log_price - centroid)
        )
        return (
            histogram_df.withColumn("distances", distances)
            .groupBy(nearest_tier)
            .agg(*tier_metrics)
        )

    centroids = dict(
        get_prices_at_ranks(histogram_df, [], get_initial_ranks)
        .select("place_no", log_price)
        .collect()
    )
    tiers_df, ranges = assign_tiers(centroids), None
    for _ in range(max_passes - 1):
        tier_rows = tiers_df.collect()
        # Each tier is a contiguous price range, so unchanged ranges mean the assignment has converged.
        previous_ranges = ranges
        ranges = {(row.tier, row.min_price, row.max_price) for row in tier_rows}
        if ranges == previous_ranges:
            break
        centroids |= {row.tier: row.center for row in tier_rows}
        tiers_df = assign_tiers(centroids)
    return tiers_df.select(
        "tier",
        "row_count",
        exp("center").alias("center_price"),
        "min_price",
        "max_price",
    )
