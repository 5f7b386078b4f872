"""Compute mean prices per brand, removing outliers with iterative three-sigma clipping."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from listing_lake.functions.binding import let
from listing_lake.operators.joins import null_safe_join
from listing_lake.operators.ranks import price_histogram, weighted_mean
from listing_lake.sources.scratch import materialize

CLIP_SIGMAS = 3
TOLERANCE_EUROS = 0.001

_BRAND_KEYS = ["company"]


def clip_brand_prices(
    listings: DataFrame, max_prices_per_row: int = 100_000
) -> DataFrame:
    """Drop prices more than three sample standard deviations from the brand mean, repeating until convergence.

    `rounds` counts a brand's iterations that dropped a price. The listings are scanned once to build a histogram.
    A brand with at most `max_prices_per_row` distinct prices then runs all iterations on an array in one row.
    Larger brands are never collected into one row: they run the same iterations as distributed aggregations.
    """
    histogram = materialize(
        price_histogram(listings, _BRAND_KEYS), "price-histogram"
    ).dropna(subset=["price"])
    large_brands = (
        histogram.groupBy(_BRAND_KEYS).count().filter(col("count") > max_prices_per_row)
    )
    if large_brands.isEmpty():
        brands = _clip_with_arrays(histogram)
    else:
        large_brands = materialize(large_brands, "large-brands")
        brands = _clip_with_arrays(
            null_safe_join(histogram, large_brands, _BRAND_KEYS, "left_anti")
        )
        brands = brands.unionByName(
            _clip_with_joins(
                null_safe_join(histogram, large_brands, _BRAND_KEYS, "left_semi")
            )
        )
    dropped_count = (col("total") - col("kept_count")).alias("dropped_count")
    return brands.select(
        "company",
        "rounds",
        "kept_count",
        dropped_count,
        "mean_price",
        "min_price",
        "max_price",
    )


def _price_aggregates() -> list[Column]:
    return [
        F.sum("weight").alias("kept_count"),
        weighted_mean(col("price")).alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def _clip_threshold(sum_squared_deviations: Column, count: Column) -> Column:
    """Return the maximum allowed absolute deviation from the mean price."""
    return (
        CLIP_SIGMAS * sqrt(sum_squared_deviations / greatest(count - 1, lit(1)))
        + TOLERANCE_EUROS
    )


def _clip_with_arrays(histogram: DataFrame) -> DataFrame:
    def make_state(bins: Column, rounds: Column, converged: Column) -> Column:
        return struct(
            bins.alias("bins"), rounds.alias("rounds"), converged.alias("settled")
        )

    def run_iteration(state: Column, _: Column) -> Column:
        def update_state(bins: Column) -> Column:
            converged = size(bins) == size(state["bins"])
            return make_state(
                bins, state["rounds"] + (~converged).cast("int"), converged
            )

        return when(state["settled"], state).otherwise(
            let(_clip_bins(state["bins"]), update_state)
        )

    bins = collect_list(struct("price", "weight")).alias("bins")
    brands = histogram.groupBy(_BRAND_KEYS).agg(bins, F.sum("weight").alias("total"))
    # Every iteration except the last drops a price, so one iteration per distinct price guarantees convergence.
    final_state = aggregate(
        "bins", make_state(col("bins"), lit(0), lit(False)), run_iteration
    )
    inliers = brands.select("company", "total", inline(array(final_state))).select(
        "*", inline("bins")
    )
    return inliers.groupBy("company", "total", "rounds").agg(*_price_aggregates())


def _clip_bins(bins: Column) -> Column:
    """Apply one clipping iteration to an array of (price, weight) bins."""

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            bins, lit(0.0), lambda acc, x: acc + term(x["price"]) * x["weight"]
        )

    def drop_outliers(mean: Column) -> Column:
        threshold = _clip_threshold(
            weighted_sum(lambda price: (price - mean) * (price - mean)), count
        )
        return let(
            threshold,
            lambda limit: F.filter(bins, lambda x: F.abs(x["price"] - mean) <= limit),
        )

    count = weighted_sum(lambda _: lit(1))
    return let(weighted_sum(lambda price: price) / count, drop_outliers)


def _clip_with_joins(histogram: DataFrame) -> DataFrame:
    """Clip prices using distributed joins and aggregations.

    The retained prices always form a contiguous range, so iterations only need one row of statistics per brand.
    """
    deviation = F.abs(col("price") - col("mean_price"))
    threshold = _clip_threshold(
        F.sum(deviation * deviation * col("weight")), F.sum("weight")
    ).alias("reach")

    def get_inliers(stats: DataFrame) -> DataFrame:
        in_range = col("price").between(col("min_price"), col("max_price"))
        return null_safe_join(histogram, stats, _BRAND_KEYS).filter(in_range)

    converged: list[DataFrame] = []
    stats = materialize(
        histogram.groupBy(_BRAND_KEYS).agg(
            F.sum("weight").alias("total"), *_price_aggregates()
        ),
        "brands",
    )
    while not stats.isEmpty():
        spreads = (
            get_inliers(stats)
            .groupBy(stats.columns)
            .agg(threshold, F.max(deviation).alias("farthest"))
        )
        spreads = materialize(spreads, "spreads")
        converged.append(
            spreads.filter("farthest <= reach").select(
                *stats.columns, lit(len(converged)).alias("rounds")
            )
        )
        remaining = get_inliers(spreads.filter("farthest > reach")).filter(
            deviation <= col("reach")
        )
        stats = materialize(
            remaining.groupBy("company", "total").agg(*_price_aggregates()), "brands"
        )
    return reduce(DataFrame.unionByName, converged)
