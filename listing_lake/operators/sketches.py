"""Approximate aggregations using fixed-size, mergeable sketches, which avoid shuffling the listings."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    unix_date,
)

# 2^14 registers take 8 kB and give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def _model_sketch() -> Column:
    return hll_sketch_agg("laptop_id", _LOG2_REGISTERS)


def distinct_models(listings: DataFrame) -> DataFrame:
    """Compute each brand's exact listing count and approximate distinct laptop count."""
    return listings.groupBy("company").agg(
        count("laptop_id").alias("total_modelos"),
        hll_sketch_estimate(_model_sketch()).alias("distinct_models"),
    )


def daily_sketches(listings: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per date, for estimating distinct laptops over any date range."""
    return listings.groupBy("processing_date").agg(
        count("*").alias("row_count"), _model_sketch().alias("models")
    )


def estimate_rolling_distinct_models(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct laptop counts. Expects one row per calendar day."""
    date_window = Window.orderBy(unix_date("processing_date"))

    def estimate_distinct_since(day_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("models").over(date_window.rangeBetween(day_offset, 0))
        )

    return sketches_df.select(
        "processing_date",
        "row_count",
        hll_sketch_estimate("models").alias("models_day"),
        estimate_distinct_since(-6).alias("models_7d"),
        estimate_distinct_since(Window.unboundedPreceding).alias("models_to_date"),
    )


def price_percentiles(
    listings: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate price percentiles per operating system.

    Each result is one of the group's n prices, with a rank error of at most n / `accuracy`.
    """
    estimates = percentile_approx(
        "price", [percent / 100 for percent in percents], accuracy
    )
    opsys_df = listings.groupBy("opsys").agg(
        count("price").alias("price_count"), estimates.alias("prices")
    )
    percentiles_df = opsys_df.select("*", posexplode("prices").alias("index", "price"))
    percent_level = get(lit(list(percents)), "index").alias("percent_level")
    return percentiles_df.select("opsys", percent_level, "price_count", "price")


def hot_listings(listings: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: laptops that account for more than `share` of the rows with an ID.

    The frequent-items sketch never undercounts, so there are no false negatives. It tracks enough IDs
    to overcount by at most a fifth of `share`.
    """
    max_heavy_hitters = math.ceil(1 / share)
    top_k = call_function(
        "approx_top_k",
        col("laptop_id"),
        lit(2 * max_heavy_hitters),
        lit(20 * max_heavy_hitters),
    )
    summary_df = listings.dropna(subset=["laptop_id"]).agg(
        count("*").alias("total_rows"), top_k.alias("top")
    )
    candidates_df = summary_df.select(
        inline("top").alias("laptop_id", "row_estimate"), "total_rows"
    )
    return candidates_df.filter(col("row_estimate") > col("total_rows") * share)
