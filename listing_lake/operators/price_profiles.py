"""Detailed price analyses that supplement the two reports. All functions take typed listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    desc,
    exp,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from listing_lake.functions.hardware import ram_gb
from listing_lake.operators.joins import null_safe_join
from listing_lake.operators.ranks import compute_medians, price_histogram, weighted_mean
from listing_lake.sources.scratch import materialize


def dearest_models(listings: DataFrame, count: int = 3) -> DataFrame:
    """Return the `count` most expensive laptops per brand, breaking ties by lowest ID.

    Spark applies the rank limit before it shuffles by brand, so a large brand is never sorted in one task.
    """
    priced = listings.dropna(subset=["laptop_id", "price"])
    top_price_first_seen = F.min(struct(-col("price"), "processed_at"))["processed_at"]
    models = priced.groupBy("company", "laptop_id").agg(
        F.max("price").alias("top_price"),
        top_price_first_seen.alias("first_seen_at"),
        F.count("*").alias("row_count"),
    )
    rank = row_number().over(
        Window.partitionBy("company").orderBy(desc("top_price"), "laptop_id")
    )
    ranked = models.select("company", rank.alias("price_rank"), *models.columns[1:])
    return ranked.filter(col("price_rank") <= count)


def price_bands(listings: DataFrame, width: float = 250.0) -> DataFrame:
    """Return the distribution of each operating system's priced listings over bands of `width` euros."""
    # The remainder is exact, whereas floor(price / width) can misplace a price next to a boundary.
    remainder = col("price") % width
    band_from = col("price") - remainder - when(remainder < 0, width).otherwise(0)
    bands = listings.groupBy("opsys", band_from.alias("band_from")).agg(
        F.count("price").alias("row_count")
    )
    opsys_window = Window.partitionBy("opsys")
    total = F.sum("row_count").over(opsys_window)
    return bands.filter(col("row_count") > 0).select(
        "*",
        (col("row_count") / total).alias("band_share"),
        (F.sum("row_count").over(opsys_window.orderBy("band_from")) / total).alias(
            "cumulative_share"
        ),
    )


def daily_trend(listings: DataFrame) -> DataFrame:
    """Return each brand's daily mean price, trailing mean over seven calendar days, and previous day's mean."""
    daily = listings.groupBy("company", "processing_date").agg(
        F.count("*").alias("row_count"),
        F.count("price").alias("prices"),
        F.sum("price").alias("price_sum"),
    )
    date_window = Window.partitionBy("company").orderBy(unix_date("processing_date"))

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        frame = date_window.rangeBetween(start_offset, end_offset)
        return try_divide(F.sum("price_sum").over(frame), F.sum("prices").over(frame))

    return daily.select(
        "company",
        "processing_date",
        "row_count",
        try_divide("price_sum", "prices").alias("mean_price"),
        rolling_mean(-6, 0).alias("mean_price_7d"),
        rolling_mean(-1, -1).alias("previous_mean_price"),
    )


def weekly_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained weekly price index (base 100) that is unaffected by changes in the product mix.

    A week's `price_ratio` is the geometric mean of each laptop's lowest price divided by its lowest the previous week,
    over laptops with a positive price in both weeks. A week without matched laptops leaves the index unchanged.
    """
    week_start = date_sub("processing_date", weekday("processing_date")).alias(
        "week_start"
    )
    valid_listings = listings.dropna(subset=["laptop_id"])
    weekly = valid_listings.groupBy("laptop_id", week_start).agg(
        F.min(log("price")).alias("log_price")
    )
    previous_week = (
        Window.partitionBy("laptop_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    log_changes = weekly.withColumn(
        "move", col("log_price") - F.max("log_price").over(previous_week)
    )
    weeks = log_changes.groupBy("week_start").agg(
        F.count("move").alias("matched_laptops"), avg("move").alias("move")
    )
    log_index = F.sum(coalesce("move", lit(0.0))).over(Window.orderBy("week_start"))
    return weeks.select(
        "week_start",
        "matched_laptops",
        exp("move").alias("price_ratio"),
        (exp(log_index) * 100).alias("price_index"),
    )


def by_type_and_memory(listings: DataFrame) -> DataFrame:
    """Return the listing count, mean price and exact median price per laptop type and memory size."""
    keys = ["typename", "ram_gb"]
    listings_with_ram = listings.withColumn("ram_gb", ram_gb(col("ram")))
    histogram = materialize(price_histogram(listings_with_ram, keys), "price-histogram")
    groups = histogram.groupBy(*keys).agg(
        F.sum("weight").alias("row_count"),
        weighted_mean(col("price")).alias("mean_price"),
    )
    return null_safe_join(
        groups, compute_medians(histogram, keys), keys, "left"
    ).withColumnRenamed("median", "median_price")


def outliers(listings: DataFrame, factor: float = 8.0) -> DataFrame:
    """Return listings priced above `factor` times, or below 1 / `factor` of, their brand's median positive price."""
    price, median = col("price"), col("median")
    histogram = price_histogram(listings.filter(price > 0), ["company"])
    brand_medians = materialize(
        compute_medians(histogram, ["company"]), "brand-medians"
    )
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    flagged = null_safe_join(listings, brand_medians, ["company"]).filter(
        direction.isNotNull()
    )
    return flagged.select(
        "laptop_id",
        "processed_at",
        "company",
        "price",
        median.alias("brand_median"),
        direction.alias("direction"),
    )
