"""Build each laptop's price history, handling data skew on the laptop ID.

A window partitioned only by laptop would sort all of a hot key's rows in one task. Its timeline is therefore split
into slices that are processed independently, and one summary row per slice carries state over to the next.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    substring,
    when,
)

from listing_lake.functions.clock import floor_to_interval
from listing_lake.sources.scratch import materialize

_SLICE_KEYS = ["laptop_id", "slice"]
_MINUTE_PREFIX_LENGTH = len("2024-01-02T00:00")


def price_periods(listings: DataFrame, max_unsliced_rows: int = 100_000) -> DataFrame:
    """Return each laptop's constant-price periods (SCD Type 2), numbered chronologically by `version_no`.

    Listings with the same timestamp count as one observation, at their highest price. A non-skewed laptop needs
    one shuffle. Only laptops with more than `max_unsliced_rows` listings are split into one-minute slices.
    """
    valid_listings = listings.dropna(subset=["laptop_id", "processed_at"])
    hot_keys = materialize(
        valid_listings.groupBy("laptop_id")
        .count()
        .filter(col("count") > max_unsliced_rows),
        "busy",
    )
    prices = valid_listings.select("laptop_id", "processed_at", "price")

    non_skewed = prices.join(hot_keys, "laptop_id", "left_anti").repartition(
        "laptop_id"
    )
    periods = _build_price_periods(_get_price_observations(non_skewed), ["laptop_id"])
    if hot_keys.isEmpty():
        return periods
    minute = substring("processed_at", 1, _MINUTE_PREFIX_LENGTH)
    sliced = _get_price_observations(
        prices.join(hot_keys, "laptop_id", "left_semi")
    ).withColumn("slice", minute)
    return periods.unionByName(
        _merge_slice_periods(
            materialize(_build_price_periods(sliced, _SLICE_KEYS), "period-pieces")
        )
    )


def _get_price_observations(prices: DataFrame) -> DataFrame:
    return (
        prices.groupBy("laptop_id", "processed_at")
        .agg(F.max("price").alias("price"))
        .dropna(subset=["price"])
    )


def _build_price_periods(observations: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse consecutive observations with the same price into periods, partitioned by `keys`."""
    window = Window.partitionBy(*keys).orderBy("processed_at")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = observations.select(
        "*",
        col("price").eqNullSafe(lag("price").over(window)).alias("continues"),
        (count("*").over(unbounded_window) - row_number().over(window) + 1).alias(
            "from_here_on"
        ),
    )
    return flagged.filter(~col("continues")).select(
        *keys,
        row_number().over(window).alias("version_no"),
        "price",
        col("processed_at").alias("valid_from"),
        lead("processed_at").over(window).alias("valid_to"),
        (col("from_here_on") - lead("from_here_on", default=0).over(window)).alias(
            "sightings"
        ),
    )


def _merge_slice_periods(slice_periods: DataFrame) -> DataFrame:
    """Merge per-slice periods into each laptop's full price history."""
    slices = slice_periods.groupBy(*_SLICE_KEYS).agg(
        min_by("price", "version_no").alias("first_price"),
        max_by("price", "version_no").alias("last_price"),
        count("*").alias("pieces"),
    )
    window = Window.partitionBy("laptop_id").orderBy("slice")
    flagged = slices.withColumn(
        "continues", col("first_price").eqNullSafe(lag("last_price").over(window))
    )
    cumulative_periods = F.sum(col("pieces") - col("continues").cast("int")).over(
        window
    )
    offsets = flagged.select(
        *_SLICE_KEYS, (cumulative_periods - col("pieces")).alias("offset")
    )

    # Emit each row twice: once for its own merged period, and once to set the previous period's `valid_to`.
    is_own_period = col("back") == 0
    return (
        slice_periods.join(offsets, _SLICE_KEYS)
        .withColumn("back", explode(lit([0, 1])))
        .withColumn(
            "version_no", (col("offset") + col("version_no") - col("back")).cast("int")
        )
        .filter(col("version_no") > 0)
        .groupBy("laptop_id", "version_no")
        .agg(
            F.max(when(is_own_period, col("price"))).alias("price"),
            F.min("valid_from").alias("valid_from"),
            F.min(when(~is_own_period, col("valid_from"))).alias("valid_to"),
            F.sum(when(is_own_period, col("sightings"))).alias("sightings"),
        )
    )


def with_previous_price(observations: DataFrame, slice_seconds: int = 10) -> DataFrame:
    """Add `previous_price` from the laptop's preceding record, ordered by `arrived_at` and then `record_id`."""
    order_cols = ["arrived_at", "record_id"]
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*order_cols)
    sliced = (
        observations.withColumn(
            "slice", floor_to_interval(col("arrived_at"), slice_seconds)
        )
        .withColumn("previous_price", lag("price").over(slice_window))
        .withColumn("is_last", lead("price").over(slice_window).isNull())
    )
    previous_slice_price = lag("price").over(
        Window.partitionBy("laptop_id").orderBy("slice")
    )
    boundary_prices = sliced.filter("is_last").select(
        *_SLICE_KEYS, previous_slice_price.alias("carried_price")
    )
    joined = sliced.join(boundary_prices, _SLICE_KEYS)
    return joined.select(
        *observations.columns,
        coalesce("previous_price", "carried_price").alias("previous_price"),
    )
