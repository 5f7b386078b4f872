"""Separate the effects of brand and operating system on price, which are confounded in the two reports."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    get,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from listing_lake.operators.joins import null_safe_join
from listing_lake.sources.scratch import materialize

_EFFECT_COLUMNS = {"company": "brand_effect", "opsys": "opsys_effect"}

# The factors are only identifiable up to scale. A tiny ridge penalty makes the solution unique.
_RIDGE_PENALTY = 1e-11


def price_effects(
    listings: DataFrame,
    tolerance: float = 1e-9,
    max_passes: int = 200,
    joint_systems: int = 250,
) -> DataFrame:
    """Fit multiplicative brand and OS factors to the positive prices by least squares on the log scale.

    Returns one row per observed (brand, OS) pair. The listings are scanned once and aggregated to those pairs.
    The `joint_systems` most frequent operating systems are solved jointly, regardless of the number of brands, so
    one pass is usually exact. Any others are backfitted in alternation with them until no brand or OS has an
    absolute mean residual above `tolerance`. Raises ArithmeticError if the fit does not converge in `max_passes`.
    """
    by_pair = listings.filter(col("price") > 0).groupBy(*_EFFECT_COLUMNS)
    pairs = materialize(
        by_pair.agg(count("*").alias("row_count"), avg(log("price")).alias("mean_log")),
        "pairs",
    )
    opsys_counts = pairs.groupBy(_factor_level("opsys").alias("system")).agg(
        F.sum("row_count").alias("rows")
    )
    opsys_levels = [
        level
        for level, _ in opsys_counts.orderBy(desc("rows"), "system").take(
            joint_systems + 1
        )
    ]

    pairs = pairs.withColumns(dict.fromkeys(_EFFECT_COLUMNS.values(), lit(0.0)))
    passes = 0
    max_residual = float("inf") if opsys_levels else 0.0
    while max_residual > tolerance and passes < max_passes:
        if len(opsys_levels) > joint_systems:
            pairs = _update_effects(pairs, "opsys")
        pairs = materialize(
            _update_effects(
                _fit_opsys_effects(pairs, opsys_levels[:joint_systems]), "company"
            ),
            "pairs",
        )
        passes = passes + 1
        max_residual = _max_abs_mean_residual(pairs)
    if max_residual > tolerance:
        raise ArithmeticError(
            f"After {passes} passes the effects are off by {max_residual:g}. Allow more passes or systems."
        )

    return pairs.select(
        *_EFFECT_COLUMNS,
        "row_count",
        exp("mean_log").alias("typical_price"),
        exp("brand_effect").alias("brand_factor"),
        exp("opsys_effect").alias("opsys_factor"),
        exp(col("brand_effect") + col("opsys_effect")).alias("fitted_price"),
    )


def _residual() -> Column:
    return col("mean_log") - col("brand_effect") - col("opsys_effect")


def _mean_residual() -> Column:
    return (F.sum(_residual() * col("row_count")) / F.sum("row_count")).alias(
        "mean_residual"
    )


def _factor_level(key: str) -> Column:
    """Build a level label that is unique across key columns and distinguishes null from the empty string."""
    return concat_ws("=", lit(key), key)


def _max_abs_mean_residual(pairs: DataFrame) -> float:
    by_level = pairs.withColumn(
        "level", explode(array(*map(_factor_level, _EFFECT_COLUMNS)))
    ).groupBy("level")
    return by_level.agg(_mean_residual()).agg(F.max(F.abs("mean_residual"))).first()[0]


def _update_effects(pairs: DataFrame, key: str) -> DataFrame:
    """Add the mean residual of each level of `key` (brand or OS) to its effect."""
    joined = null_safe_join(pairs, pairs.groupBy(key).agg(_mean_residual()), [key])
    return joined.withColumn(
        _EFFECT_COLUMNS[key], col(_EFFECT_COLUMNS[key]) + col("mean_residual")
    ).drop("mean_residual")


def _fit_opsys_effects(pairs: DataFrame, opsys_levels: list[str]) -> DataFrame:
    """Fit the effects of `opsys_levels`, controlling for brand.

    Demeaning the residuals and the OS indicators within each brand removes the brand effects
    from the regression (the Frisch-Waugh-Lovell theorem).
    """
    brand_window = Window.partitionBy("company")
    weight = col("row_count")
    opsys_index = col("place")
    centered = pairs.withColumn(
        "place", array_position(lit(opsys_levels), _factor_level("opsys")).cast("int")
    ).select(
        "*",
        (
            _residual()
            - F.sum(_residual() * weight).over(brand_window)
            / F.sum(weight).over(brand_window)
        ).alias("label"),
        F.sum(weight).over(brand_window).alias("brand_rows"),
        map_from_entries(
            collect_list(when(opsys_index > 0, struct(opsys_index, weight))).over(
                brand_window
            )
        ).alias("rows_at"),
    )

    def centered_indicator(level_index: Column) -> Column:
        brand_share = coalesce(
            try_element_at("rows_at", level_index) / col("brand_rows"), lit(0.0)
        )
        return (level_index == opsys_index).cast("double") - brand_share

    features = array_to_vector(
        transform(sequence(lit(1), lit(len(opsys_levels))), centered_indicator)
    )
    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="row_count"
    )
    effect_deltas = lit(
        [
            0.0,
            *map(
                float,
                regression.fit(centered.withColumn("features", features)).coefficients,
            ),
        ]
    )
    return centered.withColumn(
        "opsys_effect", col("opsys_effect") + get(effect_deltas, opsys_index)
    ).select(pairs.columns)
