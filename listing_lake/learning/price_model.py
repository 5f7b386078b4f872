"""Predict a laptop's price from its brand, operating system and hardware."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, log

from listing_lake.functions.text import fold
from listing_lake.learning.features import (
    HARDWARE_COLUMNS,
    brand_and_hardware_features,
    fit_encoder,
    trait,
    with_categorical_features,
)
from listing_lake.sources.scratch import materialize

# Clipping to this bound keeps exp from underflowing to zero or overflowing to infinity.
_MAX_LOG_PRICE = 700.0


def predict_prices(training: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `predicted_price` to `listings`, using a model fitted on the rows of `training` with a positive price.

    The model is a ridge regression of log price on categorical features, so each feature has a multiplicative
    effect on price. It is solved in one pass. Without usable training rows, the prediction is null.
    """
    features = [*brand_and_hardware_features(), trait("opsys", fold(col("opsys")))]
    by_configuration = training.filter(col("price") > 0).groupBy(
        "company", "opsys", *HARDWARE_COLUMNS
    )
    aggregated = by_configuration.agg(
        count("*").alias("row_count"), avg(log("price")).alias("label")
    )
    examples = materialize(
        with_categorical_features(aggregated, features).select(
            "traits", "row_count", "label"
        ),
        "examples",
    )

    encode = fit_encoder(examples)
    if encode is None:
        return listings.withColumn("predicted_price", lit(None).cast("double"))
    model = LinearRegression(solver="normal", regParam=1e-3, weightCol="row_count").fit(
        encode(examples)
    )

    log_price = least(greatest("prediction", lit(-_MAX_LOG_PRICE)), lit(_MAX_LOG_PRICE))
    scored = model.transform(encode(with_categorical_features(listings, features)))
    return scored.select(*listings.columns, exp(log_price).alias("predicted_price"))
