"""Predict a laptop's operating system from its brand and hardware."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    size,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from listing_lake.functions.text import fold, is_blank
from listing_lake.learning.features import (
    HARDWARE_COLUMNS,
    brand_and_hardware_features,
    trait,
    with_categorical_features,
)
from listing_lake.sources.scratch import materialize_lookup_table, materialize

_CONFIGURATION_COLUMNS = ("company", *HARDWARE_COLUMNS)

# Pseudo-count of listings added to each OS, with features following the overall distribution.
_SMOOTHING = 50.0

# A task holds a running sum for each (configuration, OS) pair that it scores.
_PAIRS_PER_TASK = 500_000


def known_opsys() -> Column:
    """Return the trimmed, lowercased OS label, or null if it is blank."""
    return when(~is_blank(col("opsys")), lower(trim("opsys"))).alias("known_opsys")


def predict_opsys(training: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `predicted_opsys` to `listings`, using a model fitted on the labelled rows of `training`.

    The model is naive Bayes, stored as a count table and joined to each distinct configuration, so it retains every
    OS and feature regardless of cardinality. Since the OS depends more on the product line than on any single
    component, laptop type and CPU also form a feature cross. A configuration with only unseen features gets
    the most frequent OS. Ties are broken alphabetically. Without labelled rows, the prediction is null.
    """
    spark = listings.sparkSession
    labelled = training.select(known_opsys(), *_CONFIGURATION_COLUMNS).dropna(
        subset=["known_opsys"]
    )
    counts = _explode_features(labelled.groupBy(labelled.columns).count()).groupBy(
        "trait", "known_opsys"
    )
    counts = materialize(counts.agg(F.sum("count").alias("together")), "trait-counts")
    class_counts = counts.groupBy("known_opsys").agg(
        (F.sum("together") / len(_traits())).alias("system_rows")
    )
    majority_class, total_rows, num_classes = class_counts.agg(
        _argmax_opsys(col("system_rows")), F.sum("system_rows"), count("*")
    ).head()

    feature_frequencies = counts.groupBy("trait").agg(
        (F.sum("together") / total_rows).alias("market_share")
    )
    # Decimal sums are order-independent, so identical configurations get the same prediction in every run.
    feature_weight = log1p(col("together") / (_SMOOTHING * col("market_share"))).cast(
        "decimal(18,9)"
    )
    model = (
        counts.join(feature_frequencies, "trait")
        .join(class_counts, "known_opsys")
        .withColumn("support", feature_weight)
    )

    join_key = xxhash64(to_json(struct(*_CONFIGURATION_COLUMNS))).alias("offer_key")
    configurations = materialize(
        listings.select(*_CONFIGURATION_COLUMNS).distinct(), "offers"
    )
    # Spark would size these partitions from the small input, before the model join fans it out by OS.
    num_partitions = max(
        ceil(configurations.count() * num_classes / _PAIRS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    known_features = (
        _explode_features(configurations.select("*", join_key))
        .join(feature_frequencies, "trait", "semi")
        .repartition(num_partitions, "offer_key")
    )
    known_features = known_features.groupBy("offer_key").agg(
        collect_list("trait").alias("known")
    )
    known_features = known_features.select(
        "offer_key", size("known").alias("traits"), explode("known").alias("trait")
    )
    candidates = known_features.join(
        materialize_lookup_table(model, "system-model"), "trait"
    )
    by_class = candidates.groupBy("offer_key", "traits", "known_opsys", "system_rows")
    summed_weights = by_class.agg(F.sum("support").alias("support"))
    score = (
        log("system_rows")
        + col("support")
        - col("traits") * log(col("system_rows") + _SMOOTHING)
    )
    best_classes = summed_weights.groupBy("offer_key").agg(
        _argmax_opsys(score).alias("best_opsys")
    )
    prediction_lookup = materialize_lookup_table(
        best_classes, "likely-systems", hashed=True
    )

    prediction = coalesce("best_opsys", lit(majority_class)).alias("predicted_opsys")
    return (
        listings.select("*", join_key)
        .join(prediction_lookup, "offer_key", "left")
        .select(*listings.columns, prediction)
    )


def _traits() -> list[Column]:
    return [
        *brand_and_hardware_features(),
        trait("line", fold(col("typename")), fold(col("cpu"))),
    ]


def _explode_features(configurations: DataFrame) -> DataFrame:
    return with_categorical_features(configurations, _traits()).withColumn(
        "trait", explode("traits")
    )


def _argmax_opsys(score: Column) -> Column:
    return min_by("known_opsys", struct(-score, "known_opsys"))
