"""Feature engineering: represent each listing as a set of categorical features such as `ram=8.0`."""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    lit,
    xxhash64,
)

from listing_lake.functions.hardware import ram_gb, weight_kg
from listing_lake.functions.text import fold

HARDWARE_COLUMNS = ("typename", "inches", "cpu", "ram", "drive", "weight")

# The most frequent features are one-hot encoded, and the rest are hashed into shared buckets.
OWN_FEATURES = 1000
SHARED_FEATURES = 1024


def is_holdout() -> Column:
    """Flag a fifth of the laptops as holdout. Splitting by id keeps all of a laptop's listings in the same split."""
    return coalesce(col("laptop_id") % 5 == 0, lit(False))


def trait(name: str, *values: Column) -> Column:
    return concat_ws(
        "=", lit(name), *(coalesce(value.cast("string"), lit("")) for value in values)
    )


def brand_and_hardware_features() -> list[Column]:
    return [
        *(
            trait(name, fold(col(name)))
            for name in ("company", "typename", "cpu", "drive")
        ),
        trait("inches", F.round("inches", 1)),
        trait("ram", ram_gb(col("ram"))),
        trait("quarter_kilos", floor(weight_kg(col("weight")) * 4)),
    ]


def with_categorical_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    return df.withColumn("traits", array(*features))


def fit_encoder(examples: DataFrame) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that encodes all `traits` as a `features` vector, or None if there are no examples."""
    by_hash = examples.select(explode("traits").alias("trait"), "row_count").groupBy(
        xxhash64("trait").alias("code")
    )
    most_frequent = (
        by_hash.agg(F.sum("row_count").alias("rows"))
        .orderBy(desc("rows"), "code")
        .take(OWN_FEATURES + 1)
    )
    if not most_frequent:
        return None
    top_hashes = [str(feature_hash) for feature_hash, _ in most_frequent[:OWN_FEATURES]]
    hash_buckets = (
        [f"#{bucket}" for bucket in range(SHARED_FEATURES)]
        if most_frequent[OWN_FEATURES:]
        else []
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        top_hashes + hash_buckets, "slots", "features"
    )
    slot_sql = f"if(code IN ({', '.join(top_hashes)}), string(code), concat('#', pmod(code, {SHARED_FEATURES})))"
    slots = expr(
        f"transform(transform(traits, trait -> xxhash64(trait)), code -> {slot_sql})"
    )
    return lambda df: vectorizer.transform(df.withColumn("slots", slots))
