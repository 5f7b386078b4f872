"""Null-safe and salted joins for combining rows with their group's aggregates."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from listing_lake.sources.literals import create_local_df

ROWS_PER_SALT = 100_000

# Salt only the most frequent keys to bound the broadcast size. Any other key has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys`, with null matching null as it does in `groupBy`. The result keeps the key columns of `left`."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and the number of `salts` each needs, or None if there are none."""
    num_salts = least(ceil(count("*") / ROWS_PER_SALT), lit(_MAX_HOT_KEYS)).alias(
        "salts"
    )
    hot_keys = rows.groupBy(keys).agg(num_salts).filter(col("salts") > 1)
    top_keys = hot_keys.orderBy(desc("salts")).take(_MAX_HOT_KEYS)
    return (
        create_local_df(rows.sparkSession, top_keys, hot_keys.schema)
        if top_keys
        else None
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Perform an inner, left or semi join, salting `hot_keys` (from `find_hot_keys`) to spread their rows across tasks.

    Spark only splits a skewed join automatically when neither side is an aggregation.
    """
    if hot_keys is None:
        return rows.join(lookup, keys, how)
    num_salts = coalesce("salts", lit(1))
    hot_keys = broadcast(hot_keys.toDF(*keys, "salts"))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "salt", pmod(F.hash(*rows.columns), num_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )
