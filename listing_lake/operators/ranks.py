"""Exact order statistics of prices, for groups of any size.

Spark's exact percentile buffers a whole group in one task's memory. These operators work on a
histogram instead: the columns `price` and `weight`, with one row per group and distinct price.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    floor,
    log1p,
    posexplode,
    signum,
    when,
)

from listing_lake.operators.joins import null_safe_join

# Each bucket has a relative width of about 0.1%, so all doubles fit into 1.5 million buckets.
_BUCKETS_PER_LOG_UNIT = 1024


def price_histogram(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return listings.groupBy(*keys, "price").agg(count("*").alias("weight"))


def weighted_mean(value: Column) -> Column:
    """Compute the weighted mean of the non-null values over a histogram's rows."""
    return F.sum(value * col("weight")) / F.sum(when(value.isNotNull(), col("weight")))


def get_prices_at_ranks(
    histogram_df: DataFrame,
    keys: Sequence[str],
    ranks_fn: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return the `price` at each requested rank per group. `place_no` is the 1-based index into the requested ranks.

    `ranks_fn` maps a group's size to 1-based ranks in ascending price order. Bucket counts first
    locate the bucket containing each rank, so only that bucket's prices need to be sorted.
    """
    price = col("price")
    bucket = signum(price) * floor(log1p(F.abs(price)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = histogram_df.filter(price.isNotNull()).withColumn(
        "bucket", bucket.cast("int")
    )

    group_window = Window.partitionBy(*keys)
    bucket_counts_df = bucketed_df.groupBy(*keys, "bucket").agg(
        F.sum("weight").alias("size")
    )
    bucket_counts_df = bucket_counts_df.select(
        "*",
        (F.sum("size").over(group_window.orderBy("bucket")) - col("size")).alias(
            "before"
        ),
        F.sum("size").over(group_window).alias("total"),
    )
    target_buckets_df = (
        bucket_counts_df.select(
            "*", posexplode(array(*ranks_fn(col("total")))).alias("index", "place")
        )
        .withColumns(
            {"place_no": col("index") + 1, "place": col("place") - col("before")}
        )
        .filter(col("place").between(1, col("size")))
        .select(*keys, "bucket", "place_no", "place")
    )

    candidates_df = null_safe_join(bucketed_df, target_buckets_df, [*keys, "bucket"])
    reaches_rank = F.sum("weight").over(
        Window.partitionBy(*keys, "place_no").orderBy("price")
    ) >= col("place")
    at_or_above_rank_df = candidates_df.withColumn("reached", reaches_rank).filter(
        "reached"
    )
    return at_or_above_rank_df.groupBy(*keys, "place_no").agg(
        F.min("price").alias("price")
    )


def compute_medians(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's `median`: its middle price, or the mean of the two middle prices."""
    middle_prices_df = get_prices_at_ranks(
        histogram_df, keys, lambda size: [ceil(size / 2), floor(size / 2) + 1]
    )
    return middle_prices_df.groupBy(*keys).agg(avg("price").alias("median"))
