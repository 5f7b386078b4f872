"""Market segments: clusters of listings with similar hardware and price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    rint,
    struct,
    when,
)

from listing_lake.functions.hardware import cpu_ghz, ram_gb, storage_gb, weight_kg
from listing_lake.operators.reuse import cached
from listing_lake.sources.scratch import materialize

_FEATURE_COLUMNS = ("price", "inches", "ram_gb", "storage_gb", "cpu_ghz", "weight_kg")

# Listings whose features agree to within about 5% are clustered as one weighted point.
_STEPS_PER_LOG_UNIT = 20
_POINTS_PER_TASK = 10_000


def segment_market(listings: DataFrame, segments: int = 6, seed: int = 1) -> DataFrame:
    """Return one row per segment and brand, with the segment's profile and the brand's shares and price statistics.

    Segments come from k-means on standardized, log-transformed features, with missing values imputed to the mean,
    and are numbered by ascending price. Every listing with a positive price is assigned to one.
    `segment_share` is the brand's share of the segment, and `brand_share` is the segment's share of the brand.
    """
    cells = materialize(_count_by_grid_cell(listings), "market-cells")
    assigned = _assign_segments(cells, segments, seed)
    brand_stats = assigned.groupBy("segment", "company").agg(
        F.sum("row_count").alias("row_count"),
        (F.sum("price_sum") / F.sum("row_count")).alias("mean_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    profiles = assigned.groupBy("segment").agg(
        F.sum("row_count").alias("segment_rows"),
        *(
            exp(_weighted_mean(col(name))).alias(f"typical_{name}")
            for name in _FEATURE_COLUMNS
        ),
    )
    # Safe to broadcast: there are at most `segments` profiles.
    return brand_stats.join(broadcast(profiles), "segment").select(
        *brand_stats.columns,
        (col("row_count") / col("segment_rows")).alias("segment_share"),
        (
            col("row_count") / F.sum("row_count").over(Window.partitionBy("company"))
        ).alias("brand_share"),
        *(f"typical_{name}" for name in _FEATURE_COLUMNS),
    )


def _count_by_grid_cell(listings: DataFrame) -> DataFrame:
    """Aggregate listings with a positive price by brand and grid cell, binning each feature on a log scale."""
    values = [
        col("price"),
        when(col("inches") < float("inf"), col("inches")),
        ram_gb(col("ram")),
        storage_gb(col("drive")),
        cpu_ghz(col("cpu")),
        weight_kg(col("weight")),
    ]
    binned_features = [
        (rint(log(value) * _STEPS_PER_LOG_UNIT) / _STEPS_PER_LOG_UNIT).alias(name)
        for name, value in zip(_FEATURE_COLUMNS, values, strict=True)
    ]
    priced = listings.filter(col("price") > 0).select(
        "company", *binned_features, col("price").alias("euros")
    )
    return priced.groupBy("company", *_FEATURE_COLUMNS).agg(
        count("*").alias("row_count"),
        F.sum("euros").alias("price_sum"),
        F.min("euros").alias("min_price"),
        F.max("euros").alias("max_price"),
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("row_count")) / F.sum(
        when(value.isNotNull(), col("row_count"))
    )


def _assign_segments(cells: DataFrame, segments: int, seed: int) -> DataFrame:
    points = cells.groupBy(*_FEATURE_COLUMNS).agg(F.sum("row_count").alias("row_count"))
    moment_exprs = [
        struct(_weighted_mean(col(name)), _weighted_mean(col(name) ** 2))
        for name in _FEATURE_COLUMNS
    ]
    point_count, *feature_moments = points.agg(count("*"), *moment_exprs).first()
    if point_count < 2:
        return cells.withColumn("segment", lit(1))
    features = array_to_vector(
        array(
            *(
                _standardize(name, *moments)
                for name, moments in zip(_FEATURE_COLUMNS, feature_moments)
            )
        )
    )

    # K-means samples its initial centers per partition, so fixed partitioning and row order make it reproducible.
    partitioned = points.repartition(
        point_count // _POINTS_PER_TASK + 1, *_FEATURE_COLUMNS
    ).sortWithinPartitions(*_FEATURE_COLUMNS)
    with cached(
        partitioned.select(features.alias("features"), "row_count")
    ) as weighted_points:
        model = KMeans(k=segments, seed=seed, tol=1e-2, weightCol="row_count").fit(
            weighted_points
        )
    center_prices = [center[0] for center in model.clusterCenters()]
    clusters_by_price = sorted(range(len(center_prices)), key=center_prices.__getitem__)
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int")
    return model.transform(cells.withColumn("features", features)).withColumn(
        "segment", segment
    )


def _standardize(column: str, mean: float | None, mean_square: float | None) -> Column:
    if mean is None:
        return lit(0.0)
    # Floor the standard deviation at one bin width to avoid amplifying rounding noise.
    stddev = max(mean_square - mean**2, _STEPS_PER_LOG_UNIT**-2) ** 0.5
    return coalesce((col(column) - mean) / stddev, lit(0.0))
