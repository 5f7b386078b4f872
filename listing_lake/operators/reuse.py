"""Caching helpers and an optimizer barrier that avoid expensive recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from listing_lake.session import fallback_settings, temporary_settings

# By default, AQE does not coalesce a cached plan's shuffle partitions, however few rows there are.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def with_column_no_pushdown(frame: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column like `withColumn`, but block predicate pushdown on it.

    The optimizer pushes a filter below a projection by inlining the projected expression. It cannot
    do so with a generator's output, while filters on other columns are still pushed down to the scan.
    """
    return frame.withColumn(name, column).withColumn(name, explode(array(name)))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` until the context exits. Lineage is preserved, so lost blocks can be recomputed."""
    with fallback_settings(frame.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def cached_compressed(frame: DataFrame, batch_rows: int = 1000) -> Iterator[DataFrame]:
    """Cache a DataFrame with large text columns until the context exits.

    Blocks are compressed like shuffle data, and each task decompresses `batch_rows` rows at a time.
    """
    spark = frame.sparkSession
    batch_settings = {"spark.sql.inMemoryColumnarStorage.batchSize": str(batch_rows)}
    with fallback_settings(spark, _ADAPTIVE_CACHE_SETTINGS), temporary_settings(
        spark, batch_settings
    ):
        frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()
