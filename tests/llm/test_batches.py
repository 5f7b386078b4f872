"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from listing_lake.llm.batches import BATCH_BYTES, map_batches, configure_workers
from listing_lake.session import temporary_settings
from tests.frames import rows


def test_long_texts_are_sent_to_workers_in_small_batches(spark):
    def describe_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "texts": [batch.num_rows],
                    "pool": [pa.default_memory_pool().backend_name],
                }
            )

    texts_df = spark.range(200, numPartitions=1).select(
        repeat(lit("x"), BATCH_BYTES // 10).alias("text")
    )
    batch_sizes, memory_pools = zip(
        *rows(map_batches(texts_df, describe_batches, "texts long, pool string"))
    )
    assert sum(batch_sizes) == 200 and max(batch_sizes) <= 11
    assert set(memory_pools) == {"system"}


def test_configure_workers_preserves_session_batch_size(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with temporary_settings(spark, {config_key: "1000000"}):
        configure_workers(spark)
        assert spark.conf.get(config_key) == "1000000"
