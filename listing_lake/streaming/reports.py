"""Price reports updated incrementally from the stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listing_lake.functions.clock import floor_to_interval
from listing_lake.lake import Lake
from listing_lake.operators.parsing import listings_from_records
from listing_lake.operators.reports import (
    BRAND_SCHEMA,
    OPSYS_SCHEMA,
    by_brand,
    opsys_metrics,
)
from listing_lake.streaming.live_table import LiveAggregate


class LiveBrandReport(LiveAggregate):
    """The brand report over all valid records so far. `run_date` defaults to the date of the latest batch."""

    name = "live_brand_report"
    keys = ["company"]
    stored_schema = f"{BRAND_SCHEMA}, batch_id bigint"
    # Rewrite every brand in each batch, so that all rows share the same report date.
    output_mode = "complete"

    def __init__(self, spark: SparkSession, lake: Lake, run_date: date | None = None):
        super().__init__(spark, lake)
        self._run_date = run_date

    def _prepare(self, records: DataFrame) -> DataFrame:
        return by_brand(listings_from_records(records), self._run_date)


class HourlyOpsysReport(LiveAggregate):
    """The operating system report for each UTC hour of arrival."""

    name = "hourly_opsys_report"
    keys = ["hour_start", "opsys"]
    stored_schema = f"hour_start timestamp, {OPSYS_SCHEMA}, batch_id bigint"

    def _prepare(self, records: DataFrame) -> DataFrame:
        hour_start = floor_to_interval(col("arrived_at"), 3600).alias("hour_start")
        return (
            listings_from_records(records)
            .groupBy(hour_start, "opsys")
            .agg(*opsys_metrics())
        )
