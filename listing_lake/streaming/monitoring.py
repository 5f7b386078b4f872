"""Stream monitoring metrics: throughput, failures and publish bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    octet_length,
    unix_micros,
)

from listing_lake.functions.clock import floor_to_interval
from listing_lake.operators.parsing import decode_payloads
from listing_lake.streaming.live_table import LiveAggregate, LiveTable

INTERVAL_SECONDS = 60


class DeliveryHealth(LiveAggregate):
    """Record, byte and failure counts per delivery interval, by arrival time."""

    name = "delivery_health"
    keys = ["minute_start"]
    stored_schema = (
        "minute_start timestamp, record_count bigint, encoded_bytes bigint, failed_count bigint, "
        "failed_share double, batch_id bigint"
    )

    def _prepare(self, records: DataFrame) -> DataFrame:
        failed_count = count_if(col("listing").isNull())
        minute_start = floor_to_interval(col("arrived_at"), INTERVAL_SECONDS).alias(
            "minute_start"
        )
        return (
            decode_payloads(records)
            .groupBy(minute_start)
            .agg(
                count("*").alias("record_count"),
                F.sum(coalesce(octet_length("data_b64"), lit(0))).alias(
                    "encoded_bytes"
                ),
                failed_count.alias("failed_count"),
                (failed_count / count("*")).alias("failed_share"),
            )
        )


class PublishBursts(LiveTable):
    """Records sessionized by partition key into bursts with no gap longer than one delivery interval.

    A session window would sort all records of a hot key in one task. Records within one interval always
    belong to the same burst, so it is enough to store each interval's first and last arrival and merge the
    intervals on read. A late record can then bridge two bursts without any retractions.
    """

    name = "publish_bursts"
    stored_schema = "partition_key string, first_arrival timestamp, last_arrival timestamp, record_count bigint"

    def read(self) -> DataFrame:
        window = Window.partitionBy("partition_key").orderBy("first_arrival")
        gap_micros = unix_micros("first_arrival") - unix_micros(
            lag("last_arrival").over(window)
        )
        flagged_df = self._stored.read().withColumn(
            "follows_gap", gap_micros > INTERVAL_SECONDS * 1_000_000
        )
        return _aggregate_spans(flagged_df, count_if("follows_gap").over(window))

    def _prepare(self, records: DataFrame) -> DataFrame:
        return records.select(
            "partition_key",
            col("arrived_at").alias("first_arrival"),
            col("arrived_at").alias("last_arrival"),
            lit(1).alias("record_count"),
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stored.commit(self._merge(batch_df), batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return _aggregate_spans(
            df, floor_to_interval(col("first_arrival"), INTERVAL_SECONDS)
        )


def _aggregate_spans(df: DataFrame, span_key: Column) -> DataFrame:
    by_span = df.withColumn("span", span_key).groupBy("partition_key", "span")
    return by_span.agg(
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("record_count").alias("record_count"),
    ).drop("span")
