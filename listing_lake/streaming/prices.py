"""Streaming price tracking: current prices, price changes and outlier alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from listing_lake.lake import Lake
from listing_lake.operators.history import with_previous_price
from listing_lake.operators.joins import find_hot_keys, null_safe_join, salted_join
from listing_lake.operators.latest import get_max_per_key
from listing_lake.operators.parsing import listings_from_records
from listing_lake.operators.reuse import cached
from listing_lake.sources import files
from listing_lake.sources.merging_table import MergeOnReadTable
from listing_lake.sources.scratch import BROADCAST_ROWS
from listing_lake.streaming.live_table import (
    LiveTable,
    get_latest_per_key,
    with_batch_id,
)
from listing_lake.streaming.schedule import EVERY_MINUTE, Schedule

_ARRIVAL_ORDER = ["arrived_at", "record_id"]
_OBSERVATION_COLUMNS = ["laptop_id", *_ARRIVAL_ORDER, "price"]
_OBSERVATION_SCHEMA = (
    "laptop_id bigint, arrived_at timestamp, record_id string, price double"
)


def _extract_priced_listings(records: DataFrame) -> DataFrame:
    return listings_from_records(records).dropna(subset=["laptop_id", "price"])


class CurrentPrices(LiveTable):
    """The latest priced record per laptop. It is computed as a maximum, so input order and duplicates do not matter."""

    name = "current_prices"
    stored_schema = f"{_OBSERVATION_SCHEMA}, company string, opsys string"

    def read(self) -> DataFrame:
        return self._stored.read().select(
            "laptop_id", "company", "opsys", "price", *_ARRIVAL_ORDER
        )

    def _prepare(self, records: DataFrame) -> DataFrame:
        return _extract_priced_listings(records)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stored.commit(self._merge(batch_df), batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_max_per_key(
            df, ["laptop_id"], [*_ARRIVAL_ORDER, "price", "company", "opsys"]
        )


class PriceChanges(LiveTable):
    """Records whose price differs from the same laptop's previous record, ordered by arrival time.

    A late record can fall between any two existing ones, so every observation is stored with its previous
    price. Observations are kept in a table rather than in per-laptop state, which would grow without bound.
    For each of its laptops, a batch processes only the latest observation and those since that laptop's earliest
    arrival in the batch. It upserts only new and revised observations.
    """

    name = "price_changes"
    stored_schema = f"{_OBSERVATION_SCHEMA}, old_price double, batch_id bigint"

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        self._last_sightings = MergeOnReadTable(
            spark, f"{self._state}/last", _OBSERVATION_SCHEMA, _last_sightings
        )

    def read(self) -> DataFrame:
        changes = self._stored.read().filter(col("price") != col("old_price"))
        return changes.select(
            "record_id",
            "laptop_id",
            "arrived_at",
            "old_price",
            col("price").alias("new_price"),
        )

    def _prepare(self, records: DataFrame) -> DataFrame:
        return _extract_priced_listings(records).select(_OBSERVATION_COLUMNS)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit the history first, so that the table of latest observations is never ahead of it.
        with cached(batch_df):
            self._stored.commit(
                with_batch_id(self._revisions(batch_df), batch_id), batch_id
            )
            self._last_sightings.commit(_last_sightings(batch_df), batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["laptop_id", *_ARRIVAL_ORDER])

    def _context(
        self, batch_df: DataFrame, hot_keys: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """For each laptop in the batch, read its history since its earliest record there and its latest observation."""
        start_times = batch_df.groupBy("laptop_id").agg(
            F.min("arrived_at").alias("since")
        )
        laptop_count, earliest_micros = start_times.agg(
            count("*"), unix_micros(F.min("since"))
        ).first()
        start_times = (
            broadcast(start_times) if laptop_count <= BROADCAST_ROWS else start_times
        )
        latest_df = self._last_sightings.read(
            lambda df: df.join(start_times, "laptop_id", "semi")
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            # The literal bound enables predicate pushdown, so the scan can skip older data by its statistics.
            recent_df = df.filter(
                col("arrived_at")
                >= timestamp_micros(lit(earliest_micros).cast("bigint"))
            )
            matched_df = salted_join(
                recent_df, start_times, ["laptop_id"], "inner", hot_keys
            )
            return matched_df.filter(col("arrived_at") >= col("since")).drop("since")

        return self._stored.read(filter_affected), latest_df

    def _revisions(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's new observations and the stored ones whose `old_price` they change."""
        hot_keys = find_hot_keys(batch_df, ["laptop_id"])
        affected_df, latest_df = self._context(batch_df, hot_keys)

        # The opening price is the first affected observation's `old_price`, or the latest price if none is affected.
        candidates = affected_df.select(
            "laptop_id", lit(0).alias("choice"), *_ARRIVAL_ORDER, "old_price"
        ).union(latest_df.select("laptop_id", lit(1), *_ARRIVAL_ORDER, "price"))
        opening_price = min_by("old_price", struct("choice", *_ARRIVAL_ORDER)).alias(
            "opening_price"
        )
        opening_prices = candidates.groupBy("laptop_id").agg(opening_price)

        observations = (
            affected_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy(_OBSERVATION_COLUMNS)
            .agg(
                F.max("old_price").alias("stored_price"),
                F.max("batch_id").isNull().alias("is_new"),
            )
        )
        joined_df = salted_join(
            with_previous_price(observations),
            opening_prices,
            ["laptop_id"],
            "left",
            hot_keys,
        )
        revised_df = joined_df.withColumn(
            "old_price", coalesce("previous_price", "opening_price")
        )
        needs_upsert = col("is_new") | ~col("old_price").eqNullSafe(col("stored_price"))
        return revised_df.filter(needs_upsert).select(
            *_OBSERVATION_COLUMNS, "old_price"
        )


def _last_sightings(sightings: DataFrame) -> DataFrame:
    return get_max_per_key(sightings, ["laptop_id"], [*_ARRIVAL_ORDER, "price"])


class PriceAlerts:
    """Alerts for listings whose brand has no reported mean, or priced outside [mean / `factor`, mean * `factor`]."""

    _SCHEMA = "record_id string, laptop_id bigint, company string, price double, brand_mean double, alert string"

    def __init__(self, spark: SparkSession, lake: Lake, factor: float = 4.0):
        self._spark = spark
        self._folder = lake.processed("price_alerts")
        self._state = lake.state("price_alerts")
        self._factor = factor

    def start(
        self,
        records: DataFrame,
        brand_report: DataFrame,
        schedule: Schedule = EVERY_MINUTE,
    ) -> StreamingQuery:
        """Check a stream against one run of the brand report, which Spark broadcasts if its files are small."""
        price, mean = col("price"), col("brand_mean")
        alert = (
            when(mean.isNull(), "unknown_brand")
            .when(price > mean * self._factor, "too_high")
            .when(price < mean / self._factor, "too_low")
        )
        means = brand_report.select(
            "company", col("precio_promedio").alias("brand_mean")
        )
        joined_df = null_safe_join(
            listings_from_records(records).filter(price.isNotNull()),
            means,
            ["company"],
            "left",
        )
        alerts = joined_df.select(
            "record_id", "laptop_id", "company", price, mean, alert.alias("alert")
        )
        return schedule.writer(alerts.dropna(subset=["alert"]), self._state).start(
            self._folder, "parquet"
        )

    def read(self) -> DataFrame:
        return files.read_folder(self._spark, self._folder, self._SCHEMA)
