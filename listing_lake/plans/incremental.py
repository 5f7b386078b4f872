"""Incrementally updated tables whose update cost depends only on the newly ingested lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from listing_lake.functions.listing import REPORT_FIELDS
from listing_lake.lake import Lake
from listing_lake.operators.latest import get_latest_listings
from listing_lake.operators.parsing import listings_from_lines
from listing_lake.operators.reports import (
    BRAND_TOTALS_SCHEMA,
    aggregate_brand_totals,
    merge_brand_totals,
    brand_report_from_totals,
)
from listing_lake.plans.reports import BRAND_REPORT, today_utc
from listing_lake.sources import files, zones
from listing_lake.sources.commits import WriteOnceStore
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.merging_table import MergeOnReadTable
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP, start_foreach_batch


class RunningBrandReport:
    """The brand report, stored as totals per date and brand plus a manifest of the processed files.

    An update reads only new files. If a file was removed from a date partition (e.g. by backfill, compaction or
    repair), that partition is recomputed from its current files. Updates are atomic.
    """

    _FILE = ["processing_date", "file_name"]
    _SCHEMAS = {
        "totals": f"processing_date date, {BRAND_TOTALS_SCHEMA}",
        "files": "processing_date date, file_name string",
    }

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._zone = lake.raw_zone
        self._versions = WriteOnceStore(spark, lake.state("running_brand_report"))

    def start_from(self, history: DataFrame) -> None:
        """Seed the totals from typed listings outside the raw zone. Raise if the report is already initialized."""
        if self._versions.finished():
            raise ValueError("The report has already been started.")
        self._commit(totals=aggregate_brand_totals(history, added=False))

    def add_new_files(self) -> None:
        current_files = zones.list_files(self._spark, self._zone).withColumn(
            "file_name", substring_index("path", "/", -1)
        )
        file_diff = current_files.join(
            self._stored("files").withColumn("is_known", lit(True)), self._FILE, "full"
        )
        is_new = col("is_known").isNull()
        is_deleted = col("path").isNull()
        changes_by_date = file_diff.filter(is_new | is_deleted).groupBy(
            "processing_date"
        )
        if not (
            changes := changes_by_date.agg(
                bool_or(is_deleted), collect_list("path")
            ).collect()
        ):
            return

        stale_dates = [
            str(day) for day, has_deleted_files, _ in changes if has_deleted_files
        ]
        is_stale = (
            col("processing_date").cast("string").isin(stale_dates).eqNullSafe(True)
        )
        paths = {path for _, _, new_paths in changes for path in new_paths}
        if stale_dates:
            paths.update(
                path
                for (path,) in current_files.filter(is_stale).select("path").collect()
            )
        listings = listings_from_lines(
            zones.read_files(self._spark, self._zone, paths), REPORT_FIELDS
        )
        totals = (
            self._stored("totals")
            .filter(~is_stale)
            .union(aggregate_brand_totals(listings, "processing_date", added=True))
        )
        self._commit(
            totals=merge_brand_totals(totals, "processing_date"),
            files=current_files.select(self._FILE),
        )

    def read(self, run_date: date | None = None) -> DataFrame:
        return brand_report_from_totals(
            merge_brand_totals(self._stored("totals")), run_date
        )

    def write(self, output_path: str, run_date: date | None = None) -> None:
        """Append the current report to `output_path` as a new run."""
        run_date = run_date or today_utc()
        BRAND_REPORT.add_run(self.read(run_date), output_path, run_date)

    def _stored(self, table: str) -> DataFrame:
        if not (versions := self._versions.finished()):
            return create_local_df(self._spark, [], self._SCHEMAS[table])
        return files.read_folder(
            self._spark,
            f"{versions[max(versions, key=int)]}/{table}",
            self._SCHEMAS[table],
        )

    def _commit(self, **tables: DataFrame) -> None:
        def write_tables(folder: str) -> None:
            for table, df in tables.items():
                df.write.parquet(f"{folder}/{table}")

        last_version = max(map(int, self._versions.finished()), default=-1)
        self._versions.discard_own(keep={str(last_version)})
        self._versions.write(str(last_version + 1), write_tables)


class CurrentListings:
    """A table of the latest listing for each laptop. Merges are atomic."""

    _NAME = "current_listings"
    _SCHEMA = (
        "laptop_id bigint, processed_at string, price double, company string, opsys string, "
        "version bigint, first_version bigint"
    )

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._lake = lake
        self._table = MergeOnReadTable(
            spark, lake.processed(self._NAME), self._SCHEMA, self._keep_latest
        )

    def merge(self, listings: DataFrame) -> None:
        """Upsert typed listings. A stored listing is replaced only by one with a strictly later timestamp."""
        version = self._table.last_version() + 1
        version_columns = dict.fromkeys(
            ["version", "first_version"], lit(version).cast("bigint")
        )
        self._table.commit(
            get_latest_listings(listings).withColumns(version_columns), version
        )

    def add_new_files(self) -> None:
        """Read and merge only the raw files that have not been merged yet, regardless of their date."""
        if files.exists(self._spark, self._lake.raw_zone):
            listings = listings_from_lines(
                zones.read_lines_stream(self._spark, self._lake.raw_zone), REPORT_FIELDS
            )
            checkpoint_path = self._lake.state(self._NAME)
            start_foreach_batch(
                listings,
                lambda batch, _: self.merge(batch),
                checkpoint_path,
                UNTIL_CAUGHT_UP,
            ).awaitTermination()

    def read(self) -> DataFrame:
        """Return the table, with `merge_action` showing whether the last merge inserted, updated or kept each row."""
        last_version = self._table.last_version()
        action = when(col("first_version") == last_version, "inserted").when(
            col("version") == last_version, "updated"
        )
        return self._table.read().select(
            "laptop_id",
            "company",
            "opsys",
            "price",
            "processed_at",
            action.otherwise("kept").alias("merge_action"),
        )

    @staticmethod
    def _keep_latest(df: DataFrame) -> DataFrame:
        listing = struct("processed_at", "price", "company", "opsys", "version")
        latest = max_by(listing, struct("processed_at", -col("version"))).alias(
            "latest"
        )
        laptops = df.groupBy("laptop_id").agg(
            latest, F.min("first_version").alias("first_version")
        )
        return laptops.select("laptop_id", "latest.*", "first_version")
