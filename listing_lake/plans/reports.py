"""Report jobs that read a catalog table of listings and write a folder of Snappy Parquet.

A folder keeps all runs of its report. Rows carry no run ID, so file names are prefixed with the run date and a
per-date sequence number, e.g. `run-2024-02-01-000001`. This preserves the run order when the folder is copied.
"""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from listing_lake.functions.listing import REPORT_FIELDS
from listing_lake.lake import BRAND_TABLE, OPSYS_TABLE, RAW_TABLE, Lake
from listing_lake.operators.reports import (
    BRAND_SCHEMA,
    OPSYS_SCHEMA,
    by_brand,
    by_opsys,
    aggregate_price_totals,
    roll_up_brands,
    roll_up_opsys,
)
from listing_lake.operators.reuse import cached
from listing_lake.sources import catalog, files
from listing_lake.sources.raw_table import scan_listings

log = logging.getLogger(__name__)

_RUN_NAME_PATTERN = r"^run-\d{4}-\d\d-\d\d-(\d+)"

# SQL expression for a report row's run name. Files that don't match the pattern count as a single, earliest run.
RUN_NAME_SQL = f"regexp_extract(_metadata.file_name, r'{_RUN_NAME_PATTERN}', 0)"


@dataclass(frozen=True)
class Report:
    table: str
    schema: str
    key: str
    mean_column: str
    build: Callable[[DataFrame, date | None], DataFrame]

    def dearest_first(self, df: DataFrame) -> DataFrame:
        return df.orderBy(desc_nulls_last(self.mean_column), asc_nulls_last(self.key))

    def add_run(self, df: DataFrame, folder: str, run_date: date) -> None:
        spark = df.sparkSession
        prefix = f"run-{run_date}-"
        run_numbers = (
            int(re.match(_RUN_NAME_PATTERN, name)[1])
            for name in files.glob(spark, folder, f"{prefix}[0-9]*")
        )
        writer = (
            self.dearest_first(df)
            .write.format("parquet")
            .option("compression", "snappy")
        )
        files.append(
            spark, writer, folder, f"{prefix}{max(run_numbers, default=0) + 1:06}"
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read all report runs in `folder`."""
        return files.read_folder(spark, folder, self.schema)


BRAND_REPORT = Report(BRAND_TABLE, BRAND_SCHEMA, "company", "precio_promedio", by_brand)
OPSYS_REPORT = Report(
    OPSYS_TABLE,
    OPSYS_SCHEMA,
    "opsys",
    "coste_promedio",
    lambda listings, _: by_opsys(listings),
)
REPORTS = (BRAND_REPORT, OPSYS_REPORT)


def run_report(
    spark: SparkSession,
    report: Report,
    database: str,
    table: str,
    output_path: str,
    *,
    run_date: date | None = None,
    before: date | None = None,
) -> bool:
    """Run `report` over `database.table`, append it to `output_path`, and return whether a run was written.

    Earlier runs are retained. `before` is an exclusive upper bound on the processing date. If there are no
    listings to report on, the job logs a warning and writes nothing.
    """
    listings = scan_listings(
        spark, catalog.qualified_name(database, table), REPORT_FIELDS
    )
    if before is not None:
        listings = listings.filter(col("processing_date") < before)
    if listings.isEmpty():
        log.warning(
            "%s.%s has no listings to report on; nothing was written", database, table
        )
        return False
    run_date = run_date or today_utc()
    report.add_run(report.build(listings, run_date), output_path, run_date)
    return True


def run_both_reports(
    spark: SparkSession, lake: Lake, run_date: date | None = None
) -> None:
    """Append a run of each report to the lake's processed zone, using a single scan of the raw table."""
    listings = scan_listings(
        spark, catalog.qualified_name(lake.database, RAW_TABLE), REPORT_FIELDS
    )
    run_date = run_date or today_utc()
    with cached(aggregate_price_totals(listings, "company", "opsys")) as totals:
        BRAND_REPORT.add_run(
            roll_up_brands(totals, run_date), lake.processed(BRAND_TABLE), run_date
        )
        OPSYS_REPORT.add_run(
            roll_up_opsys(totals), lake.processed(OPSYS_TABLE), run_date
        )


def today_utc() -> date:
    return datetime.now(UTC).date()


def refresh_report(
    spark: SparkSession,
    lake: Lake,
    report: Report,
    *,
    run_date: date | None = None,
    before: date | None = None,
) -> None:
    """Run `report` over the lake's raw table and refresh the report's catalog table."""
    folder = lake.processed(report.table)
    run_report(
        spark,
        report,
        lake.database,
        RAW_TABLE,
        folder,
        run_date=run_date,
        before=before,
    )
    files.make_folder(spark, folder)
    catalog.register_parquet(
        spark,
        catalog.qualified_name(lake.database, report.table),
        folder,
        report.schema,
    )
