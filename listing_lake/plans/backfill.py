"""Idempotent batch backfill that loads a backlog of records by overwriting date partitions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from listing_lake.functions.clock import utc_date, utc_midnight
from listing_lake.lake import ERROR_ZONE, RAW_ZONE, Lake
from listing_lake.operators.processors import DEFAULT_PROCESSORS, Processor
from listing_lake.plans.landing import Landing
from listing_lake.plans.replay import restore_replayed
from listing_lake.sources import files
from listing_lake.sources.commits import PartitionSwap


def backfill(
    records: DataFrame,
    lake: Lake,
    first_date: date | None = None,
    last_date: date | None = None,
    processors: Sequence[Processor] = DEFAULT_PROCESSORS,
) -> list[date]:
    """Load the records that arrived from `first_date` through `last_date`, and return the dates that had records.

    `arrived_at` is used as the processing time. Only those dates' raw and error partitions are overwritten,
    and replayed records in them are preserved. Nothing is committed until the whole backlog has been
    staged. Do not backfill a date that delivery is still writing to.
    """
    spark = records.sparkSession
    if first_date is not None:
        records = records.filter(col("arrived_at") >= utc_midnight(first_date))
    if last_date is not None:
        records = records.filter(
            col("arrived_at") < utc_midnight(last_date + timedelta(days=1))
        )
    dates = sorted(
        day
        for (day,) in records.select(utc_date(col("arrived_at"))).distinct().collect()
    )

    def write_to_staging(staging_lake: Lake) -> None:
        Landing(processors, clock=col("arrived_at")).write(
            records, staging_lake, "backfill"
        )
        restore_replayed(spark, lake, dates, staging_lake)
        # Stage a folder for every existing partition of these dates, so those with no new output are emptied.
        date_glob = "{" + ",".join(map(str, dates)) + "}"
        for folder in files.glob(
            spark, lake.root, f"{{{RAW_ZONE},{ERROR_ZONE}/*=*}}/*={date_glob}"
        ):
            files.make_folder(spark, staging_lake.path(folder))

    if dates:
        PartitionSwap(spark, lake).replace(write_to_staging)
    return dates
