"""Crawlers that infer the schema of stored files and register their folder as a table without moving the data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructType

from listing_lake.lake import RAW_TABLE, Lake
from listing_lake.operators.json_schema import (
    PATH_TYPES_SCHEMA,
    merge_schema,
    infer_path_types,
)
from listing_lake.session import temporary_settings
from listing_lake.sources import catalog, files, zones
from listing_lake.sources.commits import WriteOnceStore
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.raw_table import register_raw_zone, unregister_raw_zone

log = logging.getLogger(__name__)

# In addition to its JSON path rows, each scanned date has a marker row with a null path.
_FINDINGS_SCHEMA = f"{PATH_TYPES_SCHEMA}, fingerprint bigint"


@dataclass(frozen=True)
class CrawlResult:
    """The dates that contain JSON objects and their inferred fields. If `dates` is empty, no table exists."""

    table: str
    dates: list[date]
    fields: StructType


def crawl_raw_zone(spark: SparkSession, lake: Lake) -> CrawlResult:
    """Register the raw zone as a table partitioned by processing date, as described in `sources.raw_table`.

    The schema is inferred from every line, without sampling. Later crawls add new dates and fields, widen
    types, and read only the dates whose files have changed. If the zone contains no JSON objects,
    no table is registered and no error is raised.
    """
    zone_path = lake.raw_zone
    qualified_name = catalog.qualify_lake_table(spark, lake, RAW_TABLE)
    path_types_df = _discover_path_types(
        spark, zone_path, WriteOnceStore(spark, lake.state("crawl"))
    )
    dates = sorted(
        day
        for (day,) in path_types_df.filter(size("path") == 0)
        .select("processing_date")
        .distinct()
        .collect()
    )
    if not dates:
        log.warning(
            "%s holds no listings, so there is no table %s", zone_path, qualified_name
        )
        unregister_raw_zone(spark, qualified_name)
        return CrawlResult(qualified_name, [], StructType())
    schema = merge_schema(path_types_df)
    register_raw_zone(spark, qualified_name, zone_path, schema)
    return CrawlResult(qualified_name, dates, schema.fields)


def crawl_folders(
    spark: SparkSession, database: str, folders: Sequence[str]
) -> list[str]:
    """Register each Parquet folder as a table named after it, and return the table names.

    The schema is merged across all files in the folder. No table is registered for an empty folder.
    """
    catalog.ensure_database(spark, database)
    tables = []
    for folder in folders:
        table = folder.rstrip("/").rpartition("/")[2]
        qualified_name = catalog.qualified_name(database, table)
        if files.has_data(spark, folder):
            catalog.register_parquet(
                spark,
                qualified_name,
                folder,
                spark.read.parquet(folder, mergeSchema=True).schema,
            )
            tables.append(table)
        else:
            log.warning(
                "%s holds no files, so there is no table %s", folder, qualified_name
            )
            catalog.unregister(spark, qualified_name)
    return tables


def _discover_path_types(
    spark: SparkSession, zone_path: str, state_store: WriteOnceStore
) -> DataFrame:
    """Return the `infer_path_types` results for every date, cached in `state_store` by the date's file fingerprint."""
    fingerprints = zones.compute_fingerprints(spark, zone_path)

    def read_current_results() -> DataFrame:
        if not (result_paths := state_store.finished().values()):
            return create_local_df(spark, [], _FINDINGS_SCHEMA)
        stored_df = spark.read.schema(_FINDINGS_SCHEMA).parquet(*result_paths)
        return stored_df.filter(col("fingerprint").isin(*fingerprints.values()))

    cached_dates = {
        day
        for (day,) in read_current_results()
        .filter(col("kind").isNull())
        .select("processing_date")
        .collect()
    }
    if changed_dates := {
        day: fingerprint
        for day, fingerprint in fingerprints.items()
        if day not in cached_dates
    }:
        fingerprints_df = create_local_df(
            spark, changed_dates.items(), "processing_date date, fingerprint bigint"
        ).coalesce(1)
        path_types_df = infer_path_types(
            zones.read_dates(spark, zone_path, changed_dates)
        ).join(fingerprints_df, "processing_date")
        with temporary_settings(spark, {"spark.sql.caseSensitive": "true"}):
            state_store.write(
                uuid4().hex,
                path_types_df.unionByName(
                    fingerprints_df, allowMissingColumns=True
                ).write.parquet,
            )
    return read_current_results()
