"""Run the maintenance jobs in sequence against a single lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from listing_lake.functions.clock import utc_midnight
from listing_lake.functions.listing import REPORT_FIELDS
from listing_lake.operators.joins import null_safe_join
from listing_lake.operators.parsing import listings_from_lines
from listing_lake.plans.backfill import backfill
from listing_lake.plans.incremental import RunningBrandReport
from listing_lake.plans.landing import Landing
from listing_lake.plans.replay import replay
from listing_lake.plans.rewrite import compact_zone
from listing_lake.queries import common_sql as sql
from listing_lake.queries.dates import REPORT_DATE
from listing_lake.sources.snapshot import (
    read_table,
    create_scratch_lake,
    read_records_stream,
)
from listing_lake.sources.zones import read_lines
from listing_lake.streaming.delivery import start_delivery
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP


def lake_upkeep_cycle(
    spark: SparkSession, snapshot: str, replay_on: date = REPORT_DATE
) -> DataFrame:
    """Deliver, replay, backfill the replay date, compact and replay again, updating the brand report after each step.

    Return each brand's line counts in the final raw zone, joined with its metrics from the stored report.
    """
    lake = create_scratch_lake(spark, "upkeep")
    stream_df = read_records_stream(spark, snapshot)
    backlog_df = read_table(spark, snapshot, "stream_records")
    errors_df = read_table(spark, snapshot, "error_records")
    replay_clock = utc_midnight(replay_on)
    steps = [
        lambda: start_delivery(
            stream_df, lake, Landing(clock=col("arrived_at")), UNTIL_CAUGHT_UP
        ).awaitTermination(),
        lambda: replay(errors_df, lake, clock=replay_clock),
        lambda: backfill(backlog_df, lake, replay_on, replay_on),
        lambda: compact_zone(spark, lake),
        lambda: replay(errors_df, lake, clock=replay_clock),
    ]
    report = RunningBrandReport(spark, lake)
    for step in steps:
        step()
        report.add_new_files()

    by_brand = listings_from_lines(
        read_lines(spark, lake.raw_zone), REPORT_FIELDS
    ).groupBy("company")
    replay_date_count = count_if(col("processing_date") == replay_on).alias(
        "replay_date_lines"
    )
    metrics_df = report.read().select(
        "company", "total_modelos", "precio_promedio", "precio_mas_alto"
    )
    return null_safe_join(
        by_brand.agg(count("*").alias("line_count"), replay_date_count),
        metrics_df,
        ["company"],
        "left",
    )


LAKE_UPKEEP_CYCLE_SQL = f"""
    SELECT company, count(*) AS line_count, count(*) FILTER (day = DATE '{REPORT_DATE}') AS replay_date_lines,
           {sql.BRAND_METRICS}
    FROM (
        SELECT {sql.to_utc("arrived_at")}::DATE AS day, laptop_id, company, price FROM {sql.VALID_RECORDS}
        UNION ALL
        SELECT DATE '{REPORT_DATE}', laptop_id, company, price FROM {sql.REPLAYED_RECORDS} WHERE error_type IS NULL
    )
    GROUP BY company
"""
