"""Queries that deliver stream, backlog or dead-letter records to the lake, using `arrived_at` as processing time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, octet_length

from listing_lake.functions.binding import let
from listing_lake.functions.clock import parse_stamp, utc_midnight
from listing_lake.functions.json_values import field_count
from listing_lake.functions.listing import (
    PRICE_FIELD,
    parse_listing,
    price_of,
    report_columns,
)
from listing_lake.lake import Lake
from listing_lake.operators.audits import control_totals_by_date
from listing_lake.operators.calls import BUFFER_SECONDS, buffered_transform
from listing_lake.operators.parsing import with_listing
from listing_lake.operators.processors import REQUIRE_PRICE, TRANSFORM
from listing_lake.plans.backfill import backfill
from listing_lake.plans.landing import Landing
from listing_lake.plans.replay import replay, read_replay_receipts
from listing_lake.queries import common_sql as sql
from listing_lake.queries.dates import REPROCESS_DATE, REPORT_DATE, RESTART_DATE
from listing_lake.sources.snapshot import (
    read_table,
    create_scratch_lake,
    read_records_stream,
)
from listing_lake.sources.stream import watch_stream
from listing_lake.sources.zones import (
    ReceiptLog,
    read_errors,
    read_lines,
    read_receipts,
)
from listing_lake.streaming.delivery import start_delivery
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP

_ARRIVAL_DATE = f"{sql.to_utc('arrived_at')}::DATE"


def _deliver_to_scratch_lake(
    spark: SparkSession,
    snapshot: str,
    table: str = "stream_records",
    drop_redeliveries: bool = False,
    **settings,
) -> Lake:
    """Deliver the snapshot's stream to a scratch lake and return the lake. `settings` are passed to `Landing`."""
    lake = create_scratch_lake(spark, "delivery")
    landing_config = Landing(clock=col("arrived_at"), **settings)
    records = read_records_stream(spark, snapshot, table)
    start_delivery(
        records,
        lake,
        landing_config,
        UNTIL_CAUGHT_UP,
        drop_redeliveries=drop_redeliveries,
    ).awaitTermination()
    return lake


def deliver_stream(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deliver the stream and return the parsed fields and field count of each raw zone line."""
    return with_listing(
        read_lines(spark, _deliver_to_scratch_lake(spark, snapshot).raw_zone)
    ).select(
        "processing_date",
        "listing.processed_at",
        *report_columns(col("listing")),
        field_count(col("line_text")).alias("field_count"),
    )


DELIVER_STREAM_SQL = f"""
    SELECT {_ARRIVAL_DATE} AS processing_date, {sql.stamp("arrived_at")} AS processed_at,
           laptop_id, company, opsys, price,
           len(list_distinct(json_keys(doc) || ['processed_at']))::INT AS field_count
    FROM {sql.VALID_RECORDS}
"""


def dead_letter_records(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deliver the stream and return the records written to the error zone."""
    return read_errors(spark, _deliver_to_scratch_lake(spark, snapshot)).select(
        "record_id", "result", "error_type", "data_b64"
    )


DEAD_LETTER_RECORDS_SQL = f"SELECT record_id, result, error_type, data_b64 FROM {sql.RECORDS} WHERE result <> 'Ok'"


def deliver_stream_restart(
    spark: SparkSession, snapshot: str, restart_on: date = RESTART_DATE
) -> DataFrame:
    """Deliver the stream in two runs, run once more with no new input, and return control totals per partition."""
    lake = create_scratch_lake(spark, "delivery")

    def run_delivery() -> None:
        landing_config = Landing(clock=col("arrived_at"))
        start_delivery(
            watch_stream(spark, lake.stream), lake, landing_config, UNTIL_CAUGHT_UP
        ).awaitTermination()

    is_before_restart = col("arrived_at") < utc_midnight(restart_on)
    for arrival_filter in (is_before_restart, ~is_before_restart):
        read_table(spark, snapshot, "stream_records").filter(
            arrival_filter
        ).write.parquet(lake.stream, mode="append")
        run_delivery()
    run_delivery()

    raw_totals = control_totals_by_date(read_lines(spark, lake.raw_zone)).select(
        lit("raw"), col("processing_date").cast("string"), "line_count", "price_sum"
    )
    error_totals = (
        read_errors(spark, lake)
        .groupBy("error_type")
        .count()
        .select(lit("errors"), "*", lit(None))
    )
    return raw_totals.union(error_totals).toDF(
        "zone_name", "folder", "line_count", "price_sum"
    )


DELIVER_STREAM_RESTART_SQL = f"""
    SELECT if(error_type IS NULL, 'raw', 'errors') AS zone_name,
           coalesce(error_type, {_ARRIVAL_DATE}::VARCHAR) AS folder, count(*) AS line_count, sum(price) AS price_sum
    FROM {sql.RECORDS} GROUP BY ALL
"""


def buffered_delivery(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deliver the stream with transform and file buffering, and summarize each transform call and raw file.

    The transform buffer flushes at 1 MB or 60 seconds and the file buffer at 64 MB or 60 seconds, whichever comes first.
    """
    return _summarize_delivery_buffers(spark, snapshot, "stream_records")


def surge_delivery(spark: SparkSession, snapshot: str) -> DataFrame:
    """Like `buffered_delivery`, but for bulk producers whose bursts and large payloads trigger size-based flushes."""
    return _summarize_delivery_buffers(spark, snapshot, "surge_records")


def _summarize_delivery_buffers(
    spark: SparkSession, snapshot: str, table: str
) -> DataFrame:
    receipts = ReceiptLog(
        "delivery", ["call_id", "arrived_at", octet_length("data_b64").alias("size")]
    )
    settings = {
        "processors": [buffered_transform()],
        "buffer_seconds": BUFFER_SECONDS,
        "receipts": receipts,
    }
    lake = _deliver_to_scratch_lake(spark, snapshot, table, **settings)

    call_records = read_receipts(
        spark, lake, receipts.name, "call_id string, arrived_at timestamp, size int"
    )
    file_path = concat_ws("/", "processing_date", "object_name")
    file_records = with_listing(read_lines(spark, lake.raw_zone)).select(
        file_path,
        parse_stamp(col("listing.processed_at")),
        octet_length("line_text") + 1,
        lit("raw_file"),
    )
    records = (
        call_records.fillna({"size": 0})
        .select("*", lit("transform"))
        .union(file_records)
    )
    by_buffer = records.toDF("buffer", "arrived_at", "size", "stage").groupBy(
        "stage", "buffer"
    )
    return by_buffer.agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        count("*").alias("record_count"),
        F.sum("size").alias("byte_count"),
    ).drop("buffer")


def processor_chain(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deliver the stream through the transform and price validation processors, and return each record's result."""
    price = let(parse_listing(col("line_text"), [PRICE_FIELD]), price_of).alias("price")
    receipts = ReceiptLog("delivery", ["record_id", "result", "failed_in", price])
    lake = _deliver_to_scratch_lake(
        spark, snapshot, processors=[TRANSFORM, REQUIRE_PRICE], receipts=receipts
    )
    return read_receipts(
        spark,
        lake,
        receipts.name,
        "record_id string, result string, failed_in string, price double",
    )


PROCESSOR_CHAIN_SQL = f"""
    SELECT record_id, if(price IS NULL, 'ProcessingFailed', 'Ok') AS result,
           CASE WHEN error_type IS NOT NULL THEN 'transform' WHEN price IS NULL THEN 'require_price' END AS failed_in,
           price
    FROM {sql.RECORDS}
"""


def stream_drop_redeliveries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deliver the stream, deduplicating redelivered records, and return each record's result."""
    receipts = ReceiptLog(
        "delivery",
        ["record_id", "partition_key", "arrived_at", "result", "processing_date"],
    )
    schema = "record_id string, partition_key string, arrived_at timestamp, result string, processing_date date"
    lake = _deliver_to_scratch_lake(
        spark, snapshot, drop_redeliveries=True, receipts=receipts
    )
    return read_receipts(spark, lake, receipts.name, schema)


STREAM_DROP_REDELIVERIES_SQL = f"""
    SELECT DISTINCT record_id, partition_key, arrived_at, result,
           CASE WHEN error_type IS NULL THEN {_ARRIVAL_DATE} END AS processing_date
    FROM {sql.RECORDS}
"""


def backfill_raw_zone(
    spark: SparkSession, snapshot: str, redo: date = REPROCESS_DATE
) -> DataFrame:
    """Backfill the full backlog, reprocess one date, and return each partition's line count and timestamp range."""
    lake = create_scratch_lake(spark, "backfill")
    backlog = read_table(spark, snapshot, "stream_records")
    backfill(backlog, lake)
    backfill(backlog, lake, redo, redo)
    return control_totals_by_date(read_lines(spark, lake.raw_zone)).drop("price_sum")


BACKFILL_RAW_ZONE_SQL = f"""
    SELECT {_ARRIVAL_DATE} AS processing_date, count(*) AS line_count,
           {sql.stamp("min(arrived_at)")} AS first_processed_at, {sql.stamp("max(arrived_at)")} AS last_processed_at
    FROM {sql.VALID_RECORDS} GROUP BY 1
"""


def replay_dead_letters(
    spark: SparkSession, snapshot: str, replay_on: date = REPORT_DATE
) -> DataFrame:
    """Replay the error zone and return each record's result, with the error type if it failed again."""
    lake = create_scratch_lake(spark, "replay")
    replay(
        read_table(spark, snapshot, "error_records"),
        lake,
        clock=utc_midnight(replay_on),
    )
    return read_replay_receipts(spark, lake)


REPLAY_DEAD_LETTERS_SQL = f"""
    SELECT record_id, filings, result, error_type,
           CASE WHEN error_type IS NULL THEN DATE '{REPORT_DATE}' END AS processing_date, laptop_id, price
    FROM {sql.REPLAYED_RECORDS}
"""
