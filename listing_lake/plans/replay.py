"""Replay dead-letter records through the processors, writing each recovered record exactly once."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    struct,
    when,
)

from listing_lake.functions.listing import ID_FIELD, PRICE_FIELD, price_of
from listing_lake.functions.payload import OK
from listing_lake.lake import Lake
from listing_lake.operators.parsing import with_listing
from listing_lake.operators.processors import DEFAULT_PROCESSORS, Processor
from listing_lake.plans.landing import Landing
from listing_lake.sources.commits import BatchCommitLog, PartitionSwap
from listing_lake.sources.scratch import materialize
from listing_lake.sources.zones import ReceiptLog, read_receipts

_JOB_NAME = "replay"

# A receipt stores the full outcome so that the line can be restored after its partition is overwritten.
_SUMMARY_COLUMNS = ["record_id", "filings", "result", "error_type", "processing_date"]
_RECEIPT_SCHEMA = (
    "record_id string, filings bigint, result string, error_type string, processing_date date, "
    "failed_in string, clock timestamp, line_text string, data_b64 string"
)


def get_latest_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return each record's dead-letter count (`filings`) and latest payload, breaking ties by greatest payload."""
    data_b64 = F.max(struct("failed_at", "data_b64"))["data_b64"].alias("data_b64")
    return dead_letters.groupBy("record_id").agg(count("*").alias("filings"), data_b64)


def replay(
    dead_letters: DataFrame,
    lake: Lake,
    processors: Sequence[Processor] = DEFAULT_PROCESSORS,
    clock: Column | None = None,
) -> None:
    """Replay `dead_letters` (record_id, failed_at, data_b64) into `lake`, partitioned by the date of `clock`.

    Receipts are committed together with the output lines and make replays idempotent: recovered records are
    skipped, and a record that fails with the same error as in an earlier replay is not dead-lettered again.
    """
    spark = dead_letters.sparkSession
    PartitionSwap(spark, lake).finish_pending()
    pending = _filter_unrecovered(
        get_latest_dead_letters(dead_letters), _read_committed_receipts(spark, lake)
    )
    # Materialize first: writing to the error zone makes Spark re-list it, and receipts must match the written lines.
    pending = materialize(pending, "pending-filings")

    failed_payload = when(col("result") != OK, col("data_b64")).alias("data_b64")
    receipts = ReceiptLog(
        _JOB_NAME,
        [*_SUMMARY_COLUMNS, "failed_in", "clock", "line_text", failed_payload],
    )
    landing = Landing(processors, clock, receipts=receipts)
    with landing.process(pending) as outcomes:
        # A join here would shuffle the outcomes and lose their partitioning.
        new_outcomes = outcomes.filter(
            ~array_contains("earlier_errors", col("error_type")).eqNullSafe(True)
        )
        BatchCommitLog(spark, lake, _JOB_NAME).append(
            uuid4().hex[:12],
            lambda file_prefix: landing.write_outcomes(new_outcomes, lake, file_prefix),
        )


def read_replay_receipts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each record's replay history: one row per distinct error, plus one if it was recovered."""
    receipts = with_listing(
        read_receipts(spark, lake, _JOB_NAME, _RECEIPT_SCHEMA), (ID_FIELD, PRICE_FIELD)
    )
    return receipts.select(
        *_SUMMARY_COLUMNS, "listing.laptop_id", price_of(col("listing"))
    )


def restore_replayed(
    spark: SparkSession, lake: Lake, days: Sequence[date], target: Lake
) -> None:
    """Restore to `target` the lines and dead letters that replays wrote to `lake` for `days`."""
    outcomes = _read_committed_receipts(spark, lake, days)
    if not outcomes.isEmpty():
        Landing().write_outcomes(outcomes, target, _JOB_NAME)


def _filter_unrecovered(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the `records` not yet recovered, with their error types from previous replays as `earlier_errors`."""
    history = receipts.groupBy("record_id").agg(
        bool_or(col("result") == OK).alias("has_landed"),
        collect_set("error_type").alias("earlier_errors"),
    )
    return (
        records.join(history, "record_id", "left")
        .filter(~col("has_landed").eqNullSafe(True))
        .drop("has_landed")
    )


def _read_committed_receipts(
    spark: SparkSession, lake: Lake, days: Sequence[date] | None = None
) -> DataFrame:
    BatchCommitLog(spark, lake, _JOB_NAME).withdraw_unfinished()
    return read_receipts(spark, lake, _JOB_NAME, _RECEIPT_SCHEMA, days)
