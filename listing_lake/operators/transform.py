"""The record transform: decode, validate, timestamp and re-encode. An invalid record does not fail the batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    col,
    concat,
    current_timestamp,
    lit,
    size,
    struct,
    transform,
    when,
)

from listing_lake.functions.binding import let
from listing_lake.functions.clock import format_stamp, utc_date
from listing_lake.functions.encoding import encode_base64
from listing_lake.functions.payload import FAILED, result_status, stamp_payload
from listing_lake.operators.parsing import with_parsed


def _build_response_record(
    record_id: Column, data_b64: Column, clock: Column
) -> Column:
    def build_struct(outcome: Column) -> Column:
        is_valid = outcome["error_type"].isNull()
        encoded_line = encode_base64(concat(outcome["line_text"], lit("\n")))
        return struct(
            record_id.alias("record_id"),
            result_status(outcome["error_type"]).alias("result"),
            outcome["error_type"].alias("error_type"),
            when(is_valid, encoded_line).otherwise(data_b64).alias("data_b64"),
            when(is_valid, format_stamp(clock)).alias("processed_at"),
            when(is_valid, utc_date(clock).cast("string")).alias("processing_date"),
        )

    return let(stamp_payload(data_b64, clock), build_struct)


def transform_records(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Return one response record per input record (record_id, data_b64). Supports batch and streaming input.

    A valid record is returned as a base64-encoded JSON line with `processed_at` set to `clock` (default:
    the current time). An invalid record keeps its payload and reports the first failed check in `error_type`.
    """
    clock = current_timestamp() if clock is None else clock
    response_record = _build_response_record(col("record_id"), col("data_b64"), clock)
    return with_parsed(records, "answer", response_record).select("answer.*")


def answer_calls(calls: DataFrame) -> DataFrame:
    """Build the `answers` array for each invocation (invocation_id, invoked_at, records), preserving record order.

    The array is transformed within each row, so no explode, shuffle or sort is needed.
    """
    response_records = transform(
        "records",
        lambda record: _build_response_record(
            record["record_id"], record["data_b64"], col("invoked_at")
        ),
    )
    return with_parsed(calls, "answers", response_records).select(
        "invocation_id", "answers"
    )


def summarize_responses(responses_df: DataFrame) -> DataFrame:
    """Return each response's success and failure counts and the 1-based positions of its failed records."""
    positions = transform(
        "answers.result", lambda result, index: when(result == FAILED, index + 1)
    )
    failed_positions = array_compact(positions)
    record_count = size("answers.result")
    return responses_df.select(
        "invocation_id",
        record_count.alias("answer_count"),
        (record_count - size(failed_positions)).alias("ok_count"),
        size(failed_positions).alias("failed_count"),
        array_join(failed_positions.cast("array<string>"), ",").alias("failed_places"),
        array_max("answers.processing_date").alias("processing_date"),
    )
