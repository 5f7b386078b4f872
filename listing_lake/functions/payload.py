"""Decode, validate and timestamp stream record payloads. A valid payload is one base64-encoded UTF-8 JSON object."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct, when
from pyspark.sql.types import StructType

from listing_lake.functions.binding import let
from listing_lake.functions.clock import format_stamp
from listing_lake.functions.encoding import decode_base64, decode_utf8
from listing_lake.functions.json_edits import set_field
from listing_lake.functions.json_values import (
    append_member,
    parse_object,
    parse_value,
    try_parse_fields,
)
from listing_lake.functions.listing import STAMP_FIELD

# The two possible processing statuses for a record.
OK = "Ok"
FAILED = "ProcessingFailed"


def decode_payload(data_b64: Column) -> Column:
    """Decode the payload to text; return null if it is not base64-encoded UTF-8."""
    return decode_utf8(decode_base64(data_b64))


def classify_payload_error(data_b64: Column, text: Column) -> Column:
    """Return the error type of the first failed validation, assuming the decoded `text` is not a JSON object."""
    return (
        when(parse_value(text).isNotNull(), "not_an_object")
        .when(text.isNotNull(), "invalid_json")
        .when(decode_base64(data_b64).isNotNull(), "invalid_utf8")
        .otherwise("invalid_base64")
    )


def stamp_payload(data_b64: Column, timestamp: Column) -> Column:
    """Return a `decision` struct with the timestamped payload as single-line JSON, or its first validation error."""
    timestamp_json = concat(lit('"'), format_stamp(timestamp), lit('"'))

    def process_text(text: Column) -> Column:
        def set_timestamp(document: Column) -> Column:
            return when(
                document.isNotNull(),
                set_field(text, document, STAMP_FIELD, timestamp_json),
            )

        parsed = try_parse_fields(text, StructType().add(STAMP_FIELD, "variant"))
        is_missing_timestamp = let(
            parsed, lambda fields: fields.isNotNull() & fields[STAMP_FIELD].isNull()
        )
        can_append = ~text.contains("\n") & ~text.contains("\r") & is_missing_timestamp
        appended = append_member(text, STAMP_FIELD, timestamp_json)
        line = when(can_append, appended).otherwise(
            let(parse_object(text), set_timestamp)
        )
        return let(
            line,
            lambda line_text: decision(
                line_text,
                when(line_text.isNull(), classify_payload_error(data_b64, text)),
            ),
        )

    return let(decode_payload(data_b64), process_text)


def decision(line_text: Column, error_type: Column) -> Column:
    """Build a processor result struct: the output line and an error type that is non-null for rejected records."""
    return struct(
        line_text.alias("line_text"), error_type.cast("string").alias("error_type")
    )


def result_status(error_type: Column) -> Column:
    return when(error_type.isNull(), OK).otherwise(FAILED)
