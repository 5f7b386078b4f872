"""Base64 and UTF-8 helpers that return null on invalid input instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    try_to_binary,
    try_validate_utf8,
    unbase64,
    when,
)

from listing_lake.functions.binding import let

# Complete four-character groups, then end of input or a padded partial group. Any `=` that is not padding is skipped.
_PADDED_GROUPS = r"^(?:=*[^=]=*[^=]=?[^=][^=])*+(?:=*\z|=*[^=]=*[^=](?:==|=?[^=]=))"


def decode_base64(data: Column) -> Column:
    """Decode base64 `data` to bytes. Padding is required; line breaks and other non-base64 ASCII are ignored."""

    def validate_or_fall_back(decoded: Column) -> Column:
        padding = when(data.endswith("=="), 2).when(data.endswith("="), 1).otherwise(0)
        is_well_formed = octet_length(data) / 4 == (octet_length(decoded) + padding) / 3
        return when(is_well_formed, decoded).otherwise(_decode_irregular_base64(data))

    return let(try_to_binary(data, lit("base64")), validate_or_fall_back)


def _decode_irregular_base64(data: Column) -> Column:
    """Decode the rare values that are not just base64 characters followed by padding (slow path)."""

    def decode(cleaned: Column) -> Column:
        unpadded = replace(regexp_extract(cleaned, _PADDED_GROUPS, 0), lit("="))
        return when(cleaned.rlike(_PADDED_GROUPS), unbase64(unpadded))

    return when(
        ~data.rlike(r"\P{ASCII}"),
        let(regexp_replace(data, "[^A-Za-z0-9+/=]", ""), decode),
    )


def encode_base64(text: Column) -> Column:
    """Encode the UTF-8 bytes of `text` as base64, removing the line breaks that Spark inserts."""
    return replace(base64(text.cast("binary")), lit("\r\n"))


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode `raw_bytes` to a string; return null if they are not valid UTF-8."""
    return try_validate_utf8(raw_bytes.cast("string"))
