"""Schema and parsing for the known listing fields. A listing is a JSON object that may have additional fields."""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import struct, when
from pyspark.sql.types import StructType

from listing_lake.functions.binding import let
from listing_lake.functions.json_values import (
    get_field,
    get_integer_field,
    parse_object,
    try_parse_fields,
    get_string_field,
)
from listing_lake.functions.prices import parse_price

# Source field names as sent by the shops. They are case-sensitive; the corresponding column names are lowercase.
ID_FIELD = "laptop_ID"
BRAND_FIELD = "Company"
OPSYS_FIELD = "OpSys"
PRICE_FIELD = "Price_euros"
STAMP_FIELD = "processed_at"

FIELD_TYPES = {
    ID_FIELD: "bigint",
    BRAND_FIELD: "string",
    "Product": "string",
    "TypeName": "string",
    "Inches": "double",
    "Cpu": "string",
    "Ram": "string",
    "Drive": "string",
    OPSYS_FIELD: "string",
    "Weight": "string",
    PRICE_FIELD: "string",
    "Notes": "string",
    "extra": "struct<tags:array<string>,warranty_months:bigint>",
    STAMP_FIELD: "string",
}

REPORT_FIELDS = (ID_FIELD, BRAND_FIELD, OPSYS_FIELD, PRICE_FIELD, STAMP_FIELD)
ALL_FIELDS = tuple(FIELD_TYPES)

# Identifiers and grouping keys must have the expected JSON type. Other fields are cast.
_STRICT_STRINGS = (BRAND_FIELD, OPSYS_FIELD, STAMP_FIELD)

# Matches values that Spark's JSON reader may have coerced to a string from another type.
_MAYBE_NON_STRING = r'^(?:["\[{]|(?:true|false|[-+.\dEe]++)\z)'


def to_listing_struct(
    document: Column, field_names: Collection[str] = REPORT_FIELDS
) -> Column:
    """Extract the given fields into a struct. A missing or invalid value becomes null without affecting the others."""

    def extract_field(name: str) -> Column:
        if name == ID_FIELD:
            return get_integer_field(document, name)
        return (
            get_string_field(document, name)
            if name in _STRICT_STRINGS
            else get_field(document, name, FIELD_TYPES[name])
        )

    return struct(*(extract_field(name).alias(name.lower()) for name in field_names))


def price_of(listing: Column) -> Column:
    return parse_price(listing[PRICE_FIELD.lower()]).alias("price")


def report_columns(listing: Column) -> list[Column]:
    """Return the columns that reports need from a listing struct: laptop_id, company, opsys and price."""
    return [
        *(listing[name].alias(name) for name in ("laptop_id", "company", "opsys")),
        price_of(listing),
    ]


def parse_listing(text: Column, field_names: Collection[str] = REPORT_FIELDS) -> Column:
    """Parse `text` into a struct as in `to_listing_struct`; return null if it is not exactly one JSON object.

    Nearly all listings take the fast path, which reads only the requested fields. The rest fall back to a full parse.
    """
    full_parse = let(
        parse_object(text),
        lambda document: when(
            document.isNotNull(), to_listing_struct(document, field_names)
        ),
    )

    def validate_or_fall_back(parsed: Column) -> Column:
        ambiguity_checks = (
            parsed[name].rlike(_MAYBE_NON_STRING)
            for name in field_names
            if name in _STRICT_STRINGS
        )
        is_unambiguous = reduce(
            and_,
            (~check.eqNullSafe(True) for check in ambiguity_checks),
            parsed.isNotNull(),
        )
        return when(
            is_unambiguous,
            struct(*(parsed[name].alias(name.lower()) for name in field_names)),
        ).otherwise(full_parse)

    schema = StructType.fromDDL(
        ", ".join(f"{name} {FIELD_TYPES[name]}" for name in field_names)
    )
    return let(try_parse_fields(text, schema), validate_or_fall_back)
