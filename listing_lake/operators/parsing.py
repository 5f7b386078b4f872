"""Parse stored text into JSON documents and typed listings.

The parsers are large expressions, so each is built once per process and cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from listing_lake.functions.json_values import (
    get_field,
    parse_object,
    spellings,
    literal_kind,
)
from listing_lake.functions.listing import (
    ALL_FIELDS,
    FIELD_TYPES,
    PRICE_FIELD,
    REPORT_FIELDS,
    to_listing_struct,
    parse_listing,
    price_of,
    report_columns,
)
from listing_lake.functions.payload import classify_payload_error, decode_payload
from listing_lake.functions.prices import parse_price
from listing_lake.operators.reuse import with_column_no_pushdown
from listing_lake.session import allow_duplicate_json_keys


@cache
def _parse_line_document() -> Column:
    return parse_object(col("line_text"))


@cache
def _parse_line_listing(names: tuple[str, ...]) -> Column:
    return parse_listing(col("line_text"), names)


@cache
def _payload_text_and_error() -> tuple[Column, Column]:
    error_type = when(
        col("listing").isNull(),
        classify_payload_error(col("data_b64"), col("line_text")),
    )
    return decode_payload(col("data_b64")), error_type


def with_parsed(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column that parses JSON. The expression is evaluated once per row, with duplicate keys allowed."""
    allow_duplicate_json_keys(df.sparkSession)
    return with_column_no_pushdown(df, name, parse_expr)


def parse_object_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that are exactly one JSON object, adding that object as the variant column `document`."""
    return with_parsed(lines, "document", _parse_line_document()).filter(
        col("document").isNotNull()
    )


def with_listing(lines: DataFrame, names: tuple[str, ...] = REPORT_FIELDS) -> DataFrame:
    """Add `listing`: a struct of the named fields of `line_text`, or null if that is not one JSON object."""
    return with_parsed(lines, "listing", _parse_line_listing(names))


def decode_payloads(records: DataFrame) -> DataFrame:
    """Add each record's decoded `line_text`, and either its `listing` or the `error_type` of its payload."""
    text, error_type = _payload_text_and_error()
    return with_listing(records.withColumn("line_text", text)).withColumn(
        "error_type", error_type
    )


def listings_from_lines(
    lines: DataFrame, names: tuple[str, ...] = ALL_FIELDS
) -> DataFrame:
    """Parse raw zone lines into typed listings, keeping other columns. Lines that are not a JSON object are dropped."""
    parsed = with_listing(lines, names).filter(col("listing").isNotNull())
    return parsed.select(
        "listing.*", price_of(col("listing")), *lines.drop("line_text").columns
    )


def listings_from_records(records: DataFrame) -> DataFrame:
    """Return `record_id`, `arrived_at` and the report columns of each valid stream record, in batch or streaming."""
    valid_records = decode_payloads(records).filter(col("listing").isNotNull())
    return valid_records.select(
        "record_id", "arrived_at", *report_columns(col("listing"))
    )


def listings_from_table(table: DataFrame) -> DataFrame:
    """Return typed listings from a table whose columns are the listing fields, in their original case or lowercase.

    Missing fields are filled with null, and `price` is the price column parsed as a double, regardless
    of its stored type. Other columns pass through.
    """
    listings = table.withColumnsRenamed(
        {name: name.lower() for name in FIELD_TYPES if name in table.columns}
    )
    missing_fields = {
        name.lower(): dtype
        for name, dtype in FIELD_TYPES.items()
        if name.lower() not in listings.columns
    }
    listings = listings.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_fields.items()}
    )
    return listings.withColumn("price", parse_price(col(PRICE_FIELD.lower())))


def resolve_prices(lines: DataFrame) -> DataFrame:
    """Return the price's source type (`source_kind`) and parsed value for each JSON object line."""
    document = col("document")
    kind = literal_kind(
        get_field(document, PRICE_FIELD), spellings(col("line_text"))[PRICE_FIELD]
    )
    source_kind = coalesce(kind, lit("missing")).alias("source_kind")
    price = price_of(to_listing_struct(document, [PRICE_FIELD]))
    return parse_object_lines(lines).select(
        "object_name", "line_no", source_kind, price
    )
