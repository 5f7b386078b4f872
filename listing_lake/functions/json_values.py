"""Strict, schemaless parsing of JSON into variants.

Text is valid JSON if it is exactly one value surrounded only by whitespace. Unquoted `NaN`, `Infinity`
and `-Infinity` are numbers. For duplicate keys the last value is used, provided that the session has been
configured with `session.allow_duplicate_json_keys`.

Spark's parser rejects keys longer than 50,000 characters, and its variant functions can overflow the stack at a
few hundred nesting levels. An *oversized* object, with such a key or at least 200 levels, is still valid. It is
parsed from a copy in which only those parts are truncated.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    least,
    lit,
    map_from_arrays,
    map_keys,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from listing_lake.functions.binding import let

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "maxNumLen": str(2**31 - 1),
}
NONSTANDARD_INFINITY = r"-INF|\+I"
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# Validation skips all values, which needs no recursion, so it can allow any nesting depth.
VALIDATION_OPTIONS = PARSER_OPTIONS | {"maxNestingDepth": str(2**31 - 1)}
SENTINEL_FIELD = "_listing_lake_seal"

# Truncation keeps this many levels and a prefix of each long key. Text under OVERSIZED_MIN_BYTES never needs it.
MAX_NESTING_DEPTH = 199
OBJECT_OPTIONS = PARSER_OPTIONS | {"maxNestingDepth": str(MAX_NESTING_DEPTH + 1)}
OVERSIZED_MIN_BYTES = 2 * MAX_NESTING_DEPTH
_NAME_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
LONG_NAME = rf'("{_NAME_CHARACTER}{{200}}+){_NAME_CHARACTER}{{12000,}}+(")(?=\s*+:)|({STRING_LITERAL})'
BRACKET_OR_RUN = rf'[\[\]{{}}]|(?:{STRING_LITERAL}|[^"\[\]{{}}]++)++'

# Prefixes of the variant type names STRING, VOID, BOOLEAN, OBJECT<...> and ARRAY<...>.
_KIND_BY_TYPE_PREFIX = {
    "STR": "string",
    "VOI": "null",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
}


def parse_value(text: Column, options: dict[str, str] = PARSER_OPTIONS) -> Column:
    """Parse `text` as a variant; return null if it is not valid JSON."""
    return _parse_strict(
        text,
        "variant",
        lambda sentinel: try_variant_get(sentinel, "$[0]", "bigint"),
        options,
    )


def parse_object(text: Column) -> Column:
    """Parse `text` as a variant, truncating it if oversized; return null if it is not exactly one JSON object."""
    wrapped = concat(lit("["), _truncate_to_parser_limits(text), lit("]"))
    truncated = get(from_json(wrapped, "array<variant>", PARSER_OPTIONS), 0)
    parsed = parse_value(text, OBJECT_OPTIONS)
    return let(
        parsed,
        lambda value: when(is_object(value), value).when(value.isNull(), truncated),
    )


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether `text` may be oversized. The result is exact for valid JSON objects."""
    return (octet_length(text) >= OVERSIZED_MIN_BYTES) & parse_value(
        text, OBJECT_OPTIONS
    ).isNull()


def _truncate_to_parser_limits(text: Column) -> Column:
    """Truncate long keys and deep nesting in a potentially oversized object; return null for other input."""

    def make_state(depth: Column, output: Column) -> Column:
        return struct(depth.alias("depth"), output.alias("kept"))

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        is_within_limit = least(depth, acc["depth"]) < MAX_NESTING_DEPTH
        return make_state(
            depth,
            when(is_within_limit, concat(acc["kept"], token)).otherwise(acc["kept"]),
        )

    def truncate_nesting(json_text: Column) -> Column:
        sentinel = xxhash64(json_text)
        with_sentinel = concat(
            lit("["),
            json_text,
            lit(f',{{"{SENTINEL_FIELD}":'),
            sentinel.cast("string"),
            lit("}]"),
        )
        is_valid = let(
            from_json(
                with_sentinel,
                f"array<struct<{SENTINEL_FIELD}: bigint>>",
                VALIDATION_OPTIONS,
            ),
            lambda pair: get(pair, 0).isNotNull()
            & (get(pair, 1)[SENTINEL_FIELD] == sentinel),
        )
        tokens = regexp_extract_all(json_text, lit(BRACKET_OR_RUN), 0)
        return when(
            is_valid,
            aggregate(tokens, make_state(lit(0), lit("")), consume_token)["kept"],
        )

    is_candidate = (
        octet_length(text) >= OVERSIZED_MIN_BYTES
    ) & ~_has_nonstandard_infinity(text)
    return when(
        is_candidate, let(regexp_replace(text, LONG_NAME, "$1$2$3"), truncate_nesting)
    )


def parse_array(text: Column, element_type: str) -> Column:
    """Parse `text` as an array of `variant` or `string`; return null if it is not exactly one JSON array."""
    return _parse_strict(
        text,
        f"array<{element_type}>",
        lambda sentinel: get(sentinel, 0).try_cast("bigint"),
        PARSER_OPTIONS,
    )


def _parse_strict(
    text: Column,
    data_type: str,
    read_sentinel: Callable[[Column], Column],
    options: dict,
) -> Column:
    """Parse `text` as `data_type`, returning null if there is trailing content.

    Spark's parser stops after the first value and ignores the rest, so the input is wrapped as `[text,[sentinel]]`.
    The sentinel is parsed as the second element only if `text` is exactly one value. It is a hash
    of the text, which prevents the input from closing the wrapper and injecting its own sentinel.
    """
    sentinel = xxhash64(text)
    with_sentinel = concat(
        lit("["), text, lit(",["), sentinel.cast("string"), lit("]]")
    )
    pair = when(
        ~_has_nonstandard_infinity(text),
        from_json(with_sentinel, f"array<{data_type}>", options),
    )
    return let(
        pair,
        lambda parsed: when(read_sentinel(get(parsed, 1)) == sentinel, get(parsed, 0)),
    )


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for an unquoted `+INF`, `-INF` or `+Infinity`, which only Spark accepts as numbers."""
    without_strings = regexp_replace(text, STRING_LITERAL, "")
    return (text.contains("-INF") | text.contains("+I")) & without_strings.rlike(
        NONSTANDARD_INFINITY
    )


def try_parse_fields(text: Column, fields: StructType) -> Column:
    """Parse only the declared `fields` of a JSON object into a struct; return null if a full parse is needed.

    This fast path is much cheaper per row because it skips other fields and builds no variant. Malformed or
    unusual input, and values that do not match the declared types, are left to `parse_value`.
    As in `_parse_strict`, the parser reaches the sentinel only if the object has no trailing content.
    """
    sentinel = xxhash64(text)
    schema = StructType([*fields]).add("_seal", "long").add("_rejected", "string")
    options = PARSER_OPTIONS | {
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "_rejected",
    }
    with_sentinel = when(
        text.endswith("}"), append_member(text, "_seal", sentinel.cast("string"))
    )
    return let(
        from_json(with_sentinel, schema, options),
        lambda parsed: when(
            (parsed["_seal"] == sentinel) & parsed["_rejected"].isNull(), parsed
        ),
    )


def append_member(text: Column, name: str, value_json: Column) -> Column:
    """Append a member to `text`, which must be a non-empty JSON object ending in its closing brace."""
    prefix = text.cast("binary").substr(lit(1), octet_length(text) - 1).cast("string")
    return concat(prefix, lit(f",{json.dumps(name)}:"), value_json, lit("}"))


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def object_to_map(value: Column) -> Column:
    """Convert an object to a map from field name to variant; return null for any other value."""
    return value.try_cast("map<string,variant>")


def field_count(text: Column) -> Column:
    """Count the distinct top-level keys in `text`, which must be a valid JSON object."""
    # The fast path returns null on an unquoted NaN.
    fast_count = array_size(array_distinct(json_object_keys(text)))
    return coalesce(fast_count, array_size(map_keys(object_to_map(parse_value(text)))))


def get_field(document: Column, name: str, data_type: str = "variant") -> Column:
    """Return the top-level, case-sensitive field `name` as `data_type`, or null if missing or not castable."""
    return try_variant_get(document, f'$["{name}"]', data_type)


def has_field(document: Column, name: str) -> Column:
    """Check whether the field exists, even with a null value. Much faster than `get_field` for a missing field."""
    return document.try_cast(StructType().add(name, "variant"))[name].isNotNull()


def get_string_field(document: Column, name: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return when(
        schema_of_variant(get_field(document, name)) == "STRING",
        get_field(document, name, "string"),
    )


def get_integer_field(document: Column, name: str) -> Column:
    """Return the field if it is a 64-bit integer literal with no fraction or exponent, otherwise null."""
    return when(
        schema_of_variant(get_field(document, name)) == "BIGINT",
        get_field(document, name, "bigint"),
    )


def value_kind(value: Column) -> Column:
    """Return the JSON type name of `value`: null, boolean, number, string, array or object."""
    return _infer_kind(value, "number", lit("number"))


def spellings(text: Column) -> Column:
    """Map each field name to its value as text if the object may contain an integer beyond 64 bits; otherwise null."""
    return when(
        text.rlike(r"\d{19}"), from_json(text, "map<string,string>", PARSER_OPTIONS)
    )


def literal_kind(value: Column, literal_text: Column) -> Column:
    """Like `value_kind`, but classify a number as integer, or as double if it has a fraction or exponent.

    A variant loses the original notation of numbers beyond 64 bits, so those need `literal_text` from `spellings`.
    """
    is_big_integer = literal_text.rlike(r"^-?\d+\z") & (
        F.abs(value.try_cast("double")) >= 2.0**63
    )
    return _infer_kind(
        value, "integer", when(is_big_integer, "integer").otherwise("double")
    )


def _infer_kind(value: Column, integer_kind: str, other_number_kind: Column) -> Column:
    kind_by_prefix = map_from_arrays(
        lit([*_KIND_BY_TYPE_PREFIX, "BIG"]),
        lit([*_KIND_BY_TYPE_PREFIX.values(), integer_kind]),
    )
    return coalesce(
        kind_by_prefix[substring(schema_of_variant(value), 1, 3)],
        when(value.isNotNull(), other_number_kind),
    )
