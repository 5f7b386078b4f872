"""Split and edit JSON text while preserving unmodified values.

Spark serializes `NaN` as a string, and a variant turns `7.0` into `7` and an unpaired surrogate into `?`.
When text has to be parsed and reserialized, numbers and surrogate escapes are therefore encoded as plain text
tagged with a sentinel, then restored verbatim after the round trip.
"""

import json
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_variant_null,
    lit,
    map_filter,
    regexp_replace,
    replace,
    to_json,
    transform,
    trim,
    when,
    zip_with,
)

from listing_lake.functions.binding import let
from listing_lake.functions.json_values import (
    STRING_LITERAL,
    append_member,
    get_field,
    has_field,
    is_object,
    object_to_map,
    parse_array,
    parse_value,
)

_NUMBER = (
    r"(?:NaN|-?Infinity|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_UP_TO_NUMBER = rf'\G((?:{STRING_LITERAL}|[^"\w.+-]++|(?!{_NUMBER})[\w.+-]++)*+)'
_SURROGATE_BACKSLASH = r"(?<!\\)((?:\\\\)*+)\\(?=u[dD])"

# Random to avoid collisions with listing data. It never appears in the output.
_SENTINEL = uuid4().hex


def _escape_literals(text: Column) -> Column:
    numbers_quoted = regexp_replace(
        text, f"{_UP_TO_NUMBER}({_NUMBER})", f'$1"{_SENTINEL}:$2"'
    )
    return regexp_replace(numbers_quoted, _SURROGATE_BACKSLASH, f"$1 {_SENTINEL}")


def _unescape_literals(text: Column) -> Column:
    return replace(
        regexp_replace(text, f'"{_SENTINEL}:([^"]++)"', "$1"),
        lit(f" {_SENTINEL}"),
        lit("\\"),
    )


def split_array(text: Column) -> Column:
    """Split a JSON array into single-line JSON objects, with null for each non-object element.

    Return null if `text` is not exactly one array.
    """

    def keep_if_object(element: Column) -> Column:
        return when(element.startswith("{"), element)

    def split_escaped(escaped: Column) -> Column:
        strings = parse_array(escaped, "string")
        variants = parse_array(escaped, "variant")
        return zip_with(
            strings,
            variants,
            lambda element, value: when(is_object(value), _unescape_literals(element)),
        )

    # Non-finite numbers and strings that could be mistaken for objects need the slow path.
    needs_slow_path = (
        text.contains("NaN") | text.contains("Infinity") | text.rlike(r"\d[eE]\+?\d{3}")
    )
    needs_slow_path |= text.contains('"{') | text.contains(r'"\u007')
    fast_path = transform(parse_array(text, "string"), keep_if_object)
    return when(needs_slow_path, let(_escape_literals(text), split_escaped)).otherwise(
        fast_path
    )


def get_field_json(text: Column, name: str) -> Column:
    """Return field `name` of the JSON object `text` as JSON, or null if the field is missing or null."""

    def serialize(value: Column) -> Column:
        return when(~is_variant_null(value), _unescape_literals(to_json(value)))

    return let(get_field(let(_escape_literals(text), parse_value), name), serialize)


def set_field(text: Column, document: Column, name: str, value_json: Column) -> Column:
    """Set field `name` in the JSON object `text` and return it on one line. `document` is `text` parsed as a variant.

    The field is inserted before the closing brace, preserving the rest of the original text.
    If the field already exists, the object is first parsed and reserialized without it. An oversized object
    cannot be reserialized, so it gets a duplicate key, and the last occurrence takes precedence.
    """
    other_fields = map_filter(
        object_to_map(let(_escape_literals(text), parse_value)),
        lambda key, _: key != name,
    )
    # JSON strings cannot contain raw line breaks or tabs, so these can only be whitespace between tokens.
    single_line = trim(regexp_replace(text, r"[\r\n\t]", ""))
    without_field = coalesce(
        when(has_field(document, name), _unescape_literals(to_json(other_fields))),
        single_line,
    )

    def append_field(object_json: Column) -> Column:
        single_field_json = concat(lit(f"{{{json.dumps(name)}:"), value_json, lit("}"))
        return when(
            object_json.contains(":"), append_member(object_json, name, value_json)
        ).otherwise(single_field_json)

    return let(without_field, append_field)
