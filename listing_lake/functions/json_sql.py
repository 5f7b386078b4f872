"""SQL versions of the `json_values` rules, for catalog views that must work in sessions without this library."""

from collections.abc import Mapping

from listing_lake.functions.json_values import (
    BRACKET_OR_RUN,
    VALIDATION_OPTIONS,
    LONG_NAME,
    NONSTANDARD_INFINITY,
    OVERSIZED_MIN_BYTES,
    PARSER_OPTIONS,
    MAX_NESTING_DEPTH,
    STRING_LITERAL,
    SENTINEL_FIELD,
)


def sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def from_json_sql(
    text: str, schema: str, options: Mapping[str, str] = PARSER_OPTIONS
) -> str:
    options_sql = ", ".join(
        sql_string_literal(part) for option in options.items() for part in option
    )
    return f"from_json({text}, {sql_string_literal(schema)}, map({options_sql}))"


def valid_object_array_sql(text: str) -> str:
    """Build SQL for an array that contains `text` if it is exactly one JSON object, and is otherwise null or empty.

    A truncated copy is used only if the parser rejects the original, as it does at 1,000 or more nesting levels.
    """
    infinity_pattern = sql_string_literal(NONSTANDARD_INFINITY)
    without_strings = (
        f"regexp_replace({text}, {sql_string_literal(STRING_LITERAL)}, '')"
    )
    truncated = (
        f"array(regexp_replace({text}, {sql_string_literal(LONG_NAME)}, '$1$2$3'))"
    )
    return f"""CASE
        WHEN (contains({text}, '-INF') OR contains({text}, '+I')) AND {without_strings} RLIKE {infinity_pattern} THEN NULL
        WHEN {_is_object_sql(text, PARSER_OPTIONS)} THEN array({text})
        WHEN octet_length({text}) >= {OVERSIZED_MIN_BYTES}
        THEN transform(filter({truncated}, it -> {_is_object_sql("it", VALIDATION_OPTIONS)}), it -> {_truncate_nesting_sql("it")})
    END"""


def _is_object_sql(text: str, options: Mapping[str, str]) -> str:
    """Build a JSON object check that skips all values, as the parser tolerates syntax errors in requested fields."""
    with_sentinel = f"""concat('[', {text}, ',{{"{SENTINEL_FIELD}":', string(xxhash64({text})), '}}]')"""
    pair = from_json_sql(
        with_sentinel, f"ARRAY<STRUCT<{SENTINEL_FIELD}: BIGINT>>", options
    )
    return f"exists(array({pair}), pair -> get(pair, 0) IS NOT NULL AND get(pair, 1).{SENTINEL_FIELD} = xxhash64({text}))"


def _truncate_nesting_sql(text: str) -> str:
    depth_sql = "so_far.depth + CASE WHEN part IN ('[', '{') THEN 1 WHEN part IN (']', '}') THEN -1 ELSE 0 END"
    output_sql = f"if(least({depth_sql}, so_far.depth) < {MAX_NESTING_DEPTH}, so_far.kept || part, so_far.kept)"
    return f"""aggregate(
        regexp_extract_all({text}, {sql_string_literal(BRACKET_OR_RUN)}, 0),
        named_struct('depth', 0, 'kept', ''),
        (so_far, part) -> named_struct('depth', {depth_sql}, 'kept', {output_sql})
    ).kept"""
