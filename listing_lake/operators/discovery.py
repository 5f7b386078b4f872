"""Profile the structure of the raw zone's JSON. Only lines that are exactly one JSON object are included."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from listing_lake.functions.binding import let
from listing_lake.functions.json_values import (
    STRING_LITERAL,
    may_exceed_parser_limits,
    object_to_map,
    spellings,
    value_kind,
    literal_kind,
)
from listing_lake.functions.listing import (
    BRAND_FIELD,
    ID_FIELD,
    OPSYS_FIELD,
    PRICE_FIELD,
)
from listing_lake.functions.prices import parse_price
from listing_lake.operators.parsing import parse_object_lines
from listing_lake.session import add_library_to_worker_path
from listing_lake.sources.literals import create_local_df

FIELD_WILDCARD = "*"

_PATHS_SCHEMA = (
    "json_path string, value_kind string, value_count bigint, line_count bigint"
)

# Matches the start of a value with its optional key, or the end of a container. Assumes valid JSON.
_JSON_TOKEN_PATTERN = re.compile(
    rf"(?:({STRING_LITERAL})\s*:\s*)?({STRING_LITERAL}|[\[{{]|[\w.+-]+)|[\]}}]"
)
_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def miscased_fields(lines: DataFrame) -> DataFrame:
    """Find case mismatches in the names of the four report fields, which the reports treat as missing.

    For each `spelling` of a `field_name`, `line_count` counts the lines that contain it, and `lost_count` those
    where its value is valid but the correctly cased field has no valid value. A total row under `FIELD_WILDCARD`
    counts each line with any mismatch or lost value once. That row is present even if there are no mismatches.
    """
    report_fields = [ID_FIELD, BRAND_FIELD, OPSYS_FIELD, PRICE_FIELD]
    names_by_lowercase = map_from_arrays(
        lit([name.lower() for name in report_fields]), lit(report_fields)
    )

    def canonicalize(key: Column) -> Column:
        return try_element_at(
            names_by_lowercase, translate(key, ascii_uppercase, ascii_lowercase)
        )

    def is_valid(name: Column, value: Column) -> Column:
        is_price = parse_price(value.try_cast("string")).isNotNull()
        has_expected_type = schema_of_variant(value).eqNullSafe(
            when(name == ID_FIELD, "BIGINT").otherwise("STRING")
        )
        return when(name == PRICE_FIELD, is_price).otherwise(has_expected_type)

    def make_mismatch(name: Column, key: Column, is_lost: Column) -> Column:
        return struct(
            name.alias("field_name"), key.alias("spelling"), is_lost.alias("is_lost")
        )

    def find_mismatches(fields: Column) -> Column:
        def check_key(key: Column) -> Column:
            name = canonicalize(key)
            return make_mismatch(
                name,
                key,
                is_valid(name, fields[key])
                & ~is_valid(name, try_element_at(fields, name)),
            )

        return transform(
            F.filter(map_keys(fields), lambda key: key != canonicalize(key)), check_key
        )

    def append_total(mismatches: Column) -> Column:
        total = make_mismatch(
            lit(FIELD_WILDCARD), lit(FIELD_WILDCARD), array_max(mismatches["is_lost"])
        )
        return when(size(mismatches) > 0, concat(mismatches, array(total)))

    mismatches = parse_object_lines(lines).select(
        inline(let(let(object_to_map(col("document")), find_mismatches), append_total))
    )
    total_placeholder = create_local_df(
        lines.sparkSession,
        [(FIELD_WILDCARD, FIELD_WILDCARD, None)],
        "a string, b string, c boolean",
    )
    by_spelling = mismatches.union(total_placeholder).groupBy("field_name", "spelling")
    return by_spelling.agg(
        count("is_lost").alias("line_count"), count_if("is_lost").alias("lost_count")
    )


def type_drift(lines: DataFrame) -> DataFrame:
    """Report the value types of each top-level field, their date ranges, and whether the types conflict."""
    objects = parse_object_lines(lines).withColumn(
        "spellings", spellings(col("line_text"))
    )
    fields = objects.select(
        "*", explode(object_to_map(col("document"))).alias("field_name", "value")
    )
    value_type = literal_kind(col("value"), col("spellings")[col("field_name")])
    field_types = fields.groupBy("field_name", value_type.alias("value_kind")).agg(
        count("*").alias("line_count"),
        F.min("processing_date").alias("first_date"),
        F.max("processing_date").alias("last_date"),
    )
    non_null_type_count = count_if(col("value_kind") != "null").over(
        Window.partitionBy("field_name")
    )
    return field_types.withColumn("is_mixed", non_null_type_count > 1)


def nested_paths(lines: DataFrame) -> DataFrame:
    """Count the values and lines of each type at every JSON path, such as `$.extra.tags[]`.

    Each top-level field is traversed and counted within its own row, so only the counts per path are shuffled.
    Only oversized lines, which a variant cannot represent in full, are traversed in Python.
    """

    def mark_first_occurrences(labels: Column) -> Column:
        return transform(
            labels,
            lambda label, i: label.withField(
                "first", ~label.eqNullSafe(get(labels, i - 1))
            ),
        )

    # Paths from two fields can collide only through a name like `a.b`, so such lines are traversed from the root.
    names = array_join(map_keys("fields"), "")
    root_entry = array(
        struct(lit(None).cast("string").alias("key"), col("document").alias("value"))
    )
    entries = when(names.contains(".") | names.contains("["), root_entry).otherwise(
        map_entries("fields")
    )
    is_oversized = may_exceed_parser_limits(col("line_text"))
    regular = parse_object_lines(lines.filter(~is_oversized))
    oversized = parse_object_lines(lines.filter(is_oversized))
    fields = regular.withColumn("fields", object_to_map(col("document"))).select(
        inline(entries)
    )
    top_level = fields.withColumns(
        {"path": concat_ws(".", lit("$"), "key"), "kind": value_kind(col("value"))}
    )

    # A value's depth is at most the number of opening brackets in its text, plus one.
    max_depth = regexp_count(col("value").cast("string"), lit(r"[{\[]")) + 1
    labels = sort_array(
        _collect_labels(array(_make_node(col("path"), col("value"))), max_depth)
    )
    values = top_level.select(
        "*",
        inline_outer(
            when(
                col("kind").isin("object", "array"), let(labels, mark_first_occurrences)
            )
        ),
    )
    regular_counts = values.select(
        coalesce("json_path", "path"),
        coalesce("value_kind", "kind"),
        lit(1),
        coalesce("first", lit(True)).cast("int"),
    )
    add_library_to_worker_path(lines.sparkSession)
    paths = (
        oversized.select("line_text")
        .mapInArrow(_count_paths, _PATHS_SCHEMA)
        .union(regular_counts)
    )
    totals = (F.sum(name).alias(name) for name in ("value_count", "line_count"))
    return (
        paths.groupBy("json_path", "value_kind")
        .agg(*totals)
        .filter(col("json_path") != "$")
    )


def _count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for text in (text for batch in batches for text in batch["line_text"].to_pylist()):
        counts = Counter(_iter_json_paths(text))
        paths, types = zip(*counts)
        yield pa.record_batch(
            {
                "json_path": paths,
                "value_kind": types,
                "value_count": [*counts.values()],
                "line_count": [1] * len(paths),
            }
        )


def _iter_json_paths(text: str) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every value in JSON `text`, without recursion. Duplicate keys keep the last value."""
    containers: list[dict] = [{}]
    for name, token in _JSON_TOKEN_PATTERN.findall(text):
        if not token:
            containers.pop()
            continue
        siblings, children = containers[-1], {}
        siblings[
            (
                json.loads(name).encode(errors="replace").decode()
                if name
                else len(siblings)
            )
        ] = (token[0], children)
        if token in ("[", "{"):
            containers.append(children)

    stack = [("$", *containers[0][0])]
    while stack:
        path, token, children = stack.pop()
        yield path, _TYPE_BY_FIRST_CHAR.get(token, "number")
        stack += [
            (f"{path}.{key}" if token == "{" else f"{path}[]", *value)
            for key, value in children.items()
        ]


def _make_node(path: Column, value: Column) -> Column:
    label = struct(path.alias("json_path"), value_kind(value).alias("value_kind"))
    return struct(label.alias("label"), value.alias("value"))


def _child_nodes(node: Column) -> Column:
    path = node["label"]["json_path"]
    value_type = node["label"]["value_kind"]
    value = node["value"]
    entries = map_entries(object_to_map(value))
    fields = transform(
        entries,
        lambda entry: _make_node(concat(path, lit("."), entry["key"]), entry["value"]),
    )
    elements = transform(
        value.cast("array<variant>"), lambda x: _make_node(concat(path, lit("[]")), x)
    )
    return (
        when(value_type == "object", fields)
        .when(value_type == "array", elements)
        .otherwise(array())
    )


def _collect_labels(nodes: Column, max_depth: Column) -> Column:
    """Collect the (path, type) labels of `nodes` and all their descendants, breadth-first."""

    def make_state(level: Column, labels: Column) -> Column:
        return struct(level.alias("level"), labels.alias("labels"))

    def visit_level(state: Column, _: Column) -> Column:
        level = state["level"]
        next_state = make_state(
            flatten(transform(level, _child_nodes)),
            concat(state["labels"], level["label"]),
        )
        return when(size(level) > 0, next_state).otherwise(state)

    empty_labels = array().cast("array<struct<json_path:string,value_kind:string>>")
    return aggregate(
        sequence(lit(1), max_depth), make_state(nodes, empty_labels), visit_level
    )["labels"]
