"""Infer one table schema for all raw lines without collecting all their field names to the driver.

Lines are reduced to distinct pairs of `path` and value type (`kind`). A path is the list of field names
leading to a value, with null denoting an array element.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, schema_of_variant, size
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from listing_lake.operators.parsing import parse_object_lines
from listing_lake.session import add_library_to_worker_path

log = logging.getLogger(__name__)

PATH_TYPES_SCHEMA = "processing_date date, path array<string>, kind string"

# A column's nested levels are declared explicitly while they stay within these limits. Containers at the last
# declared level become maps and arrays of variants, which preserve each value and its type. This handles objects
# with dynamic keys and prevents one pathological listing from breaking the catalog.
MAX_DECLARED_PATHS = 1000
MAX_DECLARED_DEPTH = 32

# The maximum number of paths a catalog can be expected to support for one table.
MAX_TABLE_PATHS = 100_000

# Tokens of a variant schema string: a quoted or unquoted field name, a type that may open a container, or a closing `>`.
_TYPE_TOKEN_PATTERN = re.compile(r"(?:`((?:[^`]|``)*)`|(\w+)): |([A-Z]+)(<?)|>")
_PRIMITIVE_TYPES = {
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
}


@dataclass
class _SchemaNode:
    kinds: set[str] = field(default_factory=set)
    is_open: bool = False
    inner: defaultdict = field(default_factory=lambda: defaultdict(_SchemaNode))

    def data_type(self) -> DataType:
        match sorted(self.kinds - {"VOID"}):
            case ["OBJECT"]:
                return (
                    MapType(StringType(), VariantType())
                    if self.is_open
                    else self.fields()
                )
            case ["ARRAY"]:
                return ArrayType(
                    VariantType() if self.is_open else self.inner[None].data_type()
                )
            case [kind] | ["BIGINT", "DOUBLE" as kind] if kind in _PRIMITIVE_TYPES:
                return _PRIMITIVE_TYPES[kind]
        return StringType()

    def fields(self) -> StructType:
        return StructType(
            [
                StructField(name, self.inner[name].data_type())
                for name in sorted(self.inner)
            ]
        )


@dataclass(frozen=True)
class JsonSchema:
    """An inferred schema: top-level `fields` sorted by name, and the names of those widened to string for `mixed` types."""

    fields: StructType
    mixed: frozenset[str]


def infer_path_types(lines: DataFrame) -> DataFrame:
    """Return `PATH_TYPES_SCHEMA` rows for lines that are one JSON object, deduplicating schemas before traversal.

    Evaluate the result in a case-sensitive session. Otherwise Spark treats array elements whose field names differ
    only in case as the same type.
    """

    def extract_path_types(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = zip(*batch.to_pydict().values())
            dates, paths, types = zip(
                *{
                    (date, *path_type)
                    for date, schema in schemas
                    for path_type in _walk_type(schema)
                }
            )
            paths = pa.array(paths, pa.list_(pa.string()))
            yield pa.record_batch(
                {"processing_date": dates, "path": paths, "kind": types}
            )

    add_library_to_worker_path(lines.sparkSession)
    schemas = parse_object_lines(lines).select(
        "processing_date", schema_of_variant(col("document")).alias("shape")
    )
    return schemas.distinct().mapInArrow(extract_path_types, PATH_TYPES_SCHEMA)


def merge_schema(path_types: DataFrame) -> JsonSchema:
    """Merge the output of `infer_path_types` into a schema that fits every value, regardless of row order.

    Integers mixed with other numbers widen to double. Any other type conflict, or an all-null field, becomes a string.
    """
    paths = path_types.filter(size("path") > 0).select("path", "kind").distinct()
    paths = paths.withColumns({"column": col("path")[0], "level": size("path")})
    depth_window = Window.partitionBy("column").orderBy("level")
    within_limits = (F.sum("count").over(depth_window) <= MAX_DECLARED_PATHS) & (
        col("level") <= MAX_DECLARED_DEPTH
    )
    levels = paths.groupBy("column", "level").count().withColumn("fits", within_limits)
    levels = levels.withColumn(
        "is_open", ~lead("fits", default=True).over(depth_window)
    ).filter("fits")

    declared_paths = (
        paths.join(levels, ["column", "level"])
        .select("path", "kind", "is_open")
        .take(MAX_TABLE_PATHS + 1)
    )
    if len(declared_paths) > MAX_TABLE_PATHS:
        raise ValueError(
            f"The lines have over {MAX_TABLE_PATHS:,} fields, which is too many for a table."
        )
    root = _SchemaNode()
    for path, kind, is_open in declared_paths:
        node = root
        for name in path:
            node = node.inner[name]
        node.kinds.add(kind)
        node.is_open = is_open
    if open_columns := sorted(
        {path[0] for path, _, is_open in declared_paths if is_open}
    ):
        log.warning(
            "Too wide or deep to declare in full, so held as variants further in: %s",
            ", ".join(open_columns),
        )

    fields = root.fields()
    string_columns = (
        column.name for column in fields if column.dataType == StringType()
    )
    return JsonSchema(
        fields,
        frozenset(
            name
            for name in string_columns
            if root.inner[name].kinds - {"STRING", "VOID"}
        ),
    )


def _walk_type(variant_type: str) -> Iterator[tuple[tuple[str | None, ...], str]]:
    """Yield the path and type of each value, including the root, down to one level past `MAX_DECLARED_DEPTH`."""
    path: list[str | None] = []
    for token in _TYPE_TOKEN_PATTERN.finditer(variant_type):
        quoted_name, unquoted_name, kind, open_bracket = token.groups()
        if kind:
            if len(path) <= MAX_DECLARED_DEPTH + 1:
                yield tuple(path), "DOUBLE" if kind == "DECIMAL" else kind
            path += [None] * len(open_bracket)
        elif token[0] == ">":
            path.pop()
        else:
            path[-1] = unquoted_name or quoted_name.replace("``", "`")
