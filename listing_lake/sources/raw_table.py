"""Register the raw zone in the catalog and read listings from any table by name.

Spark's JSON tables accept lines with trailing text and top-level arrays as listings. The zone is therefore registered
as a date-partitioned table of text lines, and the raw table is a view that parses them strictly. Filters on
`processing_date` still prune partitions. The view has one column per inferred field and provides two guarantees:

- Report fields are always present under their own names, and are null where a value has the wrong type.
  If such values exist, an extra column, such as `laptop_ID_2`, holds the field's original values.
- Column names are unique ignoring case, so SQL needs no special setting. A field `company` becomes `company_2`.

Each column's comment records the exact name of its source field.
"""

import json
from collections.abc import Iterable
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructField, StructType

from listing_lake.functions import json_sql
from listing_lake.functions.listing import (
    ALL_FIELDS,
    FIELD_TYPES,
    PRICE_FIELD,
    REPORT_FIELDS,
)
from listing_lake.operators.json_schema import JsonSchema
from listing_lake.operators.parsing import listings_from_lines, listings_from_table
from listing_lake.sources import catalog, zones
from listing_lake.sources.catalog import PARTITION_COLUMN

_FIELD_COMMENT_PREFIX = "JSON field "


class RawColumn(NamedTuple):
    """Metadata for a source field's column or the partition column. Nested types report only their outer type name."""

    field_name: str
    column_name: str
    data_type: str
    is_partition: bool


def lines_table_name(name: str) -> str:
    """Return the name of the text lines table that backs the raw table `name`."""
    return f"{name[:-1]}_lines`" if name.endswith("`") else f"{name}_lines"


def register_raw_zone(
    spark: SparkSession, name: str, zone: str, schema: JsonSchema
) -> None:
    """Register the JSON Lines in `zone` as `name`. The date partition column shadows any field with the same name."""
    fields = [field for field in schema.fields if field.name != PARTITION_COLUMN]
    compatible_names = {
        field.name for field in fields if _can_skip_type_check(field, schema)
    }
    aliases = _disambiguate_names(
        (field.name for field in fields if field.name not in compatible_names),
        [*REPORT_FIELDS, PARTITION_COLUMN],
    )

    columns = [
        catalog.ViewColumn(
            aliases.get(field.name, field.name),
            f"CAST(field_{index} AS {_type_sql(field.dataType)})",
            _FIELD_COMMENT_PREFIX + json.dumps(field.name),
        )
        for index, field in enumerate(fields)
    ]
    columns += [
        catalog.ViewColumn(
            report_field, _checked_field_sql(report_field), "As the reports read it"
        )
        for report_field in REPORT_FIELDS
        if report_field not in compatible_names
    ]
    columns.append(
        catalog.ViewColumn(PARTITION_COLUMN, PARTITION_COLUMN, "The line's folder")
    )
    catalog.register_lines(spark, lines_table_name(name), zone)
    catalog.register_view(
        spark, name, columns, _parsed_objects_sql(lines_table_name(name), fields)
    )


def unregister_raw_zone(spark: SparkSession, name: str) -> None:
    catalog.unregister(spark, name)
    catalog.unregister(spark, lines_table_name(name))


def list_raw_columns(spark: SparkSession, name: str) -> list[RawColumn]:
    """Return the source field and partition columns of the raw table `name`, or an empty list if it does not exist."""
    partition_columns = catalog.describe_table(spark, lines_table_name(name)).get(
        "partition_columns", []
    )
    raw_columns = []
    for column in catalog.describe_table(spark, name).get("columns", []):
        type_name = column["type"]["name"].replace("map", "struct")
        if column["name"] in partition_columns:
            raw_columns.append(
                RawColumn(column["name"], column["name"], type_name, True)
            )
        elif (comment := column["comment"]).startswith(_FIELD_COMMENT_PREFIX):
            raw_columns.append(
                RawColumn(
                    json.loads(comment.removeprefix(_FIELD_COMMENT_PREFIX)),
                    column["name"],
                    type_name,
                    False,
                )
            )
    return raw_columns


def scan_listings(
    spark: SparkSession, name: str, fields: tuple[str, ...] = ALL_FIELDS
) -> DataFrame:
    """Read the table `name` as typed listings with at least `fields`, and with `price` resolved to a double.

    For a raw table, only those fields are parsed, using the library's types instead of the inferred ones.
    """
    if not (
        catalog.is_managed_view(spark, name)
        and (lines_metadata := catalog.describe_table(spark, lines_table_name(name)))
    ):
        return listings_from_table(spark.table(name))
    # Re-list the files in the registered partitions, since they may have been replaced after the last crawl.
    partitions = spark.sql(f"SHOW PARTITIONS {lines_table_name(name)}").collect()
    partition_dates = [
        date.fromisoformat(partition.rpartition("=")[2]) for (partition,) in partitions
    ]
    return listings_from_lines(
        zones.read_dates(spark, lines_metadata["location"], partition_dates), fields
    )


def _can_skip_type_check(field: StructField, schema: JsonSchema) -> bool:
    """Return whether `field` is a report field whose values can all be used with their inferred type."""
    if field.name == PRICE_FIELD:
        return isinstance(field.dataType, AtomicType)
    has_expected_type = (
        field.name in REPORT_FIELDS
        and field.dataType.simpleString() == FIELD_TYPES[field.name]
    )
    return has_expected_type and field.name not in schema.mixed


def _disambiguate_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a unique alias, adding the first available numeric suffix on a case-insensitive collision."""
    names = list(names)
    used_names = {name.lower() for name in reserved}
    input_names = {name.lower() for name in names}
    aliases = {}
    for name in names:
        candidates = (f"{name}_{suffix}" for suffix in count(2))
        is_available = name.lower() not in used_names
        aliases[name] = (
            name
            if is_available
            else next(
                alias
                for alias in candidates
                if alias.lower() not in used_names | input_names
            )
        )
        used_names.add(aliases[name].lower())
    return aliases


def _type_sql(data_type: DataType) -> str:
    """Render the type as DDL, applying `_disambiguate_names` at every level. Struct casts match fields by position."""
    match data_type:
        case ArrayType():
            return f"ARRAY<{_type_sql(data_type.elementType)}>"
        case StructType():
            aliases = _disambiguate_names(data_type.names)
            field_defs = (
                f"{catalog.quote_identifier(aliases[field.name])}: {_type_sql(field.dataType)}"
                for field in data_type
            )
            return f"STRUCT< {', '.join(field_defs)}>"
    return data_type.simpleString()


def _parsed_objects_sql(lines_table: str, fields: list[StructField]) -> str:
    """Build a FROM clause exposing single-object lines as `json_text` and their `fields` as `field_0` and so on."""
    objects_sql = f"{lines_table} LATERAL VIEW explode({json_sql.valid_object_array_sql('line_text')}) AS json_text"
    if not fields:
        return objects_sql
    parsed_sql = json_sql.from_json_sql(
        "'[' || json_text || ']'", ArrayType(StructType(fields)).json()
    )
    return f"{objects_sql} LATERAL VIEW OUTER inline({parsed_sql}) AS {', '.join(f'field_{n}' for n in range(len(fields)))}"


def _checked_field_sql(name: str) -> str:
    value_sql = f"{json_sql.from_json_sql('json_text', f'{name} VARIANT')}.{name}"
    is_scalar = "try_cast(value AS ARRAY<VARIANT>) IS NULL AND try_cast(value AS MAP<STRING, VARIANT>) IS NULL"
    has_expected_type = (
        "true"
        if name == PRICE_FIELD
        else f"schema_of_variant(value) = '{FIELD_TYPES[name].upper()}'"
    )
    cast_sql = f"if({is_scalar} AND {has_expected_type}, try_cast(value AS {FIELD_TYPES[name]}), NULL)"
    return f"transform(array({value_sql}), value -> {cast_sql})[0]"
