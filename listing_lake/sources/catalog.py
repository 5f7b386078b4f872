"""Register folders as external tables and define views over them."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listing_lake.functions.json_sql import sql_string_literal
from listing_lake.lake import Lake
from listing_lake.session import temporary_settings
from listing_lake.sources import files
from listing_lake.sources.literals import create_local_df

PARTITION_COLUMN = "processing_date"

_DEFINITION_PROPERTY = "listing_lake.definition"


class ViewColumn(NamedTuple):
    name: str
    expression: str
    comment: str


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified_name(database: str, table: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    location_sql = _location_clause(spark, location) if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_sql}"
    )


def qualify_lake_table(spark: SparkSession, lake: Lake, table: str) -> str:
    """Return the qualified name of `table` in the lake's database, creating the database if needed."""
    ensure_database(spark, lake.database, lake.state("catalog"))
    return qualified_name(lake.database, table)


def register_parquet(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: str | StructType,
    partitioned: bool = False,
) -> None:
    """Register `folder` as the Parquet table `name`, optionally partitioned by processing date."""
    columns = schema if isinstance(schema, str) else schema.toDDL()
    _register_table(spark, name, folder, columns, "parquet", {}, partitioned)


def register_lines(spark: SparkSession, name: str, zone: str) -> None:
    """Register the date-partitioned text files in `zone` as the table `name`, with one row per line."""
    columns = f"line_text string, {PARTITION_COLUMN} date"
    _register_table(
        spark, name, zone, columns, "text", {"lineSep": "\n"}, partitioned=True
    )


def register_view(
    spark: SparkSession, name: str, columns: Sequence[ViewColumn], source: str
) -> None:
    """Create the view `name` selecting `columns` from `source`, replacing a managed view without dropping it first."""
    if not is_managed_view(spark, name):
        unregister(spark, name)
    column_defs = ", ".join(
        f"{quote_identifier(column.name)} COMMENT {sql_string_literal(column.comment)}"
        for column in columns
    )
    select_list = ", ".join(
        f"{column.expression} AS column_{index}" for index, column in enumerate(columns)
    )
    properties = f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = 'view')"
    _execute_ddl(
        spark,
        f"CREATE OR REPLACE VIEW {name} ({column_defs}) {properties} AS SELECT {select_list} FROM {source}",
    )


def is_managed_view(spark: SparkSession, name: str) -> bool:
    return (
        describe_table(spark, name)
        .get("table_properties", {})
        .get(_DEFINITION_PROPERTY)
        == "view"
    )


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table or a view created by `register_view`. Data files are left untouched."""
    if not (metadata := describe_table(spark, name)):
        return
    if metadata["type"] == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    elif is_managed_view(spark, name):
        spark.sql(f"DROP VIEW {name}")
    else:
        raise ValueError(
            f"{name} is not an external table, and replacing it would lose what it holds."
        )


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return the catalog metadata for the table `name`, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def list_columns(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per column of the table `name`, if it exists. Nested types report only their outer type name."""
    metadata = describe_table(spark, name)
    columns = [
        (
            column["name"],
            position,
            column["type"]["name"],
            column["name"] in metadata.get("partition_columns", []),
        )
        for position, column in enumerate(metadata.get("columns", []), start=1)
    ]
    return create_local_df(
        spark,
        columns,
        "column_name string, column_no int, data_type string, is_partition boolean",
    )


def _register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    columns: str,
    file_format: str,
    options: Mapping[str, str],
    partitioned: bool,
) -> None:
    """Create or replace the table. If its definition is unchanged, only refresh it so it stays available."""
    statement = f"CREATE TABLE {name} ({columns}) USING {file_format} {_location_clause(spark, folder)}"
    if options:
        statement += f" OPTIONS ({', '.join(f'{key} {sql_string_literal(value)}' for key, value in options.items())})"
    if partitioned:
        statement += f" PARTITIONED BY ({PARTITION_COLUMN})"
    digest = hashlib.sha256(statement.encode()).hexdigest()

    if (
        describe_table(spark, name)
        .get("table_properties", {})
        .get(_DEFINITION_PROPERTY)
        == digest
    ):
        spark.catalog.refreshTable(name)
    else:
        unregister(spark, name)
        _execute_ddl(
            spark, f"{statement} TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{digest}')"
        )
    if partitioned:
        spark.catalog.recoverPartitions(name)


def _execute_ddl(spark: SparkSession, statement: str) -> None:
    # Disable variable substitution because column names come from the data and may contain `${...}`.
    with temporary_settings(spark, {"spark.sql.variable.substitute": "false"}):
        spark.sql(statement)


def _location_clause(spark: SparkSession, folder: str) -> str:
    # Use an absolute path because the catalog resolves relative paths against the warehouse directory.
    return f"LOCATION {sql_string_literal(files.absolute(spark, folder))}"
