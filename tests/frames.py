"""Test helpers for building small DataFrames and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(data, ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in data
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_dataframe(spark, data, ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(data, ddl))


def rows(result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples, with timezone-aware timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    def serialize(value):
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    rounded_floats = [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
    return [
        "" if isinstance(value, float) else serialize(value) for value in row
    ], rounded_floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance, since summation order affects rounding.
    """
    actual = sorted(rows(actual), key=_sort_key)
    expected = sorted(rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def read_data_files(directory) -> dict[str, bytes]:
    """Return the contents of every file under `directory` that Spark would read, keyed by relative path."""
    root = Path(directory)
    paths = [path.relative_to(root) for path in root.rglob("*") if path.is_file()]
    visible_paths = [
        path
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    ]
    return {str(path): (root / path).read_bytes() for path in visible_paths}
