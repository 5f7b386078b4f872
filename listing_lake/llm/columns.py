"""Column expressions that several corpus operators share."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, translate


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select each document's `doc_id` and its `text`, cleaned with `sanitize_text`."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
