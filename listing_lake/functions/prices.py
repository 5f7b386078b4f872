"""Parse prices, which shops send as integers, decimals or strings."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Stricter than Spark's cast, which also accepts `NaN`, `12d` and hexadecimal numbers.
_DECIMAL_NUMBER = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_price(value: Column) -> Column:
    """Parse a number or numeric string as a finite double, or null if invalid. Zero and negative prices are valid."""
    text = value.cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def register_parse_price(spark: SparkSession) -> None:
    """Register `parse_price` as a temporary SQL function in this session."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION parse_price(text STRING) RETURNS DOUBLE
        RETURN CASE
            WHEN text RLIKE r'{_DECIMAL_NUMBER}' AND abs(try_cast(text AS DOUBLE)) < double('Infinity')
            THEN try_cast(text AS DOUBLE)
        END
    """)
