"""Text normalization for comparing names that shops spell differently."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lower, octet_length, reflect, trim, when


def fold(text: Column) -> Column:
    """Trim and lowercase `text`, and normalize it to Unicode NFC."""
    lowered = lower(trim(text))
    # Spark has no Unicode normalization function, but it ships with ICU. ASCII text is already in NFC.
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), lowered, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(lowered)


def folded_name(text: Column) -> Column:
    """Normalize `text` with `fold`, returning null if it is blank."""
    return when(~is_blank(text), fold(text))


def is_blank(text: Column) -> Column:
    """Return whether `text` is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")
