"""Parse numeric values from a listing's free-text hardware fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

_MEMORY_PATTERN = r"(?i)^ *(\d{1,9}) *(GB|MB)? *\z"
_WEIGHT_PATTERN = r"(?i)^ *(\d{1,3}(?:[.,]\d+)?) *(?:kg)? *\z"
_CLOCK_RATE_PATTERN = r"(?i)(\d{1,2}(?:\.\d+)?) *GHz"
_DRIVE_SIZE_PATTERN = r"(?i)\d{1,6}(?:\.\d+)? *[GT]B"


def _extract_number(text: Column, pattern: str) -> Column:
    """Return the first capture group of `pattern` as a double, or null if there is no match."""
    digits = get(regexp_extract_all(text, lit(pattern)), 0)
    return replace(digits, lit(","), lit(".")).cast("double")


def ram_gb(ram: Column) -> Column:
    """Parse RAM size in GB, e.g. 8.0 for `8GB`, `8 gb`, `8` or `8192MB`; return null if unparseable."""
    return _extract_number(ram, _MEMORY_PATTERN) / when(
        ram.rlike("(?i)MB"), 1024
    ).otherwise(1)


def weight_kg(weight: Column) -> Column:
    """Parse weight in kg, e.g. 1.37 for `1.37kg` or `1,37 kg`; return null if unparseable."""
    return _extract_number(weight, _WEIGHT_PATTERN)


def cpu_ghz(cpu: Column) -> Column:
    """Extract the clock rate in GHz from a CPU name; return null if absent."""
    return _extract_number(cpu, _CLOCK_RATE_PATTERN)


def storage_gb(drive: Column) -> Column:
    """The total size of all drives, so 1512.0 for `512GB SSD + 1TB HDD`; null if no size is given."""

    def add_size(acc: Column, size: Column) -> Column:
        number = left(size, length(size) - 2).cast("double")
        is_terabytes = size.contains("T") | size.contains("t")
        return coalesce(acc, lit(0.0)) + number * when(is_terabytes, 1000).otherwise(1)

    return aggregate(
        regexp_extract_all(drive, lit(_DRIVE_SIZE_PATTERN), 0),
        lit(None).cast("double"),
        add_size,
    )
