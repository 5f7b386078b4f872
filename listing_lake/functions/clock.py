"""Timestamp, date and interval helpers that use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

DAY_SECONDS = 24 * 60 * 60

_ISO_WITH_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def now() -> Column:
    """Return the current timestamp as a literal, so all writes in a batch use the same value."""
    return lit(datetime.now(UTC))


def format_stamp(instant: Column) -> Column:
    """`instant` written like 2024-01-02T00:00:00.500000+00:00. A zero fraction is left out."""
    formatted = date_format(
        _to_utc_timestamp_ntz(instant), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    )
    return replace(formatted, lit(".000000"))


def parse_stamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset; return null for any other input."""
    return when(text.rlike(_ISO_WITH_OFFSET), text.try_cast("timestamp"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date; return null if invalid or before year 1."""
    return when(
        text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), substring(text, 1, 10).try_cast("date")
    )


def utc_date(instant: Column) -> Column:
    return _to_utc_timestamp_ntz(instant).cast("date")


def utc_midnight(day: date) -> Column:
    """Return the start of `day` in UTC as a literal, which allows predicate pushdown to the file scan."""
    return timestamp_seconds(lit(int(datetime.combine(day, time.min, UTC).timestamp())))


def floor_to_interval(instant: Column, seconds: int) -> Column:
    """Round `instant` down to a multiple of `seconds` since the epoch."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(seconds * 1_000_000)))
