"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert NTZ values through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These functions do not.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    regexp_like,
    replace,
    rpad,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000

# Expected format of the feed's publication timestamps, such as 2025-01-31T23:59:59Z.
PUBLISHED_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def matches_published_format(text: Column | str) -> Column:
    """Check whether text matches the publication timestamp format, without validating its value."""
    return regexp_like(text, lit(PUBLISHED_PATTERN))


def parse_published(text: Column | str) -> Column:
    """Parse a publication timestamp; null for other formats, invalid values and year 0000."""
    matches_format = regexp_like(text, lit("(?!0000)" + PUBLISHED_PATTERN))
    return when(matches_format, substring(text, 1, 19)).try_cast("timestamp_ntz")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, omitted for whole seconds."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {duration_micros(duration)} MICROSECONDS")


def epoch_micros(timestamp: Column) -> Column:
    """Convert to epoch microseconds, which support Parquet data skipping, unlike TIMESTAMP_NTZ."""
    return ((timestamp - _epoch()).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "long"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to TIMESTAMP_NTZ; the inverse of ``epoch_micros``."""
    return _epoch() + micros * interval(timedelta(microseconds=1))


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Count the complete periods since the epoch, with ``duration`` truncated to whole seconds."""
    seconds = (timestamp - _epoch()).cast("decimal(18,6)")
    return floor(seconds / int(duration.total_seconds())).cast("long")


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the zone-aware timestamp that Spark's time windows expect."""
    return timestamp_micros(epoch_micros(timestamp))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return from_epoch_micros(unix_micros(instant))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")
