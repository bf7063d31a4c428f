"""Date and time helpers. Dates are UTC in any session time zone; invalid text parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# UTC offset of the local market, used by its news sites and channels to timestamp articles.
LOCAL_OFFSET_HOURS = 5
LOCAL_OFFSET = f"+{LOCAL_OFFSET_HOURS:02d}:00"

_YEAR = r"(?!0000)\d{4}"
_DAY = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DAY}T\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
_WEEKDAY = "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
_RFC822_TIMESTAMP_PATTERN = (
    rf"\A{_WEEKDAY}, \d\d [A-Z][a-z][a-z] {_YEAR} \d\d:\d\d:\d\d [+-]\d{{4}}\z"
)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    days = F.floor(seconds / SECONDS_PER_DAY)
    min_day, max_day = (
        F.unix_date(F.lit(day).cast("date")) for day in ("0001-01-01", "9999-12-31")
    )
    return F.when(
        days.between(min_day, max_day), F.date_from_unix_date(days.try_cast("int"))
    )


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    return F.regexp_extract(text, rf"\A{_DAY}", 0).try_cast("date")


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return month_key(date) * 100 + F.dayofmonth(date)


def month_key(date: Column | str) -> Column:
    """Convert a date to an integer yyyyMM key."""
    return F.year(date) * 100 + F.month(date)


def parse_published_timestamp(text: Column) -> Column:
    """Parse a news feed timestamp: ISO 8601 with an offset, RFC 822, or a date only."""
    without_weekday = F.substr(text, F.lit(6))
    return (
        F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
        .when(
            text.rlike(_RFC822_TIMESTAMP_PATTERN),
            F.try_to_timestamp(without_weekday, F.lit("dd MMM yyyy HH:mm:ss Z")),
        )
        .when(F.length(text) == 10, to_utc_midnight(parse_date_prefix(text)))
    )


def to_local_time(timestamp: Column) -> Column:
    """Convert a timestamp to local market time (TIMESTAMP_NTZ), truncated to seconds."""
    seconds = F.unix_seconds(timestamp) + LOCAL_OFFSET_HOURS * 3600
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))


def format_local_iso(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in local time, e.g. 2026-01-09T15:37:05+05:00."""
    local_time = F.translate(to_local_time(timestamp).cast("string"), " ", "T")
    return F.concat(local_time, F.lit(LOCAL_OFFSET))


def local_text_to_iso(text: Column, pattern: str) -> Column:
    """Parse a local time with a Spark datetime `pattern` and format it with `format_local_iso`."""
    with_offset = F.concat(text, F.lit(f" {LOCAL_OFFSET}"))
    return format_local_iso(F.try_to_timestamp(with_offset, F.lit(f"{pattern} XXX")))
