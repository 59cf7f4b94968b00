"""Timezone-naive date and timestamp expressions. Results do not depend on the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    lpad,
    make_dt_interval,
    month,
    raise_error,
    regexp_replace,
    substring,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Supported formats: M/d/yyyy H:mm, yyyy-MM-dd and yyyy-MM-dd HH:mm:ss.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIMESTAMP_PATTERN = rf"^(?:\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d|{_YEAR_PATTERN}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?)\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string, returning null for unsupported formats and invalid dates."""
    year_first = regexp_replace(text, r"^(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return when(text.rlike(_TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz"))


def is_unparseable_timestamp(text: Column) -> Column:
    """Return whether ``text`` is non-null but cannot be parsed by :func:`parse_timestamp`."""
    return text.isNotNull() & parse_timestamp(text).isNull()


def parse_timestamp_strict(text: Column) -> Column:
    """Parse like :func:`parse_timestamp`, but fail the job on unparseable values. Nulls pass through."""
    parse_error = raise_error(format_string("unreadable date: '%s'", text))
    return when(text.isNotNull(), coalesce(parse_timestamp(text), parse_error))


def normalize_timestamp_text(text: Column, patterns: Sequence[str]) -> Column:
    """Convert text matching any of the given Spark datetime patterns to a supported format."""
    # Parse as UTC and add the seconds to the epoch to avoid depending on the session time zone.
    utc_text = concat(text, lit(" Z"))
    utc_ts = coalesce(
        *(try_to_timestamp(utc_text, lit(f"{pattern} X")) for pattern in patterns)
    )
    naive_ts = timestamp_literal(date(1970, 1, 1)) + make_dt_interval(
        secs=unix_seconds(utc_ts)
    )
    return coalesce(naive_ts.cast("string"), text)


def timestamp_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal with the same wall-clock time."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def month_index(timestamp: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return coalesce(
        substring(timestamp.cast("date").cast("string"), 1, 7), lit("unknown")
    )
