"""Run prefixes that prevent the ids of appended facts from colliding across runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    dayofmonth,
    hour,
    lit,
    lpad,
    minute,
    second,
    substring,
    when,
)

PREFIX_DIGITS = 11
MIN_PREFIXED_ID = 10**PREFIX_DIGITS
"""Ids prefixed by a run from 2010 onwards have at least twelve digits."""

_MAX_ID = 2**63 - 1


def run_prefix(run_ts: Column) -> Column:
    """Build the 11-digit run prefix: ``yyMMdd`` followed by the second of the day."""
    date_part = (
        F.year(run_ts) % 100 * 10_000 + F.month(run_ts) * 100 + dayofmonth(run_ts)
    )
    second_of_day = hour(run_ts) * 3600 + minute(run_ts) * 60 + second(run_ts)
    return lpad(
        (date_part.cast("bigint") * 100_000 + second_of_day).cast("string"),
        PREFIX_DIGITS,
        "0",
    )


def prefixed_id(prefix: Column, source_id: Column) -> Column:
    """Prepend the prefix to an id. Return null if the id is negative or the result overflows bigint."""
    return when(
        source_id >= 0, concat(prefix, source_id.cast("string")).try_cast("bigint")
    )


def is_unprefixable(prefix: Column, *source_ids: Column) -> Column:
    """Return whether :func:`prefixed_id` yields null for any of the non-null ids."""
    any_invalid = lit(False)
    for source_id in source_ids:
        any_invalid |= source_id.isNotNull() & prefixed_id(prefix, source_id).isNull()
    return any_invalid


def has_prefix_between(stored_id: Column, min_prefix: str, max_prefix: str) -> Column:
    """Build a predicate matching every id in the prefix range. Supports Parquet predicate pushdown."""
    predicate = lit(False)
    for digits in range(1, 20):
        lower_bound = int(min_prefix) * 10**digits
        upper_bound = (int(max_prefix) + 1) * 10**digits - 1
        if lower_bound <= _MAX_ID:
            predicate |= stored_id.between(lower_bound, min(upper_bound, _MAX_ID))
    return predicate


def extract_prefix(stored_id: Column) -> Column:
    """Return the first 11 digits of a prefixed id."""
    return substring(stored_id.cast("string"), 1, PREFIX_DIGITS)


def prefix_day(prefix: Column) -> Column:
    """Return the date encoded in a prefix (years 2000-2099), or null if it is invalid."""
    year, month, day = (substring(prefix, start, 2) for start in (1, 3, 5))
    return concat_ws("-", concat(lit("20"), year), month, day).try_cast("date")
