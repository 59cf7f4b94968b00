"""Arithmetic on amounts that may be zero, null or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

SKETCH_BITS = 14
"""HyperLogLog sketches of 2**14 buckets have a standard error of 0.8%."""


def nan_to_null(amount: Column) -> Column:
    return nanvl(amount, lit(None).cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 whenever the denominator is zero and null if the result is otherwise undefined."""
    return when(denominator == 0, 0.0).otherwise(nan_to_null(numerator / denominator))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents so that sums are exact and order-independent."""
    return F.round(amount * 100).cast("bigint")


def as_flag(number: Column, missing: bool | None = None) -> Column:
    """Cast a number to boolean: false for 0, true for non-zero and ``missing`` for null."""
    return coalesce(number.cast("boolean"), lit(missing))
