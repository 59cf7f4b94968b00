"""Enforce declared column types and lengths. Values never silently truncate or overflow."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    isnan,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType

from orderloom import feed
from orderloom.model import Field

VIOLATIONS = "breaches"
_VIOLATIONS_TYPE = "array<struct<column_name:string,problem:string,found:bigint>>"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


class _LimitCheck(NamedTuple):
    """A column's length or range check, with SQL for the measured value and the violation predicate."""

    column: str
    problem: str
    found: str
    exceeded: str


def _build_limit_checks(fields: Iterable[Field]) -> Iterator[_LimitCheck]:
    for field in fields:
        name = field.name
        if field.max_length:
            yield _LimitCheck(
                name,
                "too_long",
                f"length(`{name}`)",
                f"length(`{name}`) > {field.max_length}",
            )
        elif field.type == "int":
            predicate = f"(`{name}` < {_INT_MIN} OR `{name}` > {_INT_MAX})"
            yield _LimitCheck(name, "out_of_range", f"`{name}`", predicate)


def get_fields_to_conform(df: DataFrame, fields: Iterable[Field]) -> list[Field]:
    """Return the fields that need a cast or a check; the schema of ``df`` already guarantees the rest."""
    actual_types = dict(df.dtypes)
    return [
        field
        for field in fields
        if field.max_length or actual_types[field.name] != field.type
    ]


def exceeds_limits(fields: Iterable[Field]) -> Column:
    """Build a predicate that is true if any value in the row exceeds its limit. Nulls are always valid."""
    any_exceeded = (
        " OR ".join(check.exceeded for check in _build_limit_checks(fields)) or "false"
    )
    return F.expr(f"coalesce({any_exceeded}, false)")


def refused_rows(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the full rows that exceed a limit, with a ``breaches`` array of (column_name, problem, found) structs."""
    fields = get_fields_to_conform(df, fields)
    violations_sql = ", ".join(
        f"if({check.exceeded}, struct('{check.column}', '{check.problem}', 0L + {check.found}), NULL)"
        for check in _build_limit_checks(fields)
    )
    violations = array_compact(
        F.expr(f"array({violations_sql})").cast(_VIOLATIONS_TYPE)
    )
    return df.filter(exceeds_limits(fields)).withColumn(VIOLATIONS, violations)


def filter_conforming_rows(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the rows within all limits, cast to the declared types."""
    fields = get_fields_to_conform(df, fields)
    casts = {
        field.name: F.expr(f"try_cast(`{field.name}` AS {field.type})")
        for field in fields
    }
    return df.filter(~exceeds_limits(fields)).withColumns(casts)


def conform(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast all rows to the declared types, failing the job if a value exceeds its limit."""
    fields = get_fields_to_conform(df, fields)
    cast_exprs = {
        field.name: f"cast(`{field.name}` AS {field.type})" for field in fields
    }
    for column, violation_type, _, predicate in _build_limit_checks(fields):
        cast_exprs[column] = (
            f"if({predicate}, raise_error('{column}: {violation_type}'), {cast_exprs[column]})"
        )
    return df.withColumns({name: F.expr(expr) for name, expr in cast_exprs.items()})


def with_feed_types(df: DataFrame) -> DataFrame:
    """Cast the feed's non-date columns to their standard types. An invalid or lossy cast fails the job."""
    casts = {}
    for field in df.schema:
        target_type = feed.COLUMN_TYPES.get(field.name, field.dataType)
        if target_type != field.dataType and field.name not in feed.DATE_COLUMNS:
            value = col(field.name)
            if isinstance(field.dataType, FractionalType) and isinstance(
                target_type, IntegralType
            ):
                value = when(~isnan(value), value)
                cast_value = when(
                    value.try_cast(target_type) == value, value.try_cast(target_type)
                )
            else:
                cast_value = value.try_cast(target_type)
            error_message = concat(
                lit(f"{field.name} is not a {target_type.simpleString()}: "),
                value.cast("string"),
            )
            casts[field.name] = when(
                value.isNotNull(), coalesce(cast_value, raise_error(error_message))
            )
    return df.withColumns(casts) if casts else df
