"""Column expressions shared by the pure Spark SQL operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    from_json,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches tokens delimited by ASCII whitespace."""

ALNUM_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Matches runs of ASCII letters, digits and non-ASCII characters. Expects lowercased text."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimiser may otherwise inline a column into the lambda of an array function, where it
    would be re-evaluated for every element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that the optimiser evaluates once through constant folding."""
    return from_json(lit(json.dumps(value)), data_type)


def unpack_struct(struct_col: Column) -> Column:
    """Expand a struct into columns so that downstream filters do not re-evaluate it."""
    return inline(F.array(struct_col))


def indices(count: Column) -> Column:
    """Return the array 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(indices(ceil(log2(size(array))).cast("int")), array, scan_step)

    return let(values, scan)


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)
