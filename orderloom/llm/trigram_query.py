"""Convert a regular expression to a Boolean query over trigrams.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). It is
conservative: unsupported constructs add no constraints, so a text that matches the expression
always satisfies the query. Trigrams are lower-cased ASCII.
"""

import operator
import re
import warnings
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit

_MAX_CHAR_CLASS_SIZE = 8
"""A wider character class gives so many trigrams that nearly every text has one of them."""
_MAX_STRINGS = 64
_MAX_UNROLLED = 3

# Constructs that Spark's regex engine interprets differently from Python's: nested character classes,
# the vertical whitespace class, and flags for Unicode case folding or free-spacing mode.
_UNSUPPORTED_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-zA-Z-]*[uUx]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
ANY_TEXT = AllOf(frozenset())

StringSet = frozenset[str]
_EMPTY_STRING_SET: StringSet = frozenset([""])


def _all_of(parts) -> Query:
    constraints = frozenset(parts) - {ANY_TEXT}
    return next(iter(constraints)) if len(constraints) == 1 else AllOf(constraints)


def _any_of(parts) -> Query:
    alternatives = frozenset(parts)
    if ANY_TEXT in alternatives:
        return ANY_TEXT
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _as_query(known: StringSet | Query) -> Query:
    if not isinstance(known, frozenset):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _expand_character_class(items) -> StringSet | Query:
    code_points: list[int] = []
    for opcode, value in items:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] < 128:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return ANY_TEXT
    characters = frozenset(chr(code_point).lower() for code_point in code_points)
    return (
        characters
        if max(code_points) < 128 and len(characters) <= _MAX_CHAR_CLASS_SIZE
        else ANY_TEXT
    )


def _concatenate(pieces: list[StringSet | Query]) -> StringSet | Query:
    """Concatenate adjacent string sets by Cartesian product while the result fits in ``_MAX_STRINGS``."""
    constraints, prefixes = [], _EMPTY_STRING_SET
    for piece in pieces:
        if not isinstance(piece, frozenset):
            constraints += [_as_query(prefixes), piece]
            prefixes = _EMPTY_STRING_SET
        elif len(prefixes) * len(piece) > _MAX_STRINGS:
            constraints.append(_as_query(prefixes))
            prefixes = piece
        else:
            prefixes = frozenset(
                prefix + suffix for prefix in prefixes for suffix in piece
            )
    return _all_of([*constraints, _as_query(prefixes)]) if constraints else prefixes


def _pieces(opcode, value) -> list[StringSet | Query]:
    """Convert a regex node to a sequence of pieces, each an exact set of matching strings or a query."""
    if opcode is syntax.LITERAL:
        return [_expand_character_class([(opcode, value)])]
    if opcode is syntax.IN:
        return [_expand_character_class(value)]
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return []
    if opcode is syntax.SUBPATTERN:
        return [piece for node in value[-1] for piece in _pieces(*node)]
    if opcode is syntax.BRANCH:
        branches = [_analyse(branch) for branch in value[1]]
        if all(isinstance(branch, frozenset) for branch in branches):
            return [frozenset().union(*branches)]
        return [_any_of(map(_as_query, branches))]
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyse(value[2])
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body, frozenset):
            return [body | _EMPTY_STRING_SET]
        unroll_count = min(min_repeats, _MAX_UNROLLED)
        return [body] * unroll_count + [ANY_TEXT] * (max_repeats > unroll_count)
    return [ANY_TEXT]


def _analyse(nodes) -> StringSet | Query:
    return _concatenate([piece for node in nodes for piece in _pieces(*node)])


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``ANY_TEXT`` if no trigram is required."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return ANY_TEXT
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return _as_query(_analyse(syntax.parse(pattern)))
    except re.error:
        return ANY_TEXT


def trigrams_of(query: Query) -> frozenset[str]:
    if isinstance(query, str):
        return frozenset([query])
    return frozenset().union(*map(trigrams_of, query.parts))


def is_satisfied(query: Query, trigrams: Column) -> Column:
    """Return a Boolean column indicating whether an array of trigrams satisfies the query."""
    if isinstance(query, str):
        return array_contains(trigrams, query)
    sorted_parts = sorted(query.parts, key=lambda part: sorted(trigrams_of(part)))
    conditions = [is_satisfied(part, trigrams) for part in sorted_parts]
    if isinstance(query, AllOf):
        return reduce(operator.and_, conditions, lit(True))
    return reduce(operator.or_, conditions)
