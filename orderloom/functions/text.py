"""Whitespace stripping and title-casing that match Python's string methods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    transform,
    trim,
    when,
)

MISSING_LABEL = "Nan"
"""Placeholder for null labels. Treated as a regular dimension member."""

_MAX_WHITE_SPACE_CODE_POINT = 0x3000
_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITE_SPACE_CODE_POINT + 1)))
)

# Java matches an explicit Latin-1 character class with one table lookup, several times faster than
# a Unicode property, so the patterns try these letters first.
_LATIN_LETTERS = "".join(c for c in map(chr, range(256)) if c.islower() or c.isupper())
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_PLAIN_WORDS = rf"^[{_LATIN_LETTERS} ]*+\z"
_WORDS_AND_BREAK = rf"(?s)(?:[{_LATIN_LETTERS} ]++|[{_CASED}])*+.?"


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise each word, treating any uncased character as a word boundary: ``Men'S E-Bike``.

    ``initcap`` only treats spaces as boundaries, so the text is first split after all other boundaries.
    """
    segments = regexp_extract_all(text, lit(_WORDS_AND_BREAK), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def tidy_label(label: Column, missing: str = MISSING_LABEL) -> Column:
    """Normalise a label for the warehouse: strip it, title-case it and replace null with ``missing``."""
    text = label.cast("string")
    return (
        when(text.isNull(), missing)
        .when(text.rlike(_PLAIN_WORDS), initcap(trim(text)))
        .otherwise(title_case(strip_white_space(text)))
    )


def normalize_for_matching(text: Column) -> Column:
    """Strip and lowercase text for comparisons that ignore case and surrounding whitespace."""
    return lower(strip_white_space(text))
