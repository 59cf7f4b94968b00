"""Interpretable quality rules over text statistics, in pure Spark SQL and without a shuffle.

Two fixed rules reject texts that are too short or too repetitive. Further rules are learned from
labelled documents as a decision list.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderloom.llm.decision_list import DecisionList, learn_decision_list
from orderloom.llm.documents import sample_labelled_texts, text_or_empty
from orderloom.llm.expressions import (
    WHITESPACE_TOKEN_PATTERN,
    indices,
    let,
    total,
    unpack_struct,
    extract_words,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_LABELLED_ROWS = 20_000
MIN_PRECISION = 0.75


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(array_join(extract_words(text, f"{character_class}+"), ""))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _may_have_repeated_window(words: Column) -> Column:
    """Cheap prefilter that rules out most texts. Hashes 2-, 4- and 8-grams, each from its two halves."""

    def merge_adjacent_ngrams(length: int, ngrams: Column) -> Column:
        shifted = F.slice(ngrams, length + 1, size(ngrams))
        return zip_with(ngrams, shifted, lambda left, right: xxhash64(left, right))

    ngrams = words
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        ngrams = let(ngrams, partial(merge_adjacent_ngrams, 1 << level))
    return let(ngrams, _count_duplicates) > 0


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once."""

    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
            )
        )

    windows = transform(
        indices(size(words) - (REPEAT_WINDOW - 1)),
        lambda start: struct(window_at(start).alias("window"), start.alias("start")),
    )
    count = let(let(sort_array(windows), find_repeated_starts), count_covered_words)
    return when(_may_have_repeated_window(words), count).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for an empty text. Characters are counted as code points."""

    def compute_counts(words: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
        )
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": _count_characters(text, "[A-Z]"),
            "n_digits": _count_characters(text, "[0-9]"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text, WHITESPACE_TOKEN_PATTERN), compute_counts)


def _rule_features() -> dict[str, Column]:
    """Return the features for learned rules, derived from the columns of :func:`text_statistics`."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "word_count": col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
    }


def _fails_fixed_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    min_precision: float = MIN_PRECISION,
) -> DecisionList:
    """Learn rules that identify the documents labelled 0 among those that pass the fixed rules.

    The rules are fitted on the statistics of at most ``max_labelled_rows`` documents. Null and
    conflicting labels are ignored. The decision list is empty unless both classes are present.
    """
    features = _rule_features()
    training_df = (
        sample_labelled_texts(docs, labels, label, max_labelled_rows)
        .select(
            xxhash64("text").alias("turn"),
            "label",
            unpack_struct(text_statistics(col("text"))),
        )
        .filter(~_fails_fixed_rules())
        .select("turn", "label", *features.values())
    )
    # Deduplicate to prevent leakage: a rule could be grown on one copy and validated on another.
    matrix = np.array([row[1:] for row in sorted(set(training_df.collect()))]).reshape(
        -1, len(features) + 1
    )
    return learn_decision_list(
        dict(zip(features, matrix.T[1:])), matrix[:, 0] == 0, min_precision
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the :func:`text_statistics` columns, ``base_failed``, ``kept`` and ``rule``.

    ``base_failed`` is true if a fixed rule rejects the text, which includes all null or empty texts.
    ``rule`` is the first learned rule that matches. ``kept`` is true if no rule rejects the document.
    """
    stats_df = docs.select("doc_id", unpack_struct(text_statistics(text_or_empty())))
    evaluated_df = stats_df.withColumns(_rule_features()).select(
        *stats_df.columns,
        _fails_fixed_rules().alias("base_failed"),
        rules.first_match().alias("rule"),
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())
