"""Licence notice detection using a positional index of rare words, in pure Spark SQL.

Each template is indexed by the two words of one key phrase that have the highest inverse document
frequency (IDF) in the corpus. Occurrences of those words in a text are looked up, and each posting
votes for a start position of its template. Where both postings of a template agree on a position,
all its key phrases are verified. Indexed words are mandatory, so the lookup has no false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    exists,
    explode,
    flatten,
    forall,
    get,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from orderloom.llm.documents import text_or_empty
from orderloom.llm.expressions import (
    ALNUM_TOKEN_PATTERN,
    nested_literal,
    indices,
    let,
    lower_ascii,
    total,
    unpack_struct,
    extract_words,
)
from orderloom.llm.license_templates import TEMPLATES, Template

MIN_COVERAGE = 0.6
MAX_DRIFT = 3

_POSTINGS_DDL = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATE_LAYOUTS_DDL = """array<struct<
    label: string,
    indexed_offset: int,
    words: array<struct<word: string, offset: int, weight: double>>,
    key_phrases: array<struct<words: array<string>, offset: int, drift: int>>
>>"""


def _document_words() -> Column:
    return extract_words(lower_ascii(text_or_empty()), ALNUM_TOKEN_PATTERN)


def inverse_document_frequencies(
    docs: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched_words = array_distinct(
        F.filter(_document_words(), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to every document; its frequency is the document count.
    doc_freqs = dict(
        docs.select(explode(array_append(matched_words, "")))
        .groupBy("col")
        .count()
        .collect()
    )
    num_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _index_templates(
    templates: Sequence[Template], idf: Mapping[str, float], max_drift: int
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Build the posting lists of the indexed words and the layout used to verify each template."""
    postings, layouts = defaultdict(list), []
    for template_idx, template in enumerate(templates):
        words = template.words
        weights = [idf[word] for word in words]
        indexed_phrase = max(
            template.key_phrases,
            key=lambda phrase: sum(sorted(weights[i] for i in phrase)[-2:]),
        )
        rarest_offsets = sorted(indexed_phrase, key=weights.__getitem__)[-2:]
        # A single-word key phrase is indexed twice so that it still gets two votes.
        for offset in (rarest_offsets[0], rarest_offsets[-1]):
            postings[words[offset]].append({"template": template_idx, "offset": offset})
        layouts.append(
            {
                "label": template.label,
                "indexed_offset": indexed_phrase.start,
                "words": [
                    {"word": word, "offset": i, "weight": idf[word]}
                    for i, word in enumerate(words)
                ],
                "key_phrases": [
                    {
                        "words": [words[i] for i in phrase],
                        "offset": phrase.start,
                        "drift": 0 if phrase == indexed_phrase else max_drift,
                    }
                    for phrase in template.key_phrases
                ],
            }
        )
    return postings, layouts


def _find_candidate_matches(
    words: Column, postings: Mapping[str, list[dict]]
) -> Column:
    """Return the (``start``, ``template``) pairs on which both of the template's postings agree."""
    index = nested_literal(postings, _POSTINGS_DDL)

    def get_votes(pos: Column) -> Column:
        return transform(
            index[words[pos]],
            lambda posting: struct(
                (pos - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            ),
        )

    hit_positions = F.filter(
        indices(size(words)), lambda pos: words[pos].isin(sorted(postings))
    )
    return let(
        sort_array(flatten(transform(hit_positions, get_votes))),
        lambda votes: F.filter(votes, lambda vote, i: vote == get(votes, i + 1)),
    )


def _verify_match(
    words: Column, candidate: Column, layout: Column, max_drift: int
) -> Column:
    """Return the match struct for a candidate, or null if a key phrase is missing."""

    def has_phrase(phrase: Column) -> Column:
        expected_pos = candidate["start"] + phrase["offset"]

        def matches_at(start: Column) -> Column:
            return (
                transform(phrase["words"], lambda _, i: get(words, start + i))
                == phrase["words"]
            )

        return exists(
            sequence(expected_pos - phrase["drift"], expected_pos + phrase["drift"]),
            matches_at,
        )

    def has_word(term: Column) -> Column:
        expected_pos = candidate["start"] + term["offset"]
        return term["word"].isin(
            *(
                get(words, expected_pos + shift)
                for shift in range(-max_drift, max_drift + 1)
            )
        )

    coverage = total(F.filter(layout["words"], has_word)["weight"]) / total(
        layout["words"]["weight"]
    )
    match = struct(
        (candidate["start"] + layout["indexed_offset"]).cast("bigint").alias("word"),
        layout["label"].alias("label"),
        candidate["template"].alias("template"),
        coverage.alias("coverage"),
    )
    return when(forall(layout["key_phrases"], has_phrase), match)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches``, an array of all template occurrences.

    Each match has ``word`` (the zero-based position of its rarest key phrase), ``label``,
    ``template`` (the template index) and ``coverage`` (the IDF-weighted fraction of template words
    found). Key phrases must match in full. Key phrases and other words may be up to ``max_drift``
    words from their expected positions. A text with no words has no matches.
    """
    postings, layouts = _index_templates(
        templates, inverse_document_frequencies(docs, templates), max_drift
    )
    layouts_col = nested_literal(layouts, _TEMPLATE_LAYOUTS_DDL)

    def scan(words: Column) -> Column:
        verified = transform(
            _find_candidate_matches(words, postings),
            lambda candidate: let(
                layouts_col[candidate["template"]],
                lambda layout: _verify_match(words, candidate, layout, max_drift),
            ),
        )
        matches = F.filter(verified, lambda match: match["coverage"] >= min_coverage)
        return struct(
            size(words).cast("bigint").alias("n_words"),
            sort_array(matches).alias("matches"),
        )

    return docs.select("doc_id", unpack_struct(let(_document_words(), scan)))
