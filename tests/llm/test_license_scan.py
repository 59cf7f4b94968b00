import random

import pytest

from orderloom.llm.license_scan import find_licenses
from orderloom.llm.license_templates import TEMPLATES, Template
from orderloom.llm.queries import license_report
from tests.llm.corpora import (
    assert_rows_equal,
    bare_words,
    make_df,
    read_rows,
    write_tables,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force(doc_id, text):
    words = bare_words(text)
    matches = [
        (start, label)
        for terms, label in (
            (phrase.split(), label) for phrase, label in PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(terms)] == terms
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_matches_brute_force(spark, tables):
    report_df = license_report(spark, tables)
    assert_rows_equal(
        report_df.drop("labels", "score"),
        [brute_force(*doc) for doc in read_rows(tables, "documents")],
    )
    for row in report_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_report_matches_brute_force_on_random_license_terms(spark, tmp_path):
    rng = random.Random(8)
    words = [
        "GNU general",
        "public",
        "public License",
        "license",
        "apache",
        "CC",
        "by",
        "mit",
        "MİT",
        "é",
    ]
    texts = [
        "".join(word + rng.choice(" -\n") for word in rng.choices(words, k=12))
        for _ in range(500)
    ]
    docs = list(enumerate([*texts, "cc by " * 20_000]))
    report_df = license_report(spark, write_tables(tmp_path, documents=docs))
    assert_rows_equal(
        report_df.drop("labels", "score"), [brute_force(*doc) for doc in docs]
    )


def test_every_template_matches_its_own_text(spark):
    docs_df = make_df(
        spark,
        "documents",
        [(n, f"Some words first. {t.text}") for n, t in enumerate(TEMPLATES)],
    )
    for row in find_licenses(docs_df).collect():
        assert (row.doc_id, 1.0) in [
            (match.template, match.coverage) for match in row.matches
        ]


def test_matching_tolerates_edits_but_requires_key_phrases(spark):
    template = Template(
        "pond",
        "You may [copy this quirky zebra freely] if you feed the ducks [on Sundays]",
    )
    texts = [
        "You may copy this quirky zebra freely if you feed the ducks on Sundays",
        "We may copy this quirky zebra freely if you also kindly feed the ducks on Sundays",
        "You may copy this quirky zebra freely if you feed the ducks on Mondays or Sundays",
        "You may copy this zebra quirky freely if you feed the ducks on Sundays",
        "copy this quirky zebra freely x x x x x on Sundays",
        *["on Sundays"] * 3,
    ]
    docs_df = make_df(spark, "documents", enumerate(texts))
    matches_by_doc = {
        row.doc_id: row.matches for row in find_licenses(docs_df, [template]).collect()
    }
    assert [len(matches_by_doc[doc_id]) for doc_id in range(len(texts))] == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert (matches_by_doc[0][0].word, matches_by_doc[0][0].coverage) == (2, 1.0)
    assert 0.85 < matches_by_doc[1][0].coverage < 1


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        Template("vague", "do as you like")
