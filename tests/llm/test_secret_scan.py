"""Tests for secret scanning. All credentials in this file are dummy values."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.queries import read_table, secret_report
from orderloom.llm.secret_scan import (
    RULES,
    SecretRule,
    find_candidate_rules,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from orderloom.llm.trigram_query import ANY_TEXT, AllOf, AnyOf, build_trigram_query
from tests.llm.corpora import assert_rows_equal, make_df, read_rows, write_tables

HEX = "0123abcd" * 4
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "to\u212aen",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
    ),
    *(
        "short",
        "longer-value",
        HEX,
        HEX[1:],
        "AKIA",
        "AKIA" + "Q1" * 6,
        "AKIA" + "Q" * 11,
        "é",
        "😀",
    ),
    *(
        "ghp_" + "x" * 36,
        "xoxb-" + "1" * 12,
        "sk_live_" + "z" * 16,
        "AIza" + "y" * 35,
        "ftp://me:hunter2@",
    ),
    *(
        " eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
        "-----BEGIN PRIVATE KEY-----\nxyz\n-----END PRIVATE KEY-----",
    ),
]


def find_secret_spans(text):
    return sorted(
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def brute_force(doc_id, text):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)

    spans = find_secret_spans(text)
    digest = hashlib.sha256(
        format_spans(span for span in spans if span[1] < 3).encode()
    ).hexdigest()
    return (
        doc_id,
        *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
        digest,
        format_spans(spans),
    )


def satisfies(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        satisfies(part, text) for part in query.parts
    )


def test_report_matches_brute_force(spark, tables):
    assert_rows_equal(
        secret_report(spark, tables),
        [brute_force(*doc) for doc in read_rows(tables, "documents")],
    )


def test_report_matches_brute_force_on_overlapping_and_high_volume_secrets(
    spark, tmp_path
):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(1500)]
    docs = list(enumerate([*texts, f"é token={HEX} " * 20_000]))
    assert_rows_equal(
        secret_report(spark, write_tables(tmp_path, documents=docs)),
        [brute_force(*doc) for doc in docs],
    )


def test_spans_cover_secret_value_with_code_point_offsets(spark):
    spans = (
        find_secrets(
            make_df(spark, "documents", [(1, f'😀 token = "{HEX}" secret=short')])
        )
        .first()
        .spans
    )
    assert [tuple(span) for span in spans] == [("assign", 11, 43), ("hex", 11, 43)]


def test_report_starts_assignment_span_at_key_and_applies_min_length_to_value(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path, documents=[(1, f'😀 token = "{HEX}" password=1234567')]
    )
    expected_spans = "assign:2:43,hex:11:43"
    assert_rows_equal(
        secret_report(spark, tables),
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(expected_spans.encode()).hexdigest(),
                expected_spans,
            )
        ],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, tmp_path):
    expected_by_text = {
        f'😀 token = "{HEX}" é': '😀 token = "[REDACTED]" é',
        f"secret=x-{HEX}-{HEX}-y, AKIA{'Q1' * 6}": "secret=[REDACTED], [REDACTED]",
        HEX: "[REDACTED]",
        "a token of thanks": "a token of thanks",
        "": "",
        None: None,
    }
    docs_df = read_table(
        spark,
        write_tables(
            tmp_path, documents=[(None, text) for text in expected_by_text] * 2
        ),
        "documents",
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        redacted_df,
        [(row[0], expected_by_text[row[1]], *row[2:]) for row in docs_df.collect()],
    )


def test_full_index_supports_new_rules_and_prunes_documents(spark):
    docs_df = make_df(
        spark, "documents", [(1, "my Pin: 1234"), (2, "a pine"), (3, "pin: none")]
    )
    index = build_trigram_index(docs_df)
    rules = [SecretRule("pin", r"(?i)pin: (\d+)", group=1)]
    assert sorted(
        row.key.doc_id for row in find_candidate_rules(index, rules).collect()
    ) == [1, 3]
    assert {
        row.doc_id: len(row.spans)
        for row in find_secrets(docs_df, rules, index).collect()
    } == {1: 1, 2: 0, 3: 0}


def test_rules_without_trigrams_do_not_require_index(spark):
    secrets_df = find_secrets(
        make_df(spark, "documents", [(1, "12 345")]), [SecretRule("number", r"\d+")]
    )
    assert [tuple(span) for span in secrets_df.first().spans] == [
        ("number", 0, 2),
        ("number", 3, 6),
    ]


@pytest.mark.parametrize(
    "pattern, query",
    [
        (r"AKIA[A-Z0-9]+", AllOf(frozenset({"aki", "kia"}))),
        (r"ab[cd]", AnyOf(frozenset({"abc", "abd"}))),
        (r"abc.*(def)+", AllOf(frozenset({"abc", "def"}))),
        (r"abc|x", ANY_TEXT),
        (r"(abc)?", ANY_TEXT),
        (r"[0-9a-f]{32,}", ANY_TEXT),
        (r"abc\p{L}", ANY_TEXT),
        (r"abc[a[b]]", ANY_TEXT),
    ],
)
def test_query_contains_required_trigrams(pattern, query):
    assert build_trigram_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "def", "é", "[ab]", "[^a]", r"\d", "."]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,3}"])
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=150)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert satisfies(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
