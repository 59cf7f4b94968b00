import random
import re
from collections import Counter

import numpy as np

from orderloom.llm.decision_list import Condition, DecisionList, learn_decision_list
from orderloom.llm.queries import quality_verdicts
from tests.llm.corpora import (
    assert_rows_equal,
    held_out,
    read_rows,
    split_on_whitespace,
    write_tables,
)


def brute_force(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_brute_force(spark, tables):
    verdicts_df = quality_verdicts(spark, tables)
    assert_rows_equal(
        verdicts_df.drop("kept", "rule"),
        [brute_force(*doc) for doc in read_rows(tables, "documents")],
    )
    assert all(
        row.kept == (not row.base_failed and row.rule is None)
        for row in verdicts_df.collect()
    )


def test_overlapping_repeats_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    docs = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "\r\n"], k=rng.randint(0, 70))))
        for n in range(400)
    ]
    verdicts_df = quality_verdicts(spark, write_tables(tmp_path, documents=docs))
    assert_rows_equal(
        verdicts_df.drop("kept", "rule"), [brute_force(*doc) for doc in docs]
    )


def test_learned_rules_classify_held_out_documents(spark, data_dir):
    labels = {
        doc_id: label
        for doc_id, label in read_rows(data_dir, "labels")
        if held_out(doc_id, 3)
    }
    rows = [
        row
        for row in quality_verdicts(spark, data_dir).collect()
        if row.doc_id in labels
    ]
    high_quality_kept = [
        row.kept for row in rows if labels[row.doc_id] and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if not labels[row.doc_id]]
    assert np.mean(high_quality_kept) >= 0.97
    assert np.mean(low_quality_kept) <= 0.1


def test_sequential_covering_recovers_two_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("xyz", rng.random((3, 3000))))
    true_labels = ((features["x"] > 0.7) & (features["y"] < 0.5)) | (
        features["z"] > 0.9
    )
    decision_list = learn_decision_list(
        features, true_labels ^ (rng.random(3000) < 0.03), min_precision=0.75
    )
    rounded_rules = {
        frozenset((c.statistic, c.comparison, round(c.threshold, 1)) for c in rule)
        for rule in decision_list.rules
    }
    assert rounded_rules == {
        frozenset({("x", ">", 0.7), ("y", "<", 0.5)}),
        frozenset({("z", ">", 0.9)}),
    }


def test_constant_features_or_single_class_produce_no_rules():
    constant_features = {"x": np.ones(30)}
    assert (
        learn_decision_list(constant_features, np.arange(30) % 2 == 0, 0.75).rules == ()
    )
    assert (
        learn_decision_list({"x": np.arange(30.0)}, np.ones(30, bool), 0.75).rules == ()
    )


def test_returns_name_of_first_matching_rule(spark):
    decision_list = DecisionList(
        (
            (Condition("id", ">", 0.5), Condition("id", "<", 1.5)),
            (Condition("id", ">", 0.5),),
        )
    )
    rule_names = [
        row[0] for row in spark.range(3).select(decision_list.first_match()).collect()
    ]
    assert rule_names == [None, "id > 0.5 and id < 1.5", "id > 0.5"]
