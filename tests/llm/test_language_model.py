from collections import Counter
from math import log10

import numpy as np
import pytest

from orderloom.llm.language_model import LanguageModel
from orderloom.llm.ngram_counts import merge_partial_counts
from orderloom.llm.ngram_trie import NgramTrie
from orderloom.llm.queries import language_model_scores
from orderloom.llm.vocabulary import encode_corpus
from tests.llm.corpora import (
    make_df,
    held_out,
    ascii_lower,
    generate_prose,
    read_rows,
    split_on_whitespace,
)

END = None


class ReferenceModel:
    """Dictionary-based n-gram model with the same smoothing as LanguageModel, without sharding or quantisation."""

    def __init__(self, texts, order=3):
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                self.counts.update(ngram[start:] for start in range(order))
                self.contexts.update(ngram[start:-1] for start in range(order))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text):
        tokens = [
            *[END] * (self.order - 1),
            *split_on_whitespace(ascii_lower(text)),
            END,
        ]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def unigram(self, word):
        return (self.counts[word,] + 0.5) / (
            self.contexts[()] + 0.5 * (len(self.words) + 1)
        )

    def probability(self, ngram):
        prior_strength = 16 * max(self.counts[ngram[-2:-1]], 1) ** 0.75
        starts = range(self.order - 1)
        smoothed_count = sum(
            self.counts[ngram[start:]] for start in starts
        ) + prior_strength * self.unigram(ngram[-1])
        return smoothed_count / (
            sum(self.contexts[ngram[start:-1]] for start in starts) + prior_strength
        )

    def score(self, text):
        return sum(log10(self.probability(ngram)) for ngram in self.ngrams(text))


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel([generate_prose(1, 300), generate_prose(2, 5), ""])
    for context in {
        ngram[:-1] for ngram in model.ngrams(generate_prose(1, 12) + " unseen words")
    }:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


def test_scores_match_reference_model(spark, tables):
    docs = read_rows(tables, "documents")
    model = ReferenceModel(text for doc_id, text in docs if not held_out(doc_id, 5))
    expected_rows = []
    for doc_id, text in docs:
        words = [ngram[-1] for ngram in model.ngrams(text)]
        num_known = sum(model.counts[word,] > 0 for word in words)
        base_score = sum(log10(model.unigram(w)) for w in words)
        expected_rows.append(
            (
                doc_id,
                held_out(doc_id, 5),
                len(words),
                num_known,
                model.contexts[()],
                base_score,
                model.score(text),
            )
        )

    actual_rows = language_model_scores(spark, tables).collect()
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:5]), row[5]))
        for rows in (actual_rows, expected_rows)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    for row, (*_, base_score, score) in zip(actual, expected):
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(score, abs=0.02 * row.n_tokens)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_skewed_ngrams_are_balanced_across_shards_without_changing_scores(
    spark, tmp_path, order
):
    def generate_skewed_text(seed):
        return generate_prose(seed, 60).replace(" ", " of the ", 30)

    train_texts = [generate_skewed_text(seed) for seed in range(100)]
    unseen_texts = [generate_skewed_text(500), "new of the", "the the of", None]
    corpus = encode_corpus(
        make_df(spark, "documents", enumerate(train_texts)).repartition(3)
    )
    LanguageModel.train(corpus, str(tmp_path / "model"), order, shard_tokens=1500)

    shard_sizes = [
        row.ngrams
        for row in spark.read.parquet(str(tmp_path / "model" / "shards")).collect()
    ]
    assert len(shard_sizes) == 9 and max(shard_sizes) < 1.6 * np.mean(shard_sizes)
    texts = [*train_texts[:5], *unseen_texts]
    reference_model = ReferenceModel(train_texts, order)
    scored_rows = (
        LanguageModel(spark, str(tmp_path / "model"))
        .score(make_df(spark, "documents", enumerate(texts)))
        .collect()
    )
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        assert row.score == pytest.approx(
            reference_model.score(texts[row.doc_id]), abs=0.005 * row.n_tokens
        )
        assert row.score > row.unigram_score or row.n_tokens < 10

    level = NgramTrie.open(str(tmp_path / "model" / "shard-000000.trie")).levels[-1]
    assert not level.labels.flags.owndata and level.probability_codes.itemsize == 1


def test_partial_counts_are_merged_incrementally():
    rng = np.random.default_rng(0)
    expected = Counter()
    actual = Counter()
    partial_counts = [
        (rng.integers(3, size=(20, 3), dtype=np.int8), np.full(20, 2**30, np.int32))
        for _ in range(500)
    ]
    merged = merge_partial_counts(iter(partial_counts), max_paths=100)
    for totals, batches in ((expected, partial_counts), (actual, [merged])):
        for paths, counts in batches:
            for path, count in zip(paths.tolist(), counts.tolist()):
                totals[tuple(path)] += count
    assert len(merged[0]) <= 100
    assert actual == expected
