import hashlib
import random
from collections import defaultdict

from orderloom.llm.decontamination import measure_contamination, drop_contaminated
from orderloom.llm.positional_index import PositionalIndex
from orderloom.llm.queries import benchmark_overlap, read_table
from tests.llm.corpora import (
    BENCHMARK,
    assert_rows_equal,
    bare_words,
    make_df,
    read_rows,
)


def brute_force(docs, benchmark):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = bare_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = bare_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions)


def occurs_within_window(terms, words, slack):
    def contains_terms_in_order(window):
        remaining = iter(window)
        return all(term in remaining for term in terms)

    return any(
        contains_terms_in_order(words[start : start + len(terms) + slack])
        for start in range(len(words))
    )


def test_overlap_matches_brute_force(spark, tables):
    expected = brute_force(
        read_rows(tables, "documents"), read_rows(tables, "benchmark")
    )
    assert_rows_equal(benchmark_overlap(spark, tables).drop("n_near"), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, odd_tables):
    docs_df = read_table(spark, odd_tables, "documents")
    rows = docs_df.collect()
    clean_rows = [
        tuple(row)
        for row, overlap in zip(rows, brute_force([row[:2] for row in rows], BENCHMARK))
        if not overlap[-1]
    ]
    assert_rows_equal(
        drop_contaminated(docs_df, read_table(spark, odd_tables, "benchmark")),
        clean_rows,
    )


def test_search_finds_exact_and_near_matches_across_shards_and_blocks(spark):
    rng = random.Random(6)
    docs = [rng.choices("abcde", k=rng.randint(0, 25)) for _ in range(120)]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 6)) for _ in range(60)]
    index = PositionalIndex.build(
        make_df(spark, "documents", enumerate(map(" ".join, docs))), shard_bytes=300
    )
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "item_id int, terms array<string>"
    )
    matches = (
        index.search(phrases_df, slack=2, phrases_per_task=20)
        .join(index.documents, ["shard", "slot"])
        .collect()
    )
    for slack, actual in (
        (2, matches),
        (0, [match for match in matches if match.exact]),
    ):
        assert {(match.doc_id, int(match.item_id)) for match in actual} == {
            (doc_id, item_id)
            for doc_id, words in enumerate(docs)
            for item_id, terms in enumerate(phrases)
            if occurs_within_window(terms, words, slack)
        }
        assert all(
            occurs_within_window(
                phrases[int(m.item_id)], docs[m.doc_id][m.start : m.end], slack
            )
            for m in actual
        )


def test_near_matches_are_counted_separately_and_do_not_span_documents(spark):
    texts = ["x a b c d x", "a b x c x d", "a x b x c x d", "x a b", "c d x"]
    index = PositionalIndex.build(
        make_df(spark, "documents", enumerate(texts)).coalesce(1)
    )
    report_df = measure_contamination(
        index, make_df(spark, "benchmark", [(1, "a b c d")])
    )
    assert_rows_equal(
        report_df.select("doc_id", "n_hit", "n_near"),
        [(0, 4, 0), (1, 0, 6), (2, 0, 0), (3, 0, 0), (4, 0, 0)],
    )
