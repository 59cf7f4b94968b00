from collections import Counter

import numpy as np
import pytest

from orderloom.llm.documents import sample_labelled_texts
from orderloom.llm.logistic import FtrlConfig
from orderloom.llm.quality_classifier import score_quality, train_quality_classifier
from orderloom.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    make_df,
    held_out,
    junk,
    generate_prose,
    read_rows,
    write_tables,
)

DOCS = [
    (n, junk(n // 3, 80) if n % 3 == 0 else generate_prose(n, 80)) for n in range(300)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(200)]


def test_scores_every_row(spark, tables):
    rows = quality_scores(spark, tables).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in read_rows(tables, "documents")
    )
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            held_out(row.doc_id, 3),
            int(row.score >= 0.5),
        )


def test_per_class_recall_on_held_out_documents(spark, data_dir):
    labels = dict(read_rows(data_dir, "labels"))
    rows = [
        row
        for row in quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in rows if labels[row.doc_id] == label]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_affect_scores(spark, odd_tables, tmp_path):
    flipped_labels = [
        (doc_id, int(not label) if held_out(doc_id, 3) else label)
        for doc_id, label in EDGE_CASE_LABELS
    ]
    flipped_tables = write_tables(
        tmp_path, documents=EDGE_CASE_DOCUMENTS, labels=flipped_labels
    )
    assert (
        quality_scores(spark, flipped_tables).collect()
        == quality_scores(spark, odd_tables).collect()
    )


def test_sharded_training_generalises_and_is_independent_of_partitioning(spark):
    docs_df = make_df(spark, "documents", DOCS)
    labels_df = make_df(spark, "labels", LABELS)
    single_partition_model, multi_partition_model = (
        train_quality_classifier(
            docs_df.repartition(num_partitions),
            labels_df,
            settings=FtrlConfig(shard_rows=70),
        )
        for num_partitions in (1, 5)
    )
    np.testing.assert_allclose(
        single_partition_model.weights, multi_partition_model.weights, atol=1e-6
    )
    unseen_rows = score_quality(
        docs_df.filter("doc_id >= 200"), single_partition_model
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 3 > 0) for row in unseen_rows)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs_df = make_df(
        spark,
        "documents",
        [(1, "b"), (1, "a"), (2, None), (3, "torn"), (4, "unknown"), (None, "x")],
    )
    labels_df = make_df(
        spark,
        "labels",
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (9, 1)],
    )
    assert sorted(
        map(tuple, sample_labelled_texts(docs_df, labels_df, "quality", 10).collect())
    ) == [("", 0), ("a", 1)]
    assert (
        sample_labelled_texts(
            make_df(spark, "documents", DOCS),
            make_df(spark, "labels", LABELS),
            "quality",
            7,
        ).count()
        == 7
    )


def test_single_ftrl_update_matches_hand_computed_values():
    config = FtrlConfig(learning_rate=0.5, smoothing=1.0, l1=0.1, l2=1.0)
    state = np.zeros((2, 3))
    config.update(state, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    assert state.tolist() == [
        pytest.approx([-0.5, 0, -0.05]),
        pytest.approx([0.25, 0, 0.0025]),
    ]
    assert config.weights(*state).tolist() == pytest.approx(
        [0.4 / (1.5 / 0.5 + 1), 0, 0]
    )
