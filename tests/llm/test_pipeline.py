from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from orderloom.llm import queries
from tests.llm.corpora import (
    assert_rows_equal,
    make_df,
    junk,
    generate_prose,
    write_tables,
)
from tests.llm.test_packing import TOKENIZER


def decode_packed_texts(pieces_df):
    token_bytes_by_doc = defaultdict(bytes)
    for piece in pieces_df.orderBy("start").collect():
        token_bytes_by_doc[piece.doc_id] += piece.ids
    return {
        doc_id: TOKENIZER.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        for doc_id, token_bytes in token_bytes_by_doc.items()
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {n: generate_prose(n, 400 if n == 0 else 80) for n in range(60)}
    # The password is a dummy value.
    dirty_docs = {
        100: clean_docs[1],
        101: clean_docs[0].replace(" ", "  ") + " a",
        102: f"{generate_prose(102, 60)} {generate_prose(900, 15)}",
        103: f"{generate_prose(103, 80)} password=correct-horse",
    }
    low_quality_docs = {n: junk(n, 80) for n in range(200, 240)}
    tables = write_tables(
        tmp_path,
        documents=[
            *(clean_docs | dirty_docs | low_quality_docs).items(),
            (2, clean_docs[2]),
        ],
        labels=[*((n, 1) for n in clean_docs), *((n, 0) for n in low_quality_docs)],
        benchmark=[(1, generate_prose(900, 15))],
    )
    redacted_docs = {103: f"{generate_prose(103, 80)} password=[REDACTED]"}
    assert (
        decode_packed_texts(corpus_pipeline.run(spark, tables))
        == clean_docs | redacted_docs
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_on_edge_case_rows(spark, odd_tables, name, stage):
    docs_df = queries.read_table(spark, odd_tables, "documents")
    result_df = stage(spark, docs_df, odd_tables)
    assert result_df.dtypes == docs_df.dtypes
    assert set(range(20)) <= {row.doc_id for row in result_df.collect()}


def test_empty_tables_produce_empty_output(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []


def test_redaction_updates_character_count(spark):
    docs_df = make_df(
        spark, "documents", [(1, "f" * 40), (2, "plain"), (3, None)]
    ).withColumn("n_chars", length("text"))
    assert_rows_equal(
        corpus_pipeline.redact(spark, docs_df, ""),
        [(1, "[REDACTED]", 10), (2, "plain", 5), (3, None, None)],
    )


@pytest.mark.parametrize(
    "query", [queries.secret_report, queries.quality_verdicts, queries.license_report]
)
def test_sql_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, odd_tables, query, capsys
):
    query(spark, odd_tables).explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if node in plan
    ]
