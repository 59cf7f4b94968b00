"""Preprocess raw documents into packed training sequences.

The stages filter out low-quality documents, remove near-duplicates, drop benchmark-contaminated
documents, redact secrets and pack the result into sequences. Each takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage except the last preserves its input columns. Null text is treated as an empty string,
rows with a null id are processed like any other row, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality_classifier import drop_low_quality, train_quality_classifier
from orderloom.llm.queries import with_piece_checksums, read_table, read_training_labels
from orderloom.llm.secret_scan import PLACEHOLDER, redact_secrets
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.scratch import new_scratch_path, short_lived_scratch, store
from orderloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop low-quality rows. No-op without labels."""
    return drop_low_quality(
        docs, train_quality_classifier(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Exact duplicates share a cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, if present, for redacted rows. No rows are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = when(col("text").contains(PLACEHOLDER), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    return with_piece_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as input to the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_path = new_scratch_path(spark, name)
        with short_lived_scratch(spark):
            docs = store(stage(spark, docs, sf_dir), result_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    given = parser.parse_args()
    run(build_session(), given.tables).write.parquet(given.output)
