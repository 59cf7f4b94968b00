"""Document keys, fold assignment and deterministic sampling of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderloom.operators.rows import keep_first
from orderloom.scratch import materialize, materialize_with_metrics

_SAMPLE_HASH_RANGE = 2**62


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return xxhash64(text_or_empty())


def document_key(hashed_text: Column) -> Column:
    """Build a join key from the id and text hash. Unlike ``doc_id`` alone, it is null-safe."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), hashed_text.alias("text_hash")
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the join ``key`` and a ``row`` struct that nests all columns to avoid name collisions."""
    return docs.select(document_key(text_hash()).alias("key"), struct("*").alias("row"))


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` is 1; false for null ids."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(1)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hashes, regardless of row order or partitioning.

    Rows are prefiltered by a hash threshold, so the final sort processes about twice ``max_rows``
    rows in total instead of ``max_rows`` from every task.
    """
    df, metrics = materialize_with_metrics(df, rows=count("*"))
    sample_hash = pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(metrics["rows"], 1))
    return (
        df.filter(sample_hash <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` documents, deduplicated by id.

    Labels other than 0 and 1, labels with no matching document and ids with conflicting labels are ignored.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(valid_labels.select("doc_id", "label"), max_rows)
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        keep_first(examples, ["doc_id"], ["text"]).select("text", "label")
    )
