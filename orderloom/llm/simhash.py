"""Near-duplicate detection using 64-bit SimHash (Charikar, 2002; Manku et al., 2007)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from orderloom.llm.arrays import concat_ranges
from orderloom.llm.documents import document_key, keyed_rows, text_hash, text_or_empty
from orderloom.llm.expressions import WHITESPACE_TOKEN_PATTERN
from orderloom.llm.link_groups import find_connected_components
from orderloom.llm.pigeonhole import find_hamming_links
from orderloom.llm.tasks import make_record_batch, map_partitions, iter_text_blocks
from orderloom.llm.words import split_words
from orderloom.operators.rows import keep_first
from orderloom.operators.skew import join_lookup
from orderloom.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_BLOCK_BYTES = 2**20
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_FINGERPRINT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("fingerprint", pa.int64())]
)


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, WHITESPACE_TOKEN_PATTERN)
    word_counts = np.diff(words.text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.text_offsets[:-1], shingle_counts)
    ends = starts + np.minimum(word_counts, shingle_words).repeat(shingle_counts)
    spans = map(
        slice,
        memoryview(words.byte_offsets[starts]),
        memoryview(words.byte_offsets[ends] - 1),
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
    )

    # Build a histogram for each of the eight hash bytes to count eight bits at a time.
    histogram_offsets = (256 * np.arange(len(texts))).repeat(shingle_counts)
    majority_bits = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits[:, byte_index] = np.packbits(
            2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None]
        )
    return majority_bits.view(np.int64).ravel()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the bigint ``fingerprint`` of every document.

    A bit is set if it is set in the XXH64 of over half the text's shingles, duplicates included; a tie
    gives 0. A text shorter than ``shingle_words`` is one shingle, and one without words has fingerprint 0.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield make_record_batch(
                _FINGERPRINT_SCHEMA,
                len(block),
                doc_id=block["doc_id"],
                text_hash=block["text_hash"],
                fingerprint=_compute_simhashes(block["text"], shingle_words),
            )

    texts = docs.select(
        "doc_id",
        text_hash().alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    return map_partitions(texts, fingerprint_partition, _FINGERPRINT_SCHEMA)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the output of :func:`compute_fingerprints` with each document's near-duplicate group.

    Groups are connected components, linking fingerprints within Hamming distance ``max_distance``.
    All texts without words fall into one group. ``group`` is the group's minimum fingerprint and
    ``component_id`` its minimum ``doc_id``, which is null only if no member has an id.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = find_connected_components(
        find_hamming_links(fingerprints, max_distance)
    )
    grouped = _lookup_with_default(
        fingerprints, components.toDF("fingerprint", "group"), default="fingerprint"
    )
    component_ids = (
        grouped.groupBy("group")
        .agg(F.min("doc_id").alias("component_id"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    return _lookup_with_default(grouped, materialize(component_ids), default="doc_id")


def _lookup_with_default(
    docs: DataFrame, lookup_df: DataFrame, default: str
) -> DataFrame:
    """Join on the first column of ``lookup_df`` and add its second, falling back to the column ``default``."""
    join_key, value_col = lookup_df.columns
    joined_df = join_lookup(docs, lookup_df, [join_key], ["doc_id", "text_hash"])
    return joined_df.select(
        *docs.columns, coalesce(value_col, default).alias(value_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group: the one with the minimum id, deduplicated if it is repeated."""
    representative_keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("group", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
        .select(document_key(col("text_hash")).alias("key"))
    )
    deduplicated_df = keep_first(keyed_rows(docs), ["key"], ["key"])
    return deduplicated_df.join(representative_keys, "key", "left_semi").select("row.*")
