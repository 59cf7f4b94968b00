"""Build a frequency-ranked vocabulary for a corpus and encode its texts as lists of token ids.

The vocabulary stays a distributed table. Each block of texts joins its distinct words against it,
so a word contributes one join row per block regardless of how often it occurs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.llm.arrays import encode_varint_lists, decode_varint_lists
from orderloom.llm.documents import text_or_empty
from orderloom.llm.expressions import WHITESPACE_TOKEN_PATTERN
from orderloom.llm.tasks import (
    make_record_batch,
    map_cogroups,
    map_partitions,
    eager_shuffle_cleanup,
    iter_text_blocks,
)
from orderloom.llm.words import split_words
from orderloom.operators.ordered import position, scan_in_order
from orderloom.scratch import materialize, new_scratch_path, short_lived_scratch, store
from orderloom.session import changed_settings

BOUNDARY_ID = 0
"""The id of the end-of-text token, also used as the context before a text's first word."""
UNKNOWN_ID = 1

_BLOCK_BYTES = 16 * 2**20
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}
_BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("word", pa.binary()),
        ("code", pa.int32()),
        ("count", pa.int32()),
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("learned", pa.bool_()),
        ("codes", pa.binary()),
    ]
)
_ENCODED_TEXT_SCHEMA = pa.schema(
    [
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("learned", pa.bool_()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class EncodedCorpus:
    """A vocabulary and the texts encoded with it.

    ``vocabulary`` has ``word``, ``id`` and ``count``; more frequent words have lower ids.

    ``texts`` has a unique ``row`` number, ``doc_id``, ``learned`` (whether the text contributed to
    the word counts), ``n_tokens`` and ``ids``, the varint-encoded ids of its lowercased words
    followed by :data:`BOUNDARY_ID`.
    """

    vocabulary: DataFrame
    texts: DataFrame


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct word and one row per text for each block, using block-local codes."""
    first_row = TaskContext.get().partitionId() << 36
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"], WHITESPACE_TOKEN_PATTERN)
        distinct_words, codes = words.encode()
        is_training = (
            block["learned"]
            .to_numpy(zero_copy_only=False)
            .repeat(np.diff(words.text_offsets))
        )
        counts = np.bincount(codes[is_training], minlength=len(distinct_words))
        yield make_record_batch(
            _BLOCK_SCHEMA,
            len(distinct_words),
            block=first_row,
            word=distinct_words,
            code=np.arange(len(distinct_words)),
            count=counts,
        )
        yield make_record_batch(
            _BLOCK_SCHEMA,
            len(block),
            block=first_row,
            row=first_row + np.arange(len(block)),
            doc_id=block["doc_id"],
            learned=block["learned"],
            codes=encode_varint_lists(codes, words.text_offsets),
        )
        first_row += len(block)


def _map_codes_to_vocabulary_ids(
    texts: pa.Table, known: pa.Table
) -> Iterator[pa.RecordBatch]:
    codes, offsets = decode_varint_lists(texts["codes"])
    code_to_id = np.full(codes.max(initial=0) + 1, UNKNOWN_ID)
    code_to_id[known["code"].to_numpy()] = known["id"].to_numpy()
    ids = np.insert(code_to_id[codes], offsets[1:], BOUNDARY_ID)
    offsets += np.arange(len(offsets))
    passthrough_columns = {name: texts[name] for name in ("row", "doc_id", "learned")}
    yield make_record_batch(
        _ENCODED_TEXT_SCHEMA,
        len(texts),
        n_tokens=np.diff(offsets),
        ids=encode_varint_lists(ids, offsets),
        **passthrough_columns
    )


def _rank_words(block_words_df: DataFrame) -> DataFrame:
    counts_df = (
        block_words_df.filter(col("count") > 0)
        .groupBy("word")
        .agg((-F.sum("count")).alias("rarity"))
    )
    ranked_df = scan_in_order(counts_df, [], ["rarity", "word"], rank=position())
    return ranked_df.select(
        "word", (col("rank") + UNKNOWN_ID).alias("id"), (-col("rarity")).alias("count")
    )


def encode_corpus(
    docs_df: DataFrame,
    learn_from: Column | None = None,
    vocabulary: DataFrame | None = None,
) -> EncodedCorpus:
    """Encode all documents with ``vocabulary``, building a new one if none is given.

    A new vocabulary contains every word in the rows where ``learn_from`` is true (all rows by default).
    """
    spark = docs_df.sparkSession
    is_training = lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    texts_df = docs_df.select(
        "doc_id",
        is_training.alias("learned"),
        text_or_empty().cast("binary").alias("text"),
    )
    vocabulary_path = new_scratch_path(spark, "vocabulary")
    texts_path = new_scratch_path(spark, "texts")
    with eager_shuffle_cleanup(spark), short_lived_scratch(spark):
        blocks_df = materialize(
            map_partitions(texts_df, _dictionary_encode_blocks, _BLOCK_SCHEMA)
        )
        block_words_df = blocks_df.filter(col("word").isNotNull())
        if vocabulary is None:
            with short_lived_scratch(spark):
                vocabulary = store(_rank_words(block_words_df), vocabulary_path)
        with changed_settings(spark, _SHUFFLED_HASH_JOIN_CONF):
            code_to_id_df = block_words_df.join(
                vocabulary.select("word", "id"), "word"
            ).select("block", "code", "id")
            code_to_id_df = materialize(code_to_id_df)
        block_texts_df = blocks_df.filter(col("row").isNotNull()).select(
            "block", "row", "doc_id", "learned", "codes"
        )
        encoded_df = store(
            map_cogroups(
                block_texts_df,
                code_to_id_df,
                ["block"],
                _map_codes_to_vocabulary_ids,
                _ENCODED_TEXT_SCHEMA,
            ),
            texts_path,
        )
    return EncodedCorpus(vocabulary, encoded_df)
