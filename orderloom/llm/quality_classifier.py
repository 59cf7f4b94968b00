"""Score document quality using logistic regression on hashed word n-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from orderloom.llm.arrays import mix, offsets_to_parent_indices
from orderloom.llm.documents import sample_labelled_texts
from orderloom.llm.expressions import WHITESPACE_TOKEN_PATTERN
from orderloom.llm.logistic import FtrlConfig, LogisticModel, SparseRows, train_logistic
from orderloom.llm.words import split_words

MAX_LABELLED_ROWS = 20_000
THRESHOLD = 0.5

_CLASS_OF_BYTE = np.array(
    [
        (
            ord("0")
            if chr(b).isdecimal()
            else ord("a") if b > 127 or chr(b).isalpha() else b
        )
        for b in range(256)
    ]
)


def word_ngram_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word unigram, word bigram and word-shape bigram features.

    A word shape encodes the classes of the first and last characters, and whether the bigram ending
    in that word has already occurred in the text. Shapes let the model generalize punctuation and
    repetition patterns to words not seen in training.
    """
    words = split_words(texts, WHITESPACE_TOKEN_PATTERN)
    vocabulary, codes = words.encode()
    rows = offsets_to_parent_indices(words.text_offsets)
    unigrams = np.fromiter(
        map(xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )[codes]

    def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
        return mix(
            np.where(np.diff(rows, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)),
            hashes,
        )

    bigrams = hash_bigrams(unigrams)
    is_repeat = np.ones(len(rows), np.int64)
    is_repeat[np.unique(mix(bigrams, rows), return_index=True)[1]] = 0
    first_bytes = words.data[words.byte_offsets[:-1]]
    last_bytes = words.data[words.byte_offsets[1:] - 2]
    shapes = mix(
        0,
        (is_repeat << 16)
        | (_CLASS_OF_BYTE[first_bytes] << 8)
        | _CLASS_OF_BYTE[last_bytes],
    )
    return SparseRows.of_bags(
        len(texts), [(rows, bag) for bag in (unigrams, bigrams, hash_bigrams(shapes))]
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    settings: FtrlConfig = FtrlConfig(),
) -> LogisticModel:
    """Train a model to predict ``labels[label_col]`` from the text of at most ``max_labelled_rows`` documents.

    Null and conflicting labels are ignored, and texts are deduplicated. If there are no usable
    labels, every score is 0.5, so nothing is rejected at the default threshold.
    """
    examples = sample_labelled_texts(docs, labels, label_col, max_labelled_rows)
    return train_logistic(examples, word_ngram_features, settings)


def score_quality(docs: DataFrame, model: LogisticModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1. Texts with no words are scored by the bias term alone."""
    return docs.select("doc_id", model.probability(col("text")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: LogisticModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents with a quality score of at least ``threshold``."""
    return docs.filter(model.probability(col("text")) >= threshold)
