"""Logistic regression on hashed features, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Tasks
train on their own shards of the examples, and their states are averaged after every epoch
(McDonald et al., 2010). Only the fixed-size optimiser state is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64

from orderloom.llm.tasks import (
    make_record_batch,
    map_groups,
    ship_library,
    iter_text_blocks,
)

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS

_BIAS_INDEX = 0
_BLOCK_BYTES = 2**20
_STATE_DELTA_SCHEMA = pa.schema(
    [("feature", pa.int32()), ("pull", pa.float64()), ("squares", pa.float64())]
)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows in coordinate (COO) format. Duplicate entries are summed."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_bags(
        cls, num_rows: int, bags: list[tuple[np.ndarray, np.ndarray]]
    ) -> "SparseRows":
        """Build rows from bags of (row, 64-bit hash) occurrences, and add the bias feature.

        A feature's value is the square root of its relative frequency in the row's bag, so every
        bag has unit L2 norm regardless of text length.
        """
        entries = [
            (np.arange(num_rows), np.full(num_rows, _BIAS_INDEX), np.ones(num_rows))
        ]
        for rows, hashes in bags:
            features = np.maximum(
                hashes >> (64 - FEATURE_BITS), _BIAS_INDEX + 1
            ).astype(np.int64)
            flat_indices, counts = np.unique(
                (rows << FEATURE_BITS) | features, return_counts=True
            )
            row_indices = flat_indices >> FEATURE_BITS
            entries.append(
                (
                    row_indices,
                    flat_indices % NUM_FEATURES,
                    np.sqrt(counts / np.bincount(rows)[row_indices]),
                )
            )
        return cls(num_rows, *map(np.concatenate, zip(*entries)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features] * self.values, self.count)

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each row's distinct feature indices and their values."""
        flat_indices, inverse_indices = np.unique(
            (self.rows << FEATURE_BITS) | self.features, return_inverse=True
        )
        row_offsets = np.searchsorted(
            flat_indices >> FEATURE_BITS, np.arange(1, self.count)
        )
        features = (flat_indices % NUM_FEATURES).astype(np.int32)
        values = np.bincount(inverse_indices, self.values)
        return list(
            zip(
                np.split(features, row_offsets),
                np.split(values.astype(np.float32), row_offsets),
            )
        )


Featurizer = Callable[[pa.Array], SparseRows]


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Each epoch makes ``passes`` passes over shards of about ``shard_rows`` examples."""

    learning_rate: float = 1.0
    smoothing: float = 0.5
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 2
    passes: int = 3
    shard_rows: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the adjusted gradient sum ``z`` and squared gradient sum ``n``."""
        denominator = (self.smoothing + np.sqrt(n)) / self.learning_rate + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / denominator

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, n = state[0, features], state[1, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.learning_rate
        state[0, features], state[1, features] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class LogisticModel:
    featurize: Featurizer
    weights: np.ndarray

    def probability(self, text: Column) -> Column:
        """Predict the probability of label 1 from the sparse dot product of features and weights."""
        ship_library(SparkSession.active())

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
            margins = [
                self.featurize(block["text"]).dot(self.weights) for block in blocks
            ]
            return pa.array(_sigmoid(np.concatenate([np.empty(0), *margins])))

        return probability(coalesce(text, lit("")).cast("binary"))


def _train_shard(
    featurize: Featurizer, settings: FtrlConfig, start: np.ndarray, shard: pa.Table
) -> Iterator[pa.RecordBatch]:
    examples = [
        row
        for block in iter_text_blocks(shard.to_batches(), _BLOCK_BYTES)
        for row in featurize(block["text"]).split()
    ]
    labels = shard["label"].to_pylist()
    state = start.copy()
    for i in np.tile(np.argsort(shard["turn"].to_numpy()), settings.passes):
        settings.update(state, *examples[i], labels[i])
    changed = np.flatnonzero((state != start).any(axis=0))
    z_delta, n_delta = (state - start)[:, changed]
    yield make_record_batch(
        _STATE_DELTA_SCHEMA,
        len(changed),
        feature=changed,
        pull=z_delta,
        squares=n_delta,
    )


def train_logistic(
    examples: DataFrame, featurize: Featurizer, settings: FtrlConfig
) -> LogisticModel:
    """Fit a model on ``text`` and a 0/1 ``label``. With no examples, the model always predicts 0.5.

    Shard assignment and training order are hash-based, so partitioning does not affect the model.
    """
    num_shards = math.ceil(examples.count() / settings.shard_rows)
    distinct_examples = examples.select(
        col("text").cast("binary").alias("text"), "label"
    ).distinct()
    state = np.zeros((2, NUM_FEATURES))
    for epoch in range(settings.epochs if num_shards else 0):
        shuffle_key = xxhash64(lit(epoch), "text", "label")
        sharded = distinct_examples.withColumns(
            {"turn": shuffle_key, "shard": pmod(shuffle_key, lit(num_shards))}
        )
        deltas = (
            map_groups(
                sharded,
                "shard",
                partial(_train_shard, featurize, settings, state),
                _STATE_DELTA_SCHEMA,
            )
            .groupBy("feature")
            .agg(F.sum("pull").alias("pull"), F.sum("squares").alias("squares"))
            .toArrow()
        )
        state[:, deltas["feature"].to_numpy()] += (
            np.stack([deltas["pull"], deltas["squares"]]) / num_shards
        )
    return LogisticModel(featurize, settings.weights(*state).astype(np.float32))
