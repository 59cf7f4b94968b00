"""Count the n-grams of an encoded corpus and partition them into balanced shards.

An n-gram is represented as a *path*: its token ids in reverse order, starting with the predicted
word. The shard key is its shortest infrequent suffix. N-grams that share a rare suffix are thus
co-located, while those ending in a frequent word or word pair are spread across all shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.llm.arrays import (
    list_array,
    mix,
    encode_varint_lists,
    run_offsets,
    slices_by_weight,
    sort_with_indices,
    decode_varint_lists,
)
from orderloom.llm.tasks import make_record_batch, map_partitions
from orderloom.llm.vocabulary import BOUNDARY_ID, UNKNOWN_ID, EncodedCorpus

BLOCK_TOKENS = 2**19

_FREQUENT_PER_SHARD = 5
_MAX_FREQUENT = 2**21
_MAX_UNMERGED_PATHS = 2**22
_SUFFIX_COUNT_SCHEMA = pa.schema(
    [("path", pa.list_(pa.int64())), ("count", pa.int64())]
)
_PACKED_COUNT_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary())]
)

SuffixCounts = dict[tuple[int, ...], int]


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded token counts by id. Ids are frequency ranks, so N tokens need at most sqrt(2 N) runs."""

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, corpus: EncodedCorpus) -> "Unigrams":
        runs = corpus.vocabulary.groupBy("count").agg(
            F.min("id").alias("first"), F.count("*").alias("words")
        )
        counts, first_ids, run_lengths = (
            column.to_numpy() for column in runs.toArrow().sort_by("first").columns
        )
        num_texts = corpus.texts.filter("learned").count()
        return cls(
            np.concatenate([[BOUNDARY_ID, UNKNOWN_ID], first_ids]),
            np.concatenate([[num_texts, 0], counts]),
            tokens=num_texts + int(counts @ run_lengths),
            distinct=min(num_texts, 1) + int(run_lengths.sum()),
        )

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return probabilities with add-one-half smoothing, treating all unknown words as one extra entry."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


def iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-bounded blocks of encoded texts with their token ids and per-text offsets."""
    for batch in batches:
        for rows in slices_by_weight(batch["n_tokens"].to_numpy(), BLOCK_TOKENS):
            yield batch[rows], *decode_varint_lists(batch["ids"][rows])


def build_ngram_paths(ids: np.ndarray, order: int) -> np.ndarray:
    """Return one row per token with its id and the preceding ids, without crossing text boundaries."""
    paths = np.stack([np.roll(ids, lag) for lag in range(order)], axis=1)
    for lag in range(2, order):
        paths[paths[:, lag - 1] == BOUNDARY_ID, lag] = BOUNDARY_ID
    return paths


def _count_paths(
    paths: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Count equal paths by sorting on a hash. Collisions may split a path's total across several rows."""
    _, sort_indices = sort_with_indices((reduce(mix, paths.T, 0) >> 24).view(np.int64))
    paths = paths.take(sort_indices, axis=0)
    runs = run_offsets(*paths.T)
    totals = (
        np.diff(runs)
        if counts is None
        else np.add.reduceat(counts[sort_indices], runs[:-1], dtype=np.int64)
    )
    return paths.take(runs[:-1], axis=0), totals


def merge_partial_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
    max_paths: int = _MAX_UNMERGED_PATHS,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate one or more chunks of paths and their partial counts.

    Every corpus block may emit a count for the same path. Once the buffer exceeds ``max_paths``, counts
    are aggregated incrementally, so memory scales with distinct paths rather than the number of blocks.
    """
    buffer, num_buffered = [], 0
    for paths, counts in partial_counts:
        buffer.append((paths, counts))
        if (num_buffered := num_buffered + len(counts)) > max_paths:
            buffer = [_count_paths(*map(np.concatenate, zip(*buffer)))]
            num_buffered = len(buffer[0][1])
            max_paths = max(max_paths, 2 * num_buffered)
    return tuple(map(np.concatenate, zip(*buffer)))


def find_frequent_suffixes(
    texts: DataFrame, unigrams: Unigrams, order: int, shard_tokens: int
) -> SuffixCounts:
    """Return exact counts for paths shorter than ``order`` that would fill over a fifth of a shard.

    The result is sent to every task, so for very large corpora the threshold is raised to allow at most
    about two million paths per length. This only affects shard balance. Paths with rare words are skipped.
    """
    threshold = max(shard_tokens / _FREQUENT_PER_SHARD, unigrams.tokens / _MAX_FREQUENT)
    rare_run_starts = unigrams.first_ids[
        (unigrams.counts <= threshold) & (unigrams.first_ids > UNKNOWN_ID)
    ]
    first_rare_id = rare_run_starts.min(initial=unigrams.distinct + UNKNOWN_ID)

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, _ in iter_token_blocks(batches):
            paths = build_ngram_paths(ids, order - 1)
            for length in range(1, order):
                paths = paths[paths[:, length - 1] < first_rare_id]
                suffixes, counts = _count_paths(paths[:, :length])
                suffix_lists = list_array(
                    suffixes.ravel(), length * np.arange(len(counts) + 1)
                )
                yield make_record_batch(
                    _SUFFIX_COUNT_SCHEMA, len(counts), path=suffix_lists, count=counts
                )

    totals = (
        map_partitions(texts, count_suffixes, _SUFFIX_COUNT_SCHEMA)
        .groupBy("path")
        .agg(F.sum("count").alias("total"))
    )
    return {
        tuple(path): total
        for path, total in totals.filter(col("total") > threshold).collect()
    }


@dataclass(frozen=True)
class Sharding:
    """Skew-aware partitioner holding the shard count and the sorted hashes and counts of frequent suffixes."""

    shards: int
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, suffix_counts: SuffixCounts, num_tokens: int, shard_tokens: int
    ) -> "Sharding":
        hashes = np.zeros(len(suffix_counts), np.uint64)
        lengths = np.array(list(map(len, suffix_counts)), int)
        for depth in range(lengths.max(initial=0)):
            ids = np.array([path[depth] for path in suffix_counts if len(path) > depth])
            hashes[lengths > depth] = mix(hashes[lengths > depth], ids)
        sort_indices = np.argsort(hashes)
        counts = np.array(list(suffix_counts.values()), np.int64)
        return cls(
            max(math.ceil(num_tokens / shard_tokens), 1),
            hashes[sort_indices],
            counts[sort_indices],
        )

    def count_if_frequent(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.counts[indices] * (self.hashes[indices] == hashes)

    def deal(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign paths to shards. Return the indices that stably sort them by shard, and the sorted shard ids."""
        hashes = mix(0, paths[:, 0])
        unresolved = np.arange(len(paths))
        for context_ids in paths.T[1:]:
            unresolved = unresolved[self.count_if_frequent(hashes[unresolved]) > 0]
            hashes[unresolved] = mix(hashes[unresolved], context_ids[unresolved])
        shard_ids = (hashes % self.shards).astype(np.min_scalar_type(self.shards))
        sort_indices = np.argsort(shard_ids, kind="stable")
        return sort_indices, shard_ids[sort_indices]


def _count_blocks(
    order: int, sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, ids, _ in iter_token_blocks(batches):
        paths, counts = _count_paths(build_ngram_paths(ids, order))
        sort_indices, shard_ids = sharding.deal(paths)
        offsets = run_offsets(shard_ids)
        yield make_record_batch(
            _PACKED_COUNT_SCHEMA,
            len(offsets) - 1,
            shard=shard_ids[offsets[:-1]],
            ids=encode_varint_lists(
                paths.take(sort_indices, axis=0).ravel(), order * offsets
            ),
            counts=encode_varint_lists(counts[sort_indices], offsets),
        )


def build_packed_counts(texts: DataFrame, order: int, sharding: Sharding) -> DataFrame:
    """Count each block's paths, emitting one row of varint-encoded ``ids`` and ``counts`` per block and ``shard``.

    Every shard has at least one row.
    """
    empty_bytes = lit(b"")
    placeholder_rows = texts.sparkSession.range(
        sharding.shards, numPartitions=1
    ).select("id", empty_bytes, empty_bytes)
    return map_partitions(
        texts, partial(_count_blocks, order, sharding), _PACKED_COUNT_SCHEMA
    ).union(placeholder_rows)
