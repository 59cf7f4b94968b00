"""A compact n-gram trie, based on Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently".

Level k holds the nodes of depth k in sorted order. ``pointers`` give the range of each parent's
children. ``labels`` store each child's word id offset by the last label before that range, so
each level is a single increasing sequence. Both are Elias-Fano encoded, and a child is found by a
successor search relative to its context's base label.
"""

from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import factorize, lengths_to_offsets, run_offsets
from orderloom.llm.elias_fano import EliasFano
from orderloom.llm.task_files import map_file, publish_file

_NUM_QUANTIZATION_BINS = 256


def quantize(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize into 256 equal-width bins. Return a one-byte code per value and each bin's weighted mean."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.float32)
    codes = np.rint(
        (values - values.min()) * ((_NUM_QUANTIZATION_BINS - 1) / (np.ptp(values) or 1))
    ).astype(np.uint8)
    means = np.bincount(codes, values * weights) / np.maximum(
        np.bincount(codes, weights), 1
    )
    return codes, means.astype(np.float32)


@dataclass(frozen=True)
class TrieLevel:
    """The trie nodes at one depth. The deepest level has no back-off weights."""

    pointers: np.ndarray
    labels: np.ndarray
    probability_codes: np.ndarray
    probabilities: np.ndarray
    backoff_codes: np.ndarray
    backoffs: np.ndarray

    @staticmethod
    def link(
        parents: np.ndarray, ids: np.ndarray, parent_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``pointers`` and ``labels`` for nodes that are sorted by parent and id."""
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        deltas = np.diff(ids, prepend=ids[:1])
        first_children = run_offsets(parents)[:-1]
        deltas[first_children] = ids[first_children] + 1
        return (
            EliasFano.encode(pointers).words,
            EliasFano.encode(lengths_to_offsets(deltas)).words,
        )


class TrieMatches(NamedTuple):
    """Each path's match depth, the probability at that depth and the last back-off weight encountered."""

    depths: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray


class NgramTrie:
    def __init__(self, levels: list[TrieLevel]):
        self.levels = levels
        self._sequences = [
            (EliasFano(level.pointers), EliasFano(level.labels)) for level in levels
        ]

    def save(self, path: str) -> None:
        """Write an uncompressed Arrow file with one row per level."""
        names = [field.name for field in fields(TrieLevel)]
        table = pa.table(
            {name: [getattr(level, name) for level in self.levels] for name in names}
        )
        with publish_file(path) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write_table(table)

    @classmethod
    def open(cls, path: str) -> "NgramTrie":
        """Memory-map a saved trie. Levels are zero-copy views that are decoded lazily during lookups."""
        batch = pa.ipc.open_file(map_file(path)).get_batch(0)
        return cls(
            [
                TrieLevel(*(cell.values.to_numpy() for cell in row))
                for row in zip(*batch.columns)
            ]
        )

    def _children(self, depth: int, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given id, or -1 if absent. Lookups are deduplicated."""
        pointers, labels = self._sequences[depth]
        id_range = ids.max() + 1
        unique_keys, inverse_indices = factorize(parents * id_range + ids)
        parents = unique_keys // id_range
        runs = run_offsets(parents)
        contexts = parents[runs[:-1]]
        run_lengths = np.diff(runs)
        bases = labels[pointers[contexts]].repeat(run_lengths)
        ends = pointers[contexts + 1].repeat(run_lengths)
        positions, is_equal = labels.successor(
            bases + (unique_keys - parents * id_range) + 1
        )
        return (positions * (is_equal & (positions <= ends)) - 1).take(inverse_indices)

    def longest_match(self, paths: np.ndarray) -> TrieMatches:
        """Find the longest prefix match for each path. All results are 0 for a path whose first id is missing."""
        num_paths = len(paths)
        depths = np.zeros(num_paths, np.int8)
        probabilities = np.zeros(num_paths)
        backoffs = np.zeros(num_paths)
        matched = np.arange(num_paths)
        nodes = np.zeros(num_paths, np.int64)
        for depth, (level, ids) in enumerate(zip(self.levels, paths.T)):
            if not len(matched):
                break
            nodes = self._children(depth, nodes, ids[matched])
            found = np.flatnonzero(nodes >= 0)
            matched, nodes = matched[found], nodes[found]
            depths[matched] = depth + 1
            probabilities[matched] = level.probabilities.take(
                level.probability_codes[nodes]
            )
            if len(level.backoff_codes):
                backoffs[matched] = level.backoffs.take(level.backoff_codes[nodes])
        return TrieMatches(depths, probabilities, backoffs)
