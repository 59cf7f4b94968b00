"""Link 64-bit fingerprints within a Hamming distance using the generalized pigeonhole principle.

Split the bits into m parts and give part i a threshold t_i >= -1. If the thresholds sum to
distance - m + 1, two fingerprints within the distance differ by at most t_i bits in some part i
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation gives the exact
result, so each fingerprint uses the one with the lowest estimated cost.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    col,
    collect_list,
    exists,
    explode,
    getbit,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from orderloom.llm.tasks import make_record_batch, map_partitions
from orderloom.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 1024
"""Up to this size, scanning a whole bucket is cheaper than enumerating neighbours."""

_HISTOGRAM_BITS = 16
_PROBE_COST = 16
"""Shuffling one probe costs about as much as verifying this many candidates."""
_ROWS_PER_BATCH = 2**18

_BIT_PAIR_SCHEMA = pa.schema([("pair", pa.int32()), ("both_set", pa.int64())])
_PROBE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("key", pa.int64()), ("fingerprint", pa.int64())]
)

BitGroup = tuple[int, ...]


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _bit_flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    """Return all XOR masks that flip at most ``max_flips`` of the given bits."""
    return [
        _bit_mask(subset)
        for num_flips in range(max_flips + 1)
        for subset in combinations(bits, num_flips)
    ]


def bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Compute the absolute pairwise bit correlations over all ``count`` fingerprints."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both_set = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS), np.int64)
        for batch in batches:
            bits = _bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
            both_set += (bits.T @ bits).astype(np.int64)
        pairs = np.flatnonzero(both_set)
        yield make_record_batch(
            _BIT_PAIR_SCHEMA, len(pairs), pair=pairs, both_set=both_set.flat[pairs]
        )

    joint_probabilities = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    pair_counts = (
        map_partitions(fingerprints, count_pairs, _BIT_PAIR_SCHEMA)
        .groupBy("pair")
        .sum("both_set")
    )
    for pair, both_set in pair_counts.collect():
        joint_probabilities.flat[pair] = both_set / count
    means = joint_probabilities.diagonal()
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    return np.abs(joint_probabilities - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )


def group_correlated_bits(correlations: np.ndarray, part_count: int) -> list[BitGroup]:
    """Partition the bits by greedily adding the unassigned bit most correlated with the current part.

    This concentrates skew in a few parts, which affected fingerprints can avoid through their thresholds.
    """
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining_parts in range(part_count, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            correlation_sums = correlations[np.ix_(unassigned, part or unassigned)].sum(
                axis=1
            )
            part.append(unassigned.pop(int(correlation_sums.argmax())))
        parts.append(tuple(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming, indexed as ``[part, fingerprint]``.

    ``costs[part, t + 1, fingerprint]`` is the cost of threshold t, from -1 to the distance. A valid
    allocation uses a budget of exactly distance + 1 units, where threshold t takes t + 1 units.
    """
    part_count, num_thresholds, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, part_count):
        totals = [
            min_costs[budget::-1] + costs[part, : budget + 1]
            for budget in range(num_thresholds)
        ]
        choices.append(np.stack([total.argmin(axis=0) for total in totals]))
        min_costs = np.stack([total.min(axis=0) for total in totals])
    units = np.empty((part_count, num_fingerprints), np.int64)
    units[0] = num_thresholds - 1
    for part in range(part_count - 1, 0, -1):
        units[part] = choices[part - 1][units[0], np.arange(num_fingerprints)]
        units[0] -= units[part]
    return units - 1


def _split_for_histograms(part: BitGroup) -> list[BitGroup]:
    return [
        part[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(part), _HISTOGRAM_BITS)
    ]


@dataclass(frozen=True)
class ProbePlan:
    """A bit partitioning with fixed-size histograms for estimating candidate counts.

    ``rings[segment][d, v]`` is the fraction of fingerprints that differ from the value v in exactly d
    of the segment's bits. The segments of a part are assumed to be independent.
    """

    parts: list[BitGroup]
    rings: dict[BitGroup, np.ndarray]
    count: int
    distance: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, count: int, distance: int) -> "ProbePlan":
        parts = group_correlated_bits(
            bit_correlations(fingerprints, count), distance // 2 + 1
        )
        segments = [
            segment for part in parts for segment in _split_for_histograms(part)
        ]
        values = [
            sum(
                getbit("fingerprint", lit(bit)) * (1 << position)
                for position, bit in enumerate(segment)
            )
            for segment in segments
        ]
        histogram = (
            fingerprints.select(posexplode(array(*values)))
            .groupBy("pos", "col")
            .count()
            .toArrow()
        )
        rings = np.zeros((len(segments), distance + 1, 2**_HISTOGRAM_BITS), np.float32)
        rings[histogram["pos"].to_numpy(), 0, histogram["col"].to_numpy()] = histogram[
            "count"
        ].to_numpy() / max(count, 1)
        for position in range(_HISTOGRAM_BITS):
            rings[:, 1:] += rings[
                :, :-1, np.arange(2**_HISTOGRAM_BITS) ^ (1 << position)
            ]
        return cls(parts, dict(zip(segments, rings)), count, distance)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return estimated candidate counts plus probe costs, as input to :func:`allocate_thresholds`."""
        bits = _bit_matrix(fingerprints)
        radii = range(self.distance + 1)

        def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    (left[: radius + 1] * right[radius::-1]).sum(axis=0)
                    for radius in radii
                ]
            )

        costs = np.zeros((len(self.parts), self.distance + 2, len(fingerprints)))
        for cost, part in zip(costs, self.parts):
            selectivities = [
                self.rings[segment][
                    :, bits[:, segment] @ (1 << np.arange(len(segment)))
                ]
                for segment in _split_for_histograms(part)
            ]
            probe_counts = np.array(
                [[math.comb(len(part), radius)] for radius in radii]
            )
            cost[1:] = np.cumsum(
                self.count * reduce(convolve, selectivities)
                + _PROBE_COST * probe_counts,
                axis=0,
            )
        return costs


def _generate_probes(
    plan: ProbePlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every probe key within the allocated threshold, for each fingerprint and part."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(plan.costs(fingerprints))
        for part_id, (part, part_thresholds) in enumerate(zip(plan.parts, thresholds)):
            for threshold in np.unique(part_thresholds[part_thresholds >= 0]):
                flip_masks = np.array(_bit_flip_masks(part, threshold))
                queries = fingerprints[part_thresholds == threshold]
                for chunk in np.array_split(
                    queries, len(queries) * len(flip_masks) // _ROWS_PER_BATCH + 1
                ):
                    keys = ((chunk & _bit_mask(part))[:, None] ^ flip_masks).ravel()
                    yield make_record_batch(
                        _PROBE_SCHEMA,
                        len(keys),
                        part=part_id,
                        key=keys,
                        fingerprint=chunk.repeat(len(flip_masks)),
                    )


def _link_by_meet_in_the_middle(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return sets of linked fingerprints, at a fixed cost per fingerprint regardless of density.

    Two fingerprints are within the distance if and only if some midpoint is within floor(distance / 2)
    of one and ceil(distance / 2) of the other. Group size is bounded by the midpoint's
    neighbourhood: at most 65 fingerprints for a distance of 2.
    """
    flip_masks = explode(
        lit(_bit_flip_masks(range(FINGERPRINT_BITS), (distance + 1) // 2)).cast(
            "array<bigint>"
        )
    )
    return (
        fingerprints.select("fingerprint", flip_masks.alias("flip"))
        .groupBy(col("fingerprint").bitwiseXOR(col("flip")))
        .agg(
            collect_list("fingerprint").alias("linked"),
            F.min(bit_count("flip")).alias("nearest"),
        )
        .filter((size("linked") > 1) & (col("nearest") <= distance // 2))
        .select("linked")
    )


def find_hamming_links(
    df: DataFrame, distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``linked`` arrays with the same connected components as all ``fingerprint`` pairs within ``distance``.

    Duplicate fingerprints form one node. Probes are verified against buckets of at most ``max_bucket_size``
    members. Fingerprints that belong to or probe a larger bucket are linked by neighbour enumeration
    instead, so no link is lost and no step is quadratic in the group size.
    """
    fingerprint = col("fingerprint")
    distinct_df, metrics = materialize_with_metrics(
        df.select(fingerprint).distinct(), rows=F.count("*")
    )
    plan = ProbePlan.fit(distinct_df, metrics["rows"], distance)
    probes = map_partitions(distinct_df, partial(_generate_probes, plan), _PROBE_SCHEMA)

    bucket_keys = ["part", "key"]
    entries = [
        struct(
            lit(part_id).alias("part"),
            fingerprint.bitwiseAND(_bit_mask(part)).alias("key"),
        )
        for part_id, part in enumerate(plan.parts)
    ]
    index = distinct_df.select(inline(array(*entries)), fingerprint)
    hot_buckets = materialize(
        index.groupBy(*bucket_keys)
        .count()
        .filter(col("count") > max_bucket_size)
        .select(*bucket_keys)
    )
    buckets = (
        index.join(hot_buckets, bucket_keys, "left_anti")
        .groupBy(*bucket_keys)
        .agg(collect_list(fingerprint).alias("members"))
    )

    def is_smaller_neighbour(member: Column) -> Column:
        return (member < fingerprint) & (
            bit_count(member.bitwiseXOR(fingerprint)) <= distance
        )

    # Force a sort-merge join. Spark estimates both sides from the fingerprint file sizes, although each
    # fingerprint has dozens of probes, and would otherwise collect all probes on the driver to broadcast them.
    linked = (
        probes.join(buckets.hint("merge"), bucket_keys)
        .filter(exists("members", is_smaller_neighbour))
        .select(
            array_append(F.filter("members", is_smaller_neighbour), fingerprint).alias(
                "linked"
            )
        )
    )
    if hot_buckets.isEmpty():
        return linked
    hot_fingerprints = (
        index.unionByName(probes)
        .join(hot_buckets, bucket_keys, "left_semi")
        .select(fingerprint)
        .distinct()
    )
    return linked.unionByName(_link_by_meet_in_the_middle(hot_fingerprints, distance))
