import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderloom.llm.link_groups import find_connected_components
from orderloom.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_links,
)
from orderloom.llm.queries import read_table, simhash_groups
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.operators.skew import LOOKUP_BROADCAST_BYTES_SETTING
from orderloom.session import changed_settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    ascii_lower,
    read_rows,
    split_on_whitespace,
    write_tables,
)
from tests.metrics import shuffled_bytes


def simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def groups_of(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(docs):
    fingerprints = [simhash(text) for _, text in docs]
    components = groups_of(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )
    ids_by_component = {}
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        ids_by_component.setdefault(components[fingerprint], set()).add(doc_id)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(ids_by_component[components[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
    ]


def test_groups_match_brute_force(spark, tables):
    assert_rows_equal(
        simhash_groups(spark, tables), brute_force(read_rows(tables, "documents"))
    )


def test_groups_match_brute_force_with_broadcast_disabled(spark, odd_tables):
    with changed_settings(
        spark,
        {
            LOOKUP_BROADCAST_BYTES_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_rows_equal(
            simhash_groups(spark, odd_tables), brute_force(EDGE_CASE_DOCUMENTS)
        )


def test_grouping_stays_distributed_with_broadcast_enabled(spark, tmp_path):
    tables = write_tables(
        tmp_path, documents=[(n, f"text number {n}") for n in range(2000)]
    )

    def measure_shuffle_bytes(threshold):
        with changed_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            return shuffled_bytes(
                spark, lambda: simhash_groups(spark, tables).collect()
            )

    assert measure_shuffle_bytes("10m") > 0.8 * measure_shuffle_bytes("-1")


def test_large_group_lookup_is_not_broadcast_despite_small_compressed_size(
    spark, tmp_path, capsys
):
    tables = write_tables(
        tmp_path, documents=[(n, f"text number {n // 2}") for n in range(4000)]
    )
    with changed_settings(
        spark,
        {
            LOOKUP_BROADCAST_BYTES_SETTING: "50000",
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        },
    ):
        groups_df = simhash_groups(spark, tables)
        actual = sorted((row.doc_id, row.component_id) for row in groups_df.collect())
        groups_df.explain()
    assert actual == [(n, n - n % 2) for n in range(4000)]
    assert (
        "SortMergeJoin [group"
        in capsys.readouterr().out.partition("== Initial Plan ==")[0]
    )


def test_deduplication_keeps_one_complete_row_per_group(spark, odd_tables):
    docs_df = read_table(spark, odd_tables, "documents")
    deduplicated_df = drop_near_duplicates(docs_df)
    fingerprints = [simhash(text) for _, text in EDGE_CASE_DOCUMENTS]
    components = groups_of(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )
    min_id_by_component = {
        components[int(fingerprint, 16)]: component_id
        for _, fingerprint, component_id in brute_force(EDGE_CASE_DOCUMENTS)
    }
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert len(rows) == len(min_id_by_component)
    assert {
        components[simhash(row.text)]: row.doc_id for row in rows
    } == min_id_by_component


@pytest.mark.parametrize(
    "distance, max_bucket",
    [(0, 1024), (1, 1024), (2, 1024), (2, 3), (3, 1024), (3, 12)],
)
def test_components_match_brute_force_on_skewed_fingerprints(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(500):
        base_fingerprint = rng.choice(fingerprints[:3] + fingerprints[-20:])
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(3, 64, 3), rng.randint(1, 4)))
        )
    signed_fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints] * 2, "fingerprint bigint"
    )
    edges = find_connected_components(
        find_hamming_links(fingerprints_df, distance, max_bucket)
    ).collect()
    assert groups_of(signed_fingerprints, edges) == groups_of(
        signed_fingerprints, find_pairs_within_distance(signed_fingerprints, distance)
    )


def test_probes_are_not_broadcast_despite_small_size_estimate(spark, capsys):
    fingerprints_df = spark.range(2000).selectExpr("xxhash64(id) AS fingerprint")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        edges_df = find_hamming_links(fingerprints_df, 2)
        assert edges_df.collect() == []
        edges_df.explain()
    assert set(re.findall(r"(\w+Join).*Inner", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize(
    "look_ups", [{}, {LOOKUP_BROADCAST_BYTES_SETTING: "0"}], ids=["broadcast", "salted"]
)
def test_finds_chain_and_star_components_across_partitions(spark, look_ups):
    rng = random.Random(7)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    chain, (hub, *spokes) = nodes[:600], nodes[600:]
    edges = [*zip(chain, chain[1:]), *((hub, spoke) for spoke in spokes)]
    edges_df = spark.createDataFrame(
        [(edge,) for edge in edges], "linked array<bigint>"
    ).repartition(9)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"} | look_ups
    ):
        components_df = find_connected_components(edges_df, nodes_per_task=100)
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for component in (chain, nodes[600:])
            for node in component
            if node > min(component)
        ],
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    costs[:, 0] = 0
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    for query, query_thresholds in enumerate(thresholds.T):
        valid_allocations = (
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        )
        min_cost = min(
            costs[range(3), allocation, query].sum() for allocation in valid_allocations
        )
        assert costs[range(3), query_thresholds + 1, query].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_are_grouped_together():
    correlations = np.eye(64)
    correlated_bits = np.arange(1, 64, 4)
    correlations[np.ix_(correlated_bits, correlated_bits)] = 0.9
    bit_groups = group_correlated_bits(correlations, 3)
    assert sorted(bit for group in bit_groups for bit in group) == list(range(64))
    assert set(correlated_bits) <= set(bit_groups[0])
