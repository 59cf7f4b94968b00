"""Connected components of bigint nodes, using union-find within tasks and pointer jumping across them.

Each task contracts bounded batches of edges into star graphs, so the algorithm converges in a few
iterations, and each batch emits at most one edge per node regardless of its degree.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    size,
)

from orderloom.llm.tasks import make_record_batch, map_partitions
from orderloom.operators.skew import join_lookup
from orderloom.scratch import materialize_with_metrics

NODES_PER_TASK = 250_000

_MEMBERS_PER_BATCH = 2**20
_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("lower", pa.int64())])


def _build_star_edges(node_sets: pa.Array) -> pa.RecordBatch:
    """Merge overlapping sets and link each non-root node to the minimum node of its component."""
    sizes = node_sets.value_lengths().to_numpy()
    nodes, members = np.unique(node_sets.flatten().to_numpy(), return_inverse=True)
    first_members = members[np.cumsum(sizes) - sizes].repeat(sizes)
    root = np.arange(len(nodes))
    while (root[members] != root[first_members]).any():
        endpoint_roots = root[members], root[first_members]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return make_record_batch(
        _EDGE_SCHEMA,
        len(non_roots),
        node=nodes[non_roots],
        lower=nodes[root[non_roots]],
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Array] = []
    for batch in batches:
        buffer.append(batch["linked"])
        if sum(len(node_sets.values) for node_sets in buffer) >= _MEMBERS_PER_BATCH:
            yield _build_star_edges(pa.concat_arrays(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_arrays(buffer))


def _contract_graph(node_sets: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``lower`` neighbours after contraction and their minimum, ``least``."""
    star_edges = map_partitions(node_sets, _contract_partition, _EDGE_SCHEMA)
    return star_edges.groupBy("node").agg(
        collect_set("lower").alias("lower"), F.min("lower").alias("least")
    )


def _save(forest: DataFrame) -> tuple[DataFrame, Row]:
    """Materialise the forest and collect convergence metrics.

    Nodes are never dropped and ``least`` never increases, so equal totals mean that no pointer changed.
    """
    totals = {"nodes": count("*"), "depth": F.sum(col("least").cast("decimal(38,0)"))}
    return materialize_with_metrics(forest, forks=count_if(size("lower") > 1), **totals)


def find_connected_components(
    node_sets: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``group``, the minimum node of its connected component.

    Nodes that share a ``linked`` array are connected. The minimum node itself has no output row.
    """
    forest, metrics = _save(_contract_graph(node_sets))
    while metrics.nodes:
        prev_metrics = metrics
        num_partitions = math.ceil(metrics.nodes / nodes_per_task)
        parent_lookup = forest.select(
            col("node").alias("least"), col("least").alias("beyond")
        )
        linked = concat("lower", array("node", coalesce("beyond", "least"))).alias(
            "linked"
        )
        expanded_sets = (
            join_lookup(forest, parent_lookup, ["least"], ["node"])
            .select(linked)
            .coalesce(num_partitions)
        )
        forest, metrics = _save(_contract_graph(expanded_sets).coalesce(num_partitions))
        if metrics == prev_metrics and not metrics.forks:
            break
    return forest.select("node", col("least").alias("group"))
