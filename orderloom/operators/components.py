"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and each iteration roughly halves the length of long paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from orderloom.operators.skew import with_group_minimum
from orderloom.scratch import materialize, materialize_with_metrics


def connected_components(
    edges_df: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node id reachable from it.

    Only nodes connected to a smaller node are returned; any other node is its own component id.
    """
    oriented_edges_df = materialize(
        edges_df.filter(col(src_column) != col(dst_column)).select(
            greatest(src_column, dst_column).alias("high"),
            least(src_column, dst_column).alias("low"),
        )
    )
    while True:
        oriented_edges_df, metrics = materialize_with_metrics(
            _small_star(_large_star(oriented_edges_df)), moved=count_if("moved")
        )
        if not metrics["moved"]:
            return oriented_edges_df.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    bidirectional_edges = [
        struct(col(node).alias("node"), col(neighbor).alias("neighbour"))
        for node, neighbor in (("high", "low"), ("low", "high"))
    ]
    neighbors_df = with_group_minimum(
        edges_df.select(inline(array(*bidirectional_edges))),
        ["node"],
        "neighbour",
        "least",
    )
    return neighbors_df.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"),
        least("node", "least").alias("low"),
        (col("least") < col("node")).alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    is_above_minimum = col("low") > col("least")
    return (
        with_group_minimum(edges_df, ["high"], "low", "least")
        .select(
            when(is_above_minimum, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | is_above_minimum).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
