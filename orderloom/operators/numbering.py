"""Assign surrogate keys to dimension members, either from scratch (by name or path) or incrementally.

``dimensions`` must list parents before their children. Each group of the ``scope`` columns is
numbered independently. Ids have no gaps and depend only on the data, never on its partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    expr,
    lit,
    size,
    transform,
    when,
)

from orderloom.functions.text import tidy_label
from orderloom.model import Table
from orderloom.operators.columns import unpivot_variants, union_all
from orderloom.operators.members import (
    MEMBER_COLUMNS,
    key_map,
    get_distinct_label_pairs,
    filter_by_dimension,
    get_parent_dimensions,
)
from orderloom.operators.ordered import position, scan_in_order, sum_before
from orderloom.operators.rows import normalize_label_columns
from orderloom.scratch import materialize


@dataclass(frozen=True)
class NameNumbering:
    """Surrogate key assignment for members that reference their parent by name only.

    A root dimension is numbered in sorted order. At lower levels, a (name, parent name) pair
    produces one member under *every* parent with that name, numbered by the pair's first
    appearance and then by parent. Each pair therefore gets a block of consecutive ids. Only the
    blocks are sorted, and facts look up their keys without exploding the blocks into members.
    """

    blocks: DataFrame
    parents: Mapping[Table, Table]
    scope: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        dimensions: Sequence[Table],
        order_by: str,
        scope: Sequence[str] = (),
    ) -> Self:
        parents = get_parent_dimensions(dimensions)
        first_seen = when(col("parent_name").isNotNull(), col("first_seen"))
        pairs_df = get_distinct_label_pairs(df, dimensions, order_by, scope).withColumn(
            "first_seen", first_seen
        )
        blocks_df = scan_in_order(
            _with_block_sizes(pairs_df.drop("row_count"), parents, scope),
            [*scope, "dim_name"],
            ["first_seen", "member_name"],
            ids_before=sum_before(col("size")),
        )
        return cls(materialize(blocks_df) if parents else blocks_df, parents, scope)

    def key_map(self, dimension: Table) -> DataFrame:
        """Return the lowest id for each label or (label, parent label) pair."""
        keys_df = self.blocks.withColumn("member_id", expr("int(ids_before + 1)"))
        return key_map(keys_df, dimension, self.parents.get(dimension), self.scope)

    def members(self) -> DataFrame:
        if not self.parents:
            members_df = _explode_id_blocks(self.blocks).withColumn(
                "parent_id", lit(None).cast("int")
            )
            return members_df.select(*self.scope, *MEMBER_COLUMNS)

        # Rank same-name members at block level, since a name has only one block per parent name.
        name_window = Window.partitionBy(
            *self.scope, "dim_name", "member_name"
        ).orderBy("ids_before")
        parent_blocks_df = self.blocks.filter(_is_parent(self.parents)).withColumn(
            "namesakes_before", F.sum("size").over(name_window) - col("size")
        )
        ranked_parents_df = _explode_id_blocks(parent_blocks_df).select(
            *self.scope,
            col("dim_name").alias("parent_dimension"),
            col("member_name").alias("parent_name"),
            expr("int(namesakes_before + nth_parent)").alias("nth_parent"),
            col("member_id").alias("parent_id"),
        )
        # Repartition before exploding, because a few blocks can expand into many members.
        num_partitions = self.blocks.sparkSession.sparkContext.defaultParallelism
        return (
            _explode_id_blocks(self.blocks.repartition(num_partitions, "ids_before"))
            .withColumn("parent_dimension", _parent_dimension(self.parents))
            .join(ranked_parents_df, ranked_parents_df.columns[:-1], "left")
            .select(*self.scope, *MEMBER_COLUMNS)
        )


def _explode_id_blocks(blocks_df: DataFrame) -> DataFrame:
    """Return one row per member, with ``member_id`` and ``nth_parent`` (index among same-name parents)."""
    members_df = blocks_df.withColumn(
        "nth_parent", expr("explode(sequence(1, int(size)))")
    )
    return members_df.withColumn("member_id", expr("int(ids_before + nth_parent)"))


def _with_block_sizes(
    pairs_df: DataFrame, parents: Mapping[Table, Table], scope: Sequence[str]
) -> DataFrame:
    """Add ``size``: the number of parent-level members that match the pair's parent name.

    There is one such member for every path of names from that parent name to the root.
    """
    # Root-level names are unique, so only the third level and below can fan out.
    fan_out_parents = {
        child: parent for child, parent in parents.items() if parent in parents
    }
    if not fan_out_parents:
        return pairs_df.withColumn("size", lit(1))
    pairs_df = materialize(pairs_df)

    def get_ancestor_paths(child: Table) -> DataFrame:
        level = fan_out_parents[child]
        paths_df = filter_by_dimension(pairs_df, level).selectExpr(
            *scope,
            f"'{child.name}' AS dim_name",
            "member_name AS parent_name",
            "parent_name AS at",
        )
        while level := fan_out_parents.get(level):
            edges_df = filter_by_dimension(pairs_df, level).selectExpr(
                *scope, "member_name AS at", "parent_name AS next"
            )
            paths_df = (
                paths_df.join(edges_df, [*scope, "at"])
                .drop("at")
                .withColumnRenamed("next", "at")
            )
        return paths_df

    join_keys = [*scope, "dim_name", "parent_name"]
    sizes_df = (
        union_all(map(get_ancestor_paths, fan_out_parents))
        .groupBy(*join_keys)
        .agg(count("*").alias("size"))
    )
    return pairs_df.join(sizes_df, join_keys, "left").fillna(1, "size")


@dataclass(frozen=True)
class PathNumbering:
    """Surrogate key assignment by full hierarchy path, which keeps same-name members distinct.

    Root dimensions are numbered in sorted order, all others by first appearance.
    """

    paths: DataFrame
    parents: Mapping[Table, Table]
    scope: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        dimensions: Sequence[Table],
        order_by: str,
        scope: Sequence[str] = (),
    ) -> Self:
        parents = get_parent_dimensions(dimensions)
        variants = {
            table.name: {"path": array(_get_path_columns(table, parents))}
            for table in dimensions
        }
        paths_df = (
            unpivot_variants(df, [*scope, order_by], "dim_name", variants)
            .groupBy(*scope, "dim_name", "path")
            .agg(F.min(order_by).alias("first_seen"), count("*").alias("row_count"))
            .withColumn("path", transform("path", lambda label: tidy_label(label)))
            .groupBy(*scope, "dim_name", "path")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.sum("row_count").alias("row_count"),
            )
            .withColumn("first_seen", when(size("path") > 1, col("first_seen")))
        )
        numbered_df = scan_in_order(
            paths_df, [*scope, "dim_name"], ["first_seen", "path"], nth=position()
        )
        return cls(
            materialize(numbered_df.withColumn("member_id", expr("int(nth)"))),
            parents,
            scope,
        )

    def key_map(self, dimension: Table) -> DataFrame:
        """Return the id for each label path from the root level down to ``dimension``."""
        label_cols = _get_path_columns(dimension, self.parents)
        return filter_by_dimension(self.paths, dimension).selectExpr(
            *self.scope,
            *(
                f"get(path, {depth}) AS {label}"
                for depth, label in enumerate(label_cols)
            ),
            f"member_id AS {dimension.key}",
        )

    def members(self) -> DataFrame:
        """Return the members, each with the ``row_count`` of its path."""
        parent_ids_df = self.paths.filter(_is_parent(self.parents)).selectExpr(
            *self.scope,
            "dim_name AS parent_dimension",
            "path AS parent_path",
            "member_id AS parent_id",
        )
        derived_cols = {
            "member_name": element_at("path", -1),
            "parent_dimension": _parent_dimension(self.parents),
            "parent_path": F.slice("path", 1, size("path") - 1),
        }
        return (
            self.paths.withColumns(derived_cols)
            .join(parent_ids_df, parent_ids_df.columns[:-1], "left")
            .select(*self.scope, *MEMBER_COLUMNS, "row_count")
        )


def _get_path_columns(dimension: Table, parents: Mapping[Table, Table]) -> list[str]:
    ancestor_cols = (
        _get_path_columns(parents[dimension], parents) if dimension in parents else []
    )
    return [*ancestor_cols, dimension.label]


def _is_parent(parents: Mapping[Table, Table]) -> Column:
    return col("dim_name").isin([parent.name for parent in parents.values()])


def _parent_dimension(parents: Mapping[Table, Table]) -> Column:
    parent_dim_name = lit(None).cast("string")
    for child, parent in parents.items():
        parent_dim_name = when(col("dim_name") == child.name, parent.name).otherwise(
            parent_dim_name
        )
    return parent_dim_name


def build_new_lookup_members(
    df: DataFrame,
    stored_df: DataFrame,
    lookups: Sequence[Table],
    order_by: str,
    insert_condition: Column,
) -> DataFrame:
    """Return the lookup members missing from ``stored_df``, numbered by minimum ``order_by``, then name.

    New members must satisfy ``insert_condition``, a predicate on ``dim_name`` and ``member_name``.
    """
    new_members_df = (
        get_distinct_label_pairs(df, lookups, order_by)
        .join(stored_df, ["dim_name", "member_name"], "left_anti")
        .filter(insert_condition)
        .withColumn("parent_id", lit(None).cast("bigint"))
    )
    return _assign_ids_after(
        _max_stored_id(stored_df), new_members_df, ["first_seen", "member_name"]
    )


def build_new_hierarchy_members(
    df: DataFrame,
    stored_df: DataFrame,
    levels: Sequence[Table],
    order_by: str,
    insert_condition: Column,
) -> DataFrame:
    """Return the hierarchy members missing from ``stored_df`` for the label paths in ``df``.

    Each distinct path is resolved from the root down. Each level matches on name and parent id,
    using the lowest stored id or creating a new member; new members are numbered by first appearance.
    A path is truncated where it would need a new member that fails ``insert_condition``.
    """
    label_cols = [level.label for level in levels]
    raw_paths_df = df.groupBy(*label_cols).agg(F.min(order_by).alias("first_seen"))
    paths_df = normalize_label_columns(raw_paths_df, label_cols).withColumn(
        "parent_id", lit(None).cast("bigint")
    )
    max_id = _max_stored_id(stored_df)

    new_dfs = []
    for level in levels:
        join_keys = ["member_name", "parent_id"] if new_dfs else ["member_name"]
        existing_df = filter_by_dimension(stored_df, level)
        paths_df = materialize(paths_df.withColumnRenamed(level.label, "member_name"))
        unmatched_df = (
            paths_df.groupBy("member_name", "parent_id")
            .agg(F.min("first_seen").alias("first_seen"))
            .join(existing_df, join_keys, "left_anti")
            .withColumn("dim_name", lit(level.name))
            .filter(insert_condition)
        )
        new_dfs.append(
            _assign_ids_after(max_id, unmatched_df, ["first_seen", *join_keys])
        )
        resolved_df = (
            union_all([existing_df, new_dfs[-1]])
            .groupBy(*join_keys)
            .agg(F.min("member_id").alias("taken"))
        )
        paths_df = paths_df.join(resolved_df, join_keys).withColumn(
            "parent_id", col("taken")
        )
        paths_df = paths_df.drop("member_name", "taken")
    return union_all(new_dfs)


def _max_stored_id(stored_df: DataFrame) -> Column:
    """Return the maximum stored id for a row's dimension, or 0. Collects one value per dimension."""
    max_id = lit(0).cast("bigint")
    for dim_name, member_id in (
        stored_df.groupBy("dim_name").agg(F.max("member_id")).collect()
    ):
        max_id = when(col("dim_name") == dim_name, member_id).otherwise(max_id)
    return max_id


def _assign_ids_after(
    max_id: Column, new_members_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    numbered_df = scan_in_order(new_members_df, ["dim_name"], order_by, nth=position())
    return numbered_df.withColumn("member_id", max_id + col("nth")).select(
        *MEMBER_COLUMNS
    )
