"""Dimension members: the rows of the lookup and geography tables, which map labels to surrogate keys.

Jobs process all member tables as one long-format DataFrame with the columns ``dim_name``,
``member_id``, ``member_name`` and ``parent_id``, so that the number of scans and shuffles does not
grow with the number of dimensions. A *key map* is a DataFrame of labels whose last column is their
surrogate key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from orderloom.functions.text import tidy_label
from orderloom.model import SNOWFLAKE, Table
from orderloom.operators.columns import unpivot_variants, union_all
from orderloom.operators.skew import join_lookup
from orderloom.scratch import materialize

MEMBER_COLUMNS = ("dim_name", "member_id", "member_name", "parent_id")


def union_members(
    tables: Mapping[str, DataFrame], dimensions: Sequence[Table]
) -> DataFrame:
    """Union the per-dimension member tables into one long-format DataFrame."""
    return union_all(
        tables[table.name].selectExpr(
            f"'{table.name}' AS dim_name",
            f"{table.key} AS member_id",
            f"{table.name_column} AS member_name",
            f"{table.foreign_keys[0].column if table.foreign_keys else 'int(NULL)'} AS parent_id",
        )
        for table in dimensions
    )


def split_members(
    members_df: DataFrame, dimensions: Sequence[Table]
) -> dict[str, DataFrame]:
    """Split long-format members into one table per dimension, using each table's column names."""
    return {
        table.name: filter_by_dimension(members_df, table).selectExpr(
            *(f"{old} AS {new}" for old, new in zip(MEMBER_COLUMNS[1:], table.columns))
        )
        for table in dimensions
    }


def filter_by_dimension(df: DataFrame, dimension: Table) -> DataFrame:
    return df.filter(f"dim_name = '{dimension.name}'")


def get_parent_dimensions(dimensions: Sequence[Table]) -> dict[Table, Table]:
    """Map each dimension to its parent, if that parent is also in ``dimensions``."""
    tables_by_name = {table.name: table for table in dimensions}
    return {
        table: tables_by_name[foreign_key.parent]
        for table in dimensions
        for foreign_key in table.foreign_keys
        if foreign_key.parent in tables_by_name
    }


def get_distinct_label_pairs(
    df: DataFrame, dimensions: Sequence[Table], order_by: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each dimension's distinct normalized (``member_name``, ``parent_name``) pairs in one scan.

    ``first_seen`` is the pair's minimum ``order_by`` and ``row_count`` its number of rows, both
    within each group of the ``scope`` columns. Rows are pre-aggregated by their raw labels, so
    normalization runs once per distinct raw pair rather than once per row.
    """
    parents = get_parent_dimensions(dimensions)
    variants = {
        table.name: {
            "member_name": expr(f"string({table.label})"),
            "parent_name": expr(
                f"string({parents[table].label if table in parents else 'NULL'})"
            ),
        }
        for table in dimensions
    }
    group_cols = (*scope, "dim_name", "member_name", "parent_name")
    has_parent = col("dim_name").isin([table.name for table in parents])
    normalized_labels = {
        "member_name": tidy_label(col("member_name")),
        "parent_name": when(has_parent, tidy_label(col("parent_name"))),
    }
    return (
        unpivot_variants(df, [*scope, order_by], "dim_name", variants)
        .groupBy(*group_cols)
        .agg(F.min(order_by).alias("first_seen"), count("*").alias("row_count"))
        .withColumns(normalized_labels)
        .groupBy(*group_cols)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("row_count").alias("row_count"),
        )
    )


def get_members_with_parent_names(
    tables: Mapping[str, DataFrame], dimensions: Sequence[Table]
) -> DataFrame:
    """Return long-format members with their ``parent_name``, dropping orphaned members."""

    def with_parent_name(dimension: Table) -> DataFrame:
        members_df = union_members(tables, [dimension])
        parent = _get_declared_parent(dimension)
        if parent is None:
            return members_df.withColumn("parent_name", lit(None).cast("string"))
        parent_names_df = tables[parent.name].select(parent.key, parent.name_column)
        return members_df.join(
            parent_names_df.toDF("parent_id", "parent_name"), "parent_id"
        )

    return union_all(map(with_parent_name, dimensions))


def build_stored_key_maps(
    tables: Mapping[str, DataFrame], dimensions: Sequence[Table]
) -> list[DataFrame]:
    """Build one key map per dimension, with the lowest stored id per label or (label, parent label)."""
    keys_df = materialize(
        get_members_with_parent_names(tables, dimensions)
        .groupBy("dim_name", "member_name", "parent_name")
        .agg(F.min("member_id").alias("member_id"))
    )
    return [
        key_map(keys_df, table, _get_declared_parent(table)) for table in dimensions
    ]


def _get_declared_parent(dimension: Table) -> Table | None:
    return (
        SNOWFLAKE[dimension.foreign_keys[0].parent] if dimension.foreign_keys else None
    )


def key_map(
    keys_df: DataFrame,
    dimension: Table,
    parent: Table | None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Select a dimension's key map from long-format ``keys_df``, which has one ``member_id`` per name pair."""
    return filter_by_dimension(keys_df, dimension).selectExpr(
        *scope,
        f"member_name AS {dimension.label}",
        *([f"parent_name AS {parent.label}"] if parent else []),
        f"member_id AS {dimension.key}",
    )


def join_surrogate_keys(
    df: DataFrame, key_maps: Sequence[DataFrame], row_id_col: str
) -> DataFrame:
    """Add each key map's last column by joining on its other columns. Unmatched rows get null.

    Small key maps are broadcast. For large ones, hot labels are salted by ``row_id_col``.
    """
    for key_map_df in key_maps:
        df = join_lookup(df, key_map_df, key_map_df.columns[:-1], [row_id_col])
    return df
