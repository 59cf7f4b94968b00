"""Upsert incoming rows into stored rows by key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

ACTION = "action"


def merge_by_key(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    *,
    compare_values: bool = False,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert incoming rows by ``key``. On a match, every column is overwritten, even with null.

    ``key`` must be unique on both sides. ``action`` is ``inserted``, ``updated`` or ``kept``. With
    ``compare_values``, an unchanged incoming row is marked ``kept``. ``previous`` maps extra
    output columns to the stored columns whose pre-merge values they hold.
    """
    value_cols = [name for name in stored_df.columns if name != key]
    old, new = col("_old"), col("_new")
    joined_df = stored_df.select(key, struct(*value_cols).alias("_old")).join(
        incoming_df.select(key, struct(*value_cols).alias("_new")), key, "full"
    )
    is_unchanged = new.isNull() | (new == old) if compare_values else new.isNull()
    action = (
        when(old.isNull(), "inserted").when(is_unchanged, "kept").otherwise("updated")
    )
    merged_values = coalesce(new, old)
    return joined_df.select(
        key,
        *(merged_values[name].alias(name) for name in value_cols),
        *(old[source].alias(name) for name, source in (previous or {}).items()),
        action.alias(ACTION),
    )


def union_stored_and_new(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Cast new rows to the stored schema and union them with the stored rows, adding an ``is_new`` flag."""
    cast_cols = (col(field.name).cast(field.dataType) for field in stored_df.schema)
    return stored_df.withColumn("is_new", lit(False)).union(
        new_df.select(*cast_cols, lit(True))
    )
