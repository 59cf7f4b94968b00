"""Detect data lost or distorted by the model's simplifications. ``df`` holds accepted feed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    every,
    lit,
    min_by,
    struct,
)

from orderloom import model
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.operators.columns import frame_from_values, unpivot_variants, union_all
from orderloom.operators.members import (
    join_surrogate_keys,
    get_distinct_label_pairs,
    filter_by_dimension,
    union_members,
)
from orderloom.operators.rows import keep_first
from orderloom.plans.cleaning import PER_BATCH, normalize_values
from orderloom.plans.silver import assign_surrogate_keys
from orderloom.scratch import materialize

ENTITIES = {
    "order": (
        "order_id",
        ("customer_id", "order_status", "delivery_status", "shipping_mode"),
    ),
    "customer": (
        "customer_id",
        ("customer_email", "customer_street", "customer_zipcode", "customer_segment"),
    ),
    "product": ("product_card_id", ("category_id", "product_price", "product_name")),
}
"""For each keep-first entity, its ID column and the attributes that should be consistent per ID."""


def find_keep_first_conflicts(df: DataFrame) -> DataFrame:
    """Find orders, customers and products with conflicting attribute values.

    ``overruled_rows`` counts the rows whose value differs from the one kept by deduplication.
    """
    required_columns = dict.fromkeys(
        name for key, attributes in ENTITIES.values() for name in (key, *attributes)
    )
    df = materialize(df.select(ROW_NO, *required_columns))

    def unpivot_attributes(entity: str) -> DataFrame:
        key, attributes = ENTITIES[entity]
        versions_df = (
            df.filter(col(key).isNotNull())
            .groupBy(col(key).alias("entity_id"), *attributes)
            .agg(count("*").alias("row_count"), F.min(ROW_NO).alias("first_seen"))
        )
        variants = {name: {"value": col(name).cast("string")} for name in attributes}
        values_df = unpivot_variants(
            normalize_values(versions_df),
            ["entity_id", "row_count", "first_seen"],
            "column_name",
            variants,
        )
        return values_df.withColumn("entity", lit(entity))

    group_keys = ("entity", "entity_id", "column_name")
    return (
        union_all(map(unpivot_attributes, ENTITIES))
        .groupBy(*group_keys, "value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen").alias("first_seen"),
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("value_count"),
            F.min("first_seen").alias("kept_row_no"),
            (F.sum("row_count") - min_by("row_count", "first_seen")).alias(
                "overruled_rows"
            ),
        )
        .filter(col("value_count") > 1)
    )


def find_misplaced_orders(df: DataFrame) -> DataFrame:
    """Find orders that roll up to the wrong country, region or market when geography is linked by name."""
    levels = (model.MARKET, model.REGION, model.COUNTRY, model.STATE)
    label_columns = [level.label for level in reversed(levels)]
    df = materialize(df.select(ROW_NO, "order_id", *label_columns))
    label_pairs_df = get_distinct_label_pairs(df, levels, ROW_NO)
    parent_links_df = materialize(
        keep_first(label_pairs_df, ["dim_name", "member_name"], ["first_seen"])
    )

    rollup_columns = ("order_state", "model_country", "model_region", "model_market")
    parent_lookups = [
        filter_by_dimension(parent_links_df, level)
        .select("member_name", "parent_name")
        .toDF(child, parent)
        for level, child, parent in zip(
            reversed(levels), rollup_columns, rollup_columns[1:]
        )
    ]
    orders_df = normalize_values(keep_first(df, ["order_id"], [ROW_NO]))
    return (
        join_surrogate_keys(orders_df, parent_lookups, model.ORDERS.key)
        .filter(array(*label_columns) != array(*rollup_columns))
        .select("order_id", *label_columns, *rollup_columns[1:])
    )


def detect_batch_key_drift(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report which stored member each lookup key would resolve to if keys were assigned per batch."""
    lookups = model.ORDER_LOOKUPS
    df = materialize(
        df.select(RUN_TS, ROW_NO, "order_id", *(table.label for table in lookups))
    )
    stored_members_df = union_members(tables, lookups)
    stored_keys_df = stored_members_df.groupBy("dim_name", "member_name").agg(
        F.min("member_id").alias("stored_key")
    )
    stored_labels_df = stored_members_df.select(
        "dim_name", "member_id", col("member_name").alias("reads_as")
    )
    orders_df = keep_first(df, [RUN_TS, "order_id"], [ROW_NO])
    label_counts_df = get_distinct_label_pairs(orders_df, lookups, ROW_NO, PER_BATCH)
    return (
        assign_surrogate_keys(df, lookups, PER_BATCH)
        .members()
        .join(stored_keys_df, ["dim_name", "member_name"], "left")
        .join(stored_labels_df, ["dim_name", "member_id"], "left")
        .join(label_counts_df, [RUN_TS, "dim_name", "member_name"], "left")
        .select(
            RUN_TS,
            "dim_name",
            col("member_name").alias("label"),
            col("member_id").alias("batch_key"),
            "stored_key",
            "reads_as",
            (~col("reads_as").eqNullSafe(col("member_name"))).alias("is_wrong"),
            coalesce("row_count", lit(0)).alias("order_count"),
        )
    )


def _resolve_surrogate_keys(
    tables: Mapping[str, DataFrame], table: model.Table
) -> DataFrame:
    """Recursively replace the table's surrogate foreign keys with the names they reference."""
    table_df = tables[table.name]
    for foreign_key in table.foreign_keys:
        parent = model.SNOWFLAKE[foreign_key.parent]
        if parent.label:
            names_df = _resolve_surrogate_keys(tables, parent).select(
                parent.key, struct(*parent.columns[1:]).alias("_names")
            )
            table_df = (
                table_df.join(names_df, parent.key, "left")
                .withColumn(parent.key, col("_names"))
                .drop("_names")
            )
    return table_df.select(*table.columns)


def compute_rebuild_impact(
    stored_tables: Mapping[str, DataFrame], rebuilt_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Diff the stored and rebuilt tables, counting each table's keys by change type.

    Every distinct key is ``added``, ``removed``, ``changed`` (same key, different values) or
    ``unchanged``. A rebuild reassigns surrogate keys, so foreign keys are compared by the label or
    geography path they resolve to. The two sides are unioned and aggregated instead of joined.
    """
    in_old, in_new = col("in_old"), col("in_new")
    presence_flags = (bool_or(in_old).alias("in_old"), bool_or(in_new).alias("in_new"))

    def diff_table(table: model.Table) -> DataFrame:
        old_df = _resolve_surrogate_keys(stored_tables, table).selectExpr(
            "*", "true AS in_old", "false AS in_new"
        )
        new_df = _resolve_surrogate_keys(rebuilt_tables, table).selectExpr(
            "*", "false", "true"
        )
        versions_df = old_df.union(new_df).groupBy(*table.columns).agg(*presence_flags)
        key = col(table.key).cast("bigint").alias("key")
        return versions_df.select(
            lit(table.name).alias("table_name"), key, in_old, in_new
        )

    key_status_df = (
        union_all(map(diff_table, model.SNOWFLAKE.values()))
        .groupBy("table_name", "key")
        .agg(*presence_flags, every(in_old & in_new).alias("same"))
    )
    return (
        union_all(
            [
                key_status_df,
                frame_from_values(
                    key_status_df.sparkSession, "table_name", model.SNOWFLAKE
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            count_if(~in_old).alias("added"),
            count_if(~in_new).alias("removed"),
            count_if(in_old & in_new & ~col("same")).alias("changed"),
            count_if("same").alias("unchanged"),
        )
    )
