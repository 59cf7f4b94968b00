"""Queries for warehouse upserts, constraint checks and repairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline, lit, when

from orderloom import model
from orderloom.feed import ROW_NO
from orderloom.functions.numbers import as_flag
from orderloom.model import Table
from orderloom.operators.columns import union_all
from orderloom.operators.conformance import (
    VIOLATIONS,
    filter_conforming_rows,
    refused_rows,
)
from orderloom.operators.constraints import (
    foreign_key_violations,
    primary_key_violations,
)
from orderloom.operators.members import union_members
from orderloom.operators.merge import ACTION
from orderloom.plans import (
    cleaning,
    erasure,
    merges,
    recovery,
    sales_summary,
    silver,
    stored_keys,
)
from orderloom.queries import dataset
from orderloom.queries.dataset import (
    StoredTables,
    batches,
    create_scratch_lake,
    copy_stored_warehouse,
)
from orderloom.scratch import materialize
from orderloom.sources.warehouse import LOAD_ID, Warehouse


def _read_merged_table(
    warehouse: Warehouse, table: Table, merge_result_df: DataFrame
) -> DataFrame:
    """Read the table with each row's merge action, defaulting to "kept" for rows not in the merge result."""
    stored_df = warehouse.read(table.name).dropna(subset=table.key)
    return stored_df.join(
        merge_result_df.drop(*table.columns[1:]), table.key, "left"
    ).fillna("kept", ACTION)


def fact_item_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected items from the batches into the item fact table."""
    warehouse = copy_stored_warehouse(spark, data_dir, [model.ITEMS.name])
    merge_result_df = merges.upsert_items(batches(spark, data_dir), warehouse)
    return _read_merged_table(warehouse, model.ITEMS, merge_result_df)


def fact_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected orders from the batches into the order fact table."""
    warehouse = copy_stored_warehouse(
        spark, data_dir, [model.ORDERS.name, *stored_keys.ORDER_KEY_TABLES]
    )
    merge_result_df = merges.upsert_orders(batches(spark, data_dir), warehouse)
    return _read_merged_table(warehouse, model.ORDERS, merge_result_df)


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed customers from the batches into the customer dimension."""
    warehouse = copy_stored_warehouse(
        spark, data_dir, [model.CUSTOMER.name, model.SEGMENT.name]
    )
    merge_result_df = merges.upsert_customers(
        batches(spark, data_dir), create_scratch_lake(spark), warehouse
    )
    return _read_merged_table(warehouse, model.CUSTOMER, merge_result_df)


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new products and price or category changes from the batches into the product dimension."""
    warehouse = copy_stored_warehouse(spark, data_dir, [model.PRODUCT.name])
    merge_result_df = merges.upsert_products(
        batches(spark, data_dir), create_scratch_lake(spark), warehouse
    )
    previous_price = when(col(ACTION) == "kept", col("product_price")).otherwise(
        col("previous_price")
    )
    return _read_merged_table(warehouse, model.PRODUCT, merge_result_df).withColumn(
        "previous_price", previous_price
    )


def dim_lookup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new labels from the batches into the lookup dimensions."""
    warehouse = copy_stored_warehouse(
        spark, data_dir, [table.name for table in model.LOOKUPS]
    )
    return merges.extend_lookups(
        batches(spark, data_dir), create_scratch_lake(spark), warehouse
    ).drop("parent_id")


def dim_geography_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations from the batches into the geography dimensions."""
    warehouse = copy_stored_warehouse(
        spark, data_dir, [table.name for table in model.GEOGRAPHY_LEVELS]
    )
    return merges.extend_geography(
        batches(spark, data_dir), create_scratch_lake(spark), warehouse
    )


def rekey_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap the stored orders to the lookup keys that a rebuild from the export would assign."""
    stored_tables = StoredTables(spark, data_dir)
    lookups = model.ORDER_LOOKUPS
    rebuilt_members_df = silver.assign_surrogate_keys(
        dataset.read_accepted_export(spark, data_dir), lookups
    ).members()
    key_mapping_df = create_scratch_lake(spark).report(
        "key_translation",
        stored_keys.key_translation(
            union_members(stored_tables, lookups), rebuilt_members_df
        ),
    )
    orders_df = stored_tables[model.ORDERS.name].select(
        "order_id", *(lookup.key for lookup in lookups)
    )
    return stored_keys.rekey_orders(orders_df, key_mapping_df)


def unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batch's customers, products, cities and labels that are missing from the warehouse."""
    accepted_df = materialize(
        dataset.read_accepted_batches(spark, data_dir).select(
            *stored_keys.KEY_CHECK_COLUMNS
        )
    )
    return stored_keys.find_unknown_members(accepted_df, StoredTables(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned batch rows that conform to the schema, quarantine the rest and return the violations."""
    clean_df = materialize(cleaning.clean(batches(spark, data_dir), cleaning.PER_BATCH))
    conforming_df = filter_conforming_rows(clean_df, model.FEED_LIMITS)
    dataset.create_scratch_warehouse(spark).replace(
        "conforming_rows",
        conforming_df.withColumn(
            "late_delivery_risk", as_flag(col("late_delivery_risk"))
        ),
    )
    rejected_df = create_scratch_lake(spark).quarantine(
        "refused_rows", refused_rows(clean_df, model.FEED_LIMITS)
    )
    return rejected_df.select(ROW_NO, inline(VIOLATIONS))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the warehouse."""
    return primary_key_violations(
        StoredTables(spark, data_dir), model.SNOWFLAKE.values()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the warehouse that have no matching parent row."""
    return foreign_key_violations(
        StoredTables(spark, data_dir), model.SNOWFLAKE.values()
    )


def constraint_cascade_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the warehouse without primary key violations or orphaned rows, and count the rows removed."""
    stored_tables = StoredTables(spark, data_dir)
    target_warehouse = dataset.create_scratch_warehouse(spark)
    return recovery.repair_constraints(
        stored_tables, create_scratch_lake(spark), target_warehouse
    )


def torn_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back partial runs that wrote orders but no items, and return the resulting row counts per run."""
    warehouse = copy_stored_warehouse(
        spark, data_dir, [fact.name for fact in model.FACTS]
    )
    metric_dfs = {
        "order_rows_removed": recovery.roll_back_partial_runs(
            create_scratch_lake(spark), warehouse
        )
    }
    metric_dfs |= zip(
        ("order_rows_after", "item_rows_after"),
        (warehouse.read(fact.name) for fact in model.FACTS),
    )
    load_name = recovery.fact_load_id().alias("load_name")
    counts = [count_if(col("counted") == name) for name in metric_dfs]
    return (
        union_all(
            df.select(load_name, lit(name).alias("counted"))
            for name, df in metric_dfs.items()
        )
        .groupBy("load_name")
        .agg(
            (counts[0] > 0).alias("rolled_back"),
            *(count.alias(name) for name, count in zip(metric_dfs, counts))
        )
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Erase inactive customers' PII from Bronze and the customer dimension, and return the rows of both."""
    bronze = create_scratch_lake(spark).bronze
    bronze.land_full(dataset.read_export(spark, data_dir), dataset.RUN_TIME)
    bronze.land_batches(batches(spark, data_dir), unique_names=True)
    warehouse = copy_stored_warehouse(
        spark, data_dir, [model.CUSTOMER.name, model.ORDERS.name]
    )
    inactive_customers_df = erasure.erase_inactive_customers(bronze, warehouse, cutoff)

    store_dfs = {
        "bronze": bronze.read(),
        model.CUSTOMER.name: warehouse.read(model.CUSTOMER.name),
    }
    return (
        union_all(df.withColumn("store", lit(name)) for name, df in store_dfs.items())
        .join(
            inactive_customers_df.withColumn("erased", lit(True)), "customer_id", "left"
        )
        .select(
            "store",
            ROW_NO,
            "customer_id",
            *erasure.PII_COLUMNS,
            "order_item_total",
            "erased"
        )
        .fillna(False, "erased")
    )


def sales_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monthly product sales summary, refresh the months affected by the batches, and read it back."""
    warehouse = copy_stored_warehouse(
        spark, data_dir, [fact.name for fact in model.FACTS]
    )
    sales_summary.write_sales_summary(warehouse)
    refreshed_months = sales_summary.refresh_sales_summary(
        batches(spark, data_dir), warehouse
    )
    summary_df = warehouse.read_with_loads(sales_summary.TABLE)
    return summary_df.withColumn("refreshed", col(LOAD_ID).isin(refreshed_months)).drop(
        LOAD_ID
    )
