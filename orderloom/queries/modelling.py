"""Queries that clean the feeds and build dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom import model
from orderloom.analytics import views
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.functions.ids import prefixed_id, run_prefix
from orderloom.operators.rows import all_not_null, keep_first
from orderloom.plans import cleaning, history, identity, silver, stored_keys
from orderloom.plans.cleaning import PER_BATCH
from orderloom.queries import dataset
from orderloom.queries.dataset import (
    StoredTables,
    read_accepted_batches,
    read_accepted_export,
)
from orderloom.scratch import materialize


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's accepted rows with normalized labels and parsed dates."""
    return cleaning.clean(dataset.read_export(spark, data_dir))


def dim_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six lookup dimensions, assigning surrogate keys in sorted order."""
    surrogate_keys = silver.assign_surrogate_keys(
        read_accepted_export(spark, data_dir), model.LOOKUPS
    )
    return surrogate_keys.members().drop("parent_id")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five geography levels, linking each member to its parent by name."""
    return silver.assign_surrogate_keys(
        read_accepted_export(spark, data_dir), model.GEOGRAPHY_LEVELS
    ).members()


def dim_geography_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five geography levels keyed by full hierarchy path, with an item count per member."""
    accepted_df = read_accepted_export(spark, data_dir)
    members_df = silver.assign_surrogate_keys(
        accepted_df, model.GEOGRAPHY_LEVELS, link_places_by="path"
    ).members()
    return members_df.withColumnRenamed("row_count", "item_count")


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department dimension using natural keys."""
    return silver.departments(read_accepted_export(spark, data_dir))


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension with normalized names and department keys."""
    return silver.categories(read_accepted_export(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the first row for each product."""
    return silver.products(read_accepted_export(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the first row for each customer, resolving the segment key."""
    required_columns = (ROW_NO, *model.CUSTOMER.columns[:-1], model.SEGMENT.label)
    customers_df = read_accepted_export(spark, data_dir).select(*required_columns)
    # Deduplicating by customer and raw segment label preserves each customer's first row and every segment.
    customers_df = materialize(
        keep_first(customers_df, ["customer_id", model.SEGMENT.label], [ROW_NO])
    )
    segment_keys = silver.assign_surrogate_keys(customers_df, [model.SEGMENT])
    return silver.customers(customers_df, segment_keys.key_map(model.SEGMENT))


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: one row per order, with its city and four lookup keys resolved."""
    accepted_df = materialize(
        read_accepted_export(spark, data_dir).select(*silver.ORDER_INPUT_COLUMNS)
    )
    return silver.build_orders_with_local_keys(accepted_df)


def fact_order_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table, keying cities by full hierarchy path so orders map to the correct location."""
    accepted_df = materialize(
        read_accepted_export(spark, data_dir).select(*silver.ORDER_INPUT_COLUMNS)
    )
    return silver.build_orders_with_local_keys(accepted_df, link_places_by="path")


def fact_item_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact table: one row per item, with its amounts and profit ratio."""
    return silver.items(read_accepted_export(spark, data_dir))


def silver_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full snowflake schema, then read the items back joined to their orders and dimensions."""
    warehouse = dataset.create_scratch_warehouse(spark)
    warehouse.replace_all(silver.build_snowflake(dataset.read_export(spark, data_dir)))
    tables = warehouse.read_all()
    items_df = tables[model.ITEMS.name].join(
        tables[model.ORDERS.name], model.ORDERS.key, "left"
    )
    dimensions = (
        model.SEGMENT,
        *model.ORDER_LOOKUPS,
        *reversed(model.GEOGRAPHY_LEVELS),
    )
    return views.join_dimensions(items_df, tables).select(
        "order_item_id",
        "order_id",
        "customer_id",
        *(table.name_column for table in dimensions),
        "product_name",
        "category_id",
        "order_item_total",
    )


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's items joined to their orders, with run-prefixed IDs and batch-local surrogate keys."""
    batch_df = silver.filter_prefixable_batches(
        silver.materialize_accepted_batch_rows(dataset.batches(spark, data_dir))
    )
    warehouse = dataset.create_scratch_warehouse(spark)
    warehouse.replace_all(silver.build_batch_facts(batch_df))
    orders_df, items_df = warehouse.read_all(fact.name for fact in model.FACTS).values()
    return items_df.join(orders_df, [RUN_TS, "order_id"]).select(
        RUN_TS,
        "order_item_id",
        "order_id",
        "customer_id",
        *(table.key for table in model.ORDER_KEYS),
        "order_item_total",
    )


def fact_order_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored dimension keys for each batch's orders, and flag the orders whose keys all resolve."""
    key_maps = stored_keys.build_order_key_maps(StoredTables(spark, data_dir))
    orders_df = silver.orders(
        read_accepted_batches(spark, data_dir), key_maps, PER_BATCH
    )
    return orders_df.withColumn(
        "resolved", all_not_null(table.key for table in model.ORDER_KEYS)
    )


def prefix_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend the run prefix to each batch row's IDs, and flag rows with an ID that cannot be prefixed."""
    prefix = run_prefix(col(RUN_TS))
    return (
        dataset.batches(spark, data_dir)
        .dropDuplicates([ROW_NO])
        .select(
            ROW_NO,
            prefix.alias("run_prefix"),
            prefixed_id(prefix, col("order_id")).alias("new_order_id"),
            prefixed_id(prefix, col("order_item_id")).alias("new_item_id"),
            silver.has_unprefixable_id().alias("unprefixable"),
        )
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's address and segment."""
    return history.build_customer_history(read_accepted_export(spark, data_dir))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's category and price."""
    return history.build_product_history(read_accepted_export(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored customer IDs that belong to the same person, using the lowest as the master ID."""
    return identity.resolve_customer_identities(
        StoredTables(spark, data_dir)[model.CUSTOMER.name]
    )
