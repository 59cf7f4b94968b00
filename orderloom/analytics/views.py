"""Views and joins over the snowflake schema, shared by the reports."""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from orderloom import model
from orderloom.feed import ORDER_DATE
from orderloom.functions.numbers import sum_or_zero
from orderloom.model import Table
from orderloom.operators.rows import keep_first
from orderloom.operators.skew import join_lookup

Tables = Mapping[str, DataFrame]


def orders(tables: Tables) -> DataFrame:
    """Return orders, deduplicated by key."""
    return tables[model.ORDERS.name].dropDuplicates([model.ORDERS.key])


def dated_orders(tables: Tables) -> DataFrame:
    """Return orders with a non-null order date, deduplicated by key."""
    orders_with_date = tables[model.ORDERS.name].filter(col(ORDER_DATE).isNotNull())
    return orders_with_date.dropDuplicates([model.ORDERS.key])


def items(tables: Tables) -> DataFrame:
    """Return order items, deduplicated by key."""
    return tables[model.ITEMS.name].dropDuplicates([model.ITEMS.key])


def items_with_orders(
    tables: Tables, *order_columns: str, how: str = "inner"
) -> DataFrame:
    """Join each item to the given columns of its order.

    Orders are deduplicated on all selected columns rather than on the key alone. This gives the
    join its own shuffle on both sides, which Spark needs to split skewed partitions from very
    large orders.
    """
    distinct_orders = (
        tables[model.ORDERS.name].select(model.ORDERS.key, *order_columns).distinct()
    )
    return items(tables).join(distinct_orders, model.ORDERS.key, how)


def with_category(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``category_id`` of each item's product, or null if there is none."""
    categories = tables[model.PRODUCT.name].select(
        model.PRODUCT.key, model.CATEGORY.key
    )
    return join_lookup(df, categories, [model.PRODUCT.key], [model.ITEMS.key])


def places(tables: Tables, top: Table = model.MARKET) -> DataFrame:
    """Flatten the geography hierarchy from city up to ``top``. Missing members have null names."""
    hierarchy = tables[model.CITY.name]
    for level in reversed(
        model.GEOGRAPHY_LEVELS[model.GEOGRAPHY_LEVELS.index(top) : -1]
    ):
        hierarchy = hierarchy.join(tables[level.name], level.key, "left")
    return hierarchy


def with_geography(
    df: DataFrame, tables: Tables, top: Table = model.MARKET, fact: Table = model.ORDERS
) -> DataFrame:
    """Join the geography hierarchy from :func:`places` by city. ``df`` must contain the key of ``fact``."""
    return join_lookup(df, places(tables, top), [model.CITY.key], [fact.key])


def customer_activity(tables: Tables, spend: Column) -> DataFrame:
    """Aggregate dated orders into ``order_count``, total item ``spend`` and ``last_day`` per customer."""
    per_order = items(tables).groupBy("order_id").agg(F.sum(spend).alias("spend"))
    return (
        dated_orders(tables)
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("spend").alias("spend"),
            F.max(ORDER_DATE).cast("date").alias("last_day"),
        )
    )


def _deduplicate_by_key(tables: Tables, table: Table) -> DataFrame:
    order_by = [asc_nulls_last(name) for name in table.columns[1:]]
    return keep_first(tables[table.name], [table.key], order_by)


def join_dimensions(facts: DataFrame, tables: Tables) -> DataFrame:
    """Join facts to the customer, product, geography and lookup dimensions. No rows are dropped."""
    segments = tables[model.SEGMENT.name]
    dimensions = {
        model.CUSTOMER.key: tables[model.CUSTOMER.name].join(
            segments, model.SEGMENT.key, "left"
        ),
        model.PRODUCT.key: tables[model.PRODUCT.name],
        model.CITY.key: places(tables),
        **{lookup.key: tables[lookup.name] for lookup in model.ORDER_LOOKUPS},
    }
    for key, dimension in dimensions.items():
        facts = join_lookup(facts, dimension, [key], [model.ITEMS.key])
    return facts


def denormalize_items(tables: Tables) -> DataFrame:
    """Return exactly one row per item, with its foreign keys resolved to dimension names."""
    customers = tables[model.CUSTOMER.name].select(
        model.CUSTOMER.key, model.SEGMENT.key
    )
    facts = items_with_orders(tables, *model.ORDERS.columns[1:], how="left")
    denormalized = join_dimensions(
        facts, ChainMap({model.CUSTOMER.name: customers}, tables)
    )
    for table in (model.CATEGORY, model.DEPARTMENT):
        denormalized = join_lookup(
            denormalized,
            _deduplicate_by_key(tables, table),
            [table.key],
            [model.ITEMS.key],
        )
    dimensions = (
        *model.ORDER_LOOKUPS,
        *reversed(model.GEOGRAPHY_LEVELS),
        model.SEGMENT,
    )
    return denormalized.select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        ORDER_DATE,
        "late_delivery_risk",
        *(table.name_column for table in dimensions),
        "product_name",
        "category_name",
        "department_name",
        "order_item_quantity",
        "order_item_total",
        "benefit_per_order",
    )
