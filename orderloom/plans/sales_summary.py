"""An aggregate table of sales by month and product, refreshed by monthly partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from orderloom import model
from orderloom.analytics import views
from orderloom.analytics.views import Tables
from orderloom.feed import ORDER_DATE
from orderloom.functions.dates import month_start, format_month
from orderloom.functions.numbers import nan_to_null, sum_or_zero
from orderloom.operators.columns import union_all
from orderloom.plans import merges
from orderloom.scratch import materialize
from orderloom.sources.warehouse import LOAD_ID, PartitionedWarehouse

TABLE = "sales_summary"

_FACT_NAMES = [fact.name for fact in model.FACTS]


def _get_dated_items(facts: Tables) -> DataFrame:
    """Return items that have an order date, with its month as the partition key ``load_id``."""
    items = views.items_with_orders(facts, ORDER_DATE).dropna(subset=ORDER_DATE)
    return items.withColumn(LOAD_ID, format_month(col(ORDER_DATE)))


def _aggregate_sales(items: DataFrame) -> DataFrame:
    return items.groupBy(
        LOAD_ID, month_start(col(ORDER_DATE)).alias("month"), "product_id"
    ).agg(
        count("*").alias("item_count"),
        count_distinct("order_id").alias("order_count"),
        sum_or_zero("order_item_quantity").alias("units"),
        sum_or_zero(nan_to_null(col("order_item_total"))).alias("revenue"),
        sum_or_zero(nan_to_null(col("benefit_per_order"))).alias("profit"),
    )


def write_sales_summary(warehouse: PartitionedWarehouse) -> None:
    """Rebuild the entire summary from the stored facts."""
    months = [month for (month,) in warehouse.load_ids(TABLE).collect()]
    warehouse.replace_loads(
        TABLE,
        _aggregate_sales(_get_dated_items(warehouse.read_all(_FACT_NAMES))),
        months,
    )


def refresh_sales_summary(
    batches: DataFrame, warehouse: PartitionedWarehouse
) -> list[str]:
    """Refresh the summary as if ``batches`` were merged into the facts. Returns the rewritten months.

    A month is rewritten if, before or after the merge, it contains an incoming item or an item of an
    incoming order. Call this before merging the facts, while they still show each row's old month.
    """
    stored = warehouse.read_all(_FACT_NAMES)
    incoming = {
        model.ORDERS: materialize(
            merges.get_latest_orders(batches).select(model.ORDERS.key, ORDER_DATE)
        ),
        model.ITEMS: materialize(merges.get_latest_items(batches)),
    }
    merged = {
        fact.name: stored[fact.name]
        .join(rows, fact.key, "left_anti")
        .select(*rows.columns)
        .union(rows)
        for fact, rows in incoming.items()
    }

    def get_affected_months(facts: Tables) -> DataFrame:
        items = facts[model.ITEMS.name]
        affected_items = union_all(
            items.join(rows, fact.key, "left_semi") for fact, rows in incoming.items()
        )
        return _get_dated_items({**facts, model.ITEMS.name: affected_items}).select(
            LOAD_ID
        )

    # Only one row per calendar month is collected to the driver.
    months = sorted(
        month
        for (month,) in get_affected_months(stored)
        .union(get_affected_months(merged))
        .distinct()
        .collect()
    )
    warehouse.replace_loads(
        TABLE,
        _aggregate_sales(_get_dated_items(merged).filter(col(LOAD_ID).isin(months))),
        months,
    )
    return months
