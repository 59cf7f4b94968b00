"""Revenue and profit reports by geography, category, product and discount."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    try_divide,
    when,
    year,
)

from orderloom import model
from orderloom.analytics import views
from orderloom.analytics.views import Tables
from orderloom.feed import ORDER_DATE
from orderloom.functions.dates import month_index, month_start
from orderloom.functions.numbers import to_cents, safe_ratio, sum_or_zero
from orderloom.operators.columns import frame_from_values, unpivot_variants, union_all
from orderloom.operators.ordered import group_total, position, scan_in_order, sum_before
from orderloom.operators.rows import all_not_null, top_per_key
from orderloom.scratch import materialize, materialize_with_metrics

ABC_THRESHOLDS = {"A": 80, "B": 95}
"""Exclusive upper bound, per class, on the cumulative revenue percentage of higher-ranked products."""


def _units() -> Column:
    return sum_or_zero("order_item_quantity").alias("units")


def _revenue() -> Column:
    return sum_or_zero("order_item_total").alias("revenue")


def _profit() -> Column:
    return sum_or_zero("benefit_per_order").alias("profit")


def geography_rollup(tables: Tables) -> DataFrame:
    """Roll up sales by city, state, country, region and market, with a grand total in ``all``.

    Orders with a missing dimension row are counted under a null member at that level and above.
    """
    additive_cols = ("order_count", "item_count", "revenue", "profit")
    per_order = (
        views.items(tables)
        .groupBy("order_id")
        .agg(F.count("*").alias("item_count"), _revenue(), _profit())
    )
    order_totals = (
        views.orders(tables)
        .join(per_order, "order_id")
        .withColumn("order_count", lit(1))
    )
    geo_orders = views.with_geography(order_totals, tables)
    null_member = {
        "member_id": lit(None).cast("bigint"),
        "member_name": lit(None).cast("string"),
    }
    levels = {
        level.name: {
            "member_id": when(
                col(level.name_column).isNotNull(), col(level.key).cast("bigint")
            ),
            "member_name": col(level.name_column),
        }
        for level in model.GEOGRAPHY_LEVELS
    }
    unpivoted = unpivot_variants(
        geo_orders,
        ["customer_id", *additive_cols],
        "dim_name",
        levels | {"all": null_member},
    )
    grand_total_placeholder = frame_from_values(
        geo_orders.sparkSession, "dim_name", ["all"]
    )
    order_count, *other_sums = (sum_or_zero(name).alias(name) for name in additive_cols)
    return (
        union_all([unpivoted, grand_total_placeholder])
        .groupBy("dim_name", "member_id", "member_name")
        .agg(
            order_count,
            count_distinct("customer_id").alias("customer_count"),
            *other_sums,
        )
    )


def monthly_category_sales(tables: Tables) -> DataFrame:
    """Compute monthly units, revenue and profit per category, with YTD and prior-year revenue."""
    order_items = views.items_with_orders(tables, ORDER_DATE).filter(
        col(ORDER_DATE).isNotNull()
    )
    monthly = (
        views.with_category(order_items, tables)
        .groupBy("category_id", month_start(col(ORDER_DATE)).alias("month"))
        .agg(_units(), _revenue(), _profit())
    )
    # Window partitions are small: one row per calendar month.
    month_window = Window.partitionBy("category_id").orderBy(month_index(col("month")))
    ytd_window = Window.partitionBy("category_id", year("month")).orderBy("month")
    return monthly.withColumn(
        "revenue_year_ago", F.max("revenue").over(month_window.rangeBetween(-12, -12))
    ).select(
        *monthly.columns,
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
        "revenue_year_ago",
    )


def top_products(tables: Tables, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by units sold per market and year; ties go to the lower id."""
    order_items = views.items_with_orders(tables, ORDER_DATE, "city_id")
    totals = (
        views.with_geography(order_items, tables, fact=model.ITEMS)
        .filter(all_not_null(["product_id", ORDER_DATE, "market_name"]))
        .groupBy(
            "market_id", "market_name", year(ORDER_DATE).alias("year"), "product_id"
        )
        .agg(_units(), _revenue())
    )
    top_sellers = top_per_key(
        totals, ["market_id", "year"], [desc("units"), "product_id"], count, "position"
    )
    return top_sellers.join(tables[model.PRODUCT.name], "product_id", "left").select(
        "market_id",
        "market_name",
        "year",
        "position",
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def discount_profitability(tables: Tables) -> DataFrame:
    """Compute discount cost, revenue, profit and margin per category and discount rate."""
    return (
        views.with_category(views.items(tables), tables)
        .groupBy("category_id", "order_item_discount_rate")
        .agg(
            F.count("*").alias("item_count"),
            count_if(col("benefit_per_order") < 0).alias("loss_items"),
            sum_or_zero("sales").alias("gross"),
            sum_or_zero("order_item_discount").alias("discount"),
            _revenue(),
            _profit(),
        )
        .withColumn("margin", safe_ratio(col("profit"), col("revenue")))
    )


def abc_classes(tables: Tables) -> DataFrame:
    """Rank products by descending revenue and assign ABC classes by preceding cumulative share."""
    revenue = col("revenue_cents")
    per_product = (
        views.items(tables)
        .filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_or_zero(to_cents(col("order_item_total"))).alias("revenue_cents"))
    )
    ranked = scan_in_order(
        per_product.withColumn("falling", -revenue),
        [],
        ["falling", "product_id"],
        position=position(),
        before=sum_before(revenue),
        total=group_total(revenue),
    )
    preceding_revenue, total_revenue = (
        col(name).cast("decimal(30,0)") for name in ("before", "total")
    )
    abc_class = when(total_revenue <= 0, "C")
    for name, percent in ABC_THRESHOLDS.items():
        abc_class = abc_class.when(
            preceding_revenue * 100 < total_revenue * percent, name
        )
    return ranked.select(
        *per_product.columns,
        "position",
        when(total_revenue > 0, (col("before") + revenue) / col("total")).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def frequent_product_sets(
    tables: Tables, support_denominator: int = 1_000, min_baskets: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset must appear in at least ``min_baskets`` orders and have a support of at least
    ``1 / support_denominator``. Infrequent products are removed before building baskets, which bounds
    basket size by the number of frequent products. FP-growth then mines the itemsets without
    enumerating each basket's subsets.
    """
    order_products = materialize(
        tables[model.ITEMS.name]
        .filter(col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    total_baskets = order_products.select("order_id").distinct().count()
    min_count = max(min_baskets, -(-total_baskets // support_denominator))
    frequent_products = (
        order_products.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    baskets, metrics = materialize_with_metrics(
        order_products.join(materialize(frequent_products), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("items"))
        .filter(size("items") > 1),
        size=F.count("*"),
    )
    # FP-growth rounds minSupport up to a count, so subtract 0.5 to get exactly min_count.
    min_support = min(1.0, (min_count - 0.5) / max(metrics["size"], 1))
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("products"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        try_divide("freq", lit(total_baskets)).alias("support"),
    )
