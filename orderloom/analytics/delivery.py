"""Delivery reports: lead times, late delivery rates and shipping backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from orderloom import model
from orderloom.analytics import views
from orderloom.analytics.views import Tables
from orderloom.feed import ORDER_DATE, SHIPPING_DATE
from orderloom.functions.dates import days_between
from orderloom.operators.columns import unpivot_variants
from orderloom.operators.ordered import group_total, scan_in_order, sum_before


def lead_days() -> Column:
    """Return the order-to-shipment lead time in fractional days, or null if unknown or negative."""
    days = days_between(col(ORDER_DATE), col(SHIPPING_DATE))
    return when(col(SHIPPING_DATE) >= col(ORDER_DATE), days)


def delivery_performance(tables: Tables) -> DataFrame:
    """Compute the late delivery rate and exact lead-time statistics per shipping mode and region.

    Percentiles are derived from a cumulative histogram of lead times, so no task has to hold all
    values of a group.
    """
    group_cols = ["shipping_mode_name", "region_name"]
    histogram = (
        views.with_geography(views.orders(tables), tables, top=model.REGION)
        .join(tables[model.SHIPPING_MODE.name], model.SHIPPING_MODE.key, "left")
        .withColumn("lead_days", lead_days())
        .groupBy(*group_cols, "lead_days")
        .agg(
            count("*").alias("orders"),
            count("lead_days").alias("timed"),
            count("late_delivery_risk").alias("judged"),
            count_if("late_delivery_risk").alias("late"),
        )
    )
    lead_time = col("lead_days")
    valid_count = col("timed")
    cumulative = scan_in_order(
        histogram,
        group_cols,
        ["lead_days"],
        faster=sum_before(valid_count),
        all_timed=group_total(valid_count),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                (col("faster") + valid_count) * 100 >= col("all_timed") * percent,
                lead_time,
            )
        )

    return cumulative.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        try_divide(F.sum("late"), F.sum("judged")).alias("late_share"),
        F.sum(col("orders") - valid_count).alias("bad_date_orders"),
        try_divide(F.sum(lead_time * valid_count), F.sum(valid_count)).alias(
            "mean_lead_days"
        ),
        percentile(50).alias("median_lead_days"),
        percentile(90).alias("p90_lead_days"),
    )


def shipping_backlog(tables: Tables) -> DataFrame:
    """Count placed, shipped and end-of-day open orders per shipping mode and day."""
    has_valid_dates = col(SHIPPING_DATE).isNull() | (
        col(SHIPPING_DATE) >= col(ORDER_DATE)
    )
    event_dates = {
        "placed": {"day": col(ORDER_DATE).cast("date")},
        "shipped": {"day": col(SHIPPING_DATE).cast("date")},
    }
    daily = (
        unpivot_variants(
            views.dated_orders(tables).filter(has_valid_dates),
            ["shipping_mode_id"],
            "event",
            event_dates,
        )
        .filter(col("day").isNotNull())
        .groupBy("shipping_mode_id", "day")
        .agg(*(count_if(col("event") == event).alias(event) for event in event_dates))
    )
    # Window partitions are small: one row per calendar day.
    running_window = Window.partitionBy("shipping_mode_id").orderBy("day")
    return daily.withColumn(
        "open_orders", F.sum(col("placed") - col("shipped")).over(running_window)
    )
