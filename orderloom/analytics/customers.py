"""Customer analytics: RFM scores, cohort retention, active customers and segmentation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from orderloom.analytics import views
from orderloom.analytics.clustering import with_clusters
from orderloom.analytics.views import Tables
from orderloom.feed import ORDER_DATE
from orderloom.functions.dates import month_index, month_start
from orderloom.functions.numbers import SKETCH_BITS, to_cents
from orderloom.operators.columns import unpivot_variants
from orderloom.operators.ordered import group_total, scan_in_order, sum_before
from orderloom.scratch import materialize_with_metrics

NUM_SCORE_BUCKETS = 5


def _with_recency_days(activity: DataFrame) -> DataFrame:
    """Replace ``last_day`` with ``recency_days``, relative to the latest order across all customers."""
    last_day = unix_date("last_day")
    customers, metrics = materialize_with_metrics(activity, latest=F.max(last_day))
    recency = lit(metrics["latest"]).cast("int") - last_day
    return customers.withColumn("recency_days", recency).drop("last_day")


def customer_value(tables: Tables) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles over all customers, and tied values get the same score. Only the lower bound
    of each quintile (at most 15 values) is collected to the driver and used as a scoring threshold.
    """
    activity = views.customer_activity(tables, to_cents(F.col("order_item_total")))
    customers = _with_recency_days(activity).withColumnRenamed("spend", "spend_cents")
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend_cents"),
    }
    variants = {
        name: {"merit": measure.cast("bigint")} for name, measure in measures.items()
    }
    histogram = (
        unpivot_variants(customers, [], "measure", variants)
        .groupBy("measure", "merit")
        .count()
    )
    customer_count = F.col("count")
    ranked = scan_in_order(
        histogram,
        ["measure"],
        ["merit"],
        worse=sum_before(customer_count),
        everyone=group_total(customer_count),
    )
    thresholds = (
        ranked.groupBy(
            "measure",
            expr(f"1 + {NUM_SCORE_BUCKETS} * worse div everyone").alias("score"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score(name: str) -> Column:
        score = lit(1)
        for threshold in sorted(row for row in thresholds if row.measure == name):
            score = when(measures[name] >= threshold.lowest, threshold.score).otherwise(
                score
            )
        return score

    return customers.withColumns({name: build_score(name) for name in measures})


def cohorts(tables: Tables) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    # The customer and cohort windows are small: each partition has one row per calendar month.
    monthly = (
        views.dated_orders(tables)
        .groupBy("customer_id", month_start(F.col(ORDER_DATE)).alias("month"))
        .agg(count("*").alias("orders"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    return (
        monthly.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("orders").alias("order_count"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def active_customers(tables: Tables) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct customers per market.

    One HyperLogLog sketch is built per market and month, then merged for the longer periods.
    """
    monthly = (
        views.with_geography(views.dated_orders(tables), tables)
        .groupBy("market_name", month_start(F.col(ORDER_DATE)).alias("month"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    month_window = Window.partitionBy("market_name").orderBy(
        month_index(F.col("month"))
    )

    def estimate_distinct_since(month_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(month_window.rangeBetween(month_offset, 0))
        )

    return monthly.withColumns(
        {
            "customers_month": hll_sketch_estimate("sketch"),
            "customers_3_months": estimate_distinct_since(-2),
            "customers_to_date": estimate_distinct_since(Window.unboundedPreceding),
        }
    ).drop("sketch")


def cluster_customers_by_behaviour(
    tables: Tables, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Segment customers with k-means on standardized log order count, spend and recency."""
    customers = _with_recency_days(
        views.customer_activity(tables, F.col("order_item_total"))
    )
    log_features = [
        log1p(greatest(name, lit(0)))
        for name in ("order_count", "spend", "recency_days")
    ]
    moments = customers.agg(
        *(
            struct(avg(col).alias("mean"), stddev_pop(col).alias("spread"))
            for col in log_features
        )
    ).first()
    scaled = [
        (col - m.mean) / m.spread if m.spread else lit(0.0)
        for col, m in zip(log_features, moments)
    ]
    features = customers.withColumn("point", array(*scaled))
    return with_clusters(
        features, "point", "cluster_id", num_clusters, max_iterations=50, seed=seed
    )
