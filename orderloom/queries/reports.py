"""Analytics reports and ML models built on the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import customers, delivery, delivery_models, sales, views
from orderloom.analytics.forecast import forecast_demand
from orderloom.analytics.recommendations import recommend_products
from orderloom.queries.dataset import StoredTables

TRAINING_CUTOFF = date(2025, 1, 1)
FORECAST_START = date(2025, 3, 31)


def order_item_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the snowflake schema into one row per item."""
    return views.denormalize_items(StoredTables(spark, data_dir))


def sales_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, revenue and profit at every level of the geography hierarchy."""
    return sales.geography_rollup(StoredTables(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per category, with year-to-date and prior-year revenue."""
    return sales.monthly_category_sales(StoredTables(spark, data_dir))


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per market and year."""
    return sales.top_products(StoredTables(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discount cost and profitability by category and discount rate."""
    return sales.discount_profitability(StoredTables(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return sales.abc_classes(StoredTables(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products ordered together."""
    return sales.frequent_product_sets(StoredTables(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late deliveries and lead times by shipping mode and region."""
    return delivery.delivery_performance(StoredTables(spark, data_dir))


def shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, shipped and pending orders per shipping mode and day."""
    return delivery.shipping_backlog(StoredTables(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for customers with orders."""
    return customers.customer_value(StoredTables(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for cohorts defined by first order month."""
    return customers.cohorts(StoredTables(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct customers per market."""
    return customers.active_customers(StoredTables(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with orders into five behavioural segments."""
    return customers.cluster_customers_by_behaviour(StoredTables(spark, data_dir))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each order since the training cutoff."""
    return delivery_models.predict_late_delivery(
        StoredTables(spark, data_dir), TRAINING_CUTOFF
    )


def lead_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the shipping lead time in days for each order since the training cutoff."""
    return delivery_models.predict_lead_time(
        StoredTables(spark, data_dir), TRAINING_CUTOFF
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category over a twelve-week horizon."""
    return forecast_demand(StoredTables(spark, data_dir), FORECAST_START)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten products each customer is most likely to buy next."""
    return recommend_products(StoredTables(spark, data_dir), TRAINING_CUTOFF)
