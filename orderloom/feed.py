"""Denormalised order feed schema: one row per order item, with order, customer, product and location."""

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

ROW_NO = "row_no"
"""A row's position in its delivery. "First" always means the lowest position."""

RUN_TS = "run_ts"
"""Start time of the run that ingested the row, in whole seconds. Identifies a batch."""

ORDER_DATE = "order_date_dateorders"
SHIPPING_DATE = "shipping_date_dateorders"
DATE_COLUMNS = (ORDER_DATE, SHIPPING_DATE)

KEY_COLUMNS = ("order_id", "customer_id", "order_item_id")
"""Keys that must all be non-null for a row to be loaded into the warehouse model."""

FEED_SCHEMA = (
    StructType()
    .add("order_id", LongType())
    .add("order_item_id", LongType())
    .add("customer_id", LongType())
    .add(ORDER_DATE, StringType())
    .add(SHIPPING_DATE, StringType())
    .add("type", StringType())
    .add("order_status", StringType())
    .add("delivery_status", StringType())
    .add("shipping_mode", StringType())
    .add("late_delivery_risk", IntegerType())
    .add("market", StringType())
    .add("order_region", StringType())
    .add("order_country", StringType())
    .add("order_state", StringType())
    .add("order_city", StringType())
    .add("customer_fname", StringType())
    .add("customer_lname", StringType())
    .add("customer_email", StringType())
    .add("customer_street", StringType())
    .add("customer_zipcode", StringType())
    .add("customer_city", StringType())
    .add("customer_state", StringType())
    .add("customer_segment", StringType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("department_id", LongType())
    .add("department_name", StringType())
    .add("category_id", LongType())
    .add("category_name", StringType())
    .add("product_card_id", LongType())
    .add("product_name", StringType())
    .add("product_price", DoubleType())
    .add("product_status", IntegerType())
    .add("order_item_quantity", IntegerType())
    .add("sales", DoubleType())
    .add("order_item_discount_rate", DoubleType())
    .add("order_item_discount", DoubleType())
    .add("order_item_total", DoubleType())
    .add("benefit_per_order", DoubleType())
    .add("order_note", StringType())
)
"""The feed's fields in standard order, with normalised names."""

FEED_SCHEMA_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in FEED_SCHEMA
)

COLUMN_TYPES = {ROW_NO: LongType()} | {
    field.name: field.dataType for field in FEED_SCHEMA
}

OPTIONAL_COLUMNS = ("customer_city", "customer_state", "product_status", "order_note")
REQUIRED_COLUMNS = tuple(
    name for name in FEED_SCHEMA.names if name not in OPTIONAL_COLUMNS
)

LABEL_COLUMNS = (
    "type",
    "order_status",
    "delivery_status",
    "shipping_mode",
    "market",
    "order_region",
    "order_country",
    "order_state",
    "order_city",
    "customer_city",
    "customer_state",
    "customer_segment",
    "category_name",
    "product_name",
)
"""Categorical columns where case and padding are ignored. Excludes personal and department names."""
