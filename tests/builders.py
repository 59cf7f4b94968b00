"""Builders for small test inputs. All names, addresses and amounts in the tests are synthetic."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import feed, model

RUN_TIMESTAMP = datetime(2025, 6, 15, 1, 2, 3)
LATER_RUN_TIMESTAMP = datetime(2025, 6, 16, 2, 0, 0)

DEFAULT_ORDER_LINE = {
    "order_id": 1,
    "customer_id": 50,
    "order_date_dateorders": "3/4/2025 9:05",
    "shipping_date_dateorders": "2025-03-06",
    "type": "DEBIT",
    "order_status": "ON_HOLD",
    "delivery_status": "on time",
    "shipping_mode": "Ground",
    "late_delivery_risk": 0,
    "market": "NORTH",
    "order_region": "Coast",
    "order_country": "Aland",
    "order_state": "Central",
    "order_city": "Portside",
    "customer_fname": "Ida",
    "customer_lname": "Vale",
    "customer_email": "ida@shop.example",
    "customer_street": "1 Quay Row",
    "customer_zipcode": "00420",
    "customer_city": "PORTSIDE",
    "customer_state": "ce",
    "customer_segment": "Household",
    "latitude": 1.5,
    "longitude": -2.5,
    "department_id": 2,
    "department_name": "GARDEN",
    "category_id": 20,
    "category_name": "hand tools",
    "product_card_id": 200,
    "product_name": "trowel",
    "product_price": 25.0,
    "product_status": 0,
    "order_item_quantity": 4,
    "sales": 100.0,
    "order_item_discount_rate": 0.0,
    "order_item_discount": 0.0,
    "order_item_total": 100.0,
    "benefit_per_order": 10.0,
    "order_note": None,
}


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _make_order_lines(row_overrides, **shared_values) -> list[dict]:
    return [
        DEFAULT_ORDER_LINE
        | shared_values
        | {"row_no": row_no, "order_item_id": 100 + row_no}
        | overrides
        for row_no, overrides in enumerate(row_overrides, 1)
    ]


def make_feed_df(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build one order line per dictionary, numbered from 1, by overriding valid default values."""
    schema = StructType([*StructType.fromDDL("row_no bigint"), *feed.FEED_SCHEMA])
    return make_df(spark, schema, _make_order_lines(row_overrides))


def make_batch_df(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Like :func:`make_feed_df`, with a ``run_ts`` column that defaults to ``RUN_TIMESTAMP``."""
    schema = StructType(
        [*StructType.fromDDL("row_no bigint, run_ts timestamp_ntz"), *feed.FEED_SCHEMA]
    )
    return make_df(
        spark, schema, _make_order_lines(row_overrides, run_ts=RUN_TIMESTAMP)
    )


def make_stored_tables(spark: SparkSession, **rows_by_table) -> dict[str, DataFrame]:
    """Build all 16 tables from the given rows. Unspecified tables are empty."""
    return {
        name: make_df(spark, table.schema, rows_by_table.get(name, []))
        for name, table in model.SNOWFLAKE.items()
    }


def values(rows: DataFrame, *names: str) -> list:
    """Collect the rows as sorted tuples, or as sorted scalars if there is only one column."""
    collected_rows = [
        tuple(row) for row in (rows.select(*names) if names else rows).collect()
    ]
    collected_rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in collected_rows]
