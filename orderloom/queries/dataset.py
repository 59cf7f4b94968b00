"""Input table readers and scratch write targets for the predefined queries."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom import feed, model
from orderloom.concurrency import map_concurrently
from orderloom.operators.members import split_members
from orderloom.plans.cleaning import PER_BATCH, filter_accepted_rows
from orderloom.scratch import new_scratch_path
from orderloom.sources.delivery import Delivery
from orderloom.sources.lake import Lake
from orderloom.sources.line_archive import restore_files
from orderloom.sources.warehouse import ParquetWarehouse

RUN_TIME = datetime(2025, 7, 7, 2, 0)
"""Run timestamp for the queries' full loads, fixed so that results are reproducible."""

_STORED_FILES = {
    model.DEPARTMENT.name: "stored_dim_department",
    model.CATEGORY.name: "stored_dim_category",
    model.PRODUCT.name: "stored_dim_product",
    model.CUSTOMER.name: "stored_dim_customer",
    model.ORDERS.name: "stored_fact_order",
    model.ITEMS.name: "stored_fact_item",
    model.RUN_LOG.name: "audit_logs",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history export, with one row per order item."""
    return _read(
        spark, data_dir, "order_export", f"row_no bigint, {feed.FEED_SCHEMA_DDL}"
    )


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental feed. Rows with the same ``run_ts`` form a batch."""
    schema = f"row_no bigint, run_ts timestamp_ntz, {feed.FEED_SCHEMA_DDL}"
    return _read(spark, data_dir, "order_batches", schema)


def read_accepted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted_rows(read_export(spark, data_dir))


def read_accepted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted_rows(batches(spark, data_dir), PER_BATCH)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of a full CSV delivery, with one row per line."""
    return _read(
        spark, data_dir, "csv_lines", "line_id bigint, file_name string, content binary"
    )


def restore_csv_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Restore the archived CSV delivery to files in a scratch directory."""
    delivery_dir = new_scratch_path(spark, "delivery")
    restore_files(csv_lines(spark, data_dir), delivery_dir)
    return Delivery(delivery_dir, by_position=True)


def read_stored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored warehouse's ten lookup and geography dimensions as a single DataFrame."""
    schema = "dim_name string, member_id bigint, member_name string, parent_id bigint"
    return _read(spark, data_dir, "stored_dim_members", schema)


class StoredTables(dict[str, DataFrame]):
    """Lazily loaded tables and run log of the stored warehouse, keyed by table name.

    All IDs are 64-bit, and the data was written without enforcing key constraints or column limits.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self.spark = spark
        self.data_dir = data_dir

    def __missing__(self, name: str) -> DataFrame:
        table = model.TABLES[name]
        if table.label:
            self.update(
                split_members(read_stored_members(self.spark, self.data_dir), [table])
            )
        else:
            schema = ", ".join(
                f"{field.name} {'bigint' if field.name.endswith('_id') else field.type}"
                for field in table.fields
            )
            self[name] = _read(self.spark, self.data_dir, _STORED_FILES[name], schema)
        return self[name]


def create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    return ParquetWarehouse(spark, new_scratch_path(spark, "warehouse"))


def copy_stored_warehouse(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> ParquetWarehouse:
    """Copy the given stored tables into a new scratch warehouse and return it."""
    stored_tables = StoredTables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    map_concurrently(
        spark, lambda name: warehouse.replace(name, stored_tables[name]), table_names
    )
    return warehouse
