"""Queries that read deliveries and ingest them into Bronze."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from orderloom import feed
from orderloom.feed import DATE_COLUMNS, ORDER_DATE, ROW_NO, RUN_TS, SHIPPING_DATE
from orderloom.functions.dates import seconds_between
from orderloom.operators import rows as row_steps
from orderloom.plans.recovery import replay_items
from orderloom.quality.raw_feed import map_batches_to_bronze_loads, build_header_report
from orderloom.queries import dataset
from orderloom.sources import csv_files, line_archive
from orderloom.sources.bronze import PARTITION_COLUMNS
from orderloom.sources.lake import Lake
from orderloom.sources.positions import FILE_NAME


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV delivery into typed records and quarantine malformed lines."""
    lines_df = csv_files.read_lines(
        spark.read, dataset.restore_csv_delivery(spark, data_dir).path
    )
    parse_result = csv_files.parse_lines(lines_df, feed.FEED_SCHEMA)
    dataset.create_scratch_lake(spark).quarantine("bad_lines", parse_result.bad_lines)
    return parse_result.records.select(FILE_NAME, *feed.FEED_SCHEMA.names)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each file's headers to warehouse column names, flagging unexpected or duplicate ones."""
    return build_header_report(
        line_archive.get_header_lines(dataset.csv_lines(spark, data_dir))
    )


def _land_csv_delivery(lake: Lake, data_dir: str) -> None:
    delivery = dataset.restore_csv_delivery(lake.spark, data_dir)
    records_df = delivery.read(lake.spark, lake.quarantine_path("bad_lines"))
    lake.bronze.land_full(records_df, dataset.RUN_TIME)


def bronze_full_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV delivery as one global load per month, and read it back."""
    lake = dataset.create_scratch_lake(spark)
    _land_csv_delivery(lake, data_dir)
    return lake.bronze.read().select(
        *PARTITION_COLUMNS,
        *DATE_COLUMNS,
        "order_item_id",
        "order_city",
        "customer_zipcode",
        "order_item_total"
    )


def bronze_full_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full export as one global load per month, and count the rows per partition."""
    bronze = dataset.create_scratch_lake(spark).bronze
    bronze.land_full(dataset.read_export(spark, data_dir), dataset.RUN_TIME)
    return bronze.read().groupBy(*PARTITION_COLUMNS).agg(count("*").alias("row_count"))


def bronze_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each batch as one load named by day and minute, and read them back."""
    bronze = dataset.create_scratch_lake(spark).bronze
    bronze.land_batches(dataset.batches(spark, data_dir))
    return bronze.read().select(
        *PARTITION_COLUMNS, RUN_TS, ROW_NO, "order_item_id", *DATE_COLUMNS
    )


def bronze_batch_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's target partition and the later batch, if any, that would overwrite it."""
    return map_batches_to_bronze_loads(dataset.batches(spark, data_dir))


def bronze_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export, the batches and then a new full delivery, and summarize the remaining loads."""
    lake = dataset.create_scratch_lake(spark)
    lake.bronze.land_full(dataset.read_export(spark, data_dir), dataset.RUN_TIME)
    lake.bronze.land_batches(dataset.batches(spark, data_dir))
    _land_csv_delivery(lake, data_dir)
    grouped_by_load = lake.bronze.read().groupBy(*PARTITION_COLUMNS)
    return grouped_by_load.agg(
        count("*").alias("row_count"), F.max("order_item_id").alias("max_item_id")
    )


def bronze_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export and all batches, then recover the item fact table from Bronze alone."""
    bronze = dataset.create_scratch_lake(spark).bronze
    bronze.land_full(dataset.read_export(spark, data_dir), dataset.RUN_TIME)
    bronze.land_batches(dataset.batches(spark, data_dir), unique_names=True)
    recovered_df = replay_items(bronze, dataset.create_scratch_warehouse(spark))
    return recovered_df.select(
        "load_name", "order_item_id", "order_id", ORDER_DATE, "order_item_total"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the batch loads by each row's order month, and count the rows that changed month."""
    source_bronze = dataset.create_scratch_lake(spark).bronze
    compacted_bronze = dataset.create_scratch_lake(spark).bronze
    source_bronze.land_batches(dataset.batches(spark, data_dir), unique_names=True)
    source_bronze.compact_batches_into(compacted_bronze)
    is_same_month = (col("year") == col("filed_year")) & (
        col("month") == col("filed_month")
    )
    return (
        compacted_bronze.read()
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            count_distinct(RUN_TS).alias("batch_count"),
            (count("*") - count_if(is_same_month)).alias("moved_rows"),
        )
    )


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the export, for spot checks and trial loads."""
    export_df = dataset.read_export(spark, data_dir).select(
        ROW_NO,
        "order_id",
        "order_item_id",
        "customer_id",
        ORDER_DATE,
        "order_item_total",
    )
    return row_steps.sample_exactly(export_df, ROW_NO, size, seed)


def rebase_dates(
    spark: SparkSession, data_dir: str, anchor: date = date(2025, 7, 1)
) -> DataFrame:
    """Shift the export's dates to an anchor date, preserving each row's lead time."""
    dates_df = row_steps.parse_dates(
        dataset.read_export(spark, data_dir).select(ROW_NO, *DATE_COLUMNS), DATE_COLUMNS
    )
    lead_seconds = seconds_between(col(ORDER_DATE), col(SHIPPING_DATE)).cast("bigint")
    return row_steps.rebase_dates(dates_df, *DATE_COLUMNS, anchor).withColumn(
        "lead_seconds", lead_seconds
    )
