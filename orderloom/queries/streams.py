"""Queries that backfill each streaming job by replaying the stored feed in several deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from orderloom.feed import ORDER_DATE, ROW_NO, RUN_TS
from orderloom.functions.dates import format_month
from orderloom.functions.numbers import sum_or_zero
from orderloom.queries import dataset
from orderloom.scratch import new_scratch_path
from orderloom.sources.delivery import Delivery
from orderloom.sources.positions import FILE_NAME
from orderloom.streaming.backfill import backfill_feed, backfill_files
from orderloom.streaming.job import StreamingJob
from orderloom.streaming.loads import CsvToBronze, ItemAppender
from orderloom.streaming.monitors import (
    BatchQuality,
    CleanItems,
    DailySales,
    OrderStatus,
)


def _backfill_batches(
    job: StreamingJob, data_dir: str, together: str = ROW_NO
) -> DataFrame:
    batches_df = dataset.batches(job.spark, data_dir)
    return backfill_feed(
        job, batches_df, new_scratch_path(job.spark, "inbox"), together
    )


def stream_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into Bronze as they arrive and count records per file and month."""
    job = CsvToBronze(
        spark,
        new_scratch_path(spark, "lake"),
        Delivery(new_scratch_path(spark, "inbox"), by_position=True),
    )
    bronze_df = backfill_files(job, dataset.csv_lines(spark, data_dir))
    return bronze_df.groupBy(
        FILE_NAME, format_month(col(ORDER_DATE)).alias("month")
    ).agg(
        count("*").alias("record_count"),
        count_distinct("order_item_id").alias("item_count"),
        sum_or_zero("order_item_quantity").alias("units"),
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted batch row's outcome: appended to the item fact, or quarantined with a reason."""
    job = ItemAppender(
        spark, new_scratch_path(spark, "stream"), dataset.StoredTables(spark, data_dir)
    )
    outcomes_df = _backfill_batches(job, data_dir, together=RUN_TS)
    return outcomes_df.select(
        ROW_NO, "order_item_id", "order_id", "order_item_total", "outcome"
    )


def stream_clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items across the whole feed, keeping the first occurrence, then drop outliers."""
    return _backfill_batches(
        CleanItems(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line counts and revenue per day and market, for rows at most seven days late."""
    return _backfill_batches(
        DailySales(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and current status of each order."""
    return _backfill_batches(
        OrderStatus(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, null-key, duplicate, outlier and clean rows per batch."""
    return _backfill_batches(
        BatchQuality(spark, new_scratch_path(spark, "stream")), data_dir
    )
