"""Streaming jobs that maintain tables from a feed with late, duplicate or out-of-order rows.

For each key, a job keeps the row with the lowest row number seen so far in Spark's state store.
The result is independent of arrival order, and map-side aggregation reduces a hot key to one row
per task. There is no watermark, because a lower row number takes precedence however late it
arrives. State therefore grows with the number of keys and is kept on disk.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from orderloom.feed import ORDER_DATE, ROW_NO, RUN_TS
from orderloom.functions.dates import seconds_between
from orderloom.functions.numbers import nan_to_null
from orderloom.operators.columns import unpivot_variants
from orderloom.operators.rows import parse_dates
from orderloom.plans.cleaning import (
    RATIO,
    has_keys,
    is_valid_ratio,
    profit_ratio,
    normalize_values,
)
from orderloom.streaming.epochs import KeyedTable, RunningTotals
from orderloom.streaming.job import StreamingJob


def _first_per_key(
    stream_df: DataFrame, keys: list[str], *value_cols: Column | str
) -> DataFrame:
    first_row = min_by(struct(*value_cols), ROW_NO).alias("first")
    return stream_df.groupBy(*keys).agg(first_row).select(*keys, "first.*")


def _to_indicator(condition: Column) -> Column:
    return condition.cast("bigint")


class CleanItems(StreamingJob):
    """Deduplicates items across all batches, keeping the first occurrence if its profit ratio is valid."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.items = KeyedTable(spark, f"{folder}/items", ["order_item_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        value_cols = (
            RUN_TS,
            "order_id",
            "customer_id",
            ORDER_DATE,
            "order_status",
            "order_item_total",
        )
        ratio = profit_ratio().alias(RATIO)
        return normalize_values(
            _first_per_key(
                stream_df.filter(has_keys()),
                self.items.keys,
                ROW_NO,
                *value_cols,
                ratio,
            )
        )

    def publish(self, batch_df: DataFrame, epoch: int) -> None:
        # Write outliers too: a late-arriving first occurrence must supersede the stored row even if invalid.
        self.items.upsert(batch_df, epoch)

    def result(self) -> DataFrame:
        return self.items.current().filter(is_valid_ratio(col(RATIO)))


class DailySales(StreamingJob):
    """Aggregates order lines and revenue by day and market; late lines count only toward ``late_lines``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 168):
        super().__init__(spark, folder)
        self.max_delay_hours = max_delay_hours
        self.sales = RunningTotals(
            spark, f"{folder}/sales", ["order_item_id"], ["day", "market"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_dates(stream_df.filter(has_keys()), [ORDER_DATE]).dropna(
            subset=ORDER_DATE
        )
        lines_df = _first_per_key(
            parsed_df,
            ["order_item_id"],
            RUN_TS,
            ORDER_DATE,
            "market",
            "order_item_total",
        )
        is_on_time = (
            seconds_between(col(ORDER_DATE), col(RUN_TS)) <= self.max_delay_hours * 3600
        )
        amount = coalesce(
            when(is_on_time, nan_to_null(col("order_item_total"))), lit(0.0)
        )
        # Decimals can be retracted without rounding error. Amounts that overflow go in a separate column.
        decimal_amount = amount.try_cast("decimal(26,10)").cast("decimal(38,10)")
        return normalize_values(lines_df).select(
            "order_item_id",
            col(ORDER_DATE).cast("date").alias("day"),
            "market",
            _to_indicator(is_on_time).alias("line_count"),
            coalesce(decimal_amount, lit(0)).alias("exact_revenue"),
            when(decimal_amount.isNull(), amount)
            .otherwise(0.0)
            .alias("outsized_revenue"),
            _to_indicator(~is_on_time).alias("late_lines"),
        )

    def publish(self, batch_df: DataFrame, epoch: int) -> None:
        self.sales.update(batch_df, epoch)

    def result(self) -> DataFrame:
        revenue = col("exact_revenue").cast("double") + col("outsized_revenue")
        totals_df = self.sales.current()
        return totals_df.select(
            "day", "market", "line_count", revenue.alias("revenue"), "late_lines"
        )


class OrderStatus(StreamingJob):
    """Tracks each order's first and current status and its number of status changes across batches."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reports = KeyedTable(
            spark, f"{folder}/status_by_batch", ["order_id", RUN_TS]
        )
        self.statuses = KeyedTable(spark, f"{folder}/status", ["order_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return normalize_values(
            _first_per_key(
                stream_df.filter(has_keys()), self.reports.keys, "order_status"
            )
        )

    def publish(self, batch_df: DataFrame, epoch: int) -> None:
        affected_orders_df = self.reports.upsert(batch_df, epoch).select("order_id")
        # Each order has one row per batch here, regardless of its item count.
        previous_status = lag("order_status").over(
            Window.partitionBy("order_id").orderBy(RUN_TS)
        )
        summary_df = (
            self.reports.current(epoch, matching=affected_orders_df)
            .withColumn("changed", col("order_status") != previous_status)
            .groupBy("order_id")
            .agg(
                F.min(RUN_TS).alias("first_run_ts"),
                F.max(RUN_TS).alias("last_run_ts"),
                min_by("order_status", RUN_TS).alias("first_status"),
                max_by("order_status", RUN_TS).alias("current_status"),
                count("*").alias("batch_count"),
                count_if("changed").alias("status_changes"),
            )
        )
        self.statuses.upsert(summary_df, epoch)

    def result(self) -> DataFrame:
        return self.statuses.current()


class BatchQuality(StreamingJob):
    """Tracks per-batch counts of redelivered rows, null keys, duplicate items and outliers."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = RunningTotals(
            spark, f"{folder}/counts", [RUN_TS, "subject", "id"], [RUN_TS]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # A single aggregation tracks both rows and items. Every distinct row with non-null keys
        # counts as a duplicate, and each item then reclassifies one of them as clean or an outlier.
        subjects = {
            "row": {"id": col(ROW_NO)},
            "item": {"id": when(has_keys(), col("order_item_id"))},
        }
        flagged_df = stream_df.withColumns(
            {"keyed": has_keys(), "plausible": is_valid_ratio(profit_ratio())}
        )
        aggregated_df = (
            unpivot_variants(
                flagged_df, [RUN_TS, ROW_NO, "keyed", "plausible"], "subject", subjects
            )
            .filter(col("id").isNotNull())
            .groupBy(*self.counts.rows.keys)
            .agg(
                count("*").alias("copies"),
                F.max("keyed").alias("keyed"),
                min_by("plausible", ROW_NO).alias("plausible"),
            )
        )
        row_flag, item_flag = (
            _to_indicator(col("subject") == subject) for subject in subjects
        )
        return aggregated_df.select(
            *self.counts.rows.keys,
            (row_flag * col("copies")).alias("received_rows"),
            (row_flag * (col("copies") - 1)).alias("redelivered_rows"),
            (row_flag * _to_indicator(~col("keyed"))).alias("null_key_rows"),
            (row_flag * _to_indicator(col("keyed")) - item_flag).alias(
                "duplicate_rows"
            ),
            (item_flag * _to_indicator(~col("plausible"))).alias("outlier_rows"),
            (item_flag * _to_indicator(col("plausible"))).alias("clean_rows"),
        )

    def publish(self, batch_df: DataFrame, epoch: int) -> None:
        self.counts.update(batch_df, epoch)

    def result(self) -> DataFrame:
        reject_rate = 1 - col("clean_rows") / col("received_rows")
        return self.counts.current().withColumn("reject_rate", reject_rate)
