"""Data quality checks on the raw feed before it is loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    lead,
    lit,
    when,
)

from orderloom import feed
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.functions.dates import format_month
from orderloom.functions.numbers import nan_to_null, sum_or_zero
from orderloom.functions.text import tidy_label
from orderloom.operators.rows import parse_dates
from orderloom.plans.cleaning import with_rejection_reason
from orderloom.scratch import materialize
from orderloom.sources.bronze import PARTITION_COLUMNS, batch_loads
from orderloom.sources.csv_files import parse_header_fields
from orderloom.sources.lake import Lake
from orderloom.sources.positions import FILE_NAME


def build_header_report(headers_df: DataFrame) -> DataFrame:
    """Flag whether each header field is ``expected`` at its position or ``collides`` with another."""
    fields_df = parse_header_fields(headers_df)
    expected_name = get(lit(feed.FEED_SCHEMA.names), col("position") - 1)
    name_count = count("*").over(Window.partitionBy(FILE_NAME, "name"))
    return fields_df.withColumns(
        {"expected": col("name").eqNullSafe(expected_name), "collides": name_count > 1}
    )


def map_batches_to_bronze_loads(batches_df: DataFrame) -> DataFrame:
    """Map each batch to its Bronze load partition, named by day and minute.

    ``replaced_by`` identifies the next batch that would overwrite the partition.
    """
    # Load names collide only for batches starting in the same minute of the day, so windows stay small.
    next_run_ts = lead(RUN_TS).over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy(RUN_TS)
    )
    return batch_loads(batches_df).withColumn("replaced_by", next_run_ts)


def count_label_variants(df: DataFrame) -> DataFrame:
    """Return each raw label with its row count, normalized form and that form's variant count."""
    label_columns = [name for name in feed.LABEL_COLUMNS if name in df.columns]
    variants_df = materialize(
        df.unpivot([], label_columns, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(tidy_label(col("raw_value")).alias("label"), count("*").alias("row_count"))
    )
    variant_counts_df = variants_df.groupBy("column_name", "label").agg(
        count("*").alias("spellings")
    )
    return variants_df.join(variant_counts_df, ["column_name", "label"]).select(
        *variants_df.columns, "spellings"
    )


def quarantine_rejected_rows(df: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine every row dropped by cleaning, with all its columns and the rejection reason."""
    return lake.quarantine(
        "rejected_rows", with_rejection_reason(df).dropna(subset="reason")
    )


def build_cleaning_funnel(df: DataFrame) -> DataFrame:
    """Summarize, per order month, the rows and revenue removed by each cleaning rule and what remains."""
    projected_df = df.select(
        ROW_NO,
        *feed.KEY_COLUMNS,
        feed.ORDER_DATE,
        "order_item_total",
        "benefit_per_order"
    )
    reason = col("reason")
    revenue = nan_to_null(col("order_item_total"))
    is_clean = reason.isNull()
    is_outlier = reason.isin("no_ratio", "outlier")
    return (
        with_rejection_reason(parse_dates(projected_df, [feed.ORDER_DATE]))
        .groupBy(format_month(col(feed.ORDER_DATE)).alias("month"))
        .agg(
            count("*").alias("raw_rows"),
            count_if(reason == "null_key").alias("null_key_rows"),
            count_if(reason == "duplicate").alias("duplicate_rows"),
            count_if(is_outlier).alias("outlier_rows"),
            count_if(is_clean).alias("clean_rows"),
            count_distinct(when(is_clean, col("order_id"))).alias("clean_orders"),
            sum_or_zero(when(is_clean, revenue)).alias("clean_revenue"),
            sum_or_zero(when(is_outlier, revenue)).alias("outlier_revenue"),
        )
    )
