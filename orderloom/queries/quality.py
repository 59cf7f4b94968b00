"""Data quality reports for the feeds, the dimensional model and past runs."""

from pyspark.sql import DataFrame, SparkSession

from orderloom import model
from orderloom.feed import ROW_NO
from orderloom.plans import cleaning, silver
from orderloom.quality import modelling, profiles, raw_feed, runs
from orderloom.queries import dataset
from orderloom.queries.dataset import (
    StoredTables,
    read_accepted_batches,
    read_accepted_export,
    read_export,
)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw label variant with its normalized value and row count."""
    return raw_feed.count_label_variants(read_export(spark, data_dir))


def strict_date_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find unparseable dates that would fail a strict load. With ``strict``, raise if there are any."""
    export_df = read_export(spark, data_dir)
    if strict:
        cleaning.require_parseable_dates(export_df)
    return cleaning.find_unparseable_dates(export_df)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped during cleaning, and return them with their rejection reason."""
    rejected_df = raw_feed.quarantine_rejected_rows(
        read_export(spark, data_dir), dataset.create_scratch_lake(spark)
    )
    return rejected_df.select(
        ROW_NO, "order_item_id", "reason", "first_row_no", "ratio"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows and revenue removed by the cleaning rules, by month."""
    return raw_feed.build_cleaning_funnel(read_export(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's nulls, maximum string length and approximate distinct count."""
    return profiles.profile_columns(read_export(spark, data_dir).drop(ROW_NO))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate profit ratio quantiles per category before outlier filtering."""
    return profiles.estimate_profit_quantiles(read_export(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product, category and order keys that account for at least 1% of export rows."""
    key_columns = ("customer_id", "product_card_id", "category_id", "order_id")
    return profiles.find_heavy_hitters(read_export(spark, data_dir), key_columns)


def keep_first_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders, customers and products where keep-first deduplication discards a conflicting value."""
    return modelling.find_keep_first_conflicts(read_accepted_export(spark, data_dir))


def misplaced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders assigned to the wrong country, region or market when geography levels are linked by name."""
    return modelling.find_misplaced_orders(read_accepted_export(spark, data_dir))


def batch_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batch-local lookup keys that would reference the wrong stored dimension member."""
    return modelling.detect_batch_key_drift(
        read_accepted_batches(spark, data_dir), StoredTables(spark, data_dir)
    )


def rebuild_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full load and count the keys it would add, remove or map to different values."""
    rebuilt_tables = silver.build_snowflake(read_export(spark, data_dir))
    return modelling.compute_rebuild_impact(
        StoredTables(spark, data_dir), rebuilt_tables
    )


def audit_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run log by month and load mode."""
    return runs.summarize_run_health(StoredTables(spark, data_dir)[model.RUN_LOG.name])


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures in the run log."""
    return runs.find_failure_streaks(StoredTables(spark, data_dir)[model.RUN_LOG.name])


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log's appended order counts with the stored order counts, by day."""
    stored_tables = StoredTables(spark, data_dir)
    return runs.reconcile_appends(
        *(stored_tables[table.name] for table in (model.RUN_LOG, *model.FACTS))
    )
