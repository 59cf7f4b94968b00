"""Reports on the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    substring_index,
    when,
)

from orderloom.functions.dates import format_month, seconds_between
from orderloom.functions.ids import MIN_PREFIXED_ID, prefix_day, extract_prefix
from orderloom.functions.numbers import sum_or_zero
from orderloom.operators.ordered import collapse_consecutive_runs
from orderloom.sources.run_log import GLOBAL, INCREMENTAL, MODES, SUCCESS


def _succeeded() -> Column:
    return col("estado").eqNullSafe(SUCCESS)


def summarize_run_health(log_df: DataFrame) -> DataFrame:
    """Summarize runs, failures, rows loaded and the most frequent error per month and load mode."""
    mode = when(col("tipo_carga").isin(*MODES), col("tipo_carga")).otherwise("OTHER")
    error = when(~_succeeded(), substring_index("mensaje_error", "\n", 1))
    stats_by_error_df = log_df.groupBy(
        format_month(col("fecha_ejecucion")).alias("month"),
        mode.alias("mode"),
        error.alias("error"),
    ).agg(
        count("*").alias("runs"),
        count_if(~_succeeded()).alias("failures"),
        F.sum(when(_succeeded(), col("filas_insertadas"))).alias("loaded"),
        F.max(when(_succeeded(), col("fecha_ejecucion"))).alias("last_success"),
    )
    error_sort_key = when(col("error").isNotNull(), struct(-col("runs"), "error"))
    return stats_by_error_df.groupBy("month", "mode").agg(
        F.sum("runs").alias("run_count"),
        F.sum("failures").alias("failed_runs"),
        (F.sum("failures") / F.sum("runs")).alias("failure_rate"),
        sum_or_zero("loaded").alias("rows_loaded"),
        F.max("last_success").alias("last_success"),
        min_by("error", error_sort_key).alias("top_error"),
    )


def find_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Find each streak of consecutive failed runs and the time until the next successful run."""
    runs_df = log_df.select(
        "log_id", "fecha_ejecucion", (~_succeeded()).alias("failed")
    )
    started_at = col("fecha_ejecucion")
    recovered_at = col("next_run.fecha_ejecucion")
    return (
        collapse_consecutive_runs(runs_df, [], ["log_id"], ["failed"])
        .filter("failed")
        .select(
            col("log_id").alias("first_log_id"),
            col("last_row.log_id").alias("last_log_id"),
            col("run_length").alias("failed_runs"),
            started_at.alias("started_at"),
            recovered_at.alias("recovered_at"),
            seconds_between(started_at, recovered_at).alias("outage_seconds"),
        )
    )


def reconcile_appends(
    log_df: DataFrame, orders_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Reconcile daily counts of orders logged as appended since the last full load with those stored."""
    successful_runs_df = log_df.filter(_succeeded())
    last_full_load_id = (
        successful_runs_df.filter(col("tipo_carga") == GLOBAL)
        .agg(F.max("log_id"))
        .scalar()
    )
    logged_counts_df = (
        successful_runs_df.filter(col("tipo_carga") == INCREMENTAL)
        .filter(coalesce(col("log_id") > last_full_load_id, lit(True)))
        .groupBy(col("fecha_ejecucion").cast("date").alias("run_day"))
        .agg(
            count("*").alias("logged_runs"),
            F.sum("filas_insertadas").alias("logged_orders"),
        )
    )

    def get_prefixed_order_ids(fact_df: DataFrame) -> DataFrame:
        return (
            fact_df.filter(col("order_id") >= MIN_PREFIXED_ID)
            .select("order_id")
            .distinct()
        )

    prefix = extract_prefix(col("order_id"))
    stored_counts_df = (
        get_prefixed_order_ids(orders_df)
        .join(
            get_prefixed_order_ids(items_df).withColumn("has_items", lit(True)),
            "order_id",
            "left",
        )
        .withColumn("run_day", prefix_day(prefix))
        .dropna(subset="run_day")
        .groupBy("run_day")
        .agg(
            count_distinct(prefix).alias("stored_runs"),
            count("*").alias("stored_orders"),
            count_if(col("has_items").isNull()).alias("orders_without_items"),
        )
    )
    return (
        logged_counts_df.join(stored_counts_df, "run_day", "full")
        .fillna(0)
        .withColumn("difference", col("stored_orders") - col("logged_orders"))
    )
