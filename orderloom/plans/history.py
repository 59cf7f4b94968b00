"""Slowly changing dimension (SCD Type 2) history, with the versions that keep-first dimensions discard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.feed import ORDER_DATE, ROW_NO
from orderloom.operators.ordered import collapse_consecutive_runs
from orderloom.plans.cleaning import normalize_values


def build_scd2_history(
    df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version of each ``key``, with its validity period and ``item_count``.

    ``df`` holds accepted feed rows; those with a null key or order date are ignored. A new version
    starts whenever a tracked column differs from the entity's previous row.
    """
    valid_df = normalize_values(
        df.select(key, ORDER_DATE, ROW_NO, *tracked_cols)
    ).dropna(subset=[key, ORDER_DATE])
    return collapse_consecutive_runs(
        valid_df, [key], [ORDER_DATE, ROW_NO], tracked_cols
    ).select(
        key,
        col("run_number").cast("int").alias("version"),
        *tracked_cols,
        col(ORDER_DATE).alias("valid_from"),
        col("next_run")[ORDER_DATE].alias("valid_to"),
        col("run_length").alias("item_count"),
    )


def build_customer_history(df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's address and segment."""
    return build_scd2_history(
        df, "customer_id", ("customer_street", "customer_zipcode", "customer_segment")
    )


def build_product_history(df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's category and price."""
    renamed_df = df.withColumnRenamed("product_card_id", "product_id")
    return build_scd2_history(
        renamed_df, "product_id", ("category_id", "product_price")
    )
