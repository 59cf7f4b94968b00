"""Approximate single-pass profiling of a raw feed, shuffling sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.numbers import SKETCH_BITS, sum_or_zero
from orderloom.operators.columns import column, frame_from_values, union_all
from orderloom.plans.cleaning import MIN_PROFIT_RATIO, RATIO, deduplicate_items

PERCENTILES = (5, 25, 50, 75, 95)

MERGE_GROUPS = 1_024
"""Number of intermediate merge groups, so no single task receives a sketch from every partition."""


def _compute_partial_aggregates(
    df: DataFrame, agg_structs: Sequence[Column]
) -> DataFrame:
    """Evaluate ``agg_structs`` per merge group and expand each resulting struct into a row."""
    grouped = df.groupBy((spark_partition_id() % MERGE_GROUPS).alias("_group"))
    return grouped.agg(array(*agg_structs).alias("summaries")).select(
        inline("summaries")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count, maximum string length and approximate distinct count."""

    def build_stats_struct(name: str, data_type: str) -> Column:
        value = column(name)
        length = F.length(value) if data_type == "string" else lit(None).cast("int")
        # HLL sketches accept only integers and strings, and they ignore empty strings.
        is_sketchable = data_type in ("int", "bigint", "string")
        sketch_input = (
            value if is_sketchable else when(value.isNotNull(), xxhash64(value))
        )
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(value)).alias("nulls"),
            F.max(length).alias("longest"),
            count_if(value == "" if data_type == "string" else lit(False)).alias(
                "empty_texts"
            ),
            hll_sketch_agg(sketch_input, SKETCH_BITS).alias("sketch"),
        )

    partial_stats_df = _compute_partial_aggregates(
        df, [build_stats_struct(*name_and_type) for name_and_type in df.dtypes]
    )
    has_empty_string = (sum_or_zero("empty_texts") > 0).cast("int")
    return (
        union_all(
            [
                partial_stats_df,
                frame_from_values(df.sparkSession, "column_name", df.columns),
            ]
        )
        .groupBy("column_name")
        .agg(
            sum_or_zero("nulls").alias("null_count"),
            F.max("longest").alias("max_length"),
            (hll_sketch_estimate(hll_union_agg("sketch")) + has_empty_string).alias(
                "distinct_estimate"
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, column_names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find all values occurring in at least ``min_share`` of the rows, and none below half that share.

    A frequent-items sketch tracking k values has an error below 3.5/k of the row count, and k is
    chosen to keep that well within the margin. All named columns must have the same type.
    """
    max_items_tracked = lit(math.ceil(50 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    agg_structs = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", column(name), max_items_tracked
            ).alias("sketch"),
        )
        for name in column_names
    ]
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        _compute_partial_aggregates(df, agg_structs)
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), top_items.alias("top"))
        .select(
            "column_name", "rows", inline("top").alias("key_value", "estimated_rows")
        )
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") >= col("rows") * min_share * 0.75)
        )
        .drop("rows")
    )


def estimate_profit_quantiles(df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate profit ratio quantiles per category, before outlier filtering.

    The relative rank error is at most 1/``accuracy``.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summary_df = (
        deduplicate_items(df)
        .dropna(subset=RATIO)
        .groupBy("category_id")
        .agg(
            count("*").alias("item_count"),
            count_if(col(RATIO) < MIN_PROFIT_RATIO).alias("below_cutoff"),
            percentile_approx(RATIO, probabilities, accuracy).alias("quantiles"),
        )
    )
    percentile_columns = {
        f"p{percentile:02}": col("quantiles")[i]
        for i, percentile in enumerate(PERCENTILES)
    }
    return summary_df.withColumns(percentile_columns).drop("quantiles")
