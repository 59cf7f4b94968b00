"""Cleaning rules for the order feed.

Cleaning has two stages. :func:`filter_accepted_rows` filters and deduplicates rows, and
:func:`normalize_values` normalizes their labels, dates and flags. Normalization is far more
expensive and never affects filtering, so jobs reduce the accepted rows as much as possible before
normalizing them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from orderloom import feed
from orderloom.errors import LoadError
from orderloom.feed import ROW_NO
from orderloom.functions.dates import is_unparseable_timestamp
from orderloom.functions.numbers import as_flag, safe_ratio
from orderloom.operators.columns import (
    normalize_headers,
    require_columns,
    unpivot_variants,
    union_all,
)
from orderloom.operators.rows import (
    all_not_null,
    keep_first,
    keep_first_in_place,
    parse_dates,
    normalize_label_columns,
)
from orderloom.operators.skew import with_group_minimum
from orderloom.sources.positions import ensure_row_no

RATIO = "profit_ratio_calc"

MIN_PROFIT_RATIO = -1.0
"""An item whose loss exceeds its total is treated as a data error."""

PER_BATCH = (feed.RUN_TS,)
"""The ``scope`` that processes each batch of a feed independently."""

KeepFirst = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]
"""A deduplication function that takes a DataFrame, keys and sort columns and keeps the first row per key."""


def has_keys() -> Column:
    return all_not_null(feed.KEY_COLUMNS)


def profit_ratio() -> Column:
    """Return profit divided by item total: 0 for a zero total, null if it cannot be computed."""
    return safe_ratio(col("benefit_per_order"), col("order_item_total"))


def is_valid_ratio(ratio: Column) -> Column:
    return coalesce(ratio >= MIN_PROFIT_RATIO, lit(False))


def standardize(raw_df: DataFrame) -> DataFrame:
    """Prepare raw order lines for cleaning by normalizing headers and ensuring row numbers exist."""
    return ensure_row_no(normalize_headers(raw_df))


def deduplicate_items(
    df: DataFrame, scope: Sequence[str] = (), keep: KeepFirst = keep_first
) -> DataFrame:
    """Drop rows with a null key, keep the first row per order item and add its profit ratio."""
    deduplicated_df = keep(df.filter(has_keys()), [*scope, "order_item_id"], [ROW_NO])
    return deduplicated_df.withColumn(RATIO, profit_ratio())


def filter_accepted_rows(
    df: DataFrame, scope: Sequence[str] = (), keep: KeepFirst = keep_first
) -> DataFrame:
    """Return deduplicated items with a valid profit ratio. An item is dropped if its first row fails."""
    return deduplicate_items(df, scope, keep).filter(is_valid_ratio(col(RATIO)))


def normalize_values(df: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Normalize the label, date and product status columns present in ``df``."""
    df = parse_dates(
        normalize_label_columns(df, feed.LABEL_COLUMNS), feed.DATE_COLUMNS, strict_dates
    )
    if "product_status" in df.columns:
        df = df.withColumn(
            "product_status", as_flag(col("product_status"), missing=True)
        )
    return df


def clean(
    raw_df: DataFrame, scope: Sequence[str] = (), strict_dates: bool = False
) -> DataFrame:
    """Run all cleaning steps: standardize headers, filter to accepted rows and normalize values.

    All columns are retained, so only potential duplicates are shuffled. To find them, the keys of
    ``raw_df`` are counted eagerly; evaluating the result then scans it twice more.
    """
    return normalize_values(
        filter_accepted_rows(standardize(raw_df), scope, keep_first_in_place),
        strict_dates,
    )


def find_unparseable_dates(df: DataFrame) -> DataFrame:
    """Return the date values, across all rows, that a non-strict load converts to null."""
    dtypes = dict(df.dtypes)
    variants = {
        name: {
            "raw_value": (
                col(name) if dtypes[name] == "string" else lit(None).cast("string")
            )
        }
        for name in feed.DATE_COLUMNS
    }
    return (
        unpivot_variants(df, [ROW_NO, "order_item_id"], "column_name", variants)
        .filter(is_unparseable_timestamp(col("raw_value")))
        .select(ROW_NO, "column_name", "raw_value", "order_item_id")
    )


def require_parseable_dates(df: DataFrame) -> None:
    """Raise ``LoadError`` for the first value reported by :func:`find_unparseable_dates`."""
    if bad_row := find_unparseable_dates(df).orderBy(ROW_NO).first():
        raise LoadError(
            f"row {bad_row[ROW_NO]} has an unreadable {bad_row.column_name}: {bad_row.raw_value!r}"
        )


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add the ``reason`` that cleaning rejects each row (null for accepted rows).

    The reason is the first match among ``null_key``, ``duplicate``, ``no_ratio`` and
    ``outlier``. Duplicates get their item's ``first_row_no`` and outliers their ``ratio``.
    """
    keyed_df = df.withColumn("_item", when(has_keys(), col("order_item_id")))
    ratio = profit_ratio()
    reason = (
        when(col("_item").isNull(), "null_key")
        .when(col(ROW_NO) > col("_first"), "duplicate")
        .when(ratio.isNull(), "no_ratio")
        .when(~is_valid_ratio(ratio), "outlier")
    )
    return with_group_minimum(keyed_df, ["_item"], ROW_NO, "_first").select(
        *df.columns,
        reason.alias("reason"),
        when(reason == "duplicate", col("_first")).alias("first_row_no"),
        when(reason == "outlier", ratio).alias("ratio"),
    )


def union_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Union named deliveries whose schemas differ in header spelling, column order and optional columns.

    Columns are matched by normalized name and unknown ones are dropped. Labels are normalized before
    the union, so a label column missing from a delivery stays null. No rows are dropped.
    """
    aligned_dfs = []
    for name, raw_df in deliveries.items():
        df = normalize_headers(raw_df)
        require_columns(df.columns, feed.REQUIRED_COLUMNS)
        cols = [
            column
            for column in (ROW_NO, *feed.FEED_SCHEMA.names)
            if column in df.columns
        ]
        aligned_dfs.append(
            normalize_label_columns(
                df.select(lit(name).alias("delivery"), *cols), feed.LABEL_COLUMNS
            )
        )
    combined_df = union_all(aligned_dfs)
    missing_cols = {
        name: lit(None).cast(feed.FEED_SCHEMA[name].dataType)
        for name in feed.OPTIONAL_COLUMNS
        if name not in combined_df.columns
    }
    return combined_df.withColumns(missing_cols).withColumnRenamed(
        "product_card_id", "product_id"
    )
