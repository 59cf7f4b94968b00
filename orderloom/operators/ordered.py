"""Window functions that scale to groups of any size.

A standard window sends each group to a single task. :func:`scan_in_order` instead range-partitions
the rows, evaluates the window within each range and adjusts the result with a carry value from the
other ranges. A group that spans many ranges is therefore processed in parallel, and only one
summary row per range and group passes through a per-group window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from orderloom.scratch import materialize, materialize_with_size

SINGLE_RANGE_BYTES_SETTING = "spark.orderloom.maxBytesInOneRange"
DEFAULT_SINGLE_RANGE_BYTES = 4 * 2**20

RANGE_ROWS_SETTING = "spark.orderloom.rowsPerRange"
DEFAULT_RANGE_ROWS = 200_000


@dataclass(frozen=True)
class Measure:
    """A three-stage window computation that produces one column.

    ``summarize`` aggregates a range, given its sort key. ``carry`` is a window function over a
    group's summaries. ``finish`` is a window function within a range that also receives the range's
    carry value, which is null when no other range contributes.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _sum_over_partition(value: Column, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0).cast("bigint"))


def position() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return Measure(
        lambda _: count("*"),
        _sum_preceding,
        lambda carry, window: _or_zero(carry) + row_number().over(window),
    )


def sum_before(value: Column) -> Measure:
    """Return a measure for the sum of ``value`` over the group's preceding rows; 0 for the first row."""
    return Measure(
        lambda _: F.sum(value),
        _sum_preceding,
        lambda carry, window: _or_zero(carry) + _or_zero(_sum_preceding(value, window)),
    )


def group_total(value: Column) -> Measure:
    """Return a measure for the sum of ``value`` over the whole group."""
    return Measure(
        lambda _: F.sum(value),
        _sum_over_partition,
        lambda carry, window: coalesce(carry, _sum_over_partition(value, window)),
    )


def previous_row(*col_names: str) -> Measure:
    """Return a measure for the ``lag`` of these columns as a struct; null for a group's first row."""
    values = struct(*col_names)
    return Measure(
        lambda sort_key: max_by(values, sort_key),
        lambda summary, window: lag(summary).over(window),
        lambda carry, window: coalesce(lag(values).over(window), carry),
    )


def next_row(*col_names: str) -> Measure:
    """Return a measure for the ``lead`` of these columns as a struct; null for a group's last row."""
    values = struct(*col_names)
    return Measure(
        lambda sort_key: min_by(values, sort_key),
        lambda summary, window: lead(summary).over(window),
        lambda carry, window: coalesce(lead(values).over(window), carry),
    )


def scan_in_order(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, evaluated over each group in ascending order, nulls first.

    ``order_by`` must be unique within a group. ``df`` is materialized once; if its size is at most
    ``spark.orderloom.maxBytesInOneRange``, it is processed as a single range. Otherwise it is split
    into ranges of about ``spark.orderloom.rowsPerRange`` rows, with one task per range.
    """
    max_bytes = int(
        df.sparkSession.conf.get(
            SINGLE_RANGE_BYTES_SETTING, str(DEFAULT_SINGLE_RANGE_BYTES)
        )
    )
    ranged_df, size_bytes = materialize_with_size(df.withColumn("_range", lit(0)))
    carries = {name: lit(None) for name in measures}
    if size_bytes > max_bytes:
        num_ranges = _choose_range_count(ranged_df)
        # Range boundaries are sampled, so materialize the ranges before anything depends on them.
        repartitioned_df = ranged_df.repartitionByRange(
            num_ranges, *group_by, *order_by
        )
        ranged_df = materialize(
            repartitioned_df.withColumn("_range", spark_partition_id())
        )
        ranged_df = _with_carries(
            ranged_df, group_by, order_by, measures
        ).repartitionById(num_ranges, "_range")
        carries = {name: col("_carry")[name] for name in measures}

    range_window = Window.partitionBy(*group_by, "_range").orderBy(*order_by)
    measure_cols = (
        m.finish(carries[name], range_window).alias(name)
        for name, m in measures.items()
    )
    return ranged_df.select(*df.columns, *measure_cols)


def _choose_range_count(df: DataFrame) -> int:
    """Return a range count high enough to use all cores and limit the rows each task must sort."""
    spark = df.sparkSession
    rows_per_range = int(spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS)))
    return max(
        math.ceil(df.count() / rows_per_range),
        2 * spark.sparkContext.defaultParallelism,
    )


def _with_carries(
    ranged_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    """Add ``_carry`` to the rows of groups that span a range boundary.

    Only a range's first and last groups can do so, so both broadcasts have at most two rows per range.
    """
    segments_df = ranged_df.withColumn("_piece", struct(*group_by, "_range"))
    group_window = Window.partitionBy(*(f"_piece.{name}" for name in group_by)).orderBy(
        "_piece._range"
    )
    split_groups_df = (
        segments_df.select("_piece")
        .distinct()
        .withColumn("_pieces", _sum_over_partition(lit(1), group_window))
        .filter(col("_pieces") > 1)
    )
    summaries_df = (
        segments_df.join(broadcast(split_groups_df), "_piece", "left_semi")
        .groupBy("_piece")
        .agg(
            *(
                m.summarize(struct(*order_by)).alias(name)
                for name, m in measures.items()
            )
        )
    )
    carry = struct(
        *(m.carry(col(name), group_window).alias(name) for name, m in measures.items())
    )
    return segments_df.join(
        broadcast(summaries_df.select("_piece", carry.alias("_carry"))),
        "_piece",
        "left",
    )


def collapse_consecutive_runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive rows with equal ``value_cols`` (null-safe) into runs (gaps and islands).

    Returns each run's first row with ``run_number`` (1-based within its group), ``run_length``,
    ``last_row`` (a struct of ``order_by``) and ``next_run`` (a struct of the next run's first row,
    null for a group's last run).
    """
    windowed_df = scan_in_order(
        df.withColumn("_values", struct(*value_cols)),
        group_by,
        order_by,
        _position=position(),
        _before=previous_row("_values"),
        _after=next_row("_values", *df.columns),
    )
    boundaries_df = windowed_df.select(
        *df.columns,
        "_position",
        "_after",
        (~col("_before._values").eqNullSafe(col("_values"))).alias("_opens"),
        (~col("_after._values").eqNullSafe(col("_values"))).alias("_closes"),
    ).filter(col("_opens") | col("_closes"))

    # Among the boundary rows, a run's last row is either its first row or directly follows it.
    run_end_cols = ["_position", "_after", *order_by]
    paired_df = scan_in_order(
        boundaries_df,
        group_by,
        ["_position"],
        _earlier_runs=sum_before(col("_opens").cast("int")),
        _next_border=next_row(*run_end_cols),
    )
    run_end = when(col("_closes"), struct(*run_end_cols)).otherwise(col("_next_border"))
    return paired_df.filter("_opens").select(
        *df.columns,
        (col("_earlier_runs") + 1).alias("run_number"),
        (run_end["_position"] - col("_position") + 1).alias("run_length"),
        struct(*(run_end[name].alias(name) for name in order_by)).alias("last_row"),
        run_end["_after"].dropFields("_values").alias("next_run"),
    )
