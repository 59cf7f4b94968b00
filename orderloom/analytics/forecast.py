"""Weekly demand forecasting per category.

The forecast blends two baselines: the recent mean, and a seasonal estimate from the same period of
all previous years, scaled by overall business growth. The blend weight and seasonal window size
are fitted by rolling-origin backtesting over the past year, so the strength and smoothing of the
seasonal component reflect its past accuracy.
"""

import statistics
from collections.abc import Mapping
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from orderloom.analytics import views
from orderloom.analytics.views import Tables
from orderloom.feed import ORDER_DATE
from orderloom.functions.numbers import sum_or_zero
from orderloom.operators.columns import union_all
from orderloom.scratch import materialize

WEEKS_PER_YEAR = 52
RECENT_WEEKS = 12
SEASON_RADII = (2, 6, 0)
"""Candidate window radii, in weeks, around the same week of a previous year. Ties go to the first."""

MAX_SEASON_RADIUS = max(SEASON_RADII)


def forecast_demand(tables: Tables, first_week: date, horizon: int = 12) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` per category for ``horizon`` weeks from ``first_week``.

    Training uses only orders before ``first_week``. Categories without such orders are omitted.
    """
    if not 0 < horizon <= WEEKS_PER_YEAR - MAX_SEASON_RADIUS:
        raise ValueError(
            f"a forecast covers 1 to {WEEKS_PER_YEAR - MAX_SEASON_RADIUS} weeks"
        )
    order_items = views.items_with_orders(tables, ORDER_DATE).filter(
        col(ORDER_DATE).isNotNull()
    )
    week = floor(datediff(col(ORDER_DATE).cast("date"), lit(first_week)) / 7)
    # The per-category maps and the collected totals are small: one entry per calendar week.
    histories = materialize(
        views.with_category(order_items, tables)
        .filter(col("category_id").isNotNull())
        .groupBy("category_id", week.alias("week"))
        .agg(sum_or_zero("order_item_quantity").alias("units"))
        .groupBy("category_id")
        .agg(map_from_entries(collect_list(struct("week", "units"))).alias("units"))
    )
    totals = dict(
        histories.select(explode("units")).groupBy("key").sum("value").collect()
    )

    lifts = [col("seasonal")[i] - col("recent") for i in range(len(SEASON_RADII))]
    backtests = union_all(
        _build_component_forecasts(histories, totals, origin, horizon)
        for origin in range(-horizon, -WEEKS_PER_YEAR - horizon, -horizon)
    )
    residual = col("actual_units") - col("recent")
    moments = backtests.agg(
        *(array(F.sum(lift * residual), F.sum(lift * lift)) for lift in lifts)
    ).first()
    (_, seasonal_weight), lift = max(
        zip(starmap(_fit_seasonal_weight, moments), lifts), key=lambda fit: fit[0][0]
    )

    return _build_component_forecasts(histories, totals, 0, horizon).select(
        "category_id",
        date_add(lit(first_week), col("target") * 7).alias("week_start"),
        "actual_units",
        (col("recent") + seasonal_weight * lift).alias("forecast_units"),
    )


def _fit_seasonal_weight(
    agreement: float | None, spread: float | None
) -> tuple[float, float]:
    """Return the reduction in squared error and the least-squares seasonal weight, clipped to [0, 1].

    ``agreement`` is ``sum(lift * residual)`` and ``spread`` is ``sum(lift ** 2)``. The weight
    defaults to 0.5 if ``spread`` is zero or None.
    """
    if not spread:
        return 0.0, 0.5
    weight = min(1.0, max(0.0, agreement / spread))
    return weight * (2 * agreement - weight * spread), weight


def _units_between(start_week: Column, end_week: Column) -> Column:
    return transform(
        sequence(start_week, end_week),
        lambda week: coalesce(try_element_at("units", week), lit(0)),
    )


def _array_mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value) / size(values)


def _growth_by_year(totals: Mapping[int, int], origin: int) -> dict[int, float]:
    """Return the ratio of current to past median weekly units for each previous year with data."""
    growth = {}
    earliest_week = min(totals, default=origin)
    for years_ago in range(
        1, (origin - MAX_SEASON_RADIUS - earliest_week) // WEEKS_PER_YEAR + 1
    ):
        past_origin = origin - years_ago * WEEKS_PER_YEAR
        if any(
            totals.get(week)
            for week in range(
                past_origin - MAX_SEASON_RADIUS,
                past_origin + WEEKS_PER_YEAR - MAX_SEASON_RADIUS,
            )
        ):
            baseline_weeks = range(
                max(earliest_week, past_origin - WEEKS_PER_YEAR), past_origin
            )
            baseline_median = statistics.median(
                totals.get(week, 0) for week in baseline_weeks
            )
            current_median = statistics.median(
                totals.get(week + years_ago * WEEKS_PER_YEAR, 0)
                for week in baseline_weeks
            )
            growth[years_ago] = (
                current_median / baseline_median if baseline_median > 0 else 1.0
            )
    return growth


def _build_component_forecasts(
    histories: DataFrame, totals: Mapping[int, int], origin: int, horizon: int
) -> DataFrame:
    """Build the recent-mean and seasonal forecasts as of week ``origin``, per category and ``target`` week.

    Multi-week seasonal windows use a trimmed mean (excluding the highest and lowest week), and the
    median is taken across years, so a past bulk order does not inflate the forecast. Forecasts are
    floored at zero where returns exceed sales.
    """
    target = col("target")
    recent_mean = _array_mean(
        _units_between(lit(origin - RECENT_WEEKS), lit(origin - 1))
    )
    growth_by_year = _growth_by_year(totals, origin)

    def seasonal_mean(years_ago: int, radius: int) -> Column:
        center_week = target - years_ago * WEEKS_PER_YEAR
        units = sort_array(_units_between(center_week - radius, center_week + radius))
        return _array_mean(F.slice(units, 2, 2 * radius - 1) if radius else units)

    def build_seasonal_forecast(radius: int) -> Column:
        estimates = [
            seasonal_mean(years_ago, radius) * growth
            for years_ago, growth in growth_by_year.items()
        ] or [recent_mean]
        median = _array_mean(
            F.slice(
                sort_array(array(*estimates)),
                (len(estimates) + 1) // 2,
                2 - len(estimates) % 2,
            )
        )
        return greatest(median, lit(0.0))

    return (
        histories.filter(array_min(map_keys("units")) < origin)
        .withColumn("target", explode(sequence(lit(origin), lit(origin + horizon - 1))))
        .select(
            "category_id",
            target,
            _units_between(target, target)[0].alias("actual_units"),
            greatest(recent_mean, lit(0.0)).alias("recent"),
            array(*map(build_seasonal_forecast, SEASON_RADII)).alias("seasonal"),
        )
    )
