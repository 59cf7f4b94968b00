"""Compare the sketch-based reports with exact counts."""

import random
from collections import Counter
from datetime import datetime

import pytest

from orderloom.analytics.customers import active_customers
from orderloom.quality import profiles
from orderloom.session import changed_settings
from tests.builders import make_feed_df, make_df, make_stored_tables, values

NAN = float("nan")


@pytest.fixture(autouse=True)
def many_partial_sketches(spark):
    """Disable AQE partition coalescing so that small inputs still exercise sketch merging."""
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_profile_reports_nulls_lengths_and_distinct_counts(spark):
    data = [
        (
            n,
            ["", " ", "a", "A", "😀é!", None][n % 6],
            [NAN, 0.0, -0.0, None][n % 4],
            None,
        )
        for n in range(30_000)
    ]
    profile_df = profiles.profile_columns(
        make_df(spark, "id int, text string, x double, none string", data)
    )
    [id_stats, *other_stats] = values(profile_df)
    assert id_stats[:3] == ("id", 0, None) and is_close(id_stats[3], 30_000)
    assert other_stats == [
        ("none", 30_000, None, 0),
        ("text", 5_000, 3, 5),
        ("x", 7_500, None, 2),
    ]


def test_profit_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(5)
    ratios = {
        None: [0.5],
        1: [rng.uniform(-3, 1) for _ in range(5_000)],
        2: [-2.0, 0.25],
    }
    valid_rows = [
        {"category_id": category, "order_item_total": 1.0, "benefit_per_order": ratio}
        for category, category_ratios in ratios.items()
        for ratio in category_ratios
    ]
    invalid_rows = [
        {"order_item_total": NAN},
        {"order_id": None},
        {"order_item_id": 101},
    ]
    summary = profiles.estimate_profit_quantiles(
        make_feed_df(spark, *valid_rows, *invalid_rows)
    ).collect()
    assert len(summary) == len(ratios)
    for row in summary:
        sorted_ratios = sorted(ratios[row.category_id])
        assert (row.item_count, row.below_cutoff) == (
            len(sorted_ratios),
            sum(r < -1 for r in sorted_ratios),
        )
        for percentile in profiles.PERCENTILES:
            rank = sorted_ratios.index(row[f"p{percentile:02}"]) + 1
            assert (
                abs(rank - percentile / 100 * len(sorted_ratios))
                <= 0.01 * len(sorted_ratios) + 1
            )


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    keys = (
        [-1] * 20_000 + [-2] * 600 + [-3] * 299 + [None] * 9_000 + list(range(30_101))
    )
    random.Random(6).shuffle(keys)
    df = make_df(
        spark, "key bigint, empty bigint", [(key, None) for key in keys]
    ).repartition(5)
    heavy_hitters = values(
        profiles.find_heavy_hitters(df, ["key", "empty"]), "key_value", "estimated_rows"
    )
    assert [key for key, _ in heavy_hitters] == [-2, -1]
    assert all(
        abs(estimate - Counter(keys)[key]) <= 0.005 * len(keys)
        for key, estimate in heavy_hitters
    )


def test_active_customer_sketches_merge_across_calendar_months(spark):
    rng = random.Random(7)
    customer_months = [
        (rng.randrange(9_000), rng.choice([1, 2, 3, 6])) for _ in range(20_000)
    ]
    orders = [
        (n, customer_id, None, datetime(2024, month, 9))
        for n, (customer_id, month) in enumerate(customer_months)
    ]
    report = active_customers(
        make_stored_tables(spark, fact_order=[*orders, orders[0], (-1, 1)])
    ).collect()
    assert len(report) == 4

    def count_distinct_customers(start_month, end_month):
        return len(
            {
                customer_id
                for customer_id, month in customer_months
                if start_month <= month <= end_month
            }
        )

    for row in report:
        month = row.month.month
        assert (row.market_name, row.order_count) == (
            None,
            sum(m == month for _, m in customer_months),
        )
        assert is_close(row.customers_month, count_distinct_customers(month, month))
        assert is_close(
            row.customers_3_months, count_distinct_customers(month - 2, month)
        )
        assert is_close(row.customers_to_date, count_distinct_customers(1, month))
