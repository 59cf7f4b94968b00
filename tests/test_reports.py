"""Tests for the sales, delivery and customer reports, using a small hand-verifiable warehouse."""

from datetime import date, datetime

import pytest

from orderloom.analytics import customers, delivery, sales
from tests.builders import make_stored_tables, values

EXACT_REPORTS = [
    sales.monthly_category_sales,
    sales.top_products,
    sales.discount_profitability,
    sales.abc_classes,
    delivery.delivery_performance,
    delivery.shipping_backlog,
    customers.customer_value,
    customers.cohorts,
]


def order(order_id, customer_id, city_id, order_date, shipping_date, mode=1, late=None):
    dates = (
        date_str and datetime.fromisoformat(date_str)
        for date_str in (order_date, shipping_date)
    )
    return order_id, customer_id, city_id, *dates, None, None, None, mode, late


def item(item_id, order_id, product_id, quantity, total, profit=None, rate=0.0):
    return item_id, order_id, product_id, quantity, total + 1, rate, 1.0, total, profit


@pytest.fixture(scope="module")
def tables(spark):
    """Build sample tables. City 3's state references a missing country; order 1 and item 1 are duplicated."""
    first_order = order(1, 50, 1, "2024-01-10", "2024-01-11", late=False)
    first_item = item(1, 1, 200, 2, 80.0, 8.0)
    return make_stored_tables(
        spark,
        dim_market=[(1, "North")],
        dim_region=[(1, "Coast", 1)],
        dim_country=[(1, "Aland", 1)],
        dim_state=[(1, "Central", 1), (2, "Adrift", 9)],
        dim_city=[(1, "Port", 1), (2, "Port", 1), (3, "Isle", 2)],
        dim_shipping_mode=[(1, "Ground")],
        dim_product=[(200, 20, "Trowel"), (201, 20, "Rake")],
        fact_order=[
            first_order,
            first_order,
            order(2, 50, 2, "2024-03-31 23:00", "2024-04-03 23:00", late=True),
            order(3, 51, 1, "2025-01-05", None, late=True),
            order(4, 52, 3, "2024-01-10", "2024-01-09"),
            order(5, 52, None, None, None, mode=None),
        ],
        fact_item_order=[
            first_item,
            first_item,
            item(2, 2, 201, 2, 10.0, -1.0),
            item(3, 3, 201, None, 5.0, rate=None),
            item(4, 4, 999, 7, 5.0, 2.0),
            item(5, 5, None, 1, -5.0, 3.0),
            item(6, 77, 202, 1, 0.0),
        ],
    )


def test_geography_rollup_separates_same_name_cities_and_groups_orphans_under_null(
    tables,
):
    assert values(sales.geography_rollup(tables)) == [
        ("all", None, None, 5, 3, 5, 95.0, 12.0),
        ("dim_city", None, None, 1, 1, 1, -5.0, 3.0),
        ("dim_city", 1, "Port", 2, 2, 2, 85.0, 8.0),
        ("dim_city", 2, "Port", 1, 1, 1, 10.0, -1.0),
        ("dim_city", 3, "Isle", 1, 1, 1, 5.0, 2.0),
        ("dim_country", None, None, 2, 1, 2, 0.0, 5.0),
        ("dim_country", 1, "Aland", 3, 2, 3, 95.0, 7.0),
        ("dim_market", None, None, 2, 1, 2, 0.0, 5.0),
        ("dim_market", 1, "North", 3, 2, 3, 95.0, 7.0),
        ("dim_region", None, None, 2, 1, 2, 0.0, 5.0),
        ("dim_region", 1, "Coast", 3, 2, 3, 95.0, 7.0),
        ("dim_state", None, None, 1, 1, 1, -5.0, 3.0),
        ("dim_state", 1, "Central", 3, 2, 3, 95.0, 7.0),
        ("dim_state", 2, "Adrift", 1, 1, 1, 5.0, 2.0),
    ]


def test_year_to_date_resets_in_january(tables):
    assert values(sales.monthly_category_sales(tables)) == [
        (None, date(2024, 1, 1), 7, 5.0, 2.0, 5.0, None),
        (20, date(2024, 1, 1), 2, 80.0, 8.0, 80.0, None),
        (20, date(2024, 3, 1), 2, 10.0, -1.0, 90.0, None),
        (20, date(2025, 1, 1), 0, 5.0, 0.0, 5.0, 80.0),
    ]


def test_top_products_breaks_ties_by_id(tables):
    assert values(sales.top_products(tables)) == [
        (1, "North", 2024, 1, 200, "Trowel", 2, 80.0),
        (1, "North", 2024, 2, 201, "Rake", 2, 10.0),
        (1, "North", 2025, 1, 201, "Rake", 0, 5.0),
    ]
    assert values(sales.top_products(tables, count=1), "year", "product_id") == [
        (2024, 200),
        (2025, 201),
    ]


def test_margin_is_ratio_of_sums_and_zero_without_revenue(tables):
    assert values(sales.discount_profitability(tables)) == [
        (None, 0.0, 3, 0, 3.0, 3.0, 0.0, 5.0, 0.0),
        (20, None, 1, 0, 6.0, 1.0, 5.0, 0.0, 0.0),
        (20, 0.0, 2, 1, 92.0, 2.0, 90.0, 7.0, 7 / 90),
    ]


def test_abc_class_thresholds_are_inclusive(spark, tables):
    assert values(sales.abc_classes(tables)) == [
        (200, 8000, 1, 0.8, "A"),
        (201, 1500, 2, 0.95, "B"),
        (202, 0, 4, 1.0, "C"),
        (999, 500, 3, 1.0, "C"),
    ]
    zero_revenue_tables = make_stored_tables(
        spark, fact_item_order=[item(1, 1, 7, 1, 0.0), item(2, 1, 6, 1, 0.0)]
    )
    assert values(sales.abc_classes(zero_revenue_tables)) == [
        (6, 0, 1, None, "C"),
        (7, 0, 2, None, "C"),
    ]


def test_lead_times_exclude_invalid_dates(tables):
    assert values(delivery.delivery_performance(tables)) == [
        (None, None, 1, None, 1, None, None, None),
        ("Ground", None, 1, None, 1, None, None, None),
        ("Ground", "Coast", 3, 2 / 3, 1, 2.0, 1.0, 3.0),
    ]


def test_unshipped_order_remains_in_backlog(tables):
    assert values(delivery.shipping_backlog(tables)) == [
        (1, date(2024, 1, 10), 1, 0, 1),
        (1, date(2024, 1, 11), 0, 1, 0),
        (1, date(2024, 3, 31), 1, 0, 1),
        (1, date(2024, 4, 3), 0, 1, 0),
        (1, date(2025, 1, 5), 1, 0, 1),
    ]


def test_tied_customers_get_equal_rfm_scores(tables):
    assert values(customers.customer_value(tables)) == [
        (50, 2, 9000, 280, 2, 4, 4),
        (51, 1, 500, 0, 4, 1, 1),
        (52, 1, 500, 361, 1, 1, 1),
    ]


def test_cohorts_include_only_active_months(tables):
    assert values(customers.cohorts(tables)) == [
        (date(2024, 1, 1), 0, 2, 2, 2, 1.0),
        (date(2024, 1, 1), 2, 1, 1, 2, 0.5),
        (date(2025, 1, 1), 0, 1, 1, 1, 1.0),
    ]


def test_empty_warehouse_returns_empty_reports(spark):
    empty_tables = make_stored_tables(spark)
    assert values(sales.geography_rollup(empty_tables)) == [
        ("all", None, None, 0, 0, 0, 0.0, 0.0)
    ]
    assert [values(report(empty_tables)) for report in EXACT_REPORTS] == [[]] * len(
        EXACT_REPORTS
    )
