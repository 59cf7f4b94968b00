"""Evaluate the ML models on held-out orders against simple baselines and brute-force results."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from orderloom.analytics import customers, delivery_models, sales
from orderloom.analytics.forecast import forecast_demand
from orderloom.analytics.recommendations import recommend_products
from orderloom.analytics.tastes import compute_preference_vectors
from orderloom.feed import ORDER_DATE, SHIPPING_DATE
from tests.builders import make_df, make_stored_tables, values

CUTOFF = date(2025, 1, 6)
BEFORE = datetime(2024, 6, 3)
AFTER = datetime(2025, 1, 6)


def generate_shipments(seed, start, order_ids):
    """Yield orders whose late-delivery risk and lead time depend on shipping mode and weekend ordering."""
    rng = random.Random(seed)
    for order_id in order_ids:
        order_date = start + timedelta(days=order_id % 70)
        mode = order_id % 3
        is_weekend = order_date.weekday() > 4
        yield {
            "order_id": order_id,
            "shipping_mode_id": mode,
            ORDER_DATE: order_date,
            SHIPPING_DATE: order_date
            + timedelta(days=1 + 2 * mode + is_weekend + rng.random()),
            "late_delivery_risk": rng.random() < 0.1 + 0.25 * mode + 0.3 * is_weekend,
        }


EDGE_CASE_ORDERS = [
    {"order_id": -1, ORDER_DATE: AFTER},
    {
        "order_id": -2,
        ORDER_DATE: AFTER,
        SHIPPING_DATE: BEFORE,
        "shipping_mode_id": 99,
        "city_id": 9,
    },
    {"order_id": -3, ORDER_DATE: BEFORE},
    {"order_id": -4},
]


def score_orders(spark, predict, seed):
    orders = [
        *generate_shipments(1, BEFORE, range(3_000)),
        *generate_shipments(seed, AFTER, range(3_000, 4_000)),
    ]
    return values(
        predict(
            make_stored_tables(spark, fact_order=[*orders, *EDGE_CASE_ORDERS * 2]),
            CUTOFF,
        )
    )


def test_late_delivery_model_beats_per_mode_rate_without_label_leakage(spark):
    first_run, second_run = (
        score_orders(spark, delivery_models.predict_late_delivery, seed)
        for seed in (2, 3)
    )
    assert len(first_run) == 1_002 and all(0 <= row[2] <= 1 for row in first_run)
    assert [row[2] for row in first_run] == pytest.approx(
        [row[2] for row in second_run]
    )
    model_error = sum(
        (is_late - probability) ** 2 for _, is_late, probability in first_run[2:]
    )
    baseline_error = sum(
        (is_late - (0.1 + 0.25 * (n % 3) + 0.3 * 2 / 7)) ** 2
        for n, is_late, _ in first_run[2:]
    )
    assert model_error < baseline_error


def test_lead_time_model_beats_per_mode_mean_without_label_leakage(spark):
    first_run, second_run = (
        score_orders(spark, delivery_models.predict_lead_time, seed) for seed in (2, 3)
    )
    assert [row[1] for row in first_run[:2]] == [None, None] and all(
        row[2] >= 0 for row in first_run
    )
    assert [row[2] for row in first_run] == pytest.approx(
        [row[2] for row in second_run]
    )
    model_error = sum(abs(days - predicted) for _, days, predicted in first_run[2:])
    baseline_error = sum(
        abs(days - (1.5 + 2 * (n % 3) + 2 / 7)) for n, days, _ in first_run[2:]
    )
    assert model_error < 0.7 * baseline_error


def test_lead_time_model_learns_rare_slow_mode_and_ignores_date_outlier(spark):
    def make_order(order_id, start):
        is_slow = order_id % 125 == 0
        order_date = start + timedelta(days=order_id % 70)
        days = (
            (40 if is_slow else 1)
            + random.Random(order_id).random()
            + 3650 * (order_id == 1)
        )
        ship_date = order_date + timedelta(days=days)
        return {
            "order_id": order_id,
            "shipping_mode_id": int(is_slow),
            ORDER_DATE: order_date,
            SHIPPING_DATE: ship_date,
        }

    orders = [make_order(n, BEFORE if n < 4_000 else AFTER) for n in range(6_000)]
    predictions = values(
        delivery_models.predict_lead_time(
            make_stored_tables(spark, fact_order=orders), CUTOFF
        )
    )
    model_error = sum(abs(days - predicted) for _, days, predicted in predictions)
    assert model_error < 1.1 * sum(
        abs(days - (40.5 if n % 125 == 0 else 1.5)) for n, days, _ in predictions
    )


@pytest.mark.parametrize("history, chance, days", [(0, 0.5, 0.0), (3, 0.0, 0.0)])
def test_delivery_models_handle_empty_or_constant_training_data(
    spark, history, chance, days
):
    on_time_order = {
        ORDER_DATE: BEFORE,
        SHIPPING_DATE: BEFORE,
        "late_delivery_risk": False,
    }
    orders = [on_time_order | {"order_id": n} for n in range(history)]
    tables = make_stored_tables(spark, fact_order=[*orders, EDGE_CASE_ORDERS[0]])
    assert values(delivery_models.predict_late_delivery(tables, CUTOFF)) == [
        (-1, None, chance)
    ]
    assert values(delivery_models.predict_lead_time(tables, CUTOFF)) == [
        (-1, None, days)
    ]


def test_forecast_captures_seasonality_without_future_data_leakage(spark):
    def seasonal_units(week):
        return round(100 + 60 * math.sin(week / 52 * math.tau))

    def run_forecast(end_week):
        weeks = range(-150, end_week)
        tables = make_stored_tables(
            spark,
            dim_product=[(1, 10), (2, 20), (3, None)],
            fact_order=[
                (week, 1, None, AFTER + timedelta(weeks=week, days=6)) for week in weeks
            ],
            fact_item_order=[
                *((w, w, 1, seasonal_units(w)) for w in weeks),
                (500, 0, 2, 5),
                (501, -1, 3, 5),
            ],
        )
        return values(forecast_demand(tables, CUTOFF))

    with_actuals = run_forecast(12)
    without_actuals = run_forecast(0)
    assert [row[:3] for row in with_actuals] == [
        (10, CUTOFF + timedelta(weeks=w), seasonal_units(w)) for w in range(12)
    ]
    assert [row[3] for row in with_actuals] == pytest.approx(
        [row[3] for row in without_actuals]
    )
    recent_mean = sum(map(seasonal_units, range(-12, 0))) / 12
    model_error = sum(
        (actual - predicted) ** 2 for *_, actual, predicted in with_actuals
    )
    assert model_error < 0.05 * sum((row[2] - recent_mean) ** 2 for row in with_actuals)


def test_forecast_predicts_peak_after_off_season_and_ignores_bulk_order_outlier(spark):
    weeks = range(-170, 0)
    seasonal_items = [(week, 1, 200) for week in weeks if week % 52 < 14]
    steady_items = [(week, 2, 5_000 if week == -100 else 500) for week in weeks]
    tables = make_stored_tables(
        spark,
        dim_product=[(1, 10), (2, 20)],
        fact_order=[(week, 1, None, AFTER + timedelta(weeks=week)) for week in weeks],
        fact_item_order=[
            (n, *item) for n, item in enumerate(seasonal_items + steady_items)
        ],
    )
    forecasts = values(forecast_demand(tables, CUTOFF), "category_id", "forecast_units")
    assert 100 < forecasts[0][1] and 190 < forecasts[11][1] < 210
    assert [units for _, units in forecasts[12:]] == pytest.approx([500] * 12, rel=0.05)


def test_customers_are_assigned_to_nearest_centroid(spark):
    rng = random.Random(8)
    customer_ids = [int(rng.paretovariate(0.3)) % 400 for _ in range(3_000)]
    orders = [
        (n, customer_id, None, BEFORE - timedelta(rng.randrange(700)))
        for n, customer_id in enumerate(customer_ids)
    ]
    items = [
        {"order_item_id": n, "order_id": n, "order_item_total": rng.uniform(-5, 300)}
        for n in range(2_800)
    ]
    rows = customers.cluster_customers_by_behaviour(
        make_stored_tables(
            spark, fact_order=[*orders, (-1, 999)], fact_item_order=items
        )
    ).collect()
    assert len(rows) == len(set(customer_ids))

    features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_identical_customers_form_one_cluster(spark):
    tables = make_stored_tables(
        spark, fact_order=[(n, n, None, BEFORE) for n in range(3)]
    )
    assert values(customers.cluster_customers_by_behaviour(tables), "cluster_id") == [
        0,
        0,
        0,
    ]


def make_basket_tables(spark, baskets, order_date=BEFORE):
    """Build tables with one order per basket, using the basket index as both order ID and customer ID."""
    items = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return make_stored_tables(
        spark,
        fact_order=[
            (order_id, order_id, None, order_date) for order_id in range(len(baskets))
        ],
        fact_item_order=[(n, *item) for n, item in enumerate(items)],
    )


def test_recommendations_match_preferences_and_beat_popularity_baseline(spark):
    rng = random.Random(9)
    baskets = [rng.sample(range(20 * (n % 4), 20 * (n % 4 + 1)), 8) for n in range(600)]
    held_out = [basket.pop() for basket in baskets]
    recommendations = defaultdict(list)
    tables = make_basket_tables(spark, [*baskets, [*range(77), None, 0], [None]])
    for customer, *entry in values(recommend_products(tables, CUTOFF)):
        recommendations[customer].append(entry)

    assert sorted(product for _, product, _ in recommendations.pop(600)) == [77, 78, 79]
    assert len(recommendations) == 600
    popular_products = [
        product for product, _ in Counter(itertools.chain(*baskets)).most_common()
    ]
    model_hits = baseline_hits = 0
    for customer, basket in enumerate(baskets):
        ranks, products, scores = zip(*recommendations[customer])
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) - set(basket)) == 10
        model_hits += held_out[customer] in products
        baseline_hits += (
            held_out[customer]
            in [product for product in popular_products if product not in basket][:10]
        )
    assert model_hits > 3 * baseline_hits


def test_salting_hot_keys_preserves_preference_vector_similarities(spark):
    rng = random.Random(11)
    pairs = {
        (n << 32, product)
        for n in range(60)
        for product in [0, *rng.sample(range(30), 25 if n == 0 else 4)]
    }
    purchases_df = make_df(spark, "customer_id bigint, product_id bigint", pairs)
    unsalted, salted = (
        np.array(
            [
                row[2]
                for row in values(compute_preference_vectors(purchases_df, 1, size))
            ]
        )
        for size in (999, 7)
    )
    assert len(unsalted) == 60
    np.testing.assert_allclose(unsalted @ unsalted.T, salted @ salted.T, atol=1e-6)


@pytest.mark.parametrize(
    "placed, expected", [(AFTER, []), (BEFORE, [(0, 1, 6), (1, 1, 5)])]
)
def test_recommendations_handle_empty_or_minimal_history(spark, placed, expected):
    recommendations_df = recommend_products(
        make_basket_tables(spark, [[5], [6]], placed), CUTOFF
    )
    assert (
        values(recommendations_df, "customer_id", "position", "product_id") == expected
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(10)
    baskets = [
        rng.choices([*range(8, 16), None], k=rng.randrange(7)) for _ in range(90)
    ]
    transactions = [
        products for basket in baskets if (products := sorted(set(basket) - {None}))
    ]
    counts = Counter(
        itemset
        for products in transactions
        for size in range(2, 7)
        for itemset in itertools.combinations(products, size)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / len(transactions))
        for itemset, count in counts.items()
        if count >= 3
    ]
    assert max(row[1] for row in expected) >= 3
    assert values(
        sales.frequent_product_sets(make_basket_tables(spark, baskets))
    ) == sorted(expected)
    assert (
        values(sales.frequent_product_sets(make_basket_tables(spark, [[1, 2], [1, 2]])))
        == []
    )
