"""Compare estimates and models built on the stored tables with exact results and simple baselines."""

import os

import numpy as np
import pytest

from orderloom import feed
from orderloom.queries import quality, reports
from orderloom.queries.sql_parts import STORED_TABLE_CTES, union
from tests.comparison import open_tables

TRAINING_FILTER = "order_date_dateorders < '2025-01-01'"
LEAD_DAYS = """CASE WHEN shipping_date_dateorders >= order_date_dateorders
    THEN epoch(shipping_date_dateorders - order_date_dateorders) / 86400 END"""


@pytest.fixture(scope="module")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture
def measure(spark, large_dir):
    """Return a function that runs a query, then evaluates single-row SQL over its ``result`` and the tables."""

    def run(query, statement):
        with open_tables(large_dir) as connection:
            connection.register("result", query(spark, large_dir).toArrow())
            return connection.sql(
                f"WITH {STORED_TABLE_CTES} FROM ({statement})"
            ).fetchall()[0]

    return run


def baseline_comparison_sql(label, prediction, error):
    return f"""
    WITH labelled AS (SELECT *, {label} AS label FROM stored_orders),
    modes AS (SELECT shipping_mode_id, avg(label) AS mean FROM labelled WHERE {TRAINING_FILTER} GROUP BY ALL)
    SELECT avg({error.format(prediction)}),
        avg({error.format(f"coalesce(mean, (SELECT avg(label) FROM labelled WHERE {TRAINING_FILTER}))")}),
        count(*) - count({prediction})
    FROM labelled LEFT JOIN result USING (order_id) LEFT JOIN modes USING (shipping_mode_id)
    WHERE NOT {TRAINING_FILTER}"""


def test_late_delivery_model_beats_shipping_mode_baseline(measure):
    statement = baseline_comparison_sql(
        "late_delivery_risk::INT", "late_probability", "(label - {}) ** 2"
    )
    model_mse, baseline_mse, unscored_count = measure(
        reports.late_delivery_model, statement
    )
    assert model_mse < baseline_mse and unscored_count == 0


def test_lead_time_model_beats_shipping_mode_baseline(measure):
    statement = baseline_comparison_sql(LEAD_DAYS, "predicted_days", "abs(label - {})")
    model_mae, baseline_mae, unscored_count = measure(
        reports.lead_time_model, statement
    )
    assert model_mae < baseline_mae and unscored_count == 0


def test_demand_forecast_beats_trailing_mean_baseline(measure):
    model_mse, baseline_mse = measure(
        reports.demand_forecast,
        """SELECT avg((actual_units - forecast_units) ** 2), avg((actual_units - coalesce(mean, 0)) ** 2)
        FROM result LEFT JOIN (
            SELECT category_id, sum(order_item_quantity) / 12 AS mean
            FROM stored_items JOIN stored_orders USING (order_id) JOIN stored_dim_product USING (product_id)
            WHERE order_date_dateorders >= '2025-01-06' AND order_date_dateorders < '2025-03-31'
            GROUP BY ALL) USING (category_id)""",
    )
    assert model_mse < baseline_mse


def test_recommendations_beat_popularity_baseline(measure):
    model_hits, baseline_hits = measure(
        reports.product_recommendations,
        f"""WITH bought AS (
            SELECT DISTINCT customer_id, product_id, {TRAINING_FILTER} AS past
            FROM stored_items JOIN stored_orders USING (order_id) WHERE product_id IS NOT NULL),
        ranking AS (
            SELECT list(product_id ORDER BY buyers DESC, product_id) AS products
            FROM (SELECT product_id, count(*) AS buyers FROM bought WHERE past GROUP BY ALL)),
        best_sellers AS (
            SELECT customer_id, unnest([p FOR p IN products IF p NOT IN own][:10]) AS product_id
            FROM (SELECT customer_id, list(product_id) AS own, (FROM ranking) AS products
                  FROM bought WHERE past GROUP BY customer_id))
        SELECT (SELECT count(*) FROM result NATURAL JOIN bought WHERE NOT past),
            (SELECT count(*) FROM best_sellers NATURAL JOIN bought WHERE NOT past)""",
    )
    assert model_hits > baseline_hits


def test_customer_clusters_have_low_within_cluster_variance(spark, large_dir):
    rows = np.array(reports.customer_clusters(spark, large_dir).collect())
    features, labels = np.log1p(np.maximum(rows[:, 1:4], 0)), rows[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_distinct_estimates_are_within_five_percent(measure):
    exact_sql = union(
        "SELECT '@' AS column_name, count(DISTINCT @) AS n FROM order_export",
        feed.FEED_SCHEMA.names,
    )
    statement = f"""SELECT count(*) FILTER (abs(distinct_estimate - n) <= greatest(2, 0.05 * n))
        FROM result JOIN ({exact_sql}) USING (column_name)"""
    assert measure(quality.approx_column_profile, statement) == (len(feed.FEED_SCHEMA),)


def test_heavy_hitters_are_complete_and_within_tolerance(measure):
    exact_sql = union(
        "SELECT '@' AS column_name, @ AS key_value, count(@) AS n FROM order_export GROUP BY @",
        ["customer_id", "product_card_id", "category_id", "order_id"],
    )
    statement = f"""SELECT count(*) FILTER (n >= 0.01 * total AND estimated_rows IS NULL),
            count(estimated_rows) FILTER (n < 0.005 * total OR abs(estimated_rows - n) > 0.005 * total)
        FROM (SELECT *, (SELECT count(*) FROM order_export) AS total FROM ({exact_sql}))
        LEFT JOIN result USING (column_name, key_value)"""
    assert measure(quality.approx_heavy_keys, statement) == (0, 0)
