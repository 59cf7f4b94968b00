"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`orderloom.queries.reports`."""

from orderloom.queries.sql_parts import (
    ORDER_LABELS,
    STORED_TABLE_CTES,
    expand_template,
    union,
)

ORDER_ITEM_WIDE_VIEW = f"""
WITH {STORED_TABLE_CTES}
SELECT order_item_id, order_id, product_id, customer_id, order_date_dateorders, late_delivery_risk,
    {expand_template("@_name", ORDER_LABELS)}, city_name, state_name, country_name, region_name, market_name,
    customer_segment_name, product_name, category_name, department_name,
    order_item_quantity, order_item_total, benefit_per_order
FROM stored_items
LEFT JOIN stored_orders USING (order_id)
LEFT JOIN stored_places USING (city_id)
{expand_template("LEFT JOIN stored_dim_@ USING (@_id)",
      [*ORDER_LABELS, "customer", "customer_segment", "product"], " ")}
LEFT JOIN (SELECT DISTINCT ON (category_id) * FROM stored_dim_category
           ORDER BY category_name NULLS LAST, department_id NULLS LAST) USING (category_id)
LEFT JOIN (SELECT department_id, min(department_name) AS department_name
           FROM stored_dim_department GROUP BY ALL) USING (department_id)"""

_SALES_AGGREGATES = """count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    count(*) AS item_count, coalesce(sum(order_item_total), 0) AS revenue,
    coalesce(sum(benefit_per_order), 0) AS profit"""

SALES_GEOGRAPHY_ROLLUP = f"""
WITH {STORED_TABLE_CTES},
sold AS (
    SELECT i.*, customer_id, p.* FROM stored_items i JOIN stored_orders o USING (order_id)
    LEFT JOIN stored_places p ON p.city_id = o.city_id
)
{union(f"SELECT 'dim_@' AS dim_name, @_id AS member_id, @_name AS member_name, {_SALES_AGGREGATES} "
       "FROM sold GROUP BY ALL", ["city", "state", "country", "region", "market"])}
UNION ALL SELECT 'all', NULL, NULL, {_SALES_AGGREGATES} FROM sold"""

MONTHLY_CATEGORY_SALES = f"""
WITH {STORED_TABLE_CTES},
monthly AS (
    SELECT category_id, date_trunc('month', order_date_dateorders)::DATE AS month,
        coalesce(sum(order_item_quantity), 0)::BIGINT AS units, sum(order_item_total) AS revenue,
        coalesce(sum(benefit_per_order), 0) AS profit
    FROM stored_items JOIN stored_orders USING (order_id)
    LEFT JOIN stored_dim_product USING (product_id)
    WHERE order_date_dateorders IS NOT NULL GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY category_id, year(month) ORDER BY month) AS revenue_ytd,
    (SELECT ago.revenue FROM monthly ago WHERE ago.category_id IS NOT DISTINCT FROM m.category_id
        AND ago.month = m.month - INTERVAL 1 YEAR) AS revenue_year_ago
FROM monthly m"""

TOP_PRODUCTS_PER_MARKET = f"""
WITH {STORED_TABLE_CTES},
totals AS (
    SELECT market_id, market_name, year(order_date_dateorders)::INTEGER AS year, product_id,
        coalesce(sum(order_item_quantity), 0)::BIGINT AS units, sum(order_item_total) AS revenue
    FROM stored_items JOIN stored_orders USING (order_id) JOIN stored_places USING (city_id)
    WHERE product_id IS NOT NULL AND order_date_dateorders IS NOT NULL AND market_id IS NOT NULL
    GROUP BY ALL
)
SELECT market_id, market_name, year,
    (row_number() OVER (PARTITION BY market_id, year ORDER BY units DESC, product_id))::INTEGER
        AS position,
    product_id, product_name, units, revenue
FROM totals LEFT JOIN stored_dim_product USING (product_id) QUALIFY position <= 10"""

DISCOUNT_PROFITABILITY = f"""
WITH {STORED_TABLE_CTES}
SELECT category_id, order_item_discount_rate, count(*) AS item_count,
    count(*) FILTER (benefit_per_order < 0) AS loss_items, coalesce(sum(sales), 0) AS gross,
    coalesce(sum(order_item_discount), 0) AS discount, sum(order_item_total) AS revenue,
    coalesce(sum(benefit_per_order), 0) AS profit, if(revenue = 0, 0, profit / revenue) AS margin
FROM stored_items LEFT JOIN stored_dim_product USING (product_id)
GROUP BY category_id, order_item_discount_rate"""

PRODUCT_ABC_CLASSES = f"""
WITH {STORED_TABLE_CTES},
ranked AS (
    SELECT product_id, sum(round(order_item_total * 100)::BIGINT)::BIGINT AS revenue_cents,
        row_number() OVER best_first AS position, sum(revenue_cents) OVER best_first AS so_far,
        sum(revenue_cents) OVER () AS total
    FROM stored_items WHERE product_id IS NOT NULL GROUP BY product_id
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, position, if(total > 0, so_far / total, NULL) AS cumulative_share,
    CASE WHEN total > 0 AND (so_far - revenue_cents) * 100 < total * 80 THEN 'A'
         WHEN total > 0 AND (so_far - revenue_cents) * 100 < total * 95 THEN 'B'
         ELSE 'C' END AS abc_class
FROM ranked"""

FREQUENT_PRODUCT_SETS = """
WITH RECURSIVE
contents AS (SELECT DISTINCT order_id, product_id FROM stored_fact_item WHERE product_id IS NOT NULL),
basket_total AS (SELECT count(DISTINCT order_id) AS n FROM contents),
occurrences(order_id, ids) AS (
    SELECT order_id, [product_id] FROM contents
    UNION ALL
    SELECT order_id, list_append(ids, product_id) FROM occurrences JOIN contents USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id)
        >= (SELECT greatest(3, n / 1000) FROM basket_total)
)
SELECT array_to_string(ids, ',') AS products, len(ids)::INTEGER AS set_size,
    count(*) AS basket_count, count(*) / (SELECT n FROM basket_total) AS support
FROM occurrences WHERE len(ids) > 1 GROUP BY ids"""

DELIVERY_PERFORMANCE = f"""
WITH {STORED_TABLE_CTES}
SELECT shipping_mode_name, region_name, count(*) AS order_count,
    avg(late_delivery_risk::INTEGER) AS late_share, count(*) - count(days) AS bad_date_orders,
    avg(days) AS mean_lead_days,
    list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_lead_days,
    list(days ORDER BY days NULLS LAST)[(count(days) * 9 + 9) // 10] AS p90_lead_days
FROM (SELECT *, CASE WHEN shipping_date_dateorders >= order_date_dateorders
          THEN epoch(shipping_date_dateorders - order_date_dateorders) / 86400 END AS days
      FROM stored_orders)
LEFT JOIN stored_dim_shipping_mode USING (shipping_mode_id)
LEFT JOIN stored_places USING (city_id)
GROUP BY ALL"""

SHIPPING_BACKLOG = f"""
WITH {STORED_TABLE_CTES},
spans AS (
    SELECT shipping_mode_id, order_date_dateorders::DATE AS placed_on,
        shipping_date_dateorders::DATE AS shipped_on
    FROM stored_orders
    WHERE coalesce(shipping_date_dateorders, order_date_dateorders) >= order_date_dateorders
),
days AS (SELECT DISTINCT shipping_mode_id, unnest([placed_on, shipped_on]) AS day FROM spans)
SELECT days.shipping_mode_id, day, count(*) FILTER (placed_on = day) AS placed,
    count(*) FILTER (shipped_on = day) AS shipped,
    count(*) FILTER (shipped_on IS NULL OR shipped_on > day) AS open_orders
FROM days JOIN spans
    ON spans.shipping_mode_id IS NOT DISTINCT FROM days.shipping_mode_id AND placed_on <= day
GROUP BY ALL"""


def _quintile_score_sql(order_by: str) -> str:
    """Return SQL for a quintile score from 1 to 5. ``order_by`` must sort the worst values first."""
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


CUSTOMER_VALUE = f"""
WITH {STORED_TABLE_CTES},
activity AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
        coalesce(sum(round(order_item_total * 100)::BIGINT), 0)::BIGINT AS spend_cents,
        (max(max(order_date_dateorders::DATE)) OVER () - max(order_date_dateorders::DATE))::INTEGER
            AS recency_days
    FROM stored_orders LEFT JOIN stored_items USING (order_id)
    WHERE order_date_dateorders IS NOT NULL GROUP BY customer_id
)
SELECT *, {_quintile_score_sql("recency_days DESC")} AS recency_score,
    {_quintile_score_sql("order_count")} AS frequency_score, {_quintile_score_sql("spend_cents")} AS spend_score
FROM activity"""

CUSTOMER_COHORTS = f"""
WITH {STORED_TABLE_CTES},
placed AS (
    SELECT customer_id, date_trunc('month', order_date_dateorders)::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM stored_orders WHERE order_date_dateorders IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, cohort_size,
    active_customers / cohort_size AS retention
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""
