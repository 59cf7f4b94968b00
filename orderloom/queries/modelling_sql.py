"""DuckDB reference SQL for the queries in :mod:`orderloom.queries.modelling`."""

from orderloom import model
from orderloom.queries.sql_parts import (
    CLEAN_EXPORT,
    ORDERS_WITH_STORED_KEYS,
    PREFIXABLE_BATCHES,
    RUN_PREFIX,
    SNOWFLAKE_CTES,
    expand_template,
    prefix_id_sql,
    strip_sql,
    union,
)

MODELLED_EXPORT = f"WITH {CLEAN_EXPORT}, {SNOWFLAKE_CTES}"

FIRST_PARENTS = """
countries AS (SELECT order_state, arg_min(order_country, row_no) AS model_country
              FROM clean GROUP BY ALL),
regions AS (SELECT order_country AS model_country, arg_min(order_region, row_no) AS model_region
            FROM clean GROUP BY ALL),
markets AS (SELECT order_region AS model_region, arg_min(market, row_no) AS model_market
            FROM clean GROUP BY ALL),
placed_orders AS (
    FROM (SELECT DISTINCT ON (order_id) * FROM clean ORDER BY row_no)
    JOIN countries USING (order_state)
    JOIN regions USING (model_country)
    JOIN markets USING (model_region)
)"""

SILVER_CLEAN = f"WITH {CLEAN_EXPORT} SELECT * EXCLUDE (run_ts) FROM clean"

DIM_LOOKUPS = MODELLED_EXPORT + union(
    "SELECT 'dim_@' AS dim_name, @_id AS member_id, @_name AS member_name FROM dim_@",
    [table.label for table in model.LOOKUPS],
)

DIM_GEOGRAPHY = f"""{MODELLED_EXPORT}
SELECT 'dim_market' AS dim_name, market_id AS member_id, market_name AS member_name,
    NULL::INTEGER AS parent_id
FROM dim_market
UNION ALL SELECT 'dim_region', region_id, region_name, market_id FROM dim_region
UNION ALL SELECT 'dim_country', country_id, country_name, region_id FROM dim_country
UNION ALL SELECT 'dim_state', state_id, state_name, country_id FROM dim_state
UNION ALL SELECT 'dim_city', city_id, city_name, state_id FROM dim_city"""

_NUMBERED_PATHS = """
paths AS (
    SELECT depth, [market, order_region, order_country, order_state, order_city][:depth] AS path,
        min(row_no) AS first_row, count(*) AS item_count
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS depth FROM clean) GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY depth ORDER BY if(depth = 1, 0, first_row), path) AS id
    FROM paths
)"""

DIM_GEOGRAPHY_BY_PATH = f"""
WITH {CLEAN_EXPORT}, {_NUMBERED_PATHS}
SELECT {[level.name for level in model.GEOGRAPHY_LEVELS]}[member.depth] AS dim_name,
    member.id::INTEGER AS member_id, member.path[-1] AS member_name, up.id::INTEGER AS parent_id,
    member.item_count
FROM numbered member LEFT JOIN numbered up ON up.path = member.path[:member.depth - 1]"""

DIM_DEPARTMENT = f"{MODELLED_EXPORT} FROM dim_department"
DIM_CATEGORY = f"{MODELLED_EXPORT} FROM dim_category"
DIM_PRODUCT = f"{MODELLED_EXPORT} FROM dim_product"
DIM_CUSTOMER = f"{MODELLED_EXPORT} FROM dim_customer"
FACT_ORDER = f"{MODELLED_EXPORT} SELECT * EXCLUDE (run_ts) FROM fact_order"
FACT_ITEM_ORDER = f"{MODELLED_EXPORT} FROM fact_item_order"

FACT_ORDER_BY_PATH = f"""{MODELLED_EXPORT}, {_NUMBERED_PATHS}
SELECT o.* EXCLUDE (run_ts) REPLACE (id::INTEGER AS city_id)
FROM fact_order o
JOIN (SELECT DISTINCT ON (order_id) * FROM clean ORDER BY row_no) c ON c.order_id = o.order_id
JOIN numbered ON path = [market, order_region, order_country, order_state, order_city]"""

SILVER_FULL = f"""
WITH {CLEAN_EXPORT}, {FIRST_PARENTS}
SELECT i.order_item_id, i.order_id, o.customer_id, c.customer_segment AS customer_segment_name,
    o.type AS type_name, o.order_status AS order_status_name,
    o.delivery_status AS delivery_status_name, o.shipping_mode AS shipping_mode_name,
    o.order_city AS city_name, o.order_state AS state_name, model_country AS country_name,
    model_region AS region_name, model_market AS market_name,
    p.product_name, p.category_id, i.order_item_total
FROM clean i
JOIN placed_orders o ON o.order_id = i.order_id
JOIN (SELECT DISTINCT ON (customer_id) * FROM clean ORDER BY row_no) c
    ON c.customer_id = o.customer_id
LEFT JOIN (SELECT DISTINCT ON (product_card_id) * FROM clean ORDER BY row_no) p
    ON p.product_card_id = i.product_card_id"""

SILVER_INCREMENTAL = f"""
WITH {PREFIXABLE_BATCHES}, {SNOWFLAKE_CTES}
SELECT run_ts, order_item_id, order_id, o.customer_id, city_id, type_id, order_status_id,
    delivery_status_id, shipping_mode_id, order_item_total
FROM prefixable
JOIN (SELECT * REPLACE ({prefix_id_sql("order_id")} AS order_id) FROM fact_order) o
    USING (run_ts, order_id)"""

FACT_ORDER_STORED_KEYS = f"""
WITH {ORDERS_WITH_STORED_KEYS}
SELECT *, city_id IS NOT NULL AND type_id IS NOT NULL AND order_status_id IS NOT NULL
    AND delivery_status_id IS NOT NULL AND shipping_mode_id IS NOT NULL AS resolved
FROM keyed_orders"""

PREFIX_IDS = f"""
SELECT DISTINCT row_no, {RUN_PREFIX} AS run_prefix,
    {prefix_id_sql("order_id")} AS new_order_id, {prefix_id_sql("order_item_id")} AS new_item_id,
    (order_id IS NOT NULL AND new_order_id IS NULL)
        OR (order_item_id IS NOT NULL AND new_item_id IS NULL) AS unprefixable
FROM order_batches"""


def _scd2_history_sql(key: str, tracked_columns: str) -> str:
    window_spec = f"(PARTITION BY {key} ORDER BY order_date_dateorders, row_no)"
    return f"""
WITH {CLEAN_EXPORT},
marked AS (
    SELECT *, row({tracked_columns}) IS DISTINCT FROM lag(row({tracked_columns})) OVER {window_spec} AS starts
    FROM (SELECT *, product_card_id AS product_id FROM clean)
    WHERE order_date_dateorders IS NOT NULL AND {key} IS NOT NULL
),
numbered AS (SELECT *, (sum(starts::INTEGER) OVER {window_spec})::INTEGER AS version FROM marked)
SELECT {key}, version, {tracked_columns}, min(order_date_dateorders) AS valid_from,
    lead(valid_from) OVER (PARTITION BY {key} ORDER BY version) AS valid_to, count(*) AS item_count
FROM numbered GROUP BY {key}, version, {tracked_columns}"""


CUSTOMER_HISTORY = _scd2_history_sql(
    "customer_id", "customer_street, customer_zipcode, customer_segment"
)
PRODUCT_HISTORY = _scd2_history_sql("product_id", "category_id, product_price")

_HOUSEHOLD_COLUMNS = ("customer_lname", "customer_street", "customer_zipcode")

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE
people AS (
    SELECT customer_id, {expand_template(f"lower({strip_sql('@')}) AS @", ("customer_email", *_HOUSEHOLD_COLUMNS))}
    FROM stored_dim_customer
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM people a JOIN people b USING (customer_email) WHERE contains(customer_email, '@')
    UNION SELECT a.customer_id, b.customer_id
    FROM people a JOIN people b USING ({expand_template("@", _HOUSEHOLD_COLUMNS)}) WHERE {expand_template("@ <> ''", _HOUSEHOLD_COLUMNS, " AND ")}
),
reached(customer_id, found) AS (
    SELECT customer_id, customer_id FROM people
    UNION SELECT customer_id, other FROM reached JOIN links ON one = found
)
SELECT customer_id, min(found) AS master_id, count(*) AS group_size FROM reached GROUP BY ALL"""
