"""DuckDB reference SQL for the queries in :mod:`orderloom.queries.maintenance`."""

from orderloom import model
from orderloom.plans.erasure import PII_COLUMNS
from orderloom.queries.sql_parts import (
    AMOUNT,
    CLEAN_BATCHES,
    CLEAN_EXPORT,
    ITEM_MEASURE_COLUMNS,
    ORDER_LABELS,
    ORDERS_WITH_STORED_KEYS,
    SNOWFLAKE_CTES,
    STORED_TABLE_CTES,
    UNMATCHED_ROWS,
    exceeds_limits_sql,
    expand_template,
    parse_timestamp_sql,
    union,
)


def _merged(target_table: str, key: str, update_condition: str = "true") -> str:
    return f"""
SELECT sent.*, CASE WHEN held.{key} IS NULL THEN 'inserted'
                    WHEN {update_condition} THEN 'updated' ELSE 'kept' END AS action
FROM sent LEFT JOIN {target_table} held ON held.{key} = sent.{key}
UNION ALL SELECT *, 'kept' FROM {target_table} ANTI JOIN sent USING ({key}) WHERE {key} IS NOT NULL"""


def _any_changed_sql(table: model.Table) -> str:
    return expand_template("sent.@ IS DISTINCT FROM held.@", table.columns, " OR ")


FACT_ITEM_UPSERT = f"""
WITH {CLEAN_BATCHES}, {STORED_TABLE_CTES},
sent AS (
    SELECT DISTINCT ON (order_item_id)
        order_item_id, order_id, product_card_id AS product_id, {ITEM_MEASURE_COLUMNS}
    FROM clean ORDER BY row_no DESC
)
{_merged("stored_items", "order_item_id")}"""

FACT_ORDER_UPSERT = f"""
WITH {ORDERS_WITH_STORED_KEYS},
sent AS (SELECT DISTINCT ON (order_id) * EXCLUDE (run_ts) FROM keyed_orders ORDER BY run_ts DESC)
{_merged("stored_orders", "order_id")}"""

DIM_CUSTOMER_UPSERT = f"""
WITH {CLEAN_BATCHES}, {STORED_TABLE_CTES},
sent AS (
    SELECT {", ".join(model.CUSTOMER.columns[:-1])},
        (SELECT min(customer_segment_id) FROM stored_dim_customer_segment
         WHERE customer_segment_name = customer_segment) AS customer_segment_id
    FROM (SELECT DISTINCT ON (customer_id) * FROM clean ORDER BY run_ts DESC, row_no)
    WHERE NOT {exceeds_limits_sql(model.CUSTOMER.fields[:-1])}
)
{_merged("stored_dim_customer", "customer_id", _any_changed_sql(model.CUSTOMER))}"""

DIM_PRODUCT_UPSERT = f"""
WITH {CLEAN_BATCHES},
sent AS (
    SELECT product_card_id AS product_id, category_id, product_name, product_price
    FROM (SELECT DISTINCT ON (product_card_id) * FROM clean ORDER BY run_ts DESC, row_no)
    WHERE product_card_id IS NOT NULL AND NOT {exceeds_limits_sql(model.PRODUCT.fields)}
),
merged AS ({_merged("stored_dim_product", "product_id", _any_changed_sql(model.PRODUCT))})
SELECT merged.* EXCLUDE (action), held.product_price AS previous_price, action
FROM merged LEFT JOIN stored_dim_product held ON held.product_id = merged.product_id"""

DIM_LOOKUP_MERGE = f"""
WITH {CLEAN_BATCHES},
labels AS ({union(
    "SELECT 'dim_@' AS dim_name, @ AS member_name, min(run_ts) AS first_run FROM clean GROUP BY ALL",
    [table.label for table in model.LOOKUPS])})
SELECT dim_name, member_id, member_name, false AS is_new FROM stored_dim_members
WHERE dim_name IN {tuple(table.name for table in model.LOOKUPS)}
UNION ALL
SELECT dim_name,
    (SELECT coalesce(max(member_id), 0) FROM stored_dim_members s WHERE s.dim_name = labels.dim_name)
        + row_number() OVER (PARTITION BY dim_name ORDER BY first_run, member_name),
    member_name, true
FROM labels ANTI JOIN stored_dim_members USING (dim_name, member_name)"""


def _hierarchy_level_sql(depth: int, level: model.Table) -> str:
    parent_condition = "parent_id = taken" if depth else "true"
    return f"""
found_{depth} AS (
    SELECT *, (SELECT min(member_id) FROM stored_dim_members
               WHERE dim_name = '{level.name}' AND member_name = {level.label} AND {parent_condition})
            AS stored_id,
        min(row_no) OVER (PARTITION BY taken, {level.label}) AS first_row
    FROM walk_{depth}
),
step_{depth} AS (
    SELECT *, coalesce(stored_id, (SELECT coalesce(max({level.key}), 0) FROM stored_{level.name})
        + dense_rank() OVER (PARTITION BY stored_id IS NULL ORDER BY first_row)) AS id
    FROM found_{depth}
),
new_{level.name} AS (
    SELECT DISTINCT '{level.name}', id, {level.label}, taken, true
    FROM step_{depth} WHERE stored_id IS NULL
),
walk_{depth + 1} AS (
    SELECT * EXCLUDE (stored_id, first_row, id) REPLACE (id AS taken) FROM step_{depth}
)"""


_PLACE_TABLES = tuple(level.name for level in model.GEOGRAPHY_LEVELS)

DIM_GEOGRAPHY_MERGE = f"""
WITH {CLEAN_BATCHES}, {STORED_TABLE_CTES},
walk_0 AS (
    SELECT row_no, market, order_region, order_country, order_state, order_city,
        NULL::BIGINT AS taken
    FROM clean
),
{", ".join(_hierarchy_level_sql(depth, level) for depth, level in enumerate(model.GEOGRAPHY_LEVELS))}
SELECT *, false AS is_new FROM stored_dim_members WHERE dim_name IN {_PLACE_TABLES}
UNION ALL {union("FROM new_@", _PLACE_TABLES)}"""

REKEY_STORED_ORDERS = f"""
WITH {CLEAN_EXPORT}, {SNOWFLAKE_CTES}, {STORED_TABLE_CTES}
SELECT order_id, {expand_template("dim_@.@_id", ORDER_LABELS)},
    {expand_template("(o.@_id IS NOT NULL AND dim_@.@_id IS NULL)::INTEGER", ORDER_LABELS, " + ")} AS lost_keys
FROM stored_orders o
{expand_template("LEFT JOIN stored_dim_@ ON stored_dim_@.@_id = o.@_id "
      "LEFT JOIN dim_@ ON dim_@.@_name = stored_dim_@.@_name", ORDER_LABELS, " ")}"""

UNKNOWN_MEMBERS = f"""
WITH {UNMATCHED_ROWS}
SELECT run_ts, dim_name, member, state_name, count(*) AS item_count, min(row_no) AS first_row_no
FROM unknown_rows GROUP BY ALL"""

CONFORM_SCHEMA = f"WITH {CLEAN_BATCHES}\n" + "\nUNION ALL ".join(
    f"""SELECT row_no, '{field.name}' AS column_name,
        '{"too_long" if field.max_length else "out_of_range"}' AS problem,
        {f"length({field.name})" if field.max_length else field.name} AS found
    FROM clean WHERE {exceeds_limits_sql([field])}""" for field in model.FEED_LIMITS
)

CHECK_PRIMARY_KEYS = f"WITH {STORED_TABLE_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {table.key} AS key_value,
        if({table.key} IS NULL, 'null_key', 'duplicate') AS problem,
        count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
    FROM stored_{name} whole_row GROUP BY {table.key} HAVING {table.key} IS NULL OR count(*) > 1"""
    for name, table in model.SNOWFLAKE.items()
)

CHECK_FOREIGN_KEYS = f"WITH {STORED_TABLE_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{fk.name}' AS constraint_name, {fk.column} AS missing_key, count(*) AS row_count
    FROM stored_{name} ANTI JOIN stored_{fk.parent} USING ({fk.column})
    WHERE {fk.column} IS NOT NULL GROUP BY ALL"""
    for name, table in model.SNOWFLAKE.items()
    for fk in table.foreign_keys
)


def _repaired_table_sql(table: model.Table) -> str:
    fk_conditions = [
        f"({fk.column} IS NULL OR {fk.column} IN (SELECT {fk.column} FROM sound_{fk.parent}))"
        for fk in table.foreign_keys
    ]
    return f"""
keyed_{table.name} AS (
    SELECT DISTINCT ON ({table.key}) * FROM stored_{table.name} WHERE {table.key} IS NOT NULL
    ORDER BY {expand_template("@ NULLS LAST", table.columns)}
),
sound_{table.name} AS (FROM keyed_{table.name} WHERE {" AND ".join(fk_conditions) or "true"})"""


CONSTRAINT_CASCADE_REPAIR = f"""
WITH {STORED_TABLE_CTES}, {", ".join(map(_repaired_table_sql, model.SNOWFLAKE.values()))},
counts AS ({union(
    "SELECT '@' AS table_name, (SELECT count(*) FROM stored_@) AS rows_before, "
    "(SELECT count(*) FROM keyed_@) AS keyed, (SELECT count(*) FROM sound_@) AS rows_after",
    model.SNOWFLAKE)})
SELECT table_name, rows_before, rows_before - keyed AS removed_for_key,
    keyed - rows_after AS removed_as_orphan, rows_after
FROM counts"""

CUSTOMER_ERASURE = f"""
WITH bronze AS (FROM order_export UNION ALL BY NAME FROM order_batches),
lapsed AS (
    SELECT customer_id
    FROM (SELECT customer_id, {parse_timestamp_sql("order_date_dateorders")} AS placed FROM bronze
          UNION ALL SELECT customer_id, order_date_dateorders FROM stored_fact_order)
    GROUP BY ALL HAVING max(placed) < '2024-07-01'
),
stores AS (
    SELECT *, coalesce(customer_id IN (FROM lapsed), false) AS erased
    FROM (SELECT 'bronze' AS store, * FROM bronze
          UNION ALL BY NAME SELECT 'dim_customer' AS store, * FROM stored_dim_customer)
)
SELECT store, row_no, customer_id, {expand_template("if(erased, NULL, @) AS @", PII_COLUMNS)},
    order_item_total, erased
FROM stores"""

SALES_SUMMARY_REFRESH = f"""
WITH {CLEAN_BATCHES}, {STORED_TABLE_CTES},
sent_items AS (
    SELECT DISTINCT ON (order_item_id)
        order_item_id, order_id, product_card_id AS product_id, {ITEM_MEASURE_COLUMNS}
    FROM clean ORDER BY row_no DESC
),
sent_orders AS (
    SELECT DISTINCT ON (order_id) order_id, order_date_dateorders FROM clean ORDER BY run_ts DESC, row_no
),
merged AS (
    FROM (FROM sent_items UNION ALL FROM stored_items ANTI JOIN sent_items USING (order_item_id))
    JOIN (FROM sent_orders UNION ALL
          SELECT order_id, order_date_dateorders FROM stored_orders ANTI JOIN sent_orders USING (order_id))
        USING (order_id)
),
touched AS (
    SELECT date_trunc('month', order_date_dateorders)::DATE
    FROM (FROM merged UNION ALL BY NAME FROM stored_items JOIN stored_orders USING (order_id))
    WHERE order_item_id IN (SELECT order_item_id FROM sent_items)
        OR order_id IN (SELECT order_id FROM sent_orders)
)
SELECT *, coalesce(month IN (FROM touched), false) AS refreshed
FROM (SELECT date_trunc('month', order_date_dateorders)::DATE AS month, product_id,
          count(*) AS item_count, count(DISTINCT order_id) AS order_count,
          coalesce(sum(order_item_quantity), 0)::BIGINT AS units, coalesce(sum({AMOUNT}), 0) AS revenue,
          coalesce(sum(benefit_per_order) FILTER (NOT isnan(benefit_per_order)), 0) AS profit
      FROM merged WHERE order_date_dateorders IS NOT NULL GROUP BY ALL)"""

TORN_RUN_ROLLBACK = """
WITH runs AS (
    SELECT if(order_id >= 100000000000, left(order_id::VARCHAR, 11), 'global_load') AS load_name,
        count(*) FILTER (is_order) AS orders, count(*) FILTER (NOT is_order) AS items
    FROM (SELECT order_id, true AS is_order FROM stored_fact_order
          UNION ALL SELECT order_id, false FROM stored_fact_item)
    GROUP BY ALL
)
SELECT load_name, load_name <> 'global_load' AND items = 0 AS rolled_back,
    if(rolled_back, orders, 0) AS order_rows_removed, orders - order_rows_removed AS order_rows_after,
    items AS item_rows_after
FROM runs"""
