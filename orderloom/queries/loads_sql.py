"""DuckDB reference SQL for the queries in :mod:`orderloom.queries.loads`."""

from orderloom import model
from orderloom.queries.sql_parts import (
    CLEAN_CSV,
    CLEAN_EXPORT,
    ITEM_MEASURE_COLUMNS,
    PREFIXABLE_BATCHES,
    SNOWFLAKE_CTES,
    STORED_TABLE_CTES,
    UNMATCHED_ROWS,
    exceeds_limits_sql,
    prefix_id_sql,
)

TABLE_SIZES = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {table.key}) AS key_count,
        count(*) FILTER ({exceeds_limits_sql(table.fields)}) AS misfits FROM {name}"""
    for name, table in model.SNOWFLAKE.items()
)

FULL_LOAD_RUN = f"""
WITH {CLEAN_CSV}, {SNOWFLAKE_CTES},
sizes AS (SELECT *, sum(misfits) OVER () = 0 AS passed FROM ({TABLE_SIZES}))
SELECT table_name, if(passed, row_count, 0) AS row_count, if(passed, key_count, 0) AS key_count,
    (SELECT coalesce(max(log_id), 0) + 1 FROM audit_logs) AS log_id,
    if(passed, 'SUCCESS', 'FAILED') AS estado,
    if(passed, (SELECT count(*) FROM fact_order), 0) AS filas_insertadas
FROM sizes"""

FULL_LOAD_RESTART = f"""
WITH {CLEAN_EXPORT}, {SNOWFLAKE_CTES}
SELECT table_name, row_count, 1::BIGINT AS success_rows FROM ({TABLE_SIZES})"""


def _batch_outcomes_sql(blocking_rows_sql: str) -> str:
    return f"""
WITH {UNMATCHED_ROWS},
new_ids AS (
    SELECT run_ts, {prefix_id_sql("order_id")} AS new_order, {prefix_id_sql("order_item_id")} AS new_item
    FROM clean
),
failing AS (
    SELECT run_ts FROM {blocking_rows_sql}
    UNION SELECT run_ts FROM new_ids
    WHERE new_order IS NULL OR new_item IS NULL
        OR new_order IN (SELECT order_id FROM stored_fact_order)
        OR new_item IN (SELECT order_item_id FROM stored_fact_item)
),
runs AS (
    SELECT run_ts, count(DISTINCT new_order) AS filas_insertadas, count(new_item) AS items_appended
    FROM (SELECT DISTINCT run_ts FROM order_batches)
    LEFT JOIN (FROM new_ids ANTI JOIN failing USING (run_ts)) USING (run_ts)
    GROUP BY ALL
)
SELECT run_ts, if(run_ts IN (FROM failing), 'FAILED', 'SUCCESS') AS estado,
    filas_insertadas, items_appended,
    ((SELECT count(*) FROM stored_fact_order) + sum(filas_insertadas) OVER (ORDER BY run_ts))::BIGINT
        AS order_rows_after
FROM runs"""


INCREMENTAL_LOAD_RUN = _batch_outcomes_sql("unknown_rows")

_GEOGRAPHY_LIMITS = model.FEED_LIMITS[: len(model.GEOGRAPHY_LEVELS)]


def _rejected_keys_sql(key: str, fields) -> str:
    latest_records_sql = (
        f"SELECT DISTINCT ON ({key}) * FROM clean ORDER BY run_ts DESC, row_no"
    )
    return f"SELECT {key}::VARCHAR FROM ({latest_records_sql}) WHERE {exceeds_limits_sql(fields)}"


MERGE_THEN_APPEND_RUN = _batch_outcomes_sql(f"""(
    FROM unknown_rows WHERE CASE dim_name
        WHEN 'dim_customer' THEN member IN ({_rejected_keys_sql("customer_id", model.CUSTOMER.fields[:-1])})
        WHEN 'dim_product' THEN member IN ({_rejected_keys_sql("product_card_id", model.PRODUCT.fields)})
        WHEN 'dim_city' THEN NOT EXISTS (
            FROM clean
            WHERE order_city = member AND order_state = state_name AND NOT {exceeds_limits_sql(_GEOGRAPHY_LIMITS)})
        ELSE length(member) > {model.PAYMENT_TYPE.fields[1].max_length} END)""")

INCREMENTAL_LOAD_RESUME = f"""
WITH {PREFIXABLE_BATCHES}
SELECT order_id, arg_min(customer_id, row_no) AS customer_id, count(*) AS item_count,
    sum(order_item_total) AS revenue
FROM prefixable GROUP BY ALL"""

FACT_ITEM_APPEND = f"""
WITH {PREFIXABLE_BATCHES}
FROM stored_fact_item
UNION ALL SELECT order_item_id, order_id, product_card_id, {ITEM_MEASURE_COLUMNS} FROM prefixable"""

WAREHOUSE_DATABASE_LOAD = f"WITH {STORED_TABLE_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {table.key}) AS key_count,
        max({table.key}) AS max_key FROM stored_{name} WHERE NOT {exceeds_limits_sql(table.fields)}"""
    for name, table in model.SNOWFLAKE.items()
)
