"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`orderloom.queries.quality`."""

from orderloom import feed, model
from orderloom.queries.modelling_sql import FIRST_PARENTS
from orderloom.queries.sql_parts import (
    AMOUNT,
    CLEAN_BATCHES,
    CLEAN_EXPORT,
    HAS_KEYS,
    ORDER_LABELS,
    PROFIT_RATIO,
    SNOWFLAKE_CTES,
    STORED_TABLE_CTES,
    parse_timestamp_sql,
    normalize_text_sql,
    union,
)

NORMALIZE_LABELS = f"""
SELECT column_name, raw_value, label, row_count,
    count(*) OVER (PARTITION BY column_name, label) AS spellings
FROM (SELECT *, {normalize_text_sql("raw_value")} AS label FROM ({union(
    "SELECT '@' AS column_name, @ AS raw_value, count(*) AS row_count FROM order_export GROUP BY @",
    feed.LABEL_COLUMNS)}))"""

STRICT_DATE_CHECK = union(
    f"""SELECT row_no, '@' AS column_name, @ AS raw_value, order_item_id FROM order_export
    WHERE @ IS NOT NULL AND {parse_timestamp_sql("@")} IS NULL""",
    feed.DATE_COLUMNS,
)

_REJECTION_REASONS = f"""
judged AS (
    SELECT *, CASE WHEN NOT ({HAS_KEYS}) THEN 'null_key' WHEN row_no > first_row THEN 'duplicate'
        WHEN profit_ratio IS NULL THEN 'no_ratio' WHEN profit_ratio < -1 THEN 'outlier' END AS reason
    FROM (SELECT *, {PROFIT_RATIO} AS profit_ratio,
              min(row_no) FILTER ({HAS_KEYS}) OVER (PARTITION BY order_item_id) AS first_row
          FROM order_export)
)"""

REJECTED_ROWS = f"""
WITH {_REJECTION_REASONS}
SELECT row_no, order_item_id, reason, if(reason = 'duplicate', first_row, NULL) AS first_row_no,
    if(reason = 'outlier', profit_ratio, NULL) AS ratio
FROM judged WHERE reason IS NOT NULL"""

CLEANING_FUNNEL = f"""
WITH {_REJECTION_REASONS}
SELECT coalesce(strftime({parse_timestamp_sql("order_date_dateorders")}, '%Y-%m'), 'unknown') AS month,
    count(*) AS raw_rows,
    count(*) FILTER (reason = 'null_key') AS null_key_rows,
    count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
    count(*) FILTER (reason IN ('no_ratio', 'outlier')) AS outlier_rows,
    count(*) FILTER (reason IS NULL) AS clean_rows,
    count(DISTINCT order_id) FILTER (reason IS NULL) AS clean_orders,
    coalesce(sum(amount) FILTER (reason IS NULL), 0) AS clean_revenue,
    coalesce(sum(amount) FILTER (reason IN ('no_ratio', 'outlier')), 0) AS outlier_revenue
FROM (SELECT *, {AMOUNT} AS amount FROM judged) GROUP BY ALL"""


def _entity_values_sql(entity: str, key: str, *columns: str) -> str:
    return union(
        f"""SELECT '{entity}' AS entity, {key} AS entity_id, '@' AS column_name, row_no,
            [@::VARCHAR] AS value FROM clean WHERE {key} IS NOT NULL""",
        columns,
    )


KEEP_FIRST_CONFLICTS = f"""
WITH {CLEAN_EXPORT},
entity_values AS (
    {_entity_values_sql(
        "order", "order_id", "customer_id", "order_status", "delivery_status", "shipping_mode")}
    UNION ALL {_entity_values_sql(
        "customer", "customer_id",
        "customer_email", "customer_street", "customer_zipcode", "customer_segment")}
    UNION ALL {_entity_values_sql(
        "product", "product_card_id", "category_id", "product_price", "product_name")}
)
SELECT entity, entity_id, column_name, count(DISTINCT value) AS value_count,
    min(row_no) AS kept_row_no, count(*) FILTER (value IS DISTINCT FROM kept) AS overruled_rows
FROM (SELECT *, first(value) OVER (PARTITION BY entity, entity_id, column_name ORDER BY row_no)
          AS kept
      FROM entity_values)
GROUP BY ALL HAVING value_count > 1"""

MISPLACED_ORDERS = f"""
WITH {CLEAN_EXPORT}, {FIRST_PARENTS}
SELECT order_id, order_state, order_country, order_region, market,
    model_country, model_region, model_market
FROM placed_orders
WHERE model_country <> order_country OR model_region <> order_region OR model_market <> market"""

BATCH_KEY_DRIFT = f"WITH {CLEAN_BATCHES}, {SNOWFLAKE_CTES}, {STORED_TABLE_CTES}\n" + union(
    """SELECT own.run_ts, 'dim_@' AS dim_name, own.@_name AS label, own.@_id AS batch_key,
        (SELECT min(s.@_id) FROM stored_dim_@ s WHERE s.@_name = own.@_name) AS stored_key,
        held.@_name AS reads_as, held.@_name IS DISTINCT FROM own.@_name AS is_wrong,
        (SELECT count(*) FROM fact_order o WHERE o.run_ts = own.run_ts AND o.@_id = own.@_id)
            AS order_count
    FROM dim_@ own LEFT JOIN stored_dim_@ held ON held.@_id = own.@_id""",
    ORDER_LABELS,
)


def _resolved_values_sql(table: model.Table, prefix: str) -> str:
    """Build SQL for a row's non-key values, recursively resolving surrogate foreign keys to their labels."""
    parent_tables = {fk.column: model.SNOWFLAKE[fk.parent] for fk in table.foreign_keys}

    def resolve_column(column: str) -> str:
        column_ref = f"{prefix}{table.name}.{column}"
        parent = parent_tables.get(column)
        if not (parent and parent.label):
            return column_ref
        source = f"{prefix}{parent.name}"
        return f"(SELECT {_resolved_values_sql(parent, prefix)} FROM {source} WHERE {source}.{column} = {column_ref})"

    return f"row({', '.join(map(resolve_column, table.columns[1:]))})::VARCHAR"


def _key_changes_sql(table: model.Table) -> str:
    def values_by_key_sql(prefix: str) -> str:
        subquery = f"SELECT {table.key} AS id, {_resolved_values_sql(table, prefix)} AS text FROM {prefix}{table.name}"
        return f"(SELECT id, list_sort(list(DISTINCT text)) AS meaning FROM ({subquery}) GROUP BY ALL)"

    return f"""SELECT '{table.name}' AS table_name,
        count(*) FILTER (held.meaning IS NULL) AS added,
        count(*) FILTER (built.meaning IS NULL) AS removed,
        count(*) FILTER (held.meaning::VARCHAR <> built.meaning::VARCHAR) AS changed,
        count(*) FILTER (held.meaning::VARCHAR = built.meaning::VARCHAR) AS unchanged
    FROM {values_by_key_sql("stored_")} held
    FULL JOIN {values_by_key_sql("")} built ON held.id IS NOT DISTINCT FROM built.id"""


REBUILD_IMPACT = (
    f"WITH {CLEAN_EXPORT}, {SNOWFLAKE_CTES}, {STORED_TABLE_CTES}\n"
    + "\nUNION ALL ".join(map(_key_changes_sql, model.SNOWFLAKE.values()))
)

AUDIT_RUN_HEALTH = """
WITH runs AS (
    SELECT *, strftime(fecha_ejecucion, '%Y-%m') AS month, estado <> 'SUCCESS' AS failed,
        if(tipo_carga IN ('GLOBAL', 'INCREMENTAL'), tipo_carga, 'OTHER') AS mode
    FROM audit_logs
),
errors AS (
    SELECT month, mode, split_part(mensaje_error, chr(10), 1) AS error, count(*) AS times
    FROM runs WHERE failed AND mensaje_error IS NOT NULL GROUP BY ALL
)
SELECT month, mode, count(*) AS run_count, count(*) FILTER (failed) AS failed_runs,
    failed_runs / run_count AS failure_rate,
    coalesce(sum(filas_insertadas) FILTER (NOT failed), 0)::BIGINT AS rows_loaded,
    max(fecha_ejecucion) FILTER (NOT failed) AS last_success, min(error) AS top_error
FROM runs
LEFT JOIN (SELECT DISTINCT ON (month, mode) * FROM errors ORDER BY times DESC, error)
    USING (month, mode)
GROUP BY month, mode"""

AUDIT_FAILURE_STREAKS = """
WITH runs AS (
    SELECT *, count(*) FILTER (estado = 'SUCCESS') OVER (ORDER BY log_id) AS successes,
        lead(fecha_ejecucion) OVER (ORDER BY log_id) AS next_run
    FROM audit_logs
)
SELECT min(log_id) AS first_log_id, max(log_id) AS last_log_id, count(*) AS failed_runs,
    first(fecha_ejecucion ORDER BY log_id) AS started_at,
    last(next_run ORDER BY log_id) AS recovered_at,
    date_diff('microsecond', started_at, recovered_at) / 1e6 AS outage_seconds
FROM runs WHERE estado <> 'SUCCESS' GROUP BY successes"""

AUDIT_RECONCILIATION = """
WITH logged AS (
    SELECT fecha_ejecucion::DATE AS run_day, count(*) AS runs, sum(filas_insertadas) AS orders
    FROM audit_logs
    WHERE tipo_carga = 'INCREMENTAL' AND estado = 'SUCCESS' AND log_id > ALL (
        SELECT log_id FROM audit_logs WHERE tipo_carga = 'GLOBAL' AND estado = 'SUCCESS')
    GROUP BY ALL
),
held AS (
    SELECT try_strptime('20' || digits[:6], '%Y%m%d')::DATE AS run_day,
        count(DISTINCT digits[:11]) AS runs, count(*) AS orders,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM stored_fact_item)) AS without_items
    FROM (SELECT DISTINCT order_id, order_id::VARCHAR AS digits FROM stored_fact_order)
    WHERE order_id > 0 AND length(digits) >= 12 AND run_day IS NOT NULL
    GROUP BY ALL
)
SELECT run_day, coalesce(logged.runs, 0) AS logged_runs,
    coalesce(logged.orders, 0)::BIGINT AS logged_orders, coalesce(held.runs, 0) AS stored_runs,
    coalesce(held.orders, 0) AS stored_orders, coalesce(without_items, 0) AS orders_without_items,
    stored_orders - logged_orders AS difference
FROM logged FULL JOIN held USING (run_day)"""
