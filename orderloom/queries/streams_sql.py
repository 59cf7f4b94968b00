"""DuckDB batch reference SQL for the final results of :mod:`orderloom.queries.streams`."""

from orderloom.queries.sql_parts import (
    AMOUNT,
    CLEAN_BATCHES,
    CSV_RECORDS,
    HAS_KEYS,
    PROFIT_RATIO,
    parse_timestamp_sql,
    prefix_id_sql,
    normalize_text_sql,
)

STREAM_CSV_TO_BRONZE = f"""
WITH {CSV_RECORDS}
SELECT file_name, coalesce(strftime({parse_timestamp_sql("order_date_dateorders")}, '%Y-%m'), 'unknown') AS month,
    count(*) AS record_count, count(DISTINCT order_item_id) AS item_count,
    coalesce(sum(order_item_quantity), 0)::BIGINT AS units
FROM records GROUP BY ALL"""

STREAM_FACT_APPEND = f"""
WITH {CLEAN_BATCHES},
judged AS (
    SELECT *, {prefix_id_sql("order_id")} AS new_order, {prefix_id_sql("order_item_id")} AS new_item,
        CASE WHEN new_order IS NULL OR new_item IS NULL THEN 'bad_id'
             WHEN customer_id NOT IN (SELECT customer_id FROM stored_dim_customer)
                 THEN 'unknown_customer'
             WHEN product_card_id IS NOT NULL AND NOT EXISTS (
                 FROM stored_dim_product WHERE product_id = product_card_id) THEN 'unknown_product'
             ELSE 'appended' END AS outcome
    FROM clean
)
SELECT row_no, if(outcome = 'appended', new_item, order_item_id) AS order_item_id,
    if(outcome = 'appended', new_order, order_id) AS order_id, order_item_total, outcome
FROM judged"""

STREAM_CLEAN_ITEMS = f"""
SELECT order_item_id, row_no, run_ts, order_id, customer_id,
    {parse_timestamp_sql("order_date_dateorders")} AS order_date_dateorders,
    {normalize_text_sql("order_status")} AS order_status, order_item_total, {PROFIT_RATIO} AS profit_ratio_calc
FROM (SELECT DISTINCT ON (order_item_id) * FROM order_batches WHERE {HAS_KEYS} ORDER BY row_no)
WHERE profit_ratio_calc >= -1"""

STREAM_DAILY_SALES = f"""
WITH counted AS (
    SELECT DISTINCT ON (order_item_id) {parse_timestamp_sql("order_date_dateorders")} AS ordered,
        {normalize_text_sql("market")} AS market, {AMOUNT} AS amount,
        run_ts > ordered + INTERVAL 168 HOUR AS late
    FROM order_batches WHERE {HAS_KEYS} AND ordered IS NOT NULL ORDER BY row_no
)
SELECT ordered::DATE AS day, market, count(*) FILTER (NOT late) AS line_count,
    coalesce(sum(amount) FILTER (NOT late), 0) AS revenue, count(*) FILTER (late) AS late_lines
FROM counted GROUP BY ALL"""

STREAM_ORDER_STATUS = f"""
WITH reported AS (
    SELECT DISTINCT ON (order_id, run_ts) order_id, run_ts, {normalize_text_sql("order_status")} AS status
    FROM order_batches WHERE {HAS_KEYS} ORDER BY row_no
)
SELECT order_id, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
    arg_min(status, run_ts) AS first_status, arg_max(status, run_ts) AS current_status,
    count(*) AS batch_count, count(*) FILTER (status <> earlier) AS status_changes
FROM (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY run_ts) AS earlier FROM reported)
GROUP BY ALL"""

STREAM_BATCH_QUALITY = f"""
WITH classed AS (
    SELECT run_ts, CASE
        WHEN row_number() OVER (PARTITION BY row_no) > 1 THEN 'redelivered'
        WHEN NOT ({HAS_KEYS}) THEN 'null_key'
        WHEN row_no > min(row_no) FILTER ({HAS_KEYS}) OVER (PARTITION BY run_ts, order_item_id)
            THEN 'duplicate'
        WHEN {PROFIT_RATIO} >= -1 THEN 'clean' ELSE 'outlier' END AS class
    FROM order_batches
)
SELECT run_ts, count(*) AS received_rows,
    count(*) FILTER (class = 'redelivered') AS redelivered_rows,
    count(*) FILTER (class = 'null_key') AS null_key_rows,
    count(*) FILTER (class = 'duplicate') AS duplicate_rows,
    count(*) FILTER (class = 'outlier') AS outlier_rows,
    count(*) FILTER (class = 'clean') AS clean_rows,
    1 - clean_rows / received_rows AS reject_rate
FROM classed GROUP BY run_ts"""
