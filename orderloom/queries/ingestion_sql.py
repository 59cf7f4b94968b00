"""DuckDB reference SQL for the queries in :mod:`orderloom.queries.ingestion`."""

from orderloom import feed
from orderloom.queries.sql_parts import (
    CLEAN_EXPORT,
    CSV_LINES,
    CSV_RECORDS,
    PREFIXABLE_BATCHES,
    RUN_PREFIX,
    expand_template,
    parse_timestamp_sql,
)

_TYPED_DATES = f"* REPLACE ({expand_template(parse_timestamp_sql('@') + ' AS @', feed.DATE_COLUMNS)})"


def _global_load_sql(source: str) -> str:
    return f"""
    SELECT year(order_date_dateorders)::INTEGER AS year,
        strftime(order_date_dateorders, '%m') AS month, 'global_load' AS load_name, *
    FROM (SELECT {_TYPED_DATES} FROM {source})"""


_BATCH_LOADS = f"""
dated AS (SELECT {_TYPED_DATES} FROM order_batches),
filing AS (
    SELECT run_ts, year(filed)::INTEGER AS year, strftime(filed, '%m') AS month,
        strftime(filed, 'batch_%d_') || strftime(run_ts, '%H%M') AS load_name
    FROM (SELECT DISTINCT ON (run_ts) run_ts, coalesce(order_date_dateorders, run_ts) AS filed
          FROM dated ORDER BY row_no)
),
batch_loads AS (
    FROM dated
    JOIN (SELECT DISTINCT ON (year, month, load_name) * FROM filing ORDER BY run_ts DESC)
        USING (run_ts)
)"""

CSV_SCAN = f"WITH {CSV_RECORDS} SELECT * EXCLUDE (row_no) FROM records"

CSV_HEADER_CHECK = f"""
WITH {CSV_LINES},
named AS (
    SELECT *, regexp_replace(replace(lower(raw_name), ' ', '_'), '[()]', '', 'g') AS name
    FROM (SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS position,
              unnest(fields) AS raw_name
          FROM split_lines WHERE is_header)
)
SELECT *, coalesce(name = {feed.FEED_SCHEMA.names}[position], false) AS expected,
    count(*) OVER (PARTITION BY file_name, name) > 1 AS collides
FROM named"""

BRONZE_FULL_INGEST = f"""
WITH {CSV_RECORDS}
SELECT year, month, load_name, order_date_dateorders, shipping_date_dateorders,
    order_item_id, order_city, customer_zipcode, order_item_total
FROM ({_global_load_sql("records")})"""

BRONZE_FULL_WRITE = f"""
SELECT year, month, load_name, count(*) AS row_count FROM ({_global_load_sql("order_export")}) GROUP BY ALL"""

BRONZE_BATCH_INGEST = f"""
WITH {_BATCH_LOADS}
SELECT year, month, load_name, run_ts, row_no, order_item_id,
    order_date_dateorders, shipping_date_dateorders
FROM batch_loads"""

BRONZE_BATCH_FILING = f"""
WITH {_BATCH_LOADS}
SELECT own.*, min(later.run_ts) FILTER (later.run_ts > own.run_ts) AS replaced_by
FROM filing own JOIN filing later USING (year, month, load_name) GROUP BY ALL"""

BRONZE_RELOAD = f"""
WITH {CSV_RECORDS}, {_BATCH_LOADS},
written AS (
    SELECT 1 AS turn, year, month, load_name, order_item_id FROM ({_global_load_sql("order_export")})
    UNION ALL SELECT 2, year, month, load_name, order_item_id FROM batch_loads
    UNION ALL SELECT 3, year, month, load_name, order_item_id FROM ({_global_load_sql("records")})
)
SELECT year, month, load_name, count(*) AS row_count, max(order_item_id) AS max_item_id
FROM (FROM written QUALIFY turn = max(turn) OVER (PARTITION BY year, month, load_name))
GROUP BY ALL"""

BRONZE_REPLAY = f"""
(WITH {CLEAN_EXPORT}
 SELECT 'global_load' AS load_name, order_item_id, order_id, order_date_dateorders, order_item_total
 FROM clean)
UNION ALL
(WITH {PREFIXABLE_BATCHES}
 SELECT {RUN_PREFIX}, order_item_id, order_id, order_date_dateorders, order_item_total
 FROM prefixable)"""

BRONZE_COMPACTION = f"""
WITH {_BATCH_LOADS}
SELECT year(order_date_dateorders)::INTEGER AS year, strftime(order_date_dateorders, '%m') AS month,
    count(*) AS row_count, count(DISTINCT run_ts) AS batch_count,
    count(*) FILTER (strftime(order_date_dateorders, '%Y%m') IS DISTINCT FROM filed) AS moved_rows
FROM (SELECT DISTINCT row_no, run_ts, order_date_dateorders FROM dated)
JOIN (SELECT run_ts, year || month AS filed FROM filing) USING (run_ts)
GROUP BY ALL"""
