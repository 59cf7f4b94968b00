"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favour simplicity over speed, so that they validate the Spark plans
independently instead of mirroring them. Upper-case query fragments are lists of common table
expressions (CTEs).
"""

from orderloom import feed, model

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
_DATE_PATTERN = r"\d\d?/\d\d?/\d{4} \d\d?:\d\d|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"

HAS_KEYS = (
    "order_id IS NOT NULL AND customer_id IS NOT NULL AND order_item_id IS NOT NULL"
)
AMOUNT = "if(isnan(order_item_total), NULL, order_item_total)"
PROFIT_RATIO = """CASE WHEN order_item_total = 0 THEN 0
    WHEN NOT isnan(benefit_per_order / order_item_total) THEN benefit_per_order / order_item_total
    END"""
ORDER_LABELS = [table.label for table in model.ORDER_LOOKUPS]
ITEM_MEASURE_COLUMNS = ", ".join(model.ITEMS.columns[3:])


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names) -> str:
    return expand_template(template, names, "\nUNION ALL ")


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    words = rf"regexp_extract_all({strip_sql(expr)}, '\p{{L}}+|\P{{L}}+')"
    capitalised = "if(word[1] = 'ß', 'Ss', upper(word[1])) || lower(word[2:])"
    joined = f"array_to_string(list_transform({words}, lambda word: {capitalised}), '')"
    return f"if({expr} IS NULL, 'Nan', coalesce({joined}, ''))"


def parse_timestamp_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_DATE_PATTERN}') "
        f"THEN try_strptime({expr}, ['%m/%d/%Y %H:%M', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END"
    )


RUN_PREFIX = (
    "strftime(run_ts, '%y%m%d') || "
    "printf('%05d', date_diff('second', date_trunc('day', run_ts), run_ts))"
)


def prefix_id_sql(source_id: str) -> str:
    return f"CASE WHEN {source_id} >= 0 THEN try_cast({RUN_PREFIX} || {source_id} AS BIGINT) END"


def _build_cleaning_ctes(source: str) -> str:
    return f"""
firsts AS (
    SELECT *, {PROFIT_RATIO} AS profit_ratio_calc FROM {source} WHERE {HAS_KEYS}
    QUALIFY row_number() OVER (PARTITION BY run_ts, order_item_id ORDER BY row_no) = 1
),
clean AS (
    SELECT * REPLACE (
        {expand_template(normalize_text_sql("@") + " AS @", feed.LABEL_COLUMNS)},
        {expand_template(parse_timestamp_sql("@") + " AS @", feed.DATE_COLUMNS)},
        coalesce(product_status <> 0, true) AS product_status)
    FROM firsts WHERE profit_ratio_calc >= -1
)"""


CLEAN_BATCHES = _build_cleaning_ctes("order_batches")
CLEAN_EXPORT = _build_cleaning_ctes("(SELECT *, 0 AS run_ts FROM order_export)")

PREFIXABLE_BATCHES = f"""{CLEAN_BATCHES},
prefixable AS (
    SELECT * REPLACE (
        {prefix_id_sql("order_id")} AS order_id, {prefix_id_sql("order_item_id")} AS order_item_id)
    FROM clean
    WHERE run_ts NOT IN (
        SELECT run_ts FROM clean
        WHERE {prefix_id_sql("order_id")} IS NULL OR {prefix_id_sql("order_item_id")} IS NULL)
)"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'
_CSV_TYPES = [
    (position, f.name, f.dataType.simpleString())
    for position, f in enumerate(feed.FEED_SCHEMA, 1)
]

CSV_LINES = f"""
decoded AS (
    SELECT file_name, line_id, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                       lambda pair: chr(('0x' || pair)::INTEGER)), '') AS line
    FROM csv_lines
),
split_lines AS (
    SELECT *, regexp_full_match(',' || line, '(,({_CSV_FIELD_PATTERN}))*') AS well_quoted,
        list_transform(regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1),
                       lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM decoded WHERE line <> ''
)"""

CSV_RECORDS = f"""{CSV_LINES},
texts AS (
    SELECT file_name, line_id, list_transform(fields, lambda f: if(
        f IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'null', 'NULL', 'None', 'NaN', 'nan'), NULL, f)) AS v
    FROM split_lines WHERE NOT is_header AND well_quoted AND len(fields) <= 40
),
records AS (
    SELECT row_number() OVER (ORDER BY file_name, line_id) AS row_no, file_name,
        {", ".join(f"try_cast(v[{i}] AS {data_type}) AS {name}" for i, name, data_type in _CSV_TYPES)}
    FROM texts
    WHERE {" AND ".join(
        f"(v[{i}] IS NULL OR try_cast(v[{i}] AS {data_type}) IS NOT NULL)" for i, _, data_type in _CSV_TYPES)}
)"""

CLEAN_CSV = (
    f"{CSV_RECORDS}, {_build_cleaning_ctes('(SELECT *, 0 AS run_ts FROM records)')}"
)

_LOOKUP_CTE_TEMPLATE = """
dim_@ AS (
    SELECT run_ts, (row_number() OVER (PARTITION BY run_ts ORDER BY @))::INTEGER AS @_id, @ AS @_name
    FROM clean GROUP BY run_ts, @
)"""


def _build_geography_cte(level: model.Table, parent: model.Table) -> str:
    return f"""
{level.name} AS (
    SELECT pairs.run_ts, {level.label} AS {level.name_column}, {parent.key},
        (row_number() OVER (PARTITION BY pairs.run_ts ORDER BY first_row, {parent.key}))::INTEGER
            AS {level.key}
    FROM (SELECT run_ts, {level.label}, {parent.label}, min(row_no) AS first_row
          FROM clean GROUP BY ALL) pairs
    JOIN {parent.name} up ON up.run_ts = pairs.run_ts AND {parent.name_column} = {parent.label}
)"""


SNOWFLAKE_CTES = f"""{expand_template(_LOOKUP_CTE_TEMPLATE, [table.label for table in model.LOOKUPS])},
{", ".join(map(_build_geography_cte, model.GEOGRAPHY_LEVELS[1:], model.GEOGRAPHY_LEVELS))},
dim_department AS (SELECT DISTINCT department_id, department_name FROM clean),
dim_category AS (SELECT DISTINCT category_id, category_name, department_id FROM clean),
dim_product AS (
    SELECT DISTINCT ON (product_card_id)
        product_card_id AS product_id, category_id, product_name, product_price
    FROM clean ORDER BY row_no
),
dim_customer AS (
    SELECT DISTINCT ON (customer_id) {", ".join(model.CUSTOMER.columns)}
    FROM clean JOIN dim_customer_segment ON customer_segment_name = customer_segment ORDER BY row_no
),
fact_order AS (
    SELECT o.run_ts, {", ".join(model.ORDERS.columns[:-1])},
        late_delivery_risk <> 0 AS late_delivery_risk
    FROM (SELECT DISTINCT ON (run_ts, order_id) * FROM clean ORDER BY row_no) o
    JOIN (SELECT run_ts, city_name, state_name, min(city_id) AS city_id
          FROM dim_city JOIN dim_state USING (run_ts, state_id) GROUP BY ALL) c
        ON c.run_ts = o.run_ts AND city_name = order_city AND state_name = order_state
    {expand_template("JOIN dim_@ ON dim_@.run_ts = o.run_ts AND @_name = @", ORDER_LABELS, " ")}
),
fact_item_order AS (
    SELECT order_item_id, order_id, product_card_id AS product_id, {ITEM_MEASURE_COLUMNS} FROM clean
)"""
"""CTEs for the 16 tables built from ``clean``. Surrogate keys and orders are scoped to each ``run_ts``."""


def _build_stored_dimension_cte(table: model.Table) -> str:
    columns = zip(("member_id", "member_name", "parent_id"), table.columns)
    return f"""
stored_{table.name} AS (
    SELECT {", ".join(f"{source} AS {alias}" for source, alias in columns)}
    FROM stored_dim_members WHERE dim_name = '{table.name}'
)"""


STORED_TABLE_CTES = f"""{", ".join(map(_build_stored_dimension_cte, model.MEMBER_TABLES))},
stored_fact_item_order AS (FROM stored_fact_item),
stored_orders AS (SELECT DISTINCT * FROM stored_fact_order),
stored_items AS (SELECT DISTINCT * FROM stored_fact_item),
stored_places AS (
    SELECT city_id, city_name, s.state_id, state_name, k.country_id, country_name,
        r.region_id, region_name, m.market_id, market_name
    FROM stored_dim_city c
    LEFT JOIN stored_dim_state s ON s.state_id = c.state_id
    LEFT JOIN stored_dim_country k ON k.country_id = s.country_id
    LEFT JOIN stored_dim_region r ON r.region_id = k.region_id
    LEFT JOIN stored_dim_market m ON m.market_id = r.market_id
)"""
"""CTEs for each ``stored_<table>``, the deduplicated facts and each city's geography hierarchy."""

ORDERS_WITH_STORED_KEYS = f"""{CLEAN_BATCHES}, {STORED_TABLE_CTES},
keyed_orders AS (
    SELECT run_ts, order_id, customer_id,
        (SELECT min(city_id) FROM stored_places
         WHERE city_name = order_city AND state_name = order_state) AS city_id,
        order_date_dateorders, shipping_date_dateorders,
        {expand_template("(SELECT min(@_id) FROM stored_dim_@ WHERE @_name = @) AS @_id", ORDER_LABELS)},
        late_delivery_risk <> 0 AS late_delivery_risk
    FROM (SELECT DISTINCT ON (run_ts, order_id) * FROM clean ORDER BY row_no)
)"""

UNMATCHED_ROWS = f"""{CLEAN_BATCHES}, {STORED_TABLE_CTES},
unknown_rows AS (
    SELECT run_ts, row_no, 'dim_city' AS dim_name, order_city AS member, order_state AS state_name
    FROM clean ANTI JOIN stored_places ON city_name = order_city AND state_name = order_state
    UNION ALL SELECT run_ts, row_no, 'dim_customer', customer_id::VARCHAR, NULL
    FROM clean ANTI JOIN stored_dim_customer USING (customer_id)
    UNION ALL SELECT run_ts, row_no, 'dim_product', product_card_id::VARCHAR, NULL
    FROM clean ANTI JOIN stored_dim_product ON product_id = product_card_id
    WHERE product_card_id IS NOT NULL
    UNION ALL {union(
        "SELECT run_ts, row_no, 'dim_@', @, NULL FROM clean ANTI JOIN stored_dim_@ ON @_name = @",
        ORDER_LABELS)}
)"""


def exceeds_limits_sql(fields) -> str:
    """Return a SQL predicate that is true if any field exceeds its declared length or integer range."""
    conditions = [f"length({f.name}) > {f.max_length}" for f in fields if f.max_length]
    conditions += [
        f"{f.name} NOT BETWEEN -(2 ** 31) AND 2 ** 31 - 1"
        for f in fields
        if f.type == "int"
    ]
    return f"coalesce({' OR '.join(conditions)}, false)"
