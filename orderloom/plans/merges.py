"""Merge batches into an existing warehouse by source id, so that corrections replace rows.

Facts, customers and products are upserted in place, and those jobs return only the incoming and
deduplicated rows, each with its ``action``. The remaining small tables are overwritten through
:func:`orderloom.plans.rewrite.rewrite`. Merges are idempotent for both tables and quarantines,
so a failed merge can safely be rerun.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc, length, lit

from orderloom import feed, model
from orderloom.concurrency import run_concurrently
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.functions.ids import run_prefix
from orderloom.model import Field, Table
from orderloom.operators.conformance import exceeds_limits, refused_rows
from orderloom.operators.members import build_stored_key_maps
from orderloom.operators.merge import ACTION, merge_by_key, union_stored_and_new
from orderloom.operators.numbering import (
    build_new_hierarchy_members,
    build_new_lookup_members,
)
from orderloom.operators.rows import keep_first, parse_dates
from orderloom.plans import silver, stored_keys
from orderloom.plans.cleaning import PER_BATCH, filter_accepted_rows, normalize_values
from orderloom.plans.rewrite import recover_interrupted_rewrites, rewrite
from orderloom.scratch import materialize
from orderloom.sources.lake import Lake
from orderloom.sources.warehouse import Warehouse


def merge_dimensions(batches: DataFrame, lake: Lake, warehouse: Warehouse) -> None:
    """Update all 14 dimensions so that batches with new members can be appended.

    A member with a value that exceeds a declared limit is excluded from its dimension, but the rest
    of its row still feeds the others. Such rows are copied to the ``oversized_rows`` quarantine.
    """
    recover_interrupted_rewrites(lake, warehouse)
    rows = materialize(
        filter_accepted_rows(batches, PER_BATCH).select(
            RUN_TS, ROW_NO, *feed.REQUIRED_COLUMNS
        )
    )
    # Update the lookups first: customers reference segments, and geography references markets.
    run_concurrently(
        lake.spark,
        lambda: _quarantine(
            "oversized_rows",
            refused_rows(normalize_values(rows), model.FEED_LIMITS),
            lake,
        ),
        lambda: extend_lookups(rows, lake, warehouse, enforce_limits=True),
        lambda: _insert_new_members(model.DEPARTMENT, rows, lake, warehouse),
        lambda: _insert_new_members(model.CATEGORY, rows, lake, warehouse),
    )
    run_concurrently(
        lake.spark,
        lambda: extend_geography(rows, lake, warehouse, enforce_limits=True),
        lambda: upsert_customers(rows, lake, warehouse),
        lambda: upsert_products(rows, lake, warehouse),
    )


def get_latest_items(batches: DataFrame) -> DataFrame:
    """Return each item's last accepted row in the feed, with the item fact's columns."""
    return silver.items(
        keep_first(
            filter_accepted_rows(batches, PER_BATCH), [model.ITEMS.key], [desc(ROW_NO)]
        )
    )


def get_latest_orders(batches: DataFrame) -> DataFrame:
    """Return each order's first accepted row in its latest batch, with dates parsed."""
    rows = keep_first(
        filter_accepted_rows(batches, PER_BATCH),
        [model.ORDERS.key],
        _latest_batch_first(),
    )
    return parse_dates(rows, feed.DATE_COLUMNS)


def upsert_items(batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the result of :func:`get_latest_items`. A rejected correction deletes nothing."""
    return _upsert(model.ITEMS, materialize(get_latest_items(batches)), warehouse)


def upsert_orders(batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each order's first row in its latest batch, using the stored dimensions' keys."""
    tables = warehouse.read_all(stored_keys.ORDER_KEY_TABLES)
    key_maps = stored_keys.build_order_key_maps(
        tables, stored_keys.build_city_path_key_map(warehouse)
    )
    incoming = silver.orders(
        filter_accepted_rows(batches, PER_BATCH),
        key_maps,
        order_by=_latest_batch_first(),
    )
    return _upsert(model.ORDERS, materialize(incoming), warehouse)


def upsert_customers(batches: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Upsert each customer's first row in their latest batch, unless it exceeds a length limit."""
    [segment_key_map] = build_stored_key_maps(
        warehouse.read_all([model.SEGMENT.name]), [model.SEGMENT]
    )
    rows = filter_accepted_rows(batches, PER_BATCH)
    candidates = silver.customers(
        rows, segment_key_map, _latest_batch_first(), carry=[RUN_TS]
    )
    text_fields = [field for field in model.CUSTOMER.fields if field.max_length]
    incoming = _quarantine_limit_violations(
        model.CUSTOMER, candidates, text_fields, lake
    )
    return _upsert(model.CUSTOMER, incoming, warehouse, compare_values=True)


def upsert_products(batches: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Upsert each product's first row in its latest batch. The result includes ``previous_price``."""
    rows = filter_accepted_rows(batches, PER_BATCH).dropna(subset="product_card_id")
    candidates = silver.products(rows, _latest_batch_first(), carry=[RUN_TS])
    incoming = _quarantine_limit_violations(
        model.PRODUCT, candidates, model.PRODUCT.fields, lake
    )
    previous_columns = {"previous_price": "product_price"}
    return _upsert(
        model.PRODUCT,
        incoming,
        warehouse,
        compare_values=True,
        previous=previous_columns,
    )


def extend_lookups(
    batches: DataFrame, lake: Lake, warehouse: Warehouse, enforce_limits: bool = False
) -> DataFrame:
    """Insert new labels into the six lookup tables. Returns all members with ``is_new``."""
    rows = filter_accepted_rows(batches, PER_BATCH)
    within_limit = _member_name_within_limit(model.LOOKUPS if enforce_limits else ())

    def add_new_members(stored: DataFrame) -> DataFrame:
        return union_stored_and_new(
            stored,
            build_new_lookup_members(rows, stored, model.LOOKUPS, RUN_TS, within_limit),
        )

    return rewrite("lookups", lake, warehouse, add_new_members)


def extend_geography(
    batches: DataFrame, lake: Lake, warehouse: Warehouse, enforce_limits: bool = False
) -> DataFrame:
    """Insert new locations under their correct parents. Returns all members with ``is_new``."""
    rows = filter_accepted_rows(batches, PER_BATCH)
    within_limit = _member_name_within_limit(
        model.GEOGRAPHY_LEVELS if enforce_limits else ()
    )

    def add_new_members(stored: DataFrame) -> DataFrame:
        return union_stored_and_new(
            stored,
            build_new_hierarchy_members(
                rows, stored, model.GEOGRAPHY_LEVELS, ROW_NO, within_limit
            ),
        )

    return rewrite("geography", lake, warehouse, add_new_members)


def _member_name_within_limit(tables: Sequence[Table]) -> Column:
    """Check ``member_name`` against its table's length limit. Members outside ``tables`` pass."""
    within_limit = lit(True)
    for table in tables:
        within_limit &= (col("dim_name") != table.name) | (
            length("member_name") <= table.fields[1].max_length
        )
    return within_limit


def _latest_batch_first() -> list[Column]:
    return [desc(RUN_TS), asc(ROW_NO)]


def _quarantine(name: str, rows: DataFrame, lake: Lake) -> None:
    lake.quarantine_runs(name, rows, run_prefix(col(RUN_TS)))


def _quarantine_limit_violations(
    table: Table, candidates: DataFrame, fields: Sequence[Field], lake: Lake
) -> DataFrame:
    candidates = materialize(candidates)
    _quarantine(table.name, refused_rows(candidates, fields), lake)
    return candidates.filter(~exceeds_limits(fields)).drop(RUN_TS)


def _upsert(
    table: Table, incoming: DataFrame, warehouse: Warehouse, **merge_options
) -> DataFrame:
    """Upsert ``incoming`` and deduplicate by key. For unaffected stored rows, only keys are shuffled."""
    stored = warehouse.read(table.name)
    key = table.key
    duplicate_keys = materialize(
        stored.groupBy(key).agg(count("*").alias("copies")).filter("copies > 1")
    )
    affected = stored.join(
        incoming.select(key).union(duplicate_keys.select(key)), key, "left_semi"
    )
    merged = merge_by_key(
        affected.dropDuplicates([key]), incoming, key, **merge_options
    )
    merged = materialize(merged.join(duplicate_keys, key, "left"))
    needs_write = (col(ACTION) != "kept") | col("copies").isNotNull()
    warehouse.upsert(table.name, merged.filter(needs_write).select(*table.columns))
    return merged.drop("copies")


def _insert_new_members(
    table: Table, rows: DataFrame, lake: Lake, warehouse: Warehouse
) -> None:
    """Insert the first row of each new member id, provided that row is within the field limits."""
    first_rows = keep_first(rows.dropna(subset=table.key), [table.key], [ROW_NO])
    incoming = normalize_values(first_rows.select(*table.columns)).filter(
        ~exceeds_limits(table.fields)
    )

    def add_new_members(stored: DataFrame) -> DataFrame:
        return union_stored_and_new(
            stored, incoming.join(stored, table.key, "left_anti")
        )

    rewrite(table.name, lake, warehouse, add_new_members)
