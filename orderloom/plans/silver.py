"""The Silver model: build dimension and fact tables from accepted feed rows.

Every builder takes the output of :func:`orderloom.plans.cleaning.filter_accepted_rows` and
normalizes only the data it keeps. An entity's attributes come from its first row; later rows never
fill in nulls or overwrite values.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, zeroifnull

from orderloom import feed, model
from orderloom.concurrency import map_concurrently
from orderloom.errors import LoadError
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.functions.ids import is_unprefixable, prefixed_id, run_prefix
from orderloom.functions.numbers import as_flag
from orderloom.model import Table
from orderloom.operators.columns import require_columns
from orderloom.operators.members import join_surrogate_keys, split_members
from orderloom.operators.numbering import NameNumbering, PathNumbering
from orderloom.operators.rows import keep_first, keep_first_in_place
from orderloom.plans.cleaning import (
    PER_BATCH,
    RATIO,
    filter_accepted_rows,
    standardize,
    normalize_values,
)
from orderloom.scratch import materialize

GEOGRAPHY_LINK_STRATEGIES = {"name": NameNumbering, "path": PathNumbering}
"""How a location links to its parent. ``name`` conflates same-named locations across countries."""

ORDER_DIMENSIONS = (*model.GEOGRAPHY_LEVELS, *model.ORDER_LOOKUPS)
PRODUCT_DIMENSIONS = (model.DEPARTMENT, model.CATEGORY, model.PRODUCT)

ORDER_INPUT_COLUMNS = (
    ROW_NO,
    "order_id",
    "customer_id",
    *feed.DATE_COLUMNS,
    "late_delivery_risk",
    *(dimension.label for dimension in ORDER_DIMENSIONS),
)
"""The columns of the accepted rows needed to build the order fact."""

FACT_INPUT_COLUMNS = (
    *ORDER_INPUT_COLUMNS,
    "order_item_id",
    "product_card_id",
    *model.ITEMS.columns[3:],
)
"""The columns of the accepted rows needed to build both facts."""


def assign_surrogate_keys(
    rows: DataFrame,
    dimensions: Sequence[Table] = model.MEMBER_TABLES,
    partition_by: Sequence[str] = (),
    link_places_by: str = "name",
) -> NameNumbering | PathNumbering:
    """Assign surrogate keys to the lookup labels and locations in ``rows``."""
    if link_places_by not in GEOGRAPHY_LINK_STRATEGIES:
        raise LoadError(
            f"places link by {' or '.join(GEOGRAPHY_LINK_STRATEGIES)}, not by {link_places_by!r}"
        )
    return GEOGRAPHY_LINK_STRATEGIES[link_places_by].of(
        rows, dimensions, ROW_NO, partition_by
    )


def get_distinct_product_attributes(rows: DataFrame) -> DataFrame:
    """Return distinct product, category and department attributes with their first row number and price.

    This much smaller DataFrame yields the same departments, categories and products as ``rows``.
    """
    attribute_columns = (
        "product_card_id",
        "product_name",
        *model.CATEGORY.columns,
        "department_name",
    )
    # Null row numbers sort first, but min() ignores nulls, so group those rows separately.
    return (
        rows.groupBy(*attribute_columns, isnull(ROW_NO).alias("_unplaced"))
        .agg(
            F.min(ROW_NO).alias(ROW_NO),
            min_by("product_price", zeroifnull(ROW_NO)).alias("product_price"),
        )
        .drop("_unplaced")
    )


def departments(rows: DataFrame) -> DataFrame:
    """Return distinct department ids and unnormalized names. An id with two names yields two rows."""
    return rows.select(*model.DEPARTMENT.columns).distinct()


def categories(rows: DataFrame) -> DataFrame:
    """Return distinct category ids, normalized names and departments."""
    return normalize_values(rows.select(*model.CATEGORY.columns).distinct()).distinct()


def products(
    rows: DataFrame,
    order_by: Sequence[Column | str] = (ROW_NO,),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the product dimension from each product's first row."""
    first_rows = keep_first(rows, ["product_card_id"], order_by)
    renamed = first_rows.withColumn("product_id", col("product_card_id"))
    return normalize_values(renamed.select(*model.PRODUCT.columns, *carry))


def customers(
    rows: DataFrame,
    segment_key_map: DataFrame,
    order_by: Sequence[Column | str] = (ROW_NO,),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's first row, with the segment replaced by its surrogate key."""
    first_rows = keep_first(rows, ["customer_id"], order_by)
    normalized = normalize_values(
        first_rows.select(*model.CUSTOMER.columns[:-1], model.SEGMENT.label, *carry)
    )
    return join_surrogate_keys(
        normalized, [segment_key_map], model.CUSTOMER.key
    ).select(*model.CUSTOMER.columns, *carry)


def orders(
    rows: DataFrame,
    key_maps: Sequence[DataFrame],
    partition_by: Sequence[str] = (),
    order_by: Sequence[Column | str] = (ROW_NO,),
) -> DataFrame:
    """Return each order's first row, with its city and four labels replaced by surrogate keys."""
    label_columns = [
        name
        for key_map in key_maps
        for name in key_map.columns
        if name in feed.LABEL_COLUMNS
    ]
    first_rows = keep_first(rows, [*partition_by, "order_id"], order_by).select(
        *partition_by,
        "order_id",
        "customer_id",
        *feed.DATE_COLUMNS,
        *label_columns,
        as_flag(col("late_delivery_risk")).alias("late_delivery_risk"),
    )
    return join_surrogate_keys(
        normalize_values(first_rows), key_maps, model.ORDERS.key
    ).select(*partition_by, *model.ORDERS.columns)


def items(rows: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per item with its measures. All keys are natural keys, so no join is needed."""
    renamed = rows.withColumn("product_id", col("product_card_id"))
    return renamed.select(*passthrough_columns, *model.ITEMS.columns)


def build_orders_with_local_keys(
    rows: DataFrame, partition_by: Sequence[str] = (), link_places_by: str = "name"
) -> DataFrame:
    """Build the order fact with surrogate keys generated from ``rows`` alone. Reads ``rows`` twice."""
    numbering = assign_surrogate_keys(
        rows, ORDER_DIMENSIONS, partition_by, link_places_by
    )
    return orders(
        rows,
        [numbering.key_map(dimension) for dimension in model.ORDER_KEYS],
        partition_by,
    )


def build_snowflake(
    raw: DataFrame,
    link_places_by: str = "name",
    staged: bool = False,
    written: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Build all 16 tables from a full delivery, in dependency order.

    The accepted rows and unioned dimension members are materialized because many tables share them.
    So are the product attributes, if more than one of their tables is not yet ``written``. The other
    tables stay lazy, unless they are ``staged`` for validation before a write.
    """
    rows = standardize(raw)
    require_columns(rows.columns, feed.REQUIRED_COLUMNS)
    rows = materialize(
        filter_accepted_rows(rows, keep=keep_first_in_place).select(
            ROW_NO, *feed.REQUIRED_COLUMNS, RATIO
        )
    )
    numbering = assign_surrogate_keys(rows, link_places_by=link_places_by)
    pending_dimensions = [
        table for table in PRODUCT_DIMENSIONS if table.name not in written
    ]
    product_attributes = (
        materialize(get_distinct_product_attributes(rows))
        if len(pending_dimensions) > 1
        else rows
    )
    plans = {
        "members": numbering.members().hint("rebalance", "dim_name"),
        model.DEPARTMENT.name: departments(product_attributes),
        model.CATEGORY.name: categories(product_attributes),
        model.PRODUCT.name: products(product_attributes),
        model.CUSTOMER.name: customers(rows, numbering.key_map(model.SEGMENT)),
        model.ORDERS.name: orders(
            rows, [numbering.key_map(table) for table in model.ORDER_KEYS]
        ),
    }
    to_materialize = list(plans) if staged else ["members"]
    plans |= zip(
        to_materialize,
        map_concurrently(
            raw.sparkSession, lambda name: materialize(plans[name]), to_materialize
        ),
    )
    member_tables = split_members(plans.pop("members"), model.MEMBER_TABLES)
    return member_tables | plans | {model.ITEMS.name: items(rows)}


def has_unprefixable_id() -> Column:
    return is_unprefixable(
        run_prefix(col(RUN_TS)), col("order_id"), col("order_item_id")
    )


def find_unprefixable_batches(rows: DataFrame) -> DataFrame:
    """Count the rows with an unprefixable id per batch, returning ``run_ts`` and ``row_count``."""
    return (
        rows.filter(has_unprefixable_id())
        .groupBy(RUN_TS)
        .agg(count("*").alias("row_count"))
    )


def filter_prefixable_batches(rows: DataFrame) -> DataFrame:
    """Keep only the rows of batches in which every id can be prefixed."""
    return rows.join(materialize(find_unprefixable_batches(rows)), RUN_TS, "left_anti")


def with_prefixed_ids(facts: DataFrame) -> DataFrame:
    """Prepend each row's run prefix to its order id and, if present, its item id."""
    prefix = run_prefix(col(RUN_TS))
    id_columns = [
        name for name in ("order_id", "order_item_id") if name in facts.columns
    ]
    return facts.withColumns(
        {name: prefixed_id(prefix, col(name)) for name in id_columns}
    )


def materialize_accepted_batch_rows(batches: DataFrame) -> DataFrame:
    """Materialize each batch's accepted rows, keeping only the columns the facts need."""
    rows = filter_accepted_rows(standardize(batches), PER_BATCH)
    return materialize(rows.select(RUN_TS, *FACT_INPUT_COLUMNS))


def build_batch_facts(
    rows: DataFrame, key_maps: Sequence[DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Build both facts for every batch in ``rows``, with ``run_ts`` and prefixed ids.

    Without ``key_maps``, surrogate keys are generated independently per batch. Such keys are not
    valid in an existing warehouse, so loads always pass the stored dimensions' key maps.
    """
    if key_maps is None:
        order_fact = build_orders_with_local_keys(rows, PER_BATCH)
    else:
        order_fact = orders(rows, key_maps, PER_BATCH)
    return {
        model.ORDERS.name: with_prefixed_ids(order_fact),
        model.ITEMS.name: with_prefixed_ids(items(rows, PER_BATCH)),
    }
