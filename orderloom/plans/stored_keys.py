"""Resolve feed rows and stored facts against the keys of an existing warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from orderloom import model
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.operators.columns import frame_from_values, unpivot_variants, union_all
from orderloom.operators.members import (
    get_distinct_label_pairs,
    filter_by_dimension,
    build_stored_key_maps,
    get_members_with_parent_names,
)
from orderloom.plans.cleaning import PER_BATCH, normalize_values
from orderloom.scratch import materialize
from orderloom.sources.warehouse import Warehouse

ORDER_KEY_TABLES = tuple(table.name for table in (model.STATE, *model.ORDER_KEYS))
"""Stored tables read by :func:`build_order_key_maps` when geography is linked by name."""

REFERENCED_TABLES = (*ORDER_KEY_TABLES, model.CUSTOMER.name, model.PRODUCT.name)
"""Stored tables read by :func:`find_unknown_members` when geography is linked by name."""

KEY_CHECK_COLUMNS = (
    RUN_TS,
    ROW_NO,
    "customer_id",
    "product_card_id",
    *(table.label for table in (model.STATE, *model.ORDER_KEYS)),
)
"""Columns that :func:`find_unknown_members` needs from the accepted rows, which it scans twice."""

GEOGRAPHY_LINKS_TABLE = "place_links"
"""Single-row table holding the geography link strategy. If absent, geography is linked by name."""


def save_geography_link_strategy(warehouse: Warehouse, link_places_by: str) -> None:
    if link_places_by != "name" or warehouse.exists(GEOGRAPHY_LINKS_TABLE):
        warehouse.replace(
            GEOGRAPHY_LINKS_TABLE,
            frame_from_values(warehouse.spark, "link_places_by", [link_places_by]),
        )


def build_city_path_key_map(warehouse: Warehouse) -> DataFrame | None:
    """Map each five-level geography path to its lowest stored city ID, or return None if not linked by path."""
    if (
        not warehouse.exists(GEOGRAPHY_LINKS_TABLE)
        or warehouse.read(GEOGRAPHY_LINKS_TABLE).first()[0] != "path"
    ):
        return None
    geography_tables = warehouse.read_all(
        level.name for level in model.GEOGRAPHY_LEVELS
    )
    paths_df = geography_tables[model.CITY.name]
    for level in reversed(model.GEOGRAPHY_LEVELS[:-1]):
        paths_df = paths_df.join(geography_tables[level.name], level.key)
    label_columns = (
        col(level.name_column).alias(level.label) for level in model.GEOGRAPHY_LEVELS
    )
    return materialize(
        paths_df.groupBy(*label_columns).agg(
            F.min(model.CITY.key).alias(model.CITY.key)
        )
    )


def build_order_key_maps(
    tables: Mapping[str, DataFrame], city_paths_df: DataFrame | None = None
) -> list[DataFrame]:
    """Build the stored surrogate key maps for an order's city and four lookup dimensions.

    Cities match on their full path if ``city_paths_df`` is given (see
    :func:`build_city_path_key_map`), and on city and state name otherwise.
    """
    if city_paths_df is None:
        return build_stored_key_maps(tables, model.ORDER_KEYS)
    return [city_paths_df, *build_stored_key_maps(tables, model.ORDER_LOOKUPS)]


def _find_unknown_cities(df: DataFrame, city_paths_df: DataFrame) -> DataFrame:
    label_columns = city_paths_df.columns[:-1]
    raw_path_counts_df = df.groupBy(RUN_TS, *label_columns).agg(
        count("*").alias("rows"), F.min(ROW_NO).alias(ROW_NO)
    )
    return (
        normalize_values(raw_path_counts_df)
        .join(city_paths_df, label_columns, "left_anti")
        .groupBy(
            RUN_TS,
            lit(model.CITY.name).alias("dim_name"),
            col(model.CITY.label).alias("member_name"),
            col(model.STATE.label).alias("parent_name"),
        )
        .agg(F.sum("rows").alias("row_count"), F.min(ROW_NO).alias("first_seen"))
    )


def find_unknown_members(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    city_paths_df: DataFrame | None = None,
) -> DataFrame:
    """Find each batch's customers, products, cities and labels missing from the stored dimensions.

    Returns one row per ``run_ts``, ``dim_name``, ``member`` and, for cities, ``state_name``, with
    its ``item_count`` and ``first_row_no``. Cities are matched as in :func:`build_order_key_maps`.
    Rows are aggregated before joining to avoid skew from hot keys.
    """
    entity_id_columns = {
        model.CUSTOMER: "customer_id",
        model.PRODUCT: "product_card_id",
    }
    stored_ids_df = union_all(
        tables[table.name].select(
            lit(table.name).alias("dim_name"), col(table.key).alias("id")
        )
        for table in entity_id_columns
    )
    incoming_ids = {
        table.name: {"id": col(id_column)}
        for table, id_column in entity_id_columns.items()
    }
    unknown_ids_df = (
        unpivot_variants(df, [RUN_TS, ROW_NO], "dim_name", incoming_ids)
        .filter(col("id").isNotNull())
        .groupBy(RUN_TS, "dim_name", "id")
        .agg(count("*").alias("row_count"), F.min(ROW_NO).alias("first_seen"))
        .join(stored_ids_df, ["dim_name", "id"], "left_anti")
        .withColumn("member_name", col("id").cast("string"))
    )

    stored_members_df = get_members_with_parent_names(tables, model.ORDER_KEYS)
    # Struct equality is null-safe per field, so lookup members with no parent name still match.
    join_key = struct("dim_name", "member_name", "parent_name")
    unknown_names_df = (
        get_distinct_label_pairs(
            df, (model.STATE, *model.ORDER_KEYS), ROW_NO, PER_BATCH
        )
        .filter(col("dim_name") != model.STATE.name)
        .withColumn("names", join_key)
        .join(stored_members_df.select(join_key.alias("names")), "names", "left_anti")
    )
    if city_paths_df is not None:
        unknown_labels_df = unknown_names_df.filter(col("dim_name") != model.CITY.name)
        unknown_names_df = union_all(
            [unknown_labels_df, _find_unknown_cities(df, city_paths_df)]
        )
    return union_all([unknown_names_df, unknown_ids_df]).select(
        RUN_TS,
        "dim_name",
        col("member_name").alias("member"),
        col("parent_name").alias("state_name"),
        col("row_count").alias("item_count"),
        col("first_seen").alias("first_row_no"),
    )


def key_translation(
    stored_members_df: DataFrame, rebuilt_members_df: DataFrame
) -> DataFrame:
    """Map each stored member's ``old_id`` to its rebuilt ``new_id`` by name, or to null if unmatched."""
    new_ids_df = rebuilt_members_df.select(
        "dim_name", "member_name", col("member_id").alias("new_id")
    )
    return stored_members_df.select(
        "dim_name", "member_name", col("member_id").alias("old_id")
    ).join(new_ids_df, ["dim_name", "member_name"], "left")


def rekey_orders(orders_df: DataFrame, key_map_df: DataFrame) -> DataFrame:
    """Remap the lookup keys of stored orders after a rebuild, setting unmatched keys to null.

    ``lost_keys`` counts each order's keys that changed from non-null to null.
    """
    rekeyed_df = orders_df.dropDuplicates([model.ORDERS.key]).withColumn(
        "lost_keys", lit(0)
    )
    for lookup in model.ORDER_LOOKUPS:
        lookup_keys_df = filter_by_dimension(key_map_df, lookup).select(
            col("old_id").alias(lookup.key), "new_id"
        )
        is_unmatched = col(lookup.key).isNotNull() & col("new_id").isNull()
        updates = {
            lookup.key: col("new_id"),
            "lost_keys": col("lost_keys") + is_unmatched.cast("int"),
        }
        rekeyed_df = (
            rekeyed_df.join(lookup_keys_df, lookup.key, "left")
            .withColumns(updates)
            .drop("new_id")
        )
    return rekeyed_df.select(*orders_df.columns, "lost_keys")
