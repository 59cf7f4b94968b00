"""Warehouse recovery: replay Bronze, roll back partial runs and repair constraint violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from orderloom import feed, files, model
from orderloom.concurrency import map_concurrently, run_concurrently
from orderloom.errors import LoadError
from orderloom.functions.ids import MIN_PREFIXED_ID, extract_prefix, run_prefix
from orderloom.functions.numbers import sum_or_zero
from orderloom.model import Table
from orderloom.operators.columns import frame_from_values, union_all
from orderloom.operators.constraints import (
    find_invalid_keys,
    foreign_key_violations,
    has_invalid_key,
    primary_key_violations,
)
from orderloom.operators.skew import with_group_minimum
from orderloom.plans import silver
from orderloom.plans.cleaning import PER_BATCH, filter_accepted_rows
from orderloom.scratch import materialize
from orderloom.sources.bronze import GLOBAL_LOAD, INCREMENTAL_KINDS, Bronze
from orderloom.sources.lake import Lake
from orderloom.sources.warehouse import LOAD_ID, Warehouse


def replay_items(bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Rebuild the item fact from the latest full delivery and every batch in Bronze.

    Each load is cleaned independently, and batch ids get their run prefix; a batch with an id that
    cannot be prefixed is skipped. Returns the items with their order date and ``load_name``, which
    for a batch is its run prefix.
    """
    if not files.exists(bronze.spark, bronze.path):
        raise LoadError(f"there is no Bronze store at {bronze.path}")
    passthrough_columns = (feed.RUN_TS, feed.ORDER_DATE)
    batches = bronze.read(INCREMENTAL_KINDS)
    full_load_items, batch_items = map_concurrently(
        bronze.spark,
        lambda rows: materialize(silver.items(rows, passthrough_columns)),
        [
            filter_accepted_rows(bronze.read_full_delivery()),
            filter_accepted_rows(batches, PER_BATCH),
        ],
    )
    prefixed_items = silver.with_prefixed_ids(
        silver.filter_prefixable_batches(batch_items)
    ).withColumn("load_name", run_prefix(col(feed.RUN_TS)))
    warehouse.replace(model.ITEMS.name, full_load_items.select(*model.ITEMS.columns))
    warehouse.append(
        model.ITEMS.name,
        prefixed_items.select(*model.ITEMS.columns, col("load_name").alias(LOAD_ID)),
    )
    return full_load_items.withColumn("load_name", lit(GLOBAL_LOAD)).unionByName(
        prefixed_items
    )


def fact_load_id() -> Column:
    """Return the prefix of the run that appended a fact row, or ``global_load`` if unprefixed."""
    order_id = col(model.ORDERS.key)
    return when(order_id >= MIN_PREFIXED_ID, extract_prefix(order_id)).otherwise(
        GLOBAL_LOAD
    )


def roll_back_partial_runs(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Delete the orders of incremental runs that wrote no items, so that they can be reloaded.

    The full order rows are first copied to the ``torn_runs`` quarantine, which is returned.
    """
    orders, items = (
        warehouse.read(fact.name).withColumn(LOAD_ID, fact_load_id())
        for fact in model.FACTS
    )
    appended_runs = (
        orders.select(LOAD_ID).filter(col(LOAD_ID) != GLOBAL_LOAD).distinct()
    )
    partial_runs = materialize(
        appended_runs.join(items.select(LOAD_ID).distinct(), LOAD_ID, "left_anti")
    )
    orders_to_delete = materialize(orders.join(partial_runs, LOAD_ID, "left_semi"))
    quarantine = lake.quarantine_runs(
        "torn_runs", orders_to_delete.drop(LOAD_ID), fact_load_id()
    )
    warehouse.withdraw(model.ORDERS.name, orders_to_delete)
    return quarantine


def repair_constraints(
    tables: Mapping[str, DataFrame], lake: Lake, target: Warehouse
) -> DataFrame:
    """Write the 16 tables to ``target``, dropping rows that violate a primary or foreign key.

    Deduplication keeps the smallest row per key, comparing column by column with nulls last.
    Foreign keys are acyclic, so validating parents before children cascades orphan removal in one
    pass. Removed rows go to the ``repairs`` quarantine. Returns row counts per table.
    """
    _, invalid_keys_by_table = find_invalid_keys(tables, model.SNOWFLAKE.values())
    flagged_tables: dict[str, DataFrame] = {}
    valid_tables: dict[str, DataFrame] = {}

    def validate_table(name: str) -> None:
        table = model.SNOWFLAKE[name]
        pk_flagged = _flag_primary_key_violations(
            tables[name], table, invalid_keys_by_table.get(table)
        )
        flagged_tables[name] = materialize(
            _flag_foreign_key_violations(pk_flagged, table, valid_tables)
        )
        valid_tables[name] = (
            flagged_tables[name].filter(col("fault").isNull()).select(*table.columns)
        )

    for dependency_level in model.group_by_dependency_level(model.SNOWFLAKE):
        map_concurrently(lake.spark, validate_table, dependency_level)

    outcomes = union_all(
        _get_repair_outcomes(flagged_tables[name], table)
        for name, table in model.SNOWFLAKE.items()
    )
    run_concurrently(
        lake.spark,
        lambda: lake.quarantine("repairs", outcomes.filter(col("reason").isNotNull())),
        lambda: target.replace_all(valid_tables),
    )
    _verify_constraints(target)
    return _count_repair_outcomes(outcomes)


def _flag_primary_key_violations(
    rows: DataFrame, table: Table, invalid_keys: DataFrame | None
) -> DataFrame:
    """Return distinct rows with their count in ``copies`` and any primary key violation in ``fault``.

    Only rows with an invalid key are grouped and ranked.
    """
    unflagged = rows.selectExpr(*table.columns, "1L AS copies", "string(NULL) AS fault")
    if invalid_keys is None:
        return unflagged
    nulls_last_sort_key = expr(
        f"struct({', '.join(f'{name} IS NULL, {name}' for name in table.columns[1:])})"
    )
    versions = (
        rows.join(invalid_keys, has_invalid_key(table), "left_semi")
        .groupBy(*table.columns)
        .agg(count("*").alias("copies"))
        .withColumn("_row", nulls_last_sort_key)
    )
    is_duplicate = col("_row") > col("_best")
    violation = when(col(table.key).isNull(), "null_key").when(
        is_duplicate, "duplicate_key"
    )
    versions_with_min = with_group_minimum(versions, [table.key], "_row", "_best")
    return unflagged.join(invalid_keys, has_invalid_key(table), "left_anti").union(
        versions_with_min.select(*table.columns, "copies", violation)
    )


def _flag_foreign_key_violations(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Set ``fault``, where still null, to the name of the first foreign key the row violates."""
    joined, violations = rows, [col("fault")]
    for fk in table.foreign_keys:
        parent_keys = (
            parents[fk.parent].select(model.SNOWFLAKE[fk.parent].key).toDF(fk.name)
        )
        joined = joined.join(parent_keys, expr(f"{fk.column} = {fk.name}"), "left")
        violations.append(
            when(expr(f"{fk.column} IS NOT NULL AND {fk.name} IS NULL"), fk.name)
        )
    return joined.select(*table.columns, "copies", coalesce(*violations).alias("fault"))


def _get_repair_outcomes(flagged_rows: DataFrame, table: Table) -> DataFrame:
    """Assign removal reasons: ``fault`` for a row's first copy, a key violation for extra copies."""
    extra_copies_sql = "if(fault <=> 'null_key', fault, 'duplicate_key'), copies - 1"
    return flagged_rows.selectExpr(
        f"'{table.name}' AS table_name",
        f"to_json(struct({', '.join(table.columns)})) AS row",
        f"stack(2, fault, 1L, {extra_copies_sql}) AS (reason, copies)",
    ).filter("copies > 0")


def _verify_constraints(warehouse: Warehouse) -> None:
    tables = warehouse.read_all()
    violations = map_concurrently(
        warehouse.spark,
        lambda check: check(tables, model.SNOWFLAKE.values()).first(),
        [primary_key_violations, foreign_key_violations],
    )
    if any(violations):
        raise LoadError(
            f"the repaired warehouse still breaks a constraint: {violations}"
        )


def _count_repair_outcomes(outcomes: DataFrame) -> DataFrame:
    table_names = frame_from_values(
        outcomes.sparkSession, "table_name", model.SNOWFLAKE
    )
    reason, copies = col("reason"), col("copies")
    is_pk_violation = reason.isin("null_key", "duplicate_key")
    return (
        union_all([outcomes, table_names])
        .groupBy("table_name")
        .agg(
            sum_or_zero(copies).alias("rows_before"),
            sum_or_zero(when(is_pk_violation, copies)).alias("removed_for_key"),
            sum_or_zero(when(~is_pk_violation, copies)).alias("removed_as_orphan"),
            sum_or_zero(when(reason.isNull(), copies)).alias("rows_after"),
        )
    )
