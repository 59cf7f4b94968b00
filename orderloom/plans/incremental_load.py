"""The INCREMENTAL load: append batches to both fact tables with run-prefixed ids.

Batches are independent, since dimensions are not modified and prefixes prevent id collisions
between them. Any number of batches can therefore be validated and appended in one pass, with the
same result as loading them sequentially, oldest first. Each batch passes or fails as a whole.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    format_string,
    lit,
    sort_array,
    when,
)

from orderloom import model
from orderloom.concurrency import run_concurrently
from orderloom.errors import LoadError
from orderloom.feed import RUN_TS
from orderloom.functions.ids import has_prefix_between, run_prefix
from orderloom.functions.numbers import sum_or_zero
from orderloom.operators.columns import union_all
from orderloom.operators.conformance import conform
from orderloom.operators.ordered import position, scan_in_order
from orderloom.plans import silver, stored_keys
from orderloom.plans.cleaning import PER_BATCH
from orderloom.scratch import materialize, materialize_with_metrics
from orderloom.sources.lake import Lake
from orderloom.sources.run_log import INCREMENTAL, log_runs
from orderloom.sources.warehouse import LOAD_ID, Warehouse


class BatchesRejectedError(LoadError):
    """Some batches were rejected. The rest were loaded, and every batch has a run log entry."""


@dataclass(frozen=True)
class _BatchValidationResult:
    """The accepted rows, per-batch outcomes, and stored surrogate key maps for the order fact."""

    rows: DataFrame
    outcomes: DataFrame
    key_maps: list[DataFrame]


def load_batches(
    batches: DataFrame, lake: Lake, warehouse: Warehouse, run_id: str
) -> None:
    """Land every batch in Bronze, append those that pass validation, and log one row per batch."""
    _, validation = run_concurrently(
        lake.spark,
        lambda: lake.bronze.land_batches(batches, unique_names=True),
        lambda: _validate_batches(batches, warehouse, check_keys=True),
    )
    _append_valid_batches(validation, warehouse)
    log_runs(warehouse, run_id, INCREMENTAL, validation.outcomes)
    if (
        rejected := validation.outcomes.select(RUN_TS, "problem")
        .dropna()
        .orderBy(RUN_TS)
        .first()
    ):
        raise BatchesRejectedError(
            f"the batch of {rejected[RUN_TS]}: {rejected.problem}"
        )


def append_batches(
    batches: DataFrame, warehouse: Warehouse, check_keys: bool = True
) -> DataFrame:
    """Append the orders and then the items of every valid batch.

    A batch is rejected if an id cannot be prefixed or if it is already loaded. With ``check_keys``
    it is also rejected if it contains an unknown dimension member or an id that is already stored.
    A batch whose orders are stored but whose items are not was interrupted; a rerun completes it.

    Returns one row per batch: ``run_ts``, its rank ``nth``, the number of ``orders`` and ``items``
    appended, and the rejection reason in ``problem``, if any.
    """
    validation = _validate_batches(batches, warehouse, check_keys)
    _append_valid_batches(validation, warehouse)
    return validation.outcomes


def append_items(batches: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append only items, without key checks. Returns the report of batches skipped as unprefixable."""
    rows = silver.materialize_accepted_batch_rows(batches)
    skipped = lake.report("skipped_batches", silver.find_unprefixable_batches(rows))
    items = silver.items(rows.join(skipped, RUN_TS, "left_anti"), PER_BATCH)
    _append_fact(warehouse, model.ITEMS, silver.with_prefixed_ids(items))
    return skipped


def _validate_batches(
    batches: DataFrame, warehouse: Warehouse, check_keys: bool
) -> _BatchValidationResult:
    """Validate batches without writing to the warehouse or aggregating previously loaded rows."""
    rows, (runs, prefix_range), tables, city_key_map = run_concurrently(
        warehouse.spark,
        lambda: silver.materialize_accepted_batch_rows(batches),
        lambda: materialize_with_metrics(
            _with_load_id(batches.select(RUN_TS).distinct()),
            lowest=F.min(LOAD_ID),
            highest=F.max(LOAD_ID),
        ),
        lambda: warehouse.read_all(
            stored_keys.REFERENCED_TABLES
            if check_keys
            else stored_keys.ORDER_KEY_TABLES
        ),
        lambda: stored_keys.build_city_path_key_map(warehouse),
    )
    loaded_runs = runs.join(warehouse.load_ids(model.ITEMS.name), LOAD_ID, "left_semi")
    unprefixable_message = format_string(
        "%d rows have an id that cannot be prefixed", "row_count"
    )
    errors = [
        _select_batch_errors(loaded_runs, lit("the batch is already loaded")),
        _select_batch_errors(
            silver.find_unprefixable_batches(rows), unprefixable_message
        ),
    ]
    if check_keys and prefix_range.lowest:
        errors.append(
            _summarize_unknown_member_errors(
                stored_keys.find_unknown_members(rows, tables, city_key_map)
            )
        )
        stored_facts = [fact for fact in model.FACTS if warehouse.exists(fact.name)]
        errors += [
            _find_id_collisions(rows, warehouse, fact, *prefix_range)
            for fact in stored_facts
        ]
    outcomes, key_maps = run_concurrently(
        warehouse.spark,
        lambda: _compute_batch_outcomes(runs, rows, errors),
        lambda: stored_keys.build_order_key_maps(tables, city_key_map),
    )
    return _BatchValidationResult(rows, outcomes, key_maps)


def _append_valid_batches(
    validation: _BatchValidationResult, warehouse: Warehouse
) -> None:
    runs_to_append = validation.outcomes.filter(col("items") > 0).select(RUN_TS)
    if runs_to_append.isEmpty():
        return
    facts = silver.build_batch_facts(
        validation.rows.join(runs_to_append, RUN_TS, "left_semi"), validation.key_maps
    )
    for fact in model.FACTS:
        _append_fact(warehouse, fact, facts[fact.name])


def _with_load_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LOAD_ID, run_prefix(col(RUN_TS)))


def _append_fact(warehouse: Warehouse, fact: model.Table, rows: DataFrame) -> None:
    warehouse.append(fact.name, _with_load_id(conform(rows, fact.fields)).drop(RUN_TS))


def _select_batch_errors(batches: DataFrame, message: Column) -> DataFrame:
    return batches.select(RUN_TS, message.alias("problem"))


def _summarize_unknown_member_errors(unknown_members: DataFrame) -> DataFrame:
    counts_by_dimension = unknown_members.groupBy(RUN_TS, "dim_name").agg(
        count("*").alias("members"), F.min("member").alias("example")
    )
    message = format_string(
        "%s lacks %d members, such as '%s'", "dim_name", "members", "example"
    )
    return _select_batch_errors(counts_by_dimension, message)


def _find_id_collisions(
    rows: DataFrame,
    warehouse: Warehouse,
    fact: model.Table,
    min_prefix: str,
    max_prefix: str,
) -> DataFrame:
    """Return an error for each batch not yet appended to ``fact`` that has an id already in it."""
    ids = silver.with_prefixed_ids(rows.select(RUN_TS, fact.key).distinct())
    pending_ids = _with_load_id(ids).join(
        warehouse.load_ids(fact.name), LOAD_ID, "left_anti"
    )
    in_prefix_range = has_prefix_between(col(fact.key), min_prefix, max_prefix)
    stored_ids = (
        warehouse.read_outside_batches(fact.name)
        .select(fact.key)
        .filter(in_prefix_range)
    )
    collisions = (
        pending_ids.join(stored_ids, fact.key)
        .groupBy(RUN_TS)
        .agg(F.min(fact.key).alias("example"))
    )
    return _select_batch_errors(
        collisions, format_string(f"{fact.name} already holds id %d", "example")
    )


def _compute_batch_outcomes(
    runs: DataFrame, rows: DataFrame, errors: list[DataFrame]
) -> DataFrame:
    batch_counts = rows.groupBy(RUN_TS).agg(
        count_distinct("order_id").alias("orders"), count("*").alias("items")
    )
    # A batch has at most one error per check and table, so the collected lists stay small.
    error_summary = array_join(sort_array(collect_list("problem")), "; ")
    is_valid = count("problem") == 0
    outcomes = (
        union_all([runs, batch_counts, *errors])
        .groupBy(RUN_TS)
        .agg(
            *(
                when(is_valid, sum_or_zero(name)).otherwise(0).alias(name)
                for name in ("orders", "items")
            ),
            when(~is_valid, error_summary).alias("problem"),
        )
    )
    return materialize(scan_in_order(outcomes, [], [RUN_TS], nth=position()))
