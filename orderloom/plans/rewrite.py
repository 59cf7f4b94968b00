"""Overwrite small tables with a transformed version of their own rows, with crash recovery.

The new rows are staged in the lake report ``merge_<name>`` before being written to the warehouse.
If a job fails in between, the tables are restored from that report. ``name`` is a table name, or
a key of ``MEMBER_GROUPS`` for the unioned members of several dimensions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom import model
from orderloom.operators.members import split_members, union_members
from orderloom.plans.journal import Journal
from orderloom.sources.bronze import new_run_id
from orderloom.sources.lake import Lake
from orderloom.sources.warehouse import Warehouse

MEMBER_GROUPS = {"lookups": model.LOOKUPS, "geography": model.GEOGRAPHY_LEVELS}


def rewrite(
    name: str,
    lake: Lake,
    warehouse: Warehouse,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the stored rows with the output of ``transform`` and return it, extra columns included."""
    _recover_rewrite(name, lake, warehouse)
    staged = lake.report(
        _merge_job_name(name), transform(_read_stored_rows(name, warehouse))
    )
    journal = Journal(lake, _merge_job_name(name), new_run_id())
    journal.approve()
    _publish(name, staged, warehouse)
    journal.finish()
    return staged


def recover_interrupted_rewrites(lake: Lake, warehouse: Warehouse) -> None:
    """Restore all tables whose rewrite was interrupted. Jobs call this before using those tables."""
    for name in (*MEMBER_GROUPS, model.DEPARTMENT.name, model.CATEGORY.name):
        _recover_rewrite(name, lake, warehouse)


def _merge_job_name(name: str) -> str:
    return f"merge_{name}"


def _recover_rewrite(name: str, lake: Lake, warehouse: Warehouse) -> None:
    if journal := Journal.interrupted(lake, _merge_job_name(name)):
        _publish(name, lake.read_report(_merge_job_name(name)), warehouse)
        journal.finish()


def _read_stored_rows(name: str, warehouse: Warehouse) -> DataFrame:
    if group := MEMBER_GROUPS.get(name):
        return union_members(warehouse.read_all(table.name for table in group), group)
    return warehouse.read(name)


def _publish(name: str, rows: DataFrame, warehouse: Warehouse) -> None:
    if group := MEMBER_GROUPS.get(name):
        warehouse.replace_all(split_members(rows, group))
    else:
        warehouse.replace(name, rows.select(*model.SNOWFLAKE[name].columns))
