"""Primary and foreign key checks, each run across all tables at once."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    get,
    lit,
    struct,
    when,
)

from orderloom.model import ForeignKey, Table
from orderloom.operators.columns import unpivot_variants, union_all
from orderloom.scratch import materialize_with_metrics

_PRIMARY_KEY_ROLE = 0


def union_primary_keys(
    tables: Mapping[str, DataFrame], declared: Iterable[Table]
) -> DataFrame:
    """Union the primary keys of all declared tables as (``table_name``, ``key_value``) rows."""
    return union_all(
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"cast({table.key} AS bigint) AS key_value"
        )
        for table in declared
    )


def _number_foreign_keys(child_tables: Iterable[Table]) -> dict[ForeignKey, int]:
    """Number the foreign keys that reference each parent table, starting at 1."""
    counters = defaultdict(lambda: count(1))
    return {
        fk: next(counters[fk.parent])
        for table in child_tables
        for fk in table.foreign_keys
    }


def find_key_violations(
    tables: Mapping[str, DataFrame],
    pk_tables: Iterable[Table],
    child_tables: Iterable[Table] = (),
) -> DataFrame:
    """Find keys of ``pk_tables`` that are null, duplicated, or missing but referenced by ``child_tables``.

    ``row_count`` is the number of rows in ``table_name`` with the key ``key_value``, and
    ``references_N`` is the number of rows referencing it through the Nth foreign key to that table.
    Primary and foreign keys are counted in a single aggregation instead of being joined, so each
    column is read once and partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    pk_tables, child_tables = list(pk_tables), [
        table for table in child_tables if table.foreign_keys
    ]
    fk_roles = _number_foreign_keys(child_tables)
    parent_names = {fk.parent for fk in fk_roles}
    # There is one group per key, so group by the table's index in this list rather than its name to save space.
    table_names = sorted(parent_names | {table.name for table in pk_tables})
    # Unreferenced tables are the largest, so scan their primary and foreign keys separately to keep any task from holding both.
    separate_scan_tables = [
        table
        for table in pk_tables
        if table not in child_tables or table.name not in parent_names
    ]

    def build_key_columns(table_name: str, column: str, role: int) -> dict[str, Column]:
        return {
            "table_no": lit(table_names.index(table_name)),
            "key_value": expr(f"bigint({column})"),
            "role": lit(role),
        }

    key_dfs = [
        union_primary_keys(tables, [table]).withColumns(
            build_key_columns(table.name, "key_value", _PRIMARY_KEY_ROLE)
        )
        for table in separate_scan_tables
    ]
    for table in child_tables:
        variants = {
            fk.name: build_key_columns(fk.parent, fk.column, fk_roles[fk])
            for fk in table.foreign_keys
        }
        if table in pk_tables and table not in separate_scan_tables:
            variants[table.name] = build_key_columns(
                table.name, table.key, _PRIMARY_KEY_ROLE
            )
        key_dfs.append(unpivot_variants(tables[table.name], [], "variant", variants))

    count_columns = {_PRIMARY_KEY_ROLE: "row_count"} | {
        role: f"references_{role}" for role in fk_roles.values()
    }
    expected_row_count = when(col("key_value").isNull(), 0).otherwise(1)
    return (
        union_all(key_dfs)
        .groupBy("table_no", "key_value")
        .agg(
            *(
                count_if(col("role") == role).alias(name)
                for role, name in count_columns.items()
            )
        )
        .filter(col("row_count") != expected_row_count)
        .select(
            get(lit(table_names), "table_no").alias("table_name"),
            "key_value",
            *count_columns.values(),
        )
    )


def find_invalid_keys(
    tables: Mapping[str, DataFrame],
    declared: Iterable[Table],
    faults: DataFrame | None = None,
) -> tuple[DataFrame, dict[Table, DataFrame]]:
    """Return null and duplicate primary keys with their ``row_count``, both combined and per affected table.

    Only key columns are read and shuffled. Pass the result of :func:`find_key_violations` as
    ``faults`` to skip that work.
    """
    declared = list(declared)
    if faults is None:
        faults = find_key_violations(tables, declared)
    violation_type = when(col("key_value").isNull(), "null_key").otherwise("duplicate")
    invalid_keys_df, metrics = materialize_with_metrics(
        faults.filter("row_count > 0").select(
            "table_name", "key_value", violation_type.alias("problem"), "row_count"
        ),
        tables=collect_set("table_name"),
    )
    affected_tables = (table for table in declared if table.name in metrics["tables"])
    return invalid_keys_df, {
        table: invalid_keys_df.filter(col("table_name") == table.name)
        for table in affected_tables
    }


def has_invalid_key(table: Table) -> Column:
    """Build the null-safe join condition between a table and its :func:`find_invalid_keys` result."""
    return col(table.key).eqNullSafe(col("key_value"))


def primary_key_violations(
    tables: Mapping[str, DataFrame],
    declared: Iterable[Table],
    faults: DataFrame | None = None,
) -> DataFrame:
    """Return one row for each null or duplicate primary key value in each table.

    ``row_count`` counts the rows with that key and ``distinct_rows`` counts the distinct ones,
    which distinguishes a retried write from a real conflict. Only those rows are compared on all columns.
    """
    invalid_keys_df, invalid_keys_by_table = find_invalid_keys(tables, declared, faults)
    if not invalid_keys_by_table:
        return invalid_keys_df.withColumn("distinct_rows", col("row_count"))
    invalid_rows_df = union_all(
        tables[table.name]
        .join(keys_df, has_invalid_key(table))
        .select(*invalid_keys_df.columns, struct(*table.columns).alias(table.name))
        for table, keys_df in invalid_keys_by_table.items()
    )
    distinct_rows_by_key = invalid_rows_df.distinct().groupBy(*invalid_keys_df.columns)
    return distinct_rows_by_key.agg(F.count("*").alias("distinct_rows"))


def foreign_key_violations(
    tables: Mapping[str, DataFrame],
    declared: Iterable[Table],
    faults: DataFrame | None = None,
) -> DataFrame:
    """Return one row per constraint and non-null orphaned key, with the number of rows referencing it.

    Each table is scanned once. Pass the result of :func:`find_key_violations` as ``faults`` to skip
    the scans.
    """
    declared = list(declared)
    fk_roles = _number_foreign_keys(declared)
    if faults is None:
        parent_names = {fk.parent for fk in fk_roles}
        faults = find_key_violations(
            tables,
            [table for table in declared if table.name in parent_names],
            declared,
        )
    orphan_variants = {
        fk.name: {
            "missing_key": col("key_value"),
            "row_count": when(
                col("table_name") == fk.parent, col(f"references_{role}")
            ).otherwise(0),
        }
        for fk, role in fk_roles.items()
    }
    return unpivot_variants(
        faults.filter("row_count = 0"), [], "constraint_name", orphan_variants
    ).filter("row_count > 0")
