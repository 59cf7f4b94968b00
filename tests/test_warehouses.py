import uuid
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from orderloom import model
from orderloom.errors import LoadError
from orderloom.sources.database import configured_database
from orderloom.sources.run_log import GLOBAL, log_run
from orderloom.sources.warehouse import CatalogWarehouse
from tests.builders import RUN_TIMESTAMP, make_df, values

MAX_LENGTH_ID = 2506150372399999999


@pytest.fixture
def database(spark):
    with configured_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture
def catalog(spark):
    database_name = f"silver_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database_name}")
    return CatalogWarehouse(spark, database_name)


@pytest.fixture(params=["warehouse", "catalog", "database"])
def any_warehouse(request):
    return request.getfixturevalue(request.param)


def orders(spark, *order_ids, load=None):
    data = [
        {"order_id": n, "order_date_dateorders": datetime(2025, 3, 9, 2, 30)}
        for n in order_ids
    ]
    df = make_df(spark, model.ORDERS.schema, data)
    return df.withColumn("load_id", lit(load)) if load else df


def test_append_is_idempotent_and_replace_clears_load_history(spark, any_warehouse):
    assert not any_warehouse.exists("fact_order")
    any_warehouse.append("fact_order", orders(spark, 9, load="007"))
    assert values(any_warehouse.loads("fact_order")) == [("007", 1)]

    any_warehouse.replace("fact_order", orders(spark, 1, 1))
    for load_id, order_ids in (
        ("007", [2, MAX_LENGTH_ID]),
        ("008", [-3]),
        ("007", [2, MAX_LENGTH_ID]),
    ):
        any_warehouse.append("fact_order", orders(spark, *order_ids, load=load_id))
    stored_df = any_warehouse.read("fact_order")
    assert stored_df.dtypes == orders(spark).dtypes
    assert values(stored_df) == values(orders(spark, -3, 1, 1, 2, MAX_LENGTH_ID))
    assert values(any_warehouse.loads("fact_order")) == [("007", 2), ("008", 1)]

    any_warehouse.replace("fact_order", orders(spark))
    assert (
        values(any_warehouse.read("fact_order"))
        == values(any_warehouse.loads("fact_order"))
        == []
    )


def test_upsert_replaces_all_duplicates_and_withdrawn_load_can_be_reappended(
    spark, any_warehouse
):
    any_warehouse.replace("fact_order", orders(spark, 1, 1, 2))
    any_warehouse.append(
        "fact_order", orders(spark, 3, load="a").union(orders(spark, 4, load="b"))
    )
    assert values(any_warehouse.load_ids("fact_order")) == ["a", "b"]

    any_warehouse.upsert(
        "fact_order", orders(spark, 1, 3, 5).withColumn("customer_id", lit(9))
    )
    any_warehouse.withdraw("fact_order", orders(spark, 4, load="b"))
    expected_rows = [(1, 9), (2, None), (3, 9), (5, 9)]
    assert (
        values(any_warehouse.read("fact_order"), "order_id", "customer_id")
        == expected_rows
    )
    any_warehouse.append("fact_order", orders(spark, 6, load="b"))
    assert values(any_warehouse.read("fact_order"), "order_id") == [1, 2, 3, 5, 6]


def test_strings_nulls_and_undeclared_tables_round_trip(spark, any_warehouse):
    rows = [(1, None), (2, ""), (3, " Décor "), (4, "😀" * 50)]
    notes_df = make_df(spark, "id int, note string", rows)
    any_warehouse.replace_all(
        {"dim_type": notes_df.toDF("type_id", "type_name"), "notes": notes_df}
    )
    assert (
        values(any_warehouse.read("dim_type"))
        == values(any_warehouse.read("notes"))
        == rows
    )


def test_log_run_assigns_increasing_ids_and_is_idempotent(any_warehouse):
    log_run(any_warehouse, "first", GLOBAL, RUN_TIMESTAMP, orders=5)
    for _ in range(2):
        log_run(
            any_warehouse,
            "second",
            "a mode that is far too long",
            RUN_TIMESTAMP,
            error=KeyError(),
        )
    first_entry, second_entry = values(any_warehouse.read("audit_logs"))
    assert first_entry == (1, RUN_TIMESTAMP, "GLOBAL", "SUCCESS", 5, None)
    assert second_entry[0] > 1 and second_entry[2:] == (
        "a mode that is far t",
        "FAILED",
        0,
        "KeyError()",
    )


def test_append_to_plain_parquet_table_raises(spark, warehouse):
    orders(spark, 1).write.parquet(f"{warehouse.root}/fact_order")
    with pytest.raises(LoadError, match="can only be replaced"):
        warehouse.append("fact_order", orders(spark, 2, load="a"))


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def write_with_simulated_retry(writer, *args):
        for _ in range(next(write_counts)):
            original_jdbc(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    database.replace("fact_order", orders(spark, 1, 2))
    assert values(database.read("fact_order"), "order_id") == [1, 2]


def test_failed_replace_preserves_existing_table(spark, database):
    database.replace(
        "dim_type", make_df(spark, model.PAYMENT_TYPE.schema, [(1, "Cash")])
    )
    with pytest.raises(Exception, match="too_long"):
        database.replace(
            "dim_type", make_df(spark, model.PAYMENT_TYPE.schema, [(1, "x" * 51)])
        )
    assert values(database.read("dim_type")) == [(1, "Cash")]
