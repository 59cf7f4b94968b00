"""Tests for customer data erasure, partial run rollback and sales summary refresh."""

from datetime import date, datetime
from pathlib import Path

from orderloom.feed import ORDER_DATE
from orderloom.plans import sales_summary
from orderloom.plans.erasure import erase_inactive_customers
from orderloom.plans.incremental_load import append_items
from orderloom.plans.recovery import roll_back_partial_runs
from tests.builders import (
    LATER_RUN_TIMESTAMP,
    RUN_TIMESTAMP,
    make_batch_df,
    make_feed_df,
    make_stored_tables,
    values,
)


def populate_warehouse(warehouse, **rows_by_table):
    tables = make_stored_tables(warehouse.spark, **rows_by_table)
    warehouse.replace_all({name: tables[name] for name in rows_by_table})


def parquet_files(root):
    return set(Path(root).rglob("*.parquet"))


def test_erasure_rewrites_only_loads_with_inactive_customers(
    spark, lake, warehouse, tmp_path
):
    old_order = {ORDER_DATE: "2023-05-01"}
    export_df = make_feed_df(
        spark,
        old_order,
        old_order | {"customer_id": 51},
        old_order | {"customer_id": None},
        {"customer_id": 52},
    )
    lake.bronze.land_full(
        export_df.withColumnRenamed("customer_email", "Customer Email"), RUN_TIMESTAMP
    )
    lake.bronze.land_batches(
        make_batch_df(spark, {ORDER_DATE: None}, {ORDER_DATE: None, "customer_id": 53})
    )
    populate_warehouse(
        warehouse,
        dim_customer=[(50, "Ida"), (51, "Odo")],
        fact_order=[(1, 51, None, datetime(2024, 7, 1))],
    )
    unaffected_files = parquet_files(f"{lake.bronze.path}/year=2025/month=03")

    assert values(
        erase_inactive_customers(lake.bronze, warehouse, date(2024, 7, 1))
    ) == [50]
    assert (
        values(
            lake.bronze.read().filter("customer_email IS NULL"), "customer_id", "sales"
        )
        == [(50, 100.0)] * 2
    )
    assert lake.bronze.read().count() == 6
    assert values(warehouse.read("dim_customer"), "customer_id", "customer_fname") == [
        (50, None),
        (51, "Odo"),
    ]
    assert (
        "Customer Email" in spark.read.parquet(f"{lake.bronze.path}/year=2023").columns
    )

    files_after_erasure = parquet_files(tmp_path)
    erase_inactive_customers(lake.bronze, warehouse, date(2024, 7, 1))
    assert unaffected_files < files_after_erasure == parquet_files(tmp_path)


def test_rollback_keeps_runs_with_any_item_and_is_idempotent(lake, warehouse):
    partial_run_order = 250601000011
    complete_run_order = 250602000011
    populate_warehouse(
        warehouse,
        fact_order=[
            (7,),
            (partial_run_order,),
            (partial_run_order,),
            (complete_run_order,),
        ],
        fact_item_order=[(1, complete_run_order + 1)],
    )
    for _ in range(2):
        assert (
            values(roll_back_partial_runs(lake, warehouse), "run", "order_id")
            == [("25060100001", partial_run_order)] * 2
        )
        assert values(warehouse.read("fact_order"), "order_id") == [
            7,
            complete_run_order,
        ]


def test_summary_refresh_clears_old_month_when_order_date_changes(spark, warehouse):
    populate_warehouse(
        warehouse,
        fact_order=[
            (1, 50, None, datetime(2025, 1, 9)),
            (2, 50, None, datetime(2025, 2, 9)),
        ],
        fact_item_order=[(7, 1, 200, 1), (7, 1, 200, 1), (8, 2, None, 2)],
    )
    sales_summary.write_sales_summary(warehouse)
    february_files = parquet_files(f"{warehouse.root}/sales_summary/load_id=2025-02")
    for _ in range(2):
        assert sales_summary.refresh_sales_summary(
            make_batch_df(spark, {}), warehouse
        ) == ["2025-01", "2025-03"]
        assert values(warehouse.read("sales_summary")) == [
            (date(2025, 2, 1), None, 1, 1, 2, 0.0, 0.0),
            (date(2025, 3, 1), 200, 2, 1, 5, 100.0, 10.0),
        ]
    assert february_files < parquet_files(warehouse.root)


def test_item_in_two_batches_is_appended_with_distinct_ids(spark, lake, warehouse):
    populate_warehouse(warehouse, fact_item_order=[(7, 1), (7, 1)])
    existing_files = parquet_files(warehouse.root)
    invalid_run = {"run_ts": datetime(2025, 6, 17)}
    batches_df = make_batch_df(
        spark,
        {},
        {"run_ts": LATER_RUN_TIMESTAMP, "order_item_id": 101},
        invalid_run,
        invalid_run | {"order_id": -1},
    )
    assert values(append_items(batches_df, lake, warehouse)) == [
        (invalid_run["run_ts"], 1)
    ]
    assert values(warehouse.read("fact_item_order"), "order_item_id") == [
        7,
        7,
        25061503723101,
        25061607200101,
    ]
    assert existing_files < parquet_files(warehouse.root)
