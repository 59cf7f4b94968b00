import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, lit

from orderloom import cli, model
from orderloom.analytics.views import denormalize_items
from orderloom.errors import ColumnLimitError, LoadError
from orderloom.plans import merges
from orderloom.plans.incremental_load import BatchesRejectedError, append_batches
from orderloom.plans.recovery import repair_constraints, replay_items
from orderloom.plans.run import run_load
from orderloom.sources.delivery import Delivery
from orderloom.sources.lake import Lake
from orderloom.sources.warehouse import ParquetWarehouse
from tests.builders import (
    LATER_RUN_TIMESTAMP,
    RUN_TIMESTAMP,
    make_batch_df,
    make_feed_df,
    make_stored_tables,
    values,
)

ITEMS = model.ITEMS.name
EXISTING_ORDER_ID = 250620037239
HISTORY = (
    {},
    {"order_id": EXISTING_ORDER_ID, "type": "cash", "department_name": "Garden"},
)


def make_parquet_delivery(df, directory):
    df.write.parquet(str(directory), "overwrite")
    return Delivery(str(directory), "parquet")


def table_files(warehouse, pattern="[df]*"):
    return set(Path(warehouse.root).glob(f"{pattern}/**/*.parquet"))


def read_audit_log(warehouse, *columns):
    return [row[1:] for row in values(warehouse.read("audit_logs"), "log_id", *columns)]


class FailingWriteWarehouse(ParquetWarehouse):
    """A warehouse that raises OSError when the given table is replaced or appended to."""

    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.root)
        self.table = table

    def replace(self, name, df):
        self.refuse(name)
        super().replace(name, df)

    def append(self, name, df):
        self.refuse(name)
        super().append(name, df)

    def refuse(self, name):
        if name == self.table:
            raise OSError("disk full")


class FailingRewriteWarehouse(ParquetWarehouse):
    """A warehouse that fails partway through overwriting load partitions."""

    def _overwrite_loads(self, name, df):
        super()._overwrite_loads(
            name,
            df.filter(assert_true(col("order_item_id") != 7, "disk full").isNull()),
        )


def make_csv_delivery(df, directory, **options):
    df.drop("row_no").coalesce(1).write.csv(
        str(directory), header=True, ignoreTrailingWhiteSpace=False
    )
    return Delivery(str(directory), **options)


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first_load")
    delivery = make_parquet_delivery(make_feed_df(spark, *HISTORY), base_dir / "in")
    lake = Lake(spark, f"{base_dir}/lake")
    warehouse = ParquetWarehouse(spark, f"{base_dir}/warehouse")
    run_load(delivery, lake, warehouse, "GLOBAL", RUN_TIMESTAMP)
    return base_dir


@pytest.fixture
def loaded(first_load, warehouse):
    """Return a per-test copy of the warehouse after the initial full load."""
    shutil.copytree(first_load / "warehouse", warehouse.root)
    return warehouse


def test_full_load_writes_declared_schemas_key_report_and_audit_log(
    spark, first_load, loaded
):
    for name, df in loaded.read_all().items():
        assert df.dtypes == [
            (field.name, field.type) for field in model.SNOWFLAKE[name].fields
        ]
    assert values(loaded.read("audit_logs")) == [
        (1, RUN_TIMESTAMP, "GLOBAL", "SUCCESS", 2, None)
    ]
    report_df = spark.read.parquet(f"{first_load}/lake/reports/*/primary_keys")
    assert values(report_df) == [("dim_department", 2, "duplicate", 2, 2)]


def test_replay_after_rejected_load_restores_last_valid_items(
    spark, first_load, lake, loaded, tmp_path
):
    shutil.copytree(first_load / "lake", lake.root)
    delivery = make_parquet_delivery(
        make_feed_df(spark, {"type": "x" * 51, "order_item_id": 7}), tmp_path / "in"
    )
    with pytest.raises(ColumnLimitError):
        run_load(delivery, lake, loaded, "GLOBAL", LATER_RUN_TIMESTAMP)
    replay_items(lake.bronze, loaded)
    assert values(loaded.read(ITEMS), "order_item_id") == [101, 102]
    [rejected_dir] = Path(lake.quarantine_path("refused_deliveries")).iterdir()
    assert values(lake.refused_delivery(rejected_dir.name).read(), "order_item_id") == [
        7
    ]


def test_load_of_only_malformed_rows_fails_and_leaves_tables_unchanged(
    spark, lake, loaded, tmp_path
):
    files_before = table_files(loaded)
    delivery = make_csv_delivery(
        make_feed_df(spark, {}, {}).withColumn("sales", lit("many")), tmp_path / "in"
    )
    with pytest.raises(LoadError):
        run_load(delivery, lake, loaded, "GLOBAL")
    status, message = read_audit_log(loaded, "estado", "mensaje_error")[-1]
    assert status == "FAILED" and "2 unreadable lines were quarantined" in message
    assert table_files(loaded) == files_before


def test_each_batch_is_accepted_or_rejected_atomically(spark, lake, loaded, tmp_path):
    cases = [
        ({}, None),
        ({"customer_id": 51}, "dim_customer lacks 1 members, such as '51'"),
        ({"order_state": "Elsewhere"}, "dim_city lacks 1 members, such as 'Portside'"),
        ({"order_item_id": 123_456_789}, "1 rows have an id that cannot be prefixed"),
        ({"product_card_id": None}, None),
        ({"order_id": 9}, f"fact_order already holds id {EXISTING_ORDER_ID}"),
    ]
    runs = [
        {"run_ts": RUN_TIMESTAMP + timedelta(days=day)} for day in range(len(cases) + 1)
    ]
    records = [
        run | overrides
        for run, (case_overrides, _) in zip(runs, cases)
        for overrides in ({}, case_overrides)
    ]
    delivery = make_parquet_delivery(
        make_batch_df(spark, *records, runs[-1] | {"order_id": None}), tmp_path / "in"
    )
    files_before = table_files(loaded)

    with pytest.raises(BatchesRejectedError, match="dim_customer"):
        run_load(delivery, lake, loaded)
    expected = [(0 if error else 1, error) for _, error in cases]
    assert read_audit_log(loaded, "filas_insertadas", "mensaje_error")[1:] == [
        *expected,
        (0, None),
    ]
    assert values(loaded.read_appended("fact_order"), "order_id", "type_id") == [
        (250615037231, 2),
        (250619037231, 2),
    ]
    assert loaded.read_appended("fact_item_order").count() == 4
    assert lake.bronze.read().count() == len(records) + 1
    assert table_files(loaded) > files_before


def test_interrupted_append_is_completed_exactly_once(spark, loaded):
    batch_df = make_batch_df(spark, {}, {})
    with pytest.raises(OSError):
        append_batches(batch_df, FailingWriteWarehouse(loaded, "fact_item_order"))
    assert values(append_batches(batch_df, loaded), "orders", "items", "problem") == [
        (1, 2, None)
    ]
    assert values(append_batches(batch_df, loaded), "problem") == [
        "the batch is already loaded"
    ]
    assert [loaded.read_appended(fact.name).count() for fact in model.FACTS] == [1, 2]


def test_append_does_not_scan_earlier_batches(spark, loaded):
    append_batches(
        make_batch_df(spark, {}, {"run_ts": RUN_TIMESTAMP + timedelta(hours=1)}), loaded
    )
    for file in Path(loaded.root).glob("fact*/load_id=25061507323/*.parquet"):
        file.write_text("damaged on purpose")
    assert values(
        append_batches(make_batch_df(spark, {"run_ts": LATER_RUN_TIMESTAMP}), loaded),
        "items",
    ) == [1]


def test_audit_log_failure_does_not_affect_load_outcome(spark, lake, loaded, tmp_path):
    delivery = make_parquet_delivery(make_feed_df(spark, {}), tmp_path / "in")
    failing_warehouse = FailingWriteWarehouse(loaded, "audit_logs")
    run_load(delivery, lake, failing_warehouse, run_ts=RUN_TIMESTAMP)
    assert values(loaded.loads("fact_order")) == [("25061503723", 1)]
    with pytest.raises(LoadError, match="unknown mode 'global'"):
        run_load(delivery, lake, failing_warehouse, "global")


def test_cli_reports_failures_via_exit_code(spark, lake, loaded, tmp_path):
    target_args = ["--lake", lake.root, "--warehouse", loaded.root]
    assert cli.main(["load", str(tmp_path / "missing"), *target_args], spark) == 1
    assert read_audit_log(loaded, "tipo_carga", "estado")[-1] == (
        "INCREMENTAL",
        "FAILED",
    )
    assert cli.main(["restart", *target_args], spark) == 0
    assert cli.main(["check", *target_args], spark) == 1


def test_cli_runs_watch_compact_and_replay(spark, lake, warehouse, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    compacted_dir = str(tmp_path / "compacted")
    feed_df = make_feed_df(spark, {})
    make_csv_delivery(feed_df.select(sorted(feed_df.columns)), inbox_dir)
    assert cli.main(["watch", inbox_dir, "--lake", lake.root], spark) == 0
    assert values(lake.bronze.read(), "order_id", "customer_id") == [(1, 50)]
    assert (
        cli.main(["compact", "--lake", lake.root, "--target", compacted_dir], spark)
        == 0
    )
    assert (
        cli.main(
            ["replay", "--lake", compacted_dir, "--warehouse", warehouse.root], spark
        )
        == 0
    )
    [item_id] = values(warehouse.read(ITEMS), "order_item_id")
    assert str(item_id)[11:] == "101"


def test_cli_runs_summarize_rollback_and_erase(spark, lake, loaded):
    target_args = ["--lake", lake.root, "--warehouse", loaded.root]
    commands = (
        ["summarize", *target_args[2:]],
        ["rollback", *target_args],
        ["erase", "--cutoff=2026-01-01", *target_args],
    )
    assert [cli.main(command, spark) for command in commands] == [0, 0, 0]
    assert values(loaded.read("sales_summary"), "item_count", "revenue") == [(2, 200.0)]
    assert values(loaded.read("fact_order"), "order_id") == [1, EXISTING_ORDER_ID]
    assert values(loaded.read("dim_customer"), "customer_id", "customer_email") == [
        (50, None)
    ]


def test_cli_runs_query(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "sample")
    assert (
        cli.main(
            ["query", "sample_rows", "--data", data_dir, "--output", output_dir], spark
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 100


def test_strict_dates_fails_load_on_invalid_date_even_in_dropped_row(
    spark, lake, loaded, tmp_path
):
    feed_df = make_feed_df(
        spark, {}, {"order_id": None, "shipping_date_dateorders": "soon"}
    )
    with pytest.raises(
        LoadError, match="row 2 has an unreadable shipping_date_dateorders: 'soon'"
    ):
        run_load(
            make_parquet_delivery(feed_df, tmp_path / "in"),
            lake,
            loaded,
            strict_dates=True,
        )


def test_batch_with_new_dimension_members_loads_after_merge(
    spark, lake, loaded, tmp_path
):
    overrides = {
        "customer_id": 51,
        "type": "barter",
        "order_city": "Newtown",
        "product_card_id": 201,
    }
    overrides |= {"category_id": 21, "department_id": 3, "department_name": "Sheds"}
    delivery = make_parquet_delivery(make_batch_df(spark, overrides), tmp_path / "in")
    args = [
        delivery.path,
        "--format=parquet",
        "--lake",
        lake.root,
        "--warehouse",
        loaded.root,
    ]
    assert [
        cli.main([command, *args], spark) for command in ("load", "merge", "load")
    ] == [1, 0, 0]
    appended_df = denormalize_items(loaded.read_all()).filter("customer_id = 51")
    assert values(
        appended_df, "type_name", "city_name", "market_name", "department_name"
    ) == [("Barter", "Newtown", "North", "Sheds")]


def test_street_over_length_limit_blocks_only_its_customer_from_merge(
    spark, lake, loaded
):
    long_street = {
        "run_ts": LATER_RUN_TIMESTAMP,
        "customer_street": "x" * 256,
        "order_city": "Newtown",
    }
    long_state = {
        "run_ts": RUN_TIMESTAMP - timedelta(days=1),
        "order_state": "x" * 101,
        "type": "barter",
    }
    batches_df = make_batch_df(
        spark, {"customer_street": "2 Older Lane"}, long_street, long_state
    )
    merges.merge_dimensions(batches_df, lake, loaded)
    assert values(loaded.read("dim_customer"), "customer_street") == ["1 Quay Row"]
    assert values(loaded.read("dim_city"), "city_name") == ["Newtown", "Portside"]
    assert values(loaded.read("dim_type"), "type_name") == ["Barter", "Cash", "Debit"]
    assert values(append_batches(batches_df, loaded), "nth", "items") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_upsert_rewrites_only_affected_partition_exactly_once(
    spark, loaded, monkeypatch
):
    append_batches(make_batch_df(spark, {}), loaded)
    appended_files = table_files(loaded, "fact_item_order/load_id=2*")
    original_write = DataFrameWriter.parquet
    copied_item_ids = []

    def spy_write(writer, *args):
        if "sales" in writer._df.columns:
            copied_item_ids.extend(
                values(writer._df.filter("order_item_id != 101"), "order_item_id")
            )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    merged_df = merges.upsert_items(make_batch_df(spark, {"sales": 7.0}), loaded)
    assert values(merged_df, "order_item_id", "action") == [(101, "updated")]
    assert copied_item_ids == [102] and appended_files < table_files(loaded)
    assert values(loaded.read(ITEMS), "sales") == [7.0, 100.0, 100.0]


def test_merge_failure_during_write_preserves_existing_rows(
    spark, lake, loaded, tmp_path
):
    updates_df = make_batch_df(spark, {"sales": 7.0}, {"order_item_id": 7})
    files_before = table_files(loaded)
    with pytest.raises(Exception, match="disk full"):
        merges.upsert_items(updates_df, FailingRewriteWarehouse(spark, loaded.root))
    assert table_files(loaded) >= files_before
    assert values(loaded.read(ITEMS), "order_item_id", "sales") == [
        (101, 100.0),
        (102, 100.0),
    ]

    run_load(
        make_parquet_delivery(make_batch_df(spark, {}), tmp_path / "in"), lake, loaded
    )
    merges.upsert_items(updates_df, loaded)
    assert values(loaded.read(ITEMS), "order_item_id") == [7, 101, 102, 25061503723101]


def test_load_completes_interrupted_merge_before_appending(
    spark, lake, loaded, tmp_path
):
    batch_df = make_batch_df(spark, {"type": "barter"})
    with pytest.raises(OSError):
        merges.extend_lookups(batch_df, lake, FailingWriteWarehouse(loaded, "dim_type"))
    loaded.replace("dim_type", make_stored_tables(spark)["dim_type"])
    run_load(make_parquet_delivery(batch_df, tmp_path / "in"), lake, loaded)
    assert values(loaded.read("dim_type")) == [(1, "Cash"), (2, "Debit"), (3, "Barter")]
    assert values(loaded.read_appended("fact_order"), "type_id") == [3]


def test_merges_are_idempotent(spark, lake, loaded):
    overrides = {
        "customer_id": 51,
        "type": "barter",
        "order_country": "Beland",
        "product_price": 30.0,
    }
    batch_df = make_batch_df(spark, overrides, {"customer_zipcode": "9" * 21})
    jobs = {
        "dim_type": lambda: merges.extend_lookups(batch_df, lake, loaded),
        "dim_city": lambda: merges.extend_geography(batch_df, lake, loaded),
        "dim_customer": lambda: merges.upsert_customers(batch_df, lake, loaded),
        "dim_product": lambda: merges.upsert_products(batch_df, lake, loaded),
        "fact_order": lambda: merges.upsert_orders(batch_df, loaded),
        "fact_item_order": lambda: merges.upsert_items(batch_df, loaded),
    }
    merged_rows = {}
    for name, job in jobs.items():
        job()
        merged_rows[name] = values(loaded.read(name))
        job()
        assert values(loaded.read(name)) == merged_rows[name]
    assert merged_rows["dim_type"] == [(1, "Cash"), (2, "Debit"), (3, "Barter")]
    assert merged_rows["dim_city"] == [(1, "Portside", 1), (2, "Portside", 2)]
    assert [(row[0], row[5]) for row in merged_rows["dim_customer"]] == [
        (50, "00420"),
        (51, "00420"),
    ]
    assert merged_rows["dim_product"] == [(200, 20, "Trowel", 30.0)]
    assert values(
        spark.read.parquet(lake.quarantine_path("dim_customer")), "customer_id"
    ) == [50]


def test_repair_cascades_orphan_deletes_to_child_tables(spark, lake, warehouse):
    tables = make_stored_tables(
        spark,
        dim_department=[(1, None), (1, "B"), (1, "A"), (None, "C"), (None, "C")],
        dim_category=[(10, "a", 1), (11, "b", 9), (12, "c", None)],
        dim_product=[(100, 10), (110, 11)],
        fact_order=[(1,), (1,)],
        fact_item_order=[(1, 1, 100), (2, 1, 110), (2, 1, 110)],
    )
    counts_df = repair_constraints(tables, lake, warehouse)
    assert [row for row in values(counts_df) if row[1]] == [
        ("dim_category", 3, 0, 1, 2),
        ("dim_department", 5, 4, 0, 1),
        ("dim_product", 2, 0, 1, 1),
        ("fact_item_order", 3, 1, 1, 1),
        ("fact_order", 2, 1, 0, 1),
    ]
    assert values(warehouse.read("dim_department")) == [(1, "A")]
    quarantined_df = spark.read.parquet(lake.quarantine_path("repairs")).filter(
        "table_name LIKE '%item%'"
    )
    assert values(quarantined_df, "reason", "copies") == [
        ("duplicate_key", 1),
        ("fk_item_product", 1),
    ]
