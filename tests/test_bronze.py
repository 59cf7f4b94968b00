from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from orderloom.errors import LoadError
from orderloom.feed import ORDER_DATE
from orderloom.plans.recovery import replay_items
from orderloom.sources.bronze import PARTITION_COLUMNS, Bronze
from tests.builders import (
    LATER_RUN_TIMESTAMP,
    RUN_TIMESTAMP,
    make_batch_df,
    make_feed_df,
    values,
)

JANUARY = {ORDER_DATE: "2025-01-20"}
UNDATED = {ORDER_DATE: "to follow"}


def test_full_load_preserves_raw_headers_and_partitions_by_month(spark, lake):
    raw_df = make_feed_df(spark, {}, UNDATED).withColumnRenamed(
        ORDER_DATE, "order date (DateOrders)"
    )
    lake.bronze.land_full(raw_df, RUN_TIMESTAMP)
    march_partition = Path(
        lake.root, "bronze/supply_chain/year=2025/month=03/load_name=global_load"
    )
    stored_dtypes = dict(spark.read.parquet(str(march_partition)).dtypes)
    assert stored_dtypes["order date (DateOrders)"] == "timestamp_ntz"
    assert set(raw_df.columns) <= set(stored_dtypes)
    assert values(lake.bronze.read(), "year", "month") == [(None, None), (2025, "03")]


def test_reload_preserves_batches_and_other_months_without_duplicates(spark, lake):
    lake.bronze.land_full(make_feed_df(spark, {}, JANUARY), RUN_TIMESTAMP)
    lake.bronze.land_batches(make_batch_df(spark, {"order_item_id": 7}))
    lake.bronze.land_full(make_feed_df(spark, {"order_item_id": 8}), RUN_TIMESTAMP)
    assert values(lake.bronze.read(), *PARTITION_COLUMNS, "order_item_id") == [
        (2025, "01", "global_load", 102),
        (2025, "03", "batch_04_0102", 7),
        (2025, "03", "global_load", 8),
    ]
    assert values(lake.bronze.read_full_delivery(), "order_item_id") == [8]


def test_read_normalizes_headers_across_loads(spark, lake):
    lake.bronze.land_full(make_feed_df(spark, {"type": "a"}), RUN_TIMESTAMP)
    column_renames = {"type": "TYPE", "order_item_id": "Order Item Id"}
    lake.bronze.land_batches(
        make_batch_df(spark, {"type": "b"}).withColumnsRenamed(column_renames)
    )
    assert values(lake.bronze.read(), "type", "order_item_id") == [
        ("a", 101),
        ("b", 101),
    ]


def test_loads_with_different_column_types_read_as_one_table(spark, lake):
    lake.bronze.land_full(
        make_feed_df(spark, {}).withColumn("Depot", lit("North")), RUN_TIMESTAMP
    )
    lake.bronze.land_batches(make_batch_df(spark, {"run_ts": LATER_RUN_TIMESTAMP}))
    retyped_columns = {
        "order_item_quantity": lit(5).cast("bigint"),
        "order_id": lit(2.0),
        "depot": lit(7),
    }
    lake.bronze.land_batches(make_batch_df(spark, {}).withColumns(retyped_columns))
    assert values(lake.bronze.read(), *retyped_columns) == [
        (4, 1, None),
        (4, 1, "North"),
        (5, 2, "7"),
    ]
    with pytest.raises(Exception, match="order_id is not a bigint: 2.5"):
        lake.bronze.land_batches(
            make_batch_df(spark, {}).withColumn("order_id", lit(2.5))
        )


def test_read_full_delivery_prunes_batch_partitions(spark, lake):
    lake.bronze.land_full(make_feed_df(spark, {}), RUN_TIMESTAMP)
    lake.bronze.land_batches(make_batch_df(spark, {}))
    for file in Path(lake.root).glob("**/load_name=batch*/*.parquet"):
        file.write_text("damaged on purpose")
    assert values(lake.bronze.read_full_delivery(), "order_item_id") == [101]


def test_same_minute_batches_overwrite_unless_names_are_unique(spark, tmp_path):
    batches_df = make_batch_df(
        spark,
        {},
        JANUARY,
        {"run_ts": RUN_TIMESTAMP.replace(second=40)},
        UNDATED | {"run_ts": LATER_RUN_TIMESTAMP},
    )
    by_minute = Bronze(spark, str(tmp_path / "a"))
    by_run = Bronze(spark, str(tmp_path / "b"))
    by_minute.land_batches(batches_df)
    by_run.land_batches(batches_df, unique_names=True)
    assert values(by_minute.read(), "row_no", "month", "load_name") == [
        (3, "03", "batch_04_0102"),
        (4, "06", "batch_16_0200"),
    ]
    assert values(by_run.read(), "row_no", "month") == [
        (1, "03"),
        (2, "03"),
        (3, "03"),
        (4, "06"),
    ]


def test_compaction_repartitions_late_rows_and_is_idempotent(spark, tmp_path):
    source, compacted, recompacted = (
        Bronze(spark, str(tmp_path / name)) for name in "abc"
    )
    duplicate_row = {"row_no": 1, "order_item_id": 101}
    source.land_batches(make_batch_df(spark, {}, JANUARY, UNDATED, duplicate_row))
    source.compact_batches_into(compacted)
    compacted.compact_batches_into(recompacted)
    assert values(compacted.read(), "row_no", "month", "filed_month") == [
        (1, "03", "03"),
        (2, "01", "03"),
        (3, None, "03"),
    ]
    assert values(recompacted.read()) == values(compacted.read())


def test_empty_batch_writes_no_rows(spark, lake):
    lake.bronze.land_batches(make_batch_df(spark))
    assert values(lake.bronze.read(), "order_item_id") == []


def test_replay_recovers_history_and_prefixable_batches(spark, lake, warehouse):
    lake.bronze.land_full(
        make_feed_df(spark, {}, JANUARY | {"order_item_id": 101, "sales": 1.0}),
        RUN_TIMESTAMP,
    )
    batches_df = make_batch_df(
        spark,
        {},
        {"run_ts": LATER_RUN_TIMESTAMP},
        {"run_ts": LATER_RUN_TIMESTAMP, "order_id": -1},
    )
    lake.bronze.land_batches(batches_df, unique_names=True)
    replay_items(lake.bronze, warehouse)
    assert values(
        warehouse.read("fact_item_order"), "order_item_id", "order_id", "sales"
    ) == [
        (101, 1, 100.0),
        (25061503723101, 250615037231, 100.0),
    ]


def test_replay_raises_when_bronze_store_is_missing(lake, warehouse):
    with pytest.raises(LoadError, match="no Bronze store"):
        replay_items(lake.bronze, warehouse)
