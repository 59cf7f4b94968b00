from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom import feed
from orderloom.feed import ORDER_DATE
from orderloom.sources.delivery import Delivery
from orderloom.streaming.epochs import KeyedTable, RunningTotals
from orderloom.streaming.loads import CsvToBronze, ItemAppender
from orderloom.streaming.monitors import (
    BatchQuality,
    CleanItems,
    DailySales,
    OrderStatus,
)
from tests.builders import (
    LATER_RUN_TIMESTAMP,
    RUN_TIMESTAMP,
    make_batch_df,
    make_df,
    make_stored_tables,
    values,
)

ITEM = {"order_item_id": 7}


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def process_batch(job, *overrides):
    batch_df = make_batch_df(job.spark, *overrides)
    input_dir = f"{job.folder}/inbox"
    batch_df.write.parquet(input_dir, "append")
    job.catch_up(job.spark.readStream.schema(batch_df.schema).parquet(input_dir))


def process_batch_and_crash(job, *overrides):
    """Simulate a crash after the micro-batch is written but before its checkpoint is committed."""

    def publish_and_crash(batch_df, epoch):
        type(job).publish(job, batch_df, epoch)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "publish", publish_and_crash)
        process_batch(job, *overrides)


def test_late_arriving_first_occurrence_takes_precedence_in_deduplication(
    spark, folder
):
    job = CleanItems(spark, folder)
    process_batch(
        job,
        ITEM | {"row_no": 5},
        {"row_no": 6, "order_item_id": 8, "benefit_per_order": None},
    )
    assert values(job.result(), "order_item_id", "row_no") == [(7, 5)]
    process_batch(job, ITEM | {"benefit_per_order": -500.0}, {"order_item_id": 8})
    assert values(job.result(), "order_item_id", "row_no") == [(8, 2)]


def test_daily_sales_retracts_superseded_rows_even_after_crash(spark, folder):
    job = DailySales(spark, folder)
    large_sale = {ORDER_DATE: "2025-06-14", "order_item_total": 1e15, "row_no": 50}
    small_sale = {ORDER_DATE: "2025-06-14", "order_item_total": 0.01}
    process_batch(
        job, ITEM | large_sale, small_sale, {ORDER_DATE: "2025-06-13", "row_no": 51}
    )
    at_lateness_limit = {ORDER_DATE: "2025-06-08 01:02:03", "row_no": 8}
    past_lateness_limit = {
        ORDER_DATE: "2025-06-08 01:02:02",
        "row_no": 9,
        "order_item_id": 103,
    }
    process_batch_and_crash(job, ITEM | at_lateness_limit, past_lateness_limit)
    process_batch(job, ITEM | large_sale)
    assert values(job.result()) == [
        (date(2025, 6, 8), "North", 1, 100.0, 1),
        (date(2025, 6, 14), "North", 1, 0.01, 0),
    ]


def test_late_row_from_older_batch_does_not_override_newer_status(spark, folder):
    job = OrderStatus(spark, folder)
    process_batch(
        job,
        {"row_no": 9, "run_ts": LATER_RUN_TIMESTAMP, "order_status": "closed"},
        {"order_status": "CLOSED"},
    )
    assert values(job.result(), "status_changes") == [0]
    process_batch(job, {"order_status": "open"})
    assert values(job.result()) == [
        (1, RUN_TIMESTAMP, LATER_RUN_TIMESTAMP, "Open", "Closed", 2, 1)
    ]


def test_quality_counts_are_updated_as_rows_arrive(spark, folder):
    job = BatchQuality(spark, folder)
    process_batch(job, ITEM | {"row_no": 5}, {"order_id": None})
    assert values(job.result()) == [(RUN_TIMESTAMP, 2, 0, 1, 0, 0, 1, 0.5)]
    process_batch(job, ITEM | {"benefit_per_order": -500.0}, ITEM | {"row_no": 5})
    assert values(job.result()) == [(RUN_TIMESTAMP, 4, 1, 1, 1, 1, 0, 1.0)]


def test_invalid_rows_are_quarantined_and_replayed_batch_is_appended_once(
    spark, folder
):
    job = ItemAppender(
        spark,
        folder,
        make_stored_tables(spark, dim_customer=[(50,)], dim_product=[(200,)]),
    )
    batch = ({}, {"order_id": -1}, {"customer_id": 51}, {"product_card_id": 201})
    process_batch_and_crash(job, *batch)
    process_batch(job, *batch, {"run_ts": LATER_RUN_TIMESTAMP, "product_card_id": None})
    assert values(job.result(), "row_no", "order_item_id", "outcome") == [
        (1, 25061503723101, "appended"),
        (2, 102, "bad_id"),
        (3, 103, "unknown_customer"),
        (4, 104, "unknown_product"),
        (5, 25061607200105, "appended"),
    ]


def test_each_csv_file_is_ingested_once(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    job = CsvToBronze(spark, folder, Delivery(str(input_dir), by_position=True))
    input_dir.mkdir()
    # The second record in b.csv is intentionally malformed.
    for file_name, content in {
        "b.csv": "1,11,50,2025-03-04\nx,12",
        "a.csv": "2,13,50,never",
    }.items():
        (input_dir / file_name).write_text(
            ",".join(feed.FEED_SCHEMA.names) + "\n" + content
        )
        job.catch_up(job.inbox.lines(spark.readStream))
    assert values(job.result(), "file_name", "month", "order_item_id") == [
        ("a.csv", None, 13),
        ("b.csv", "03", 11),
    ]
    assert values(job.bad_lines.read(), "file_name", "line") == [("b.csv", "x,12")]


def test_keyed_table_reads_from_latest_snapshot(spark, folder):
    table = KeyedTable(spark, folder, ["id"], epochs_per_snapshot=2)
    for epoch, updates in enumerate(
        [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, None)]]
    ):
        table.upsert(make_df(spark, "id int, text string", updates), epoch)
    assert values(table.current()) == [(1, None), (2, "b"), (3, "c")]
    assert values(table.current(epoch=1)) == [(1, "a"), (2, "b")]
    assert {Path(path).parent.name for path in table.current().inputFiles()} == {
        "slot=2",
        "slot=3",
    }


def test_running_totals_remain_correct_across_snapshots_and_epoch_expiry(spark, folder):
    totals, expected_state = (
        RunningTotals(spark, folder, ["id"], ["shelf"], epochs_per_snapshot=2),
        {},
    )
    for epoch in (0, 1, 2, 3, 4, 4, 5, 6):
        updates = {
            epoch % 3 << 20: ("ab"[epoch % 2], epoch + 1),
            100 + epoch: ("c", 10),
        }
        expected_state |= updates
        rows = [(key, *value) for key, value in updates.items()]
        totals.update(
            make_df(spark, "id bigint, shelf string, units bigint", rows), epoch
        )
    assert values(totals.current()) == [("a", 5 + 7), ("b", 6), ("c", 70)]
    assert values(totals.rows.current()) == sorted(
        (key, *value) for key, value in expected_state.items()
    )
    assert set(values(spark.read.parquet(f"{folder}/rows"), "epoch")) == {3, 4, 5, 6}
    assert set(values(spark.read.parquet(f"{folder}/totals"), "epoch")) == {4, 5, 6}
    with pytest.raises(FileNotFoundError, match="expired"):
        totals.rows.current(epoch=1)


def test_snapshot_upsert_returns_only_changes_and_lookup_prunes_other_key_ranges(
    spark, folder, capsys
):
    table = KeyedTable(spark, folder, ["id"], epochs_per_snapshot=1)
    table.upsert(make_df(spark, "id bigint", [(1,), (5 << 16,)]), 0)
    changed_df = table.upsert(make_df(spark, "id bigint", [(2,)]), 1)
    assert values(changed_df) == values(table.current(matching=changed_df)) == [2]
    table.current(matching=changed_df).explain("formatted")
    assert "EqualTo(_part,0)" in capsys.readouterr().out
