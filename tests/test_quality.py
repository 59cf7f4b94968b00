"""Tests for the feed, model and run quality reports, using small hand-verifiable datasets."""

from datetime import date, datetime

from orderloom import model
from orderloom.feed import ORDER_DATE
from orderloom.operators.members import union_members
from orderloom.plans import history, silver, stored_keys
from orderloom.plans.cleaning import PER_BATCH, filter_accepted_rows
from orderloom.quality import modelling, raw_feed, runs
from tests.builders import (
    LATER_RUN_TIMESTAMP,
    RUN_TIMESTAMP,
    make_batch_df,
    make_feed_df,
    make_df,
    make_stored_tables,
    values,
)


def june(day):
    return datetime(2025, 6, day)


AUDIT_LOG_ROWS = [
    (1, june(1), "INCREMENTAL", "SUCCESS", 9, None),
    (2, june(2), "GLOBAL", "SUCCESS", 100, None),
    (4, june(3), "INCREMENTAL", "FAILED", 0, "timeout\nafter 5 s"),
    (7, june(4), "INCREMENTAL", "FAILED", 0, "disk full"),
    (8, june(6), "INCREMENTAL", "SUCCESS", 2, None),
    (9, june(7), "global ", "FAILED", 0, None),
]


def test_run_health_breaks_error_ties_by_message(spark):
    assert values(
        runs.summarize_run_health(make_df(spark, model.RUN_LOG.schema, AUDIT_LOG_ROWS))
    ) == [
        ("2025-06", "GLOBAL", 1, 0, 0.0, 100, june(2), None),
        ("2025-06", "INCREMENTAL", 4, 2, 0.5, 11, june(6), "disk full"),
        ("2025-06", "OTHER", 1, 1, 1.0, 0, None, None),
    ]


def test_failure_streaks_span_id_gaps_and_can_be_open_ended(spark, any_range_count):
    assert values(
        runs.find_failure_streaks(make_df(spark, model.RUN_LOG.schema, AUDIT_LOG_ROWS))
    ) == [
        (4, 7, 2, june(3), june(6), 3 * 86_400.0),
        (9, 9, 1, june(7), None, None),
    ]


def test_reconciliation_starts_at_last_rebuild_and_skips_invalid_dates(spark):
    order_ids = [
        7,
        250606000011,
        250606000011,
        250606000021,
        250603000011,
        251340000011,
    ]
    tables = make_stored_tables(
        spark, fact_order=[(n,) for n in order_ids], fact_item_order=[(1, 250606000011)]
    )
    log_df = make_df(spark, model.RUN_LOG.schema, AUDIT_LOG_ROWS)
    assert values(
        runs.reconcile_appends(log_df, tables["fact_order"], tables["fact_item_order"])
    ) == [
        (date(2025, 6, 3), 0, 0, 1, 1, 1, 1),
        (date(2025, 6, 6), 1, 2, 2, 2, 1, 0),
    ]


def test_conflicts_count_null_as_a_value_and_ignore_label_formatting(spark):
    feed_df = make_feed_df(
        spark,
        {"customer_email": None},
        {"order_status": " on_hold"},
        {"order_status": "closed", "product_card_id": None, "product_price": 1.0},
    )
    assert values(
        modelling.find_keep_first_conflicts(filter_accepted_rows(feed_df))
    ) == [
        ("customer", 50, "customer_email", 2, 1, 2),
        ("order", 1, "order_status", 2, 1, 1),
    ]


def test_misplaced_order_check_uses_only_first_row_per_order(spark):
    other_country = {"order_country": "beland", "order_region": "Hills"}
    accepted_df = filter_accepted_rows(
        make_feed_df(spark, {}, other_country, other_country | {"order_id": 2})
    )
    assert values(modelling.find_misplaced_orders(accepted_df)) == [
        (2, "Central", "Beland", "Hills", "North", "Aland", "Coast", "North")
    ]


def test_key_drift_detects_batch_keys_that_resolve_to_other_labels(spark):
    accepted_df = filter_accepted_rows(
        make_batch_df(spark, {}, {"type": "cash"}, {"type": "wire", "order_id": 2}),
        PER_BATCH,
    )
    tables = make_stored_tables(
        spark, dim_type=[(1, "Cash"), (2, "Barter"), (4, "Debit"), (5, "Debit")]
    )
    drift_df = (
        modelling.detect_batch_key_drift(accepted_df, tables)
        .filter("dim_name = 'dim_type'")
        .drop("run_ts", "dim_name")
    )
    assert values(drift_df) == [
        ("Cash", 1, 1, "Cash", False, 0),
        ("Debit", 2, 4, "Barter", True, 1),
        ("Wire", 3, None, None, True, 1),
    ]


def test_rebuild_impact_distinguishes_semantic_changes_from_key_renumbering(spark):
    def make_customers(*segment_ids):
        return [
            {"customer_id": n, "customer_segment_id": segment_id}
            for n, segment_id in enumerate(segment_ids)
        ]

    stored_tables = make_stored_tables(
        spark,
        dim_customer_segment=[(1, "Home"), (2, "Trade")],
        dim_customer=make_customers(1, 2, 1, None),
        dim_market=[(1, "North"), (2, "South")],
        dim_region=[(1, "Coast", 1), (2, "Hills", 1)],
        dim_country=[(1, "Aland", 1), (2, "Beland", 2)],
    )
    rebuilt_tables = make_stored_tables(
        spark,
        dim_customer_segment=[(2, "Home"), (1, "Trade")],
        dim_customer=make_customers(2, 1, 1),
        dim_market=[(2, "North"), (1, "South"), (3, "West")],
        dim_region=[(1, "Coast", 2), (2, "Hills", 1)],
        dim_country=[(1, "Aland", 1), (2, "Beland", 2)],
    )
    assert [
        row
        for row in values(
            modelling.compute_rebuild_impact(stored_tables, rebuilt_tables)
        )
        if any(row[1:])
    ] == [
        ("dim_country", 0, 0, 1, 1),
        ("dim_customer", 0, 1, 1, 2),
        ("dim_customer_segment", 0, 0, 2, 0),
        ("dim_market", 1, 0, 2, 0),
        ("dim_region", 0, 0, 1, 1),
    ]


def test_rekey_orders_preserves_labels_and_nulls_unmatched_keys(spark):
    orders = [
        {"order_id": n, "type_id": key}
        for n, key in [(1, 7), (1, 7), (2, 8), (3, 9), (4, None)]
    ]
    tables = make_stored_tables(
        spark, dim_type=[(7, "Debit"), (8, "Retired")], fact_order=orders
    )
    rebuilt_keys = silver.assign_surrogate_keys(
        filter_accepted_rows(make_feed_df(spark, {}, {"type": "cash"})),
        model.ORDER_LOOKUPS,
    )
    key_mapping = stored_keys.key_translation(
        union_members(tables, model.ORDER_LOOKUPS), rebuilt_keys.members()
    )
    rekeyed_df = stored_keys.rekey_orders(tables["fact_order"], key_mapping)
    assert values(rekeyed_df, "order_id", "type_id", "lost_keys") == [
        (1, 2, 0),
        (2, None, 1),
        (3, None, 1),
        (4, None, 0),
    ]


def test_null_counts_as_a_label_variant(spark):
    variants = ("ON_ACCOUNT", "ON_ACCOUNT", "\xa0on_account\t", None, "nan", " ")
    feed_df = make_feed_df(spark, *({"type": variant} for variant in variants))
    assert values(
        raw_feed.count_label_variants(feed_df)
        .filter("column_name = 'type'")
        .drop("column_name")
    ) == [
        (None, "Nan", 1, 2),
        (" ", "", 1, 1),
        ("ON_ACCOUNT", "On_Account", 2, 2),
        ("nan", "Nan", 1, 2),
        ("\xa0on_account\t", "On_Account", 1, 2),
    ]


def test_cleaning_funnel_groups_each_row_by_its_own_order_month(spark):
    feed_df = make_feed_df(
        spark,
        {"order_id": None, "order_item_id": 102},
        {},
        {"order_item_id": 102, ORDER_DATE: "2025-02-30"},
        {"benefit_per_order": -100.0, "order_id": 2},
        {"benefit_per_order": -101.0},
        {"order_item_total": float("nan")},
    )
    assert values(raw_feed.build_cleaning_funnel(feed_df)) == [
        ("2025-03", 5, 1, 0, 2, 2, 2, 200.0, 100.0),
        ("unknown", 1, 0, 1, 0, 0, 0, 0.0, 0.0),
    ]


def test_batch_in_same_minute_is_reported_as_overwriting_earlier_batch(spark):
    same_minute_ts = RUN_TIMESTAMP.replace(second=40)
    batches_df = make_batch_df(
        spark,
        {},
        {"run_ts": same_minute_ts},
        {"run_ts": LATER_RUN_TIMESTAMP, ORDER_DATE: None},
    )
    assert values(raw_feed.map_batches_to_bronze_loads(batches_df)) == [
        (RUN_TIMESTAMP, 2025, "03", "batch_04_0102", same_minute_ts),
        (same_minute_ts, 2025, "03", "batch_04_0102", None),
        (LATER_RUN_TIMESTAMP, 2025, "06", "batch_16_0200", None),
    ]


def test_reverting_to_previous_price_creates_new_version(spark):
    order_dates = ["2025-06-03", "2025-06-01", "2025-06-02", "2025-06-02", None]
    prices = [25.0, 25.0, 25.0, None, 9.0]
    feed_df = make_feed_df(
        spark,
        *(
            {ORDER_DATE: day, "product_price": price}
            for day, price in zip(order_dates, prices)
        ),
    )
    assert values(history.build_product_history(filter_accepted_rows(feed_df))) == [
        (200, 1, 20, 25.0, june(1), june(2), 2),
        (200, 2, 20, None, june(2), june(3), 1),
        (200, 3, 20, 25.0, june(3), None, 1),
    ]


def test_empty_input_returns_empty_reports(spark):
    batch_df = make_batch_df(spark)
    log_df = make_df(spark, model.RUN_LOG.schema, [])
    tables = make_stored_tables(spark)
    reports = [
        runs.summarize_run_health(log_df),
        runs.find_failure_streaks(log_df),
        runs.reconcile_appends(log_df, tables["fact_order"], tables["fact_item_order"]),
        modelling.find_keep_first_conflicts(batch_df),
        modelling.find_misplaced_orders(batch_df),
        modelling.detect_batch_key_drift(batch_df, tables),
        raw_feed.count_label_variants(batch_df),
        raw_feed.build_cleaning_funnel(batch_df),
        raw_feed.map_batches_to_bronze_loads(batch_df),
        history.build_product_history(batch_df),
    ]
    assert list(map(values, reports)) == [[]] * len(reports)
