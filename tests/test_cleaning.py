import random
from datetime import datetime

import pytest

from orderloom.errors import HeaderError
from orderloom.feed import ORDER_DATE
from orderloom.plans import cleaning
from tests.builders import LATER_RUN_TIMESTAMP, make_batch_df, make_feed_df, values
from tests.metrics import shuffled_bytes

NAN = float("nan")


def amounts(total, profit):
    return {"order_item_total": total, "benefit_per_order": profit}


def test_profit_ratio_filter_handles_edge_cases(spark):
    valid_rows = [
        amounts(100.0, -100.0),
        amounts(0.0, -5.0),
        amounts(0.0, None),
        amounts(1.0, 900.0),
    ]
    invalid_rows = [
        amounts(100.0, -100.01),
        amounts(None, 5.0),
        amounts(100.0, None),
        amounts(NAN, 5.0),
    ]
    accepted_df = cleaning.filter_accepted_rows(
        make_feed_df(spark, *valid_rows, *invalid_rows)
    )
    assert values(accepted_df, "row_no", cleaning.RATIO) == [
        (1, -1.0),
        (2, 0.0),
        (3, 0.0),
        (4, 900.0),
    ]


def test_rows_are_accepted_or_get_first_matching_rejection_reason(spark):
    item = {"order_item_id": 7}
    raw_df = make_feed_df(
        spark,
        item | {"customer_id": None},
        item | amounts(10.0, -20.0),
        item,
        amounts(None, 1.0),
        {"order_item_id": None},
        {},
    )
    assert values(
        cleaning.with_rejection_reason(raw_df),
        "row_no",
        "reason",
        "first_row_no",
        "ratio",
    ) == [
        (1, "null_key", None, None),
        (2, "outlier", None, -2.0),
        (3, "duplicate", 2, None),
        (4, "no_ratio", None, None),
        (5, "null_key", None, None),
        (6, None, None, None),
    ]
    assert values(cleaning.filter_accepted_rows(raw_df), "row_no") == [6]


def test_batches_are_deduplicated_independently(spark):
    item = {"order_item_id": 7}
    raw_df = make_batch_df(spark, item, item, item | {"run_ts": LATER_RUN_TIMESTAMP})
    assert values(
        cleaning.filter_accepted_rows(raw_df, cleaning.PER_BATCH), "row_no"
    ) == [1, 3]


def test_clean_casts_and_normalizes_only_target_columns(spark):
    raw_df = make_feed_df(spark, {"type": None, "product_status": None})
    [row] = cleaning.clean(
        raw_df.toDF(*(name.upper() for name in raw_df.columns))
    ).collect()
    assert (row.type, row.order_status, row.department_name) == (
        "Nan",
        "On_Hold",
        "GARDEN",
    )
    assert (row[ORDER_DATE], row.product_status) == (datetime(2025, 3, 4, 9, 5), True)


def test_clean_does_not_shuffle_text_of_unique_items(spark):
    rng = random.Random(8)
    notes = [rng.randbytes(500).hex() for _ in range(1010)]
    raw_df = make_feed_df(
        spark,
        *(
            {"order_item_id": n % 1000, "order_note": text}
            for n, text in enumerate(notes)
        )
    )
    rows = []
    shuffled = shuffled_bytes(
        spark,
        lambda: rows.extend(
            values(cleaning.clean(raw_df), "order_item_id", "order_note")
        ),
    )
    assert shuffled < sum(map(len, notes)) / 5
    assert rows == list(enumerate(notes[:1000]))


@pytest.mark.parametrize(
    "scope, kept", [((), [None, 2, 7]), (cleaning.PER_BATCH, [None, 2, 3, 7])]
)
def test_deduplication_keeps_first_row_with_non_null_keys(spark, scope, kept):
    raw_df = make_batch_df(
        spark,
        {"order_item_id": 1, "customer_id": None},
        {"order_item_id": 1, "order_city": None, "market": ""},
        {"order_item_id": 1, "run_ts": LATER_RUN_TIMESTAMP},
        {"order_item_id": 2} | amounts(10.0, -20.0),
        {"order_item_id": 2},
        {"order_item_id": None},
        {"order_item_id": 3},
        {"order_item_id": 3, "row_no": 7},
        {"order_item_id": 4, "run_ts": None},
        {"order_item_id": 4, "run_ts": None, "row_no": None},
        amounts(NAN, 1.0),
    )
    cleaned_df = cleaning.clean(raw_df, scope)
    assert values(cleaned_df, "row_no") == kept
    assert values(cleaned_df) == values(
        cleaning.normalize_values(cleaning.filter_accepted_rows(raw_df, scope))
    )
    assert cleaning.clean(make_batch_df(spark), scope).isEmpty()


def test_clean_allows_missing_optional_columns(spark):
    raw_df = make_feed_df(spark, {}).drop(
        "customer_city", "customer_state", "product_status"
    )
    assert cleaning.clean(raw_df).columns == [*raw_df.columns, cleaning.RATIO]


def test_invalid_date_becomes_null_or_raises_in_strict_mode(spark):
    raw_df = make_feed_df(spark, {ORDER_DATE: "2/30/2025 1:00"})
    assert values(cleaning.clean(raw_df), ORDER_DATE) == [None]
    with pytest.raises(Exception, match="unreadable date"):
        cleaning.clean(raw_df, strict_dates=True).collect()


def test_deliveries_are_unioned_by_normalized_column_name(spark):
    full_df = make_feed_df(spark, {"customer_city": None})
    partial_df = full_df.drop("customer_city").withColumnRenamed("order_note", "Extra")
    partial_df = partial_df.select(partial_df.columns[::-1]).withColumnRenamed(
        "order_city", "Order City"
    )
    combined_df = cleaning.union_deliveries({"full": full_df, "lean": partial_df})
    assert "extra" not in combined_df.columns
    assert values(
        combined_df, "delivery", "customer_city", "order_city", "product_id"
    ) == [
        ("full", "Nan", "Portside", 200),
        ("lean", None, "Portside", 200),
    ]
    with pytest.raises(HeaderError, match="sales"):
        cleaning.union_deliveries({"broken": full_df.drop("sales")})
