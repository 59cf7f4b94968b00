import random
from datetime import datetime

import pytest

from orderloom import model
from orderloom.feed import ORDER_DATE
from orderloom.operators.constraints import foreign_key_violations
from orderloom.plans import history, identity, silver, stored_keys
from orderloom.plans.cleaning import filter_accepted_rows
from tests.builders import (
    make_batch_df,
    make_feed_df,
    make_df,
    make_stored_tables,
    values,
)
from tests.metrics import rows_read, shuffled_bytes

DUPLICATE_PLACE_NAME_ROWS = (
    {
        "order_id": 1,
        "market": "South",
        "order_region": "West",
        "order_country": "Beland",
    },
    {
        "order_id": 2,
        "market": "North",
        "order_region": "East",
        "order_country": "Aland",
    },
)


def test_order_with_two_items_produces_one_row_in_each_non_item_table(spark):
    tables = silver.build_snowflake(
        make_feed_df(spark, {}, {"sales": 200.0}, {"order_id": None})
    )
    assert list(tables) == list(model.SNOWFLAKE)
    for name, df in tables.items():
        assert df.columns == model.SNOWFLAKE[name].columns
        assert len(df.collect()) == (2 if name == "fact_item_order" else 1)
    assert values(tables["fact_order"]) == [
        (1, 50, 1, datetime(2025, 3, 4, 9, 5), datetime(2025, 3, 6), 1, 1, 1, 1, False)
    ]
    assert values(tables["fact_item_order"])[1] == (
        102,
        1,
        200,
        4,
        200.0,
        0,
        0,
        100.0,
        10.0,
        0.1,
    )


def test_input_with_raw_headers_and_no_row_numbers_is_deduplicated_in_input_order(
    spark,
):
    feed_df = make_feed_df(
        spark, {"sales": 1.0}, {"order_item_id": 101, "sales": 2.0}
    ).drop("row_no")
    raw_df = feed_df.toDF(*(name.replace("_", " ").title() for name in feed_df.columns))
    tables = silver.build_snowflake(raw_df)
    assert values(tables["fact_item_order"], "order_item_id", "sales") == [(101, 1.0)]
    assert values(foreign_key_violations(tables, model.SNOWFLAKE.values())) == []


def test_feed_without_valid_rows_produces_empty_tables(spark):
    tables = silver.build_snowflake(make_feed_df(spark, {"order_id": None}))
    assert all(df.isEmpty() for df in tables.values())


def test_deduplication_does_not_shuffle_text_columns_of_unique_items(spark):
    rng = random.Random(6)
    streets = [rng.randbytes(500).hex() for _ in range(1010)]
    raw_df = make_feed_df(
        spark,
        *(
            {"order_item_id": n % 1000, "customer_street": street}
            for n, street in enumerate(streets)
        )
    )
    tables = {}
    assert (
        shuffled_bytes(spark, lambda: tables.update(silver.build_snowflake(raw_df)))
        < sum(map(len, streets)) / 5
    )
    assert values(tables["fact_item_order"], "order_item_id") == list(range(1000))


@pytest.mark.parametrize("written, scans", [(0, 1), (1, 1), (2, 1), (3, 0)])
def test_unwritten_product_dimensions_share_one_scan(spark, written, scans):
    dim_names = ["dim_department", "dim_category", "dim_product"]
    raw_df = make_feed_df(spark, *[{}] * 1000)

    def build_dimensions():
        tables = silver.build_snowflake(raw_df, written=dim_names[:written])
        assert all(len(tables[name].collect()) == 1 for name in dim_names[written:])

    # Assigning surrogate keys to dimension members takes one extra scan.
    assert rows_read(spark, build_dimensions) // 1000 == scans + 1


def test_product_dimensions_match_build_from_all_accepted_rows_on_edge_cases(spark):
    rng = random.Random(7)
    values_by_column = {
        "product_card_id": [None, *range(12)],
        "product_name": [None, "", "trowel", " TROWEL"],
        "product_price": [None, float("nan"), -0.0, 0.0, 25.0],
        "category_id": [None, 20],
        "category_name": [None, "tools", "TOOLS "],
        "department_id": [None, 2],
        "department_name": [None, "Garden"],
    }
    records = [
        {name: rng.choice(options) for name, options in values_by_column.items()}
        for _ in range(200)
    ]
    records += [record | {"product_price": 99.0} for record in records]
    records += [
        records[0] | {"row_no": 1, "order_item_id": 101},
        records[150] | {"row_no": None, "product_price": 7.0},
    ]
    raw_df = make_feed_df(spark, *records)
    tables = silver.build_snowflake(raw_df)
    accepted_df = filter_accepted_rows(raw_df)
    builders = {
        "dim_department": silver.departments,
        "dim_category": silver.categories,
        "dim_product": silver.products,
    }
    for name, build in builders.items():
        assert sorted(map(repr, tables[name].collect())) == sorted(
            map(repr, build(accepted_df).collect())
        )
    assert 7.0 in values(tables["dim_product"], "product_price")


def test_linking_by_name_joins_city_to_every_state_with_matching_name(
    spark, any_range_count
):
    accepted_df = filter_accepted_rows(make_feed_df(spark, *DUPLICATE_PLACE_NAME_ROWS))
    assert values(
        silver.assign_surrogate_keys(accepted_df, model.GEOGRAPHY_LEVELS).members()
    ) == [
        ("dim_city", 1, "Portside", 1),
        ("dim_city", 2, "Portside", 2),
        ("dim_country", 1, "Beland", 1),
        ("dim_country", 2, "Aland", 2),
        ("dim_market", 1, "North", None),
        ("dim_market", 2, "South", None),
        ("dim_region", 1, "West", 2),
        ("dim_region", 2, "East", 1),
        ("dim_state", 1, "Central", 1),
        ("dim_state", 2, "Central", 2),
    ]


def test_same_name_cities_share_key_when_linked_by_name_but_not_by_path(spark):
    accepted_df = filter_accepted_rows(make_feed_df(spark, *DUPLICATE_PLACE_NAME_ROWS))
    keys_by_strategy = {
        strategy: values(
            silver.build_orders_with_local_keys(accepted_df, link_places_by=strategy),
            "order_id",
            "city_id",
        )
        for strategy in silver.GEOGRAPHY_LINK_STRATEGIES
    }
    assert keys_by_strategy == {"name": [(1, 1), (2, 1)], "path": [(1, 1), (2, 2)]}


def test_entities_take_all_attributes_from_first_row(spark):
    overrides = [
        {"product_price": None},
        {"department_name": "Garden"},
        {"product_card_id": None},
    ]
    accepted_df = filter_accepted_rows(
        make_feed_df(spark, *overrides, {"category_name": " HAND TOOLS"})
    )
    assert values(silver.products(accepted_df)) == [
        (None, 20, "Trowel", 25.0),
        (200, 20, "Trowel", None),
    ]
    assert values(silver.departments(accepted_df)) == [(2, "GARDEN"), (2, "Garden")]
    assert values(silver.categories(accepted_df)) == [(20, "Hand Tools", 2)]


def test_batch_facts_use_stored_dimension_keys_when_provided(spark):
    accepted_df = silver.materialize_accepted_batch_rows(
        make_batch_df(spark, {"order_id": 7})
    )
    stored_tables = make_stored_tables(
        spark, dim_type=[(1, "Cash"), (5, "Debit"), (2, "Debit")]
    )
    local_key_facts = silver.build_batch_facts(accepted_df)
    stored_key_facts = silver.build_batch_facts(
        accepted_df, stored_keys.build_order_key_maps(stored_tables)
    )
    assert list(local_key_facts) == ["fact_order", "fact_item_order"]
    assert values(local_key_facts["fact_order"], "order_id", "type_id", "city_id") == [
        (250615037237, 1, 1)
    ]
    assert values(stored_key_facts["fact_order"], "type_id", "city_id") == [(2, None)]
    assert values(stored_key_facts["fact_item_order"], "order_id") == [250615037237]


def test_reverting_to_previous_address_creates_new_version(spark):
    dated_streets = [
        ("2025-01-03", "A"),
        ("2025-01-01", "A"),
        ("2025-01-02", None),
        ("2025-01-04", "A"),
    ]
    overrides = [
        {ORDER_DATE: day, "customer_street": street} for day, street in dated_streets
    ]
    accepted_df = filter_accepted_rows(
        make_feed_df(spark, *overrides, {ORDER_DATE: None, "customer_street": "B"})
    )
    history_df = history.build_customer_history(accepted_df)
    assert values(
        history_df, "version", "customer_street", "valid_to", "item_count"
    ) == [
        (1, "A", datetime(2025, 1, 2), 1),
        (2, None, datetime(2025, 1, 3), 1),
        (3, "A", None, 2),
    ]


def test_identities_match_transitively_on_email_and_address_ignoring_placeholders(
    spark,
):
    # All names and addresses are synthetic.
    customers = [
        (4, None, "Vale", "ida@shop.example", "1 Quay", "001"),
        (2, None, "Moor", " IDA@shop.example\t", "9 Hill", "002"),
        (3, None, "MOOR ", "none", "9 hill", "002"),
        (5, None, "Reed", "none", "", "003"),
        (6, None, "Reed", None, "", "003"),
        (7, None, "Moor", None, "9 Hill", None),
    ]
    identities_df = identity.resolve_customer_identities(
        make_df(spark, model.CUSTOMER.schema, customers)
    )
    assert values(identities_df) == [
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]
