import itertools
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, inline

from orderloom import model
from orderloom.errors import HeaderError
from orderloom.model import Field, ForeignKey, Table
from orderloom.operators import columns, conformance, constraints, ordered, rows
from orderloom.operators.components import connected_components
from orderloom.operators.merge import merge_by_key
from orderloom.operators.skew import (
    LOOKUP_BROADCAST_BYTES_SETTING,
    join_lookup,
    with_group_minimum,
)
from orderloom.session import changed_settings
from tests.builders import make_df, make_stored_tables, values


def test_normalize_headers_applies_warehouse_naming_and_preserves_other_characters(
    spark,
):
    raw_df = make_df(spark, "a int, b int", [(1, 2)]).toDF(
        "Order Date (DateOrders)", " Size.cm-X"
    )
    assert columns.normalize_headers(raw_df).columns == [
        "order_date_dateorders",
        "_size.cm-x",
    ]


def test_colliding_or_missing_headers_raise_header_error(spark):
    with pytest.raises(HeaderError, match="order_id"):
        columns.normalize_headers(
            make_df(spark, "a int, b int", []).toDF("Order Id", "order_(id)")
        )
    with pytest.raises(HeaderError, match="sales"):
        columns.require_columns(["Order Id"], ["order_id", "sales"])


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_first_row_regardless_of_partitioning(spark, partitions):
    data = [
        (1, 9, "late"),
        (1, 2, None),
        (None, 7, "b"),
        (None, 3, "a"),
        (2, 5, "x"),
        (2, 5, "x"),
    ]
    df = make_df(spark, "key int, place int, text string", data).repartition(partitions)
    assert values(rows.keep_first(df, ["key"], ["place"])) == [
        (None, 3, "a"),
        (1, 2, None),
        (2, 5, "x"),
    ]


def test_samples_are_exact_size_deterministic_and_uniform(spark):
    df = spark.range(2_000)
    sampled_ids = values(rows.sample_exactly(df, "id", 100, seed=42))
    assert len(set(sampled_ids)) == 100
    assert sampled_ids == values(
        rows.sample_exactly(df.repartition(7), "id", 100, seed=42)
    )
    assert sampled_ids != values(rows.sample_exactly(df, "id", 100, seed=43))
    assert all(
        7 <= sum(n // 500 == quartile for n in sampled_ids) <= 47
        for quartile in range(4)
    )
    assert values(rows.sample_exactly(spark.range(3), "id", 100, seed=42)) == [0, 1, 2]


def test_rebase_dates_preserves_lead_times(spark):
    start = datetime(2020, 1, 5, 6)
    data = [
        (1, start, datetime(2020, 1, 9, 7)),
        (2, start, datetime(2020, 1, 4, 6)),
        (3, None, start),
    ]
    df = make_df(spark, "n int, a timestamp_ntz, b timestamp_ntz", data)
    anchor = datetime(2025, 7, 1)
    assert values(rows.rebase_dates(df, "a", "b", date(2025, 7, 1))) == [
        (1, anchor, datetime(2025, 7, 5, 1)),
        (2, anchor, datetime(2025, 6, 30)),
        (3, anchor, None),
    ]


@pytest.fixture
def timelines():
    """Return ordered (step, value) events per group, with skewed group sizes and one null key."""
    rng = random.Random(1)
    sizes = {"hot": 200, None: 30, "pair": 2, "single": 1}
    return {
        group: [(step * 3, rng.choice([1, 1, 1, 1, 5, None])) for step in range(size)]
        for group, size in sizes.items()
    }


def make_timeline_df(spark, timelines):
    data = [(group, *event) for group, events in timelines.items() for event in events]
    random.Random(2).shuffle(data)
    return make_df(spark, "owner string, step int, value int", data)


def test_ordered_scan_matches_python_reference(spark, timelines, any_range_count):
    scanned_rows = ordered.scan_in_order(
        make_timeline_df(spark, timelines),
        ["owner"],
        ["step"],
        place=ordered.position(),
        before=ordered.sum_before(col("value")),
        total=ordered.group_total(col("step")),
        back=ordered.previous_row("value"),
        ahead=ordered.next_row("value"),
    ).collect()
    assert len(scanned_rows) == sum(map(len, timelines.values()))
    for row in scanned_rows:
        steps, event_values = zip(*timelines[row.owner])
        index = steps.index(row.step)
        assert (row.place, row.total) == (index + 1, sum(steps))
        assert row.before == sum(filter(None, event_values[:index]))
        assert row.back == (event_values[index - 1 : index] if index else None)
        assert row.ahead == (event_values[index + 1 : index + 2] or None)


def test_consecutive_runs_match_itertools_groupby(spark, timelines, any_range_count):
    expected = set()
    for owner, events in timelines.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(events, key=lambda event: event[1])
        ]
        for run_number, (run, next_run) in enumerate(
            itertools.zip_longest(runs, runs[1:]), 1
        ):
            expected.add(
                (
                    owner,
                    *run[0],
                    run_number,
                    len(run),
                    run[-1][0],
                    next_run and next_run[0][0],
                )
            )
    runs_df = ordered.collapse_consecutive_runs(
        make_timeline_df(spark, timelines), ["owner"], ["step"], ["value"]
    )
    output_columns = (
        "owner",
        "step",
        "value",
        "run_number",
        "run_length",
        "last_row.step",
        "next_run.step",
    )
    actual = values(runs_df, *output_columns)
    assert len(actual) == len(expected) and set(actual) == expected


def test_ordered_scan_of_empty_input_is_empty(spark):
    empty_df = make_df(spark, "step int", [])
    assert (
        values(ordered.scan_in_order(empty_df, [], ["step"], place=ordered.position()))
        == []
    )


def test_group_minimum_treats_each_null_key_as_separate_group(spark):
    data = [(1, n) for n in range(10, 500)] + [
        (2, 7),
        (2, 7),
        (3, 4),
        (None, 1),
        (None, 2),
    ]
    min_by_key = {1: 10, 2: 7, 3: 4}
    actual = with_group_minimum(
        make_df(spark, "key int, n int", data), ["key"], "n", "least"
    ).collect()
    assert len(actual) == len(data)
    assert all(row.least == min_by_key.get(row.key, row.n) for row in actual)


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((999, n) for n in range(500, 600)),
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    expected = [
        (2, 1),
        *((n, 100) for n in range(101, 160)),
        *((n, 500) for n in range(501, 600)),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert values(components_df) == [*expected, (999, 500)]


def test_merge_replaces_entire_rows_and_reports_actions(spark):
    schema = "id int, name string, price double"
    target_df = make_df(spark, schema, [(1, "a", 1.0), (2, "b", None), (3, "c", 3.0)])
    source_df = make_df(spark, schema, [(2, "b", None), (3, None, None), (4, "d", 4.0)])
    merged_df = merge_by_key(
        target_df, source_df, "id", compare_values=True, previous={"was": "price"}
    )
    assert values(merged_df) == [
        (1, "a", 1.0, 1.0, "kept"),
        (2, "b", None, None, "kept"),
        (3, None, None, 3.0, "updated"),
        (4, "d", 4.0, None, "inserted"),
    ]
    assert (2, "updated") in values(
        merge_by_key(target_df, source_df, "id"), "id", "action"
    )


def test_values_exceeding_column_limits_are_rejected_not_truncated(spark):
    fields = (Field("id", "int"), Field("name", "string", 3))
    data = [(2**31 - 1, "é😀c"), (None, None), (2**31, "four"), (-(2**31) - 1, "ok")]
    df = make_df(spark, "id bigint, name string", data)
    valid_df = conformance.filter_conforming_rows(df, fields)
    assert (values(valid_df), valid_df.dtypes[0]) == (
        [(None, None), (2**31 - 1, "é😀c")],
        ("id", "int"),
    )
    assert values(conformance.refused_rows(df, fields).select(inline("breaches"))) == [
        ("id", "out_of_range", -(2**31) - 1),
        ("id", "out_of_range", 2**31),
        ("name", "too_long", 4),
    ]
    with pytest.raises(Exception, match="name: too_long"):
        conformance.conform(df, fields[1:]).collect()


def test_key_checks_distinguish_exact_duplicates_from_conflicts_and_allow_null_foreign_keys(
    spark,
):
    tables = make_stored_tables(
        spark,
        dim_department=[
            (1, "A"),
            (1, "B"),
            (2, None),
            (2, None),
            (None, "C"),
            (3, "D"),
        ],
        dim_category=[(10, "a", 1), (11, "b", None), (12, "c", 9), (13, "d", 9)],
    )
    table_specs = model.SNOWFLAKE.values()
    assert values(constraints.primary_key_violations(tables, table_specs)) == [
        ("dim_department", None, "null_key", 1, 1),
        ("dim_department", 1, "duplicate", 2, 2),
        ("dim_department", 2, "duplicate", 2, 1),
    ]
    assert values(constraints.foreign_key_violations(tables, table_specs)) == [
        ("fk_category_dept", 9, 2)
    ]


@pytest.mark.parametrize("shared", [False, True])
def test_key_checks_report_violations_separately_per_constraint(spark, shared):
    def make_table_spec(name, **parents):
        foreign_keys = tuple(
            ForeignKey(f"fk_{column}", column, parent)
            for column, parent in parents.items()
        )
        return Table(
            name,
            tuple(Field(column, "int") for column in ("id", *parents)),
            foreign_keys,
        )

    data_by_spec = {
        make_table_spec("port", hub="port"): [(1, 1), (2, 9), (2, 9), (None, None)],
        make_table_spec("ship"): [],
        make_table_spec("trip", start="port", finish="port", ship="ship"): [
            (9, 9, 2, None),
            (9, 9, 9, 1),
            (1, None, 8, None),
        ],
    }
    table_specs = list(data_by_spec)
    tables = {
        spec.name: make_df(spark, spec.schema, data)
        for spec, data in data_by_spec.items()
    }
    violations = (
        constraints.find_key_violations(tables, table_specs, table_specs)
        if shared
        else None
    )
    assert values(
        constraints.primary_key_violations(tables, table_specs, violations)
    ) == [
        ("port", None, "null_key", 1, 1),
        ("port", 2, "duplicate", 2, 1),
        ("trip", 9, "duplicate", 2, 2),
    ]
    assert values(
        constraints.foreign_key_violations(tables, table_specs, violations)
    ) == [
        ("fk_finish", 8, 1),
        ("fk_finish", 9, 1),
        ("fk_hub", 9, 2),
        ("fk_ship", 1, 1),
        ("fk_start", 9, 2),
    ]


def test_every_table_is_written_after_its_parents():
    written = set()
    for level in model.group_by_dependency_level(model.SNOWFLAKE):
        parents = {
            key.parent for name in level for key in model.SNOWFLAKE[name].foreign_keys
        }
        assert parents <= written
        written.update(level)
    assert len(written) == 16
    assert sum(len(table.foreign_keys) for table in model.SNOWFLAKE.values()) == 15


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
@pytest.mark.parametrize("fact_count, member_count", [(60, 5), (0, 5), (60, 0)])
def test_join_lookup_matches_left_join(
    spark, broadcast_bytes, fact_count, member_count
):
    join_keys = itertools.cycle(
        [(1, "a"), (1, "a"), (1, None), (2, "b"), (None, None), (3, "c")]
    )
    fact_df = make_df(
        spark,
        "id int, key int, name string",
        [(n, *next(join_keys)) for n in range(fact_count)] * 2,
    )
    lookup_data = [
        (1, "a", 10),
        (1, None, 11),
        (2, "b", 12),
        (2, "b", None),
        (4, "d", 14),
    ]
    lookup_df = make_df(
        spark, "key bigint, name string, count int", lookup_data[:member_count]
    )
    with changed_settings(spark, {LOOKUP_BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual_df = join_lookup(fact_df, lookup_df, ["key", "name"], ["id"])
    expected_df = fact_df.join(lookup_df, ["key", "name"], "left")
    assert actual_df.dtypes == expected_df.dtypes
    assert values(actual_df) == values(expected_df)


@pytest.mark.parametrize("filter_words", [1, 2**19])
def test_in_place_deduplication_is_exact_regardless_of_filter_size(spark, filter_words):
    rng = random.Random(4)
    data = [
        (rng.choice([None, *range(300)]), rng.choice([None, 1]), position)
        for position in range(400)
    ]
    data += [
        data[0],
        (None, None, 401),
        (None, None, 400),
        (None, 1, 402),
        (1, None, 403),
    ]
    first_row_by_key = {row[:2]: row for row in sorted(data, key=lambda row: -row[2])}
    df = make_df(spark, "a int, b int, place int", data)
    actual = values(rows.keep_first_in_place(df, ["a", "b"], ["place"], filter_words))
    assert len(actual) == len(first_row_by_key)
    assert set(actual) == set(first_row_by_key.values())
