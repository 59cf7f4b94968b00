from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from orderloom.functions import dates, ids, numbers, text
from orderloom.session import changed_settings
from tests.builders import RUN_TIMESTAMP, make_df

NAN = float("nan")


def apply_column_function(spark, column_fn, schema, rows):
    input_df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [
        row[0]
        for row in input_df.select(column_fn(*map(col, input_df.columns))).collect()
    ]


def test_labels_are_stripped_and_title_cased(spark):
    expected = {
        "PENDING_PAYMENT": "Pending_Payment",
        "men's e-bike": "Men'S E-Bike",
        "rhône-alpes": "Rhône-Alpes",
        "3d x2y": "3D X2Y",
        "\t two  words ": "Two  Words",
        "ßeta STRAßE": "Sseta Straße",
        "new\nline": "New\nLine",
        "ΟΔΟΣ москва 東京x": "Οδος Москва 東京X",
        "  ": "",
        "": "",
        None: "Nan",
    }
    assert apply_column_function(
        spark, text.tidy_label, "label string", expected
    ) == list(expected.values())


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x17F), max_size=12), min_size=100))
def test_label_normalization_matches_python_strip_and_title(spark, labels):
    normalized = apply_column_function(spark, text.tidy_label, "label string", labels)
    assert normalized == [label.strip().title() for label in labels]


def test_long_labels_are_normalized_without_truncation(spark):
    labels = ["ab-я" * 20_000, "я" * 50_000]
    assert apply_column_function(spark, text.tidy_label, "label string", labels) == [
        s.title() for s in labels
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_only_valid_dates_in_supported_formats(spark, zone):
    valid = {
        "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "03/09/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "2025-12-31 23:59:59": datetime(2025, 12, 31, 23, 59, 59),
    }
    invalid = [
        "",
        "junk",
        "13/1/2025 1:00",
        "2/30/2025 1:00",
        "1/1/2025 24:00",
        "2025-02-29",
        "2025",
    ]
    invalid += [
        "2025-1-1",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01 00:00:60",
        "0000-00-00",
        None,
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed = apply_column_function(
            spark, dates.parse_timestamp, "text string", [*valid, *invalid]
        )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_strict_parsing_preserves_nulls_and_raises_on_invalid_dates(spark):
    assert apply_column_function(
        spark, dates.parse_timestamp_strict, "text string", ["2025-01-02", None]
    ) == [
        datetime(2025, 1, 2),
        None,
    ]
    with pytest.raises(Exception, match="unreadable date: 'junk'"):
        apply_column_function(
            spark, dates.parse_timestamp_strict, "text string", ["junk"]
        )


def test_seconds_between_ignores_dst_transitions(spark):
    interval = (datetime(2025, 3, 8, 12), datetime(2025, 3, 9, 12, 0, 0, 500_000))
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        seconds = apply_column_function(
            spark, dates.seconds_between, "a timestamp_ntz, b timestamp_ntz", [interval]
        )
    assert seconds == [86_400.5]


def test_prefixed_id_adds_run_prefix_or_returns_null(spark):
    def apply_run_prefix(source_id):
        prefix = ids.run_prefix(dates.timestamp_literal(RUN_TIMESTAMP))
        return struct(
            ids.prefixed_id(prefix, source_id), ids.is_unprefixable(prefix, source_id)
        )

    results = apply_column_function(
        spark, apply_run_prefix, "id bigint", [7, 0, 99_999_999, 100_000_000, -1, None]
    )
    assert list(map(tuple, results)) == [
        (250615037237, False),
        (250615037230, False),
        (2506150372399999999, False),
        (None, True),
        (None, True),
        (None, False),
    ]


def test_prefix_day_returns_date_or_null_if_invalid(spark):
    days = apply_column_function(
        spark, ids.prefix_day, "prefix string", ["25061503723", "25023000000"]
    )
    assert days == [date(2025, 6, 15), None]


def test_safe_ratio_is_zero_for_zero_denominator_and_null_when_undefined(spark):
    pairs = [(1.0, 4.0), (None, 0.0), (NAN, 0.0), (5.0, None), (None, 5.0), (5.0, NAN)]
    ratios = apply_column_function(
        spark, numbers.safe_ratio, "a double, b double", pairs
    )
    assert ratios == [0.25, 0.0, 0.0, None, None, None]
