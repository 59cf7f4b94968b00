"""Tests for reading deliveries. The malformed lines are synthetic inputs that exercise the parser."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.types import StructType

from orderloom import feed
from orderloom.errors import HeaderError, LoadError
from orderloom.operators.columns import normalize_headers
from orderloom.quality.raw_feed import build_header_report
from orderloom.session import changed_settings
from orderloom.sources import csv_files, line_archive
from orderloom.sources.csv_files import CsvOptions
from orderloom.sources.delivery import Delivery
from tests.builders import DEFAULT_ORDER_LINE, make_feed_df, make_df, values
from tests.metrics import shuffled_bytes


def scan_csv(spark, input_dir, schema_ddl, **options):
    lines = csv_files.read_lines(spark.read, str(input_dir), CsvOptions(**options))
    return csv_files.parse_lines(
        lines, StructType.fromDDL(schema_ddl), CsvOptions(**options)
    )


def csv_text(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def test_lines_are_cast_null_padded_or_quarantined(spark, tmp_path):
    valid_lines = {
        "1,São Paulo,1.5": (1, "São Paulo", 1.5),
        '2,"a ""b"", c\\",NA': (2, 'a "b", c\\', None),
        '3,"n/a",""': (3, None, None),
        "4, 007 ": (4, " 007 ", None),
        '5,6" nail,-2e3': (5, '6" nail', -2000.0),
        "#N/A,NA ,nan": (None, "NA ", None),
    }
    malformed_lines = {
        "7,x,1,": "too_many_fields",
        '8,x,"1': "unclosed_quote",
        '9,"x,1': "unclosed_quote",
        "two,x,1": "unreadable_number",
        "1.5,x,1": "unreadable_number",
        "3000000000,x,1": "unreadable_number",
        "10,x,3d": "unreadable_number",
    }
    (tmp_path / "a+b c.csv").write_text(
        "\r\n".join(["Id,Name,Price", *valid_lines, "", *malformed_lines]), "latin-1"
    )
    parsed = scan_csv(spark, tmp_path, "id int, name string, price double")
    assert set(values(parsed.records, "id", "name", "price")) == set(
        valid_lines.values()
    )
    assert dict(values(parsed.bad_lines, "line", "problem")) == malformed_lines
    assert values(parsed.headers, "file_name", "line") == [
        ("a+b c.csv", "Id,Name,Price")
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip(spark, tmp_path, quoting):
    rng = random.Random(4)
    rows = [
        (
            n,
            *(
                "".join(rng.choices('a",\\ \t#é\xa0\x85', k=rng.randint(0, 5)))
                for _ in "abc"
            ),
        )
        for n in range(3_000)
    ]
    rows.append((3_000, '",' * 40_000, "x", "y"))
    (tmp_path / "text.csv").write_bytes(
        csv_text([["n"], *rows], quoting=quoting).encode("latin-1")
    )
    records_df = scan_csv(
        spark, tmp_path, "n int, a string, b string, c string"
    ).records
    expected = [(n, *(text or None for text in texts)) for n, *texts in rows]
    assert values(records_df, "n", "a", "b", "c") == expected


def test_multi_line_mode_preserves_quoted_newlines_across_splits(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (n, *("".join(rng.choices('ab",\n\r', k=rng.randint(1, 6))) for _ in "ab"))
        for n in range(600)
    ]
    edge_cases = '600,6" nail,"two\nlines"\r\n601,"never closed\n602,x,y'
    (tmp_path / "text.csv").write_bytes(
        (csv_text([["n"], *rows]) + edge_cases).encode()
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        parsed = scan_csv(spark, tmp_path, "n int, a string, b string", multi_line=True)
    ordered_rows = [row[1:] for row in values(parsed.records, "row_no", "n", "a", "b")]
    assert ordered_rows == [*rows, (600, '6" nail', "two\nlines")]
    assert values(parsed.bad_lines, "problem") == ["unclosed_quote"]


@pytest.mark.parametrize("lines_at_once", [1, 3, 50])
def test_parsed_records_are_independent_of_arrow_batch_size(
    spark, tmp_path, lines_at_once
):
    rng = random.Random(lines_at_once)
    texts = ["plain", "plain", "a\nb", "\n", '"\n"', ",\n,", "x\r\n\ny", "long\n" * 70]
    rows = [(n, *rng.choices(texts, k=2)) for n in range(200)]
    for file_name, file_rows in (("a.csv", rows[:120]), ("b.csv", rows[120:])):
        (tmp_path / file_name).write_bytes(csv_text([["n"], *file_rows]).encode())
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_at_once),
    }
    with changed_settings(spark, small_batch_conf):
        parsed = scan_csv(spark, tmp_path, "n int, a string, b string", multi_line=True)
    assert [row[1:] for row in values(parsed.records, "row_no", "n", "a", "b")] == rows
    assert values(parsed.headers, "file_name", "line") == [
        ("a.csv", "n"),
        ("b.csv", "n"),
    ]
    assert values(parsed.bad_lines) == []


@pytest.mark.parametrize("gap", ["\n", " "], ids=["quoted_breaks", "no_quotes"])
def test_multi_line_mode_does_not_shuffle_text(spark, tmp_path, gap):
    rng = random.Random(1)
    text = csv_text(
        [
            ["n"],
            *(
                (n, gap.join(rng.randbytes(100).hex() for _ in "ab"))
                for n in range(3000)
            ),
        ]
    )
    (tmp_path / "a.csv").write_bytes(text.encode())
    assert (
        shuffled_bytes(
            spark, lambda: scan_csv(spark, tmp_path, "n int, a string", multi_line=True)
        )
        < len(text) / 20
    )


def test_zero_fraction_parses_as_integer_only_with_decimal_integers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n4.0\n-9007199254740993.00\n4.5\n.0")
    assert values(scan_csv(spark, tmp_path, "n bigint").records) == []
    lenient = scan_csv(spark, tmp_path, "n bigint", decimal_integers=True)
    assert values(lenient.records, "n") == [-9007199254740993, 4]
    assert values(lenient.bad_lines, "line") == [".0", "4.5"]


def test_row_numbering_avoids_shuffle_with_auto_broadcast_disabled(
    spark, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text("n\n1\n2")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scan_csv(spark, tmp_path, "n int").records.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_row_numbers_follow_file_name_and_line_order_across_splits(spark, tmp_path):
    (tmp_path / "b.csv").write_text(csv_text([["n"], *([n] for n in range(10, 900))]))
    (tmp_path / "a.csv").write_text("\n" + csv_text([n] for n in range(10)))
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"0\n900\n"))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = scan_csv(spark, tmp_path, "n int").records
    assert [n for _, n in values(records_df, "row_no", "n")] == list(range(901))


def test_restore_files_preserves_content_and_line_order(spark, tmp_path):
    file_name = "jan: 50%+/ü.csv"
    lines = [(7 * n + 5, file_name, f"{n},é".encode("latin-1")) for n in range(50)]
    lines += [(0, file_name, b"N,Text"), (1, "only_header.csv", b"N,Text")]
    archive_df = make_df(
        spark, "line_id bigint, file_name string, content binary", lines
    )
    line_archive.restore_files(archive_df, str(tmp_path), lines_per_piece=10)
    assert len(list(tmp_path.glob("*/*/*.txt"))) == 7
    records_df = scan_csv(spark, tmp_path, "n int, text string").records
    actual = values(records_df, "row_no", "file_name", "n", "text")
    assert [row[1:] for row in actual] == [(file_name, n, "é") for n in range(50)]


def test_restore_files_shuffles_each_line_once(spark, tmp_path):
    rng = random.Random(2)
    lines = [(n, "a.csv", rng.randbytes(250).hex().encode()) for n in range(2000)]
    archive_df = make_df(
        spark, "line_id bigint, file_name string, content binary", lines
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            shuffled_bytes(
                spark, lambda: line_archive.restore_files(archive_df, str(tmp_path))
            )
            < 1.5 * 2000 * 500
        )


def test_unexpected_and_colliding_headers_are_flagged(spark):
    headers = [("a", 'Order Id,"order_(id)","say ""hi"", ok",'), ("empty", "")]
    assert values(
        build_header_report(make_df(spark, "file_name string, line string", headers))
    ) == [
        ("a", 1, "Order Id", "order_id", True, True),
        ("a", 2, "order_(id)", "order_id", False, True),
        ("a", 3, 'say "hi", ok', 'say_"hi",_ok', False, False),
        ("a", 4, "", "", False, False),
    ]


def write_delivery(path, names, **overrides):
    record = DEFAULT_ORDER_LINE | {"order_item_id": 101, "shelf_no.": "7"} | overrides
    header = [name.replace("_", " ").title() for name in names]
    path.parent.mkdir(exist_ok=True)
    path.write_text(csv_text([header, [record[name] for name in names]]), "latin-1")


def test_columns_are_resolved_by_header_in_any_order(spark, tmp_path):
    write_delivery(
        tmp_path / "in/a.csv", ["shelf_no.", *reversed(feed.REQUIRED_COLUMNS)]
    )
    [row] = Delivery(str(tmp_path / "in")).read(spark, str(tmp_path / "bad")).collect()
    assert (row["Shelf No."], row["Customer Zipcode"], row["Order Item Id"]) == (
        "7",
        "00420",
        101,
    )


def test_delivery_supports_custom_null_tokens_and_date_formats(spark, tmp_path):
    overrides = {"market": "NA", "type": "?", feed.ORDER_DATE: "09.03.2025 02:30"}
    write_delivery(tmp_path / "in/a.csv", feed.REQUIRED_COLUMNS, **overrides)
    delivery = Delivery(
        str(tmp_path / "in"), null_tokens=["?"], date_formats=["dd.MM.yyyy HH:mm"]
    )
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = normalize_headers(delivery.read(spark, str(tmp_path / "bad")))
        actual = values(df, "market", "type", *feed.DATE_COLUMNS)
    assert actual == [("NA", None, "2025-03-09 02:30:00", "2025-03-06")]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_delivery(tmp_path / "in/a.csv", [*feed.REQUIRED_COLUMNS, "customer_city"])
    write_delivery(
        tmp_path / "in/b.csv", ["shelf_no.", *sorted(feed.REQUIRED_COLUMNS)], order_id=2
    )
    df = normalize_headers(
        Delivery(str(tmp_path / "in")).read(spark, str(tmp_path / "bad"))
    )
    assert values(
        df, "file_name", "order_id", "customer_id", "customer_city", "`shelf_no.`"
    ) == [
        ("a.csv", 1, 50, "PORTSIDE", None),
        ("b.csv", 2, 50, None, "7"),
    ]


@pytest.mark.parametrize(
    "names, fault",
    [
        (feed.REQUIRED_COLUMNS[1:], "missing: order_id"),
        (["sales", *feed.REQUIRED_COLUMNS], "collide"),
    ],
)
def test_delivery_is_rejected_if_any_file_has_invalid_header(
    spark, tmp_path, names, fault
):
    write_delivery(tmp_path / "in/a.csv", feed.REQUIRED_COLUMNS)
    write_delivery(tmp_path / "in/b.csv", names)
    with pytest.raises(HeaderError, match=fault):
        Delivery(str(tmp_path / "in")).read(spark, str(tmp_path / "bad"))


def test_read_rejects_all_malformed_input_but_accepts_header_only_file(spark, tmp_path):
    write_delivery(tmp_path / "bad/a.csv", feed.REQUIRED_COLUMNS, sales="many")
    with pytest.raises(LoadError, match="no readable line; 1 unreadable"):
        Delivery(str(tmp_path / "bad")).read(spark, str(tmp_path / "quarantine"))
    (tmp_path / "header.csv").write_text(",".join(feed.REQUIRED_COLUMNS) + "\n\n")
    assert (
        Delivery(str(tmp_path / "header.csv"))
        .read(spark, str(tmp_path / "quarantine"))
        .isEmpty()
    )


def test_parquet_rows_without_row_no_are_numbered_in_file_order(spark, tmp_path):
    make_feed_df(spark, {}, {}, {}, {}).drop("row_no").write.parquet(
        str(tmp_path / "in")
    )
    df = Delivery(str(tmp_path / "in"), "parquet").read(spark, str(tmp_path / "bad"))
    assert values(df, "row_no", "order_item_id") == [
        (1, 101),
        (2, 102),
        (3, 103),
        (4, 104),
    ]
