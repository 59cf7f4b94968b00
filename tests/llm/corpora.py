"""Small corpora for the tests. All texts, credentials and URLs here are synthetic."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.llm.expressions import ALNUM_TOKEN_PATTERN, WHITESPACE_TOKEN_PATTERN

SCHEMAS = {
    "documents": pa.schema([("doc_id", pa.int64()), ("text", pa.string())]),
    "labels": pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "pages": pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    ),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row score spans label fingerprint text_hash n_words host path rule ids payload _copy a.b"
).split()

_SYLLABLES = ["ka", "lo", "mir", "the", "ün", "sé", "or", "ble", "nix", "a"]


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )
    return "".join(
        word.title() if rng.random() < 0.1 else word for word in words
    ).strip()


def junk(seed: int, num_words: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, selected by the seed."""
    words = generate_prose(seed, num_words).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[:3] * (num_words // 3)),
    ][seed % 4]


BENCHMARK = [
    (9, generate_prose(901, 30)),
    (10, generate_prose(902, 12)),
    (10, "zig zag"),
    (11, "ZIG, zag!"),
    (12, None),
    (13, " ... "),
    (None, "nameless item"),
]

EDGE_CASE_DOCUMENTS = [
    *((doc_id, generate_prose(doc_id, 60)) for doc_id in range(20)),
    *((doc_id, junk(doc_id, 60)) for doc_id in range(20, 32)),
    (40, None),
    (41, ""),
    (42, " \t\r\n\x0b\x0c "),
    (43, "one"),
    (44, "Two  WORDS"),
    (
        45,
        "İstanbul \u212aelvin no\u00a0break 漢字 😀 nul\x00byte <|endoftext|>\u2003 end\u0085",
    ),
    (46, generate_prose(46, 30_000)),
    (47, "again " * 5000),
    *[(50, generate_prose(50, 300))] * 3,
    (51, generate_prose(50, 300).upper().replace("Ü", "ü").replace("É", "é")),
    (52, generate_prose(50, 300) + " more"),
    (53, generate_prose(53, 40)),
    (53, generate_prose(54, 40) + " zig zag"),
    (None, generate_prose(55, 40)),
    (None, generate_prose(0, 60)),
    (None, None),
    (
        -(2**62),
        f"{generate_prose(56, 25)} {BENCHMARK[0][1]} {BENCHMARK[1][1]} nameless item",
    ),
    (
        2**62,
        f'😀 {generate_prose(57, 40)} TOKEN = "{"0123abcd" * 5}" AKIA{"X7" * 8} secret=short',
    ),
    (
        60,
        f"{generate_prose(60, 40)}\nCC-BY cc by; the MIT license, the GNU General Public License, version 3",
    ),
]

EDGE_CASE_LABELS = [
    *((doc_id, int(doc_id < 20)) for doc_id in range(32)),
    (0, 1),
    (3, 0),
    (40, 0),
    (43, None),
    (None, 1),
    (999, 0),
]

EDGE_CASE_PAGES = [
    (1, "https://a.example.org/en/1", "é" * 500),
    (7, "https://b.example.org/with space\r\nWARC-Type: fake", "é" * 500),
    (7, "https://b.example.org/again", "é" * 500),
    (None, "HTTP://Sub.Example.NET/en/x?q=/de/#top", "é" * 500),
    (2, "https://example.net", "x" * 999),
    (3, "https://notexample.net/en/", "x" * 999),
    (4, None, None),
    (5, "no scheme/de/", ""),
    (5, "no scheme/de/", ""),
    (
        6,
        "x://example.com/de/y://other.org/fr/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (8, "https://ÜBER.org/fr/" + "long/" * 5000, generate_prose(8, 400_000)),
    (None, "://", "y" * 1000),
    (None, "https://example.com?/de/", "y" * 1000),
]

EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "labels": EDGE_CASE_LABELS,
    "benchmark": BENCHMARK,
    "pages": EDGE_CASE_PAGES,
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the four tables as Parquet, empty by default, with extra columns to expose name collisions."""
    for table_name, schema in SCHEMAS.items():
        rows = tables.get(table_name, [])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in CLASHING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=SCHEMAS[table_name].names
            )
            .to_pydict()
            .values()
        )
    )


def make_df(spark, table_name: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(SCHEMAS[table_name].names, row)) for row in rows],
            SCHEMAS[table_name],
        )
    )


def assert_rows_equal(actual_df, expected_rows) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual = Counter(map(tuple, actual_df.collect()))
    expected = Counter(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(WHITESPACE_TOKEN_PATTERN, text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(ALNUM_TOKEN_PATTERN, ascii_lower(text))


def held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 1
