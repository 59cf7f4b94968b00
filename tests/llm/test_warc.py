import gzip
import hashlib
import io
import random
from collections import defaultdict
from pathlib import Path

import pytest

from orderloom.llm.queries import archived_pages
from orderloom.llm.queries_sql import ARCHIVED_PAGES
from orderloom.llm.warc import (
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from orderloom.llm.warc_records import copy_as_gzip_members
from tests.comparison import assert_matches_sql
from tests.llm.corpora import assert_rows_equal, make_df, read_rows


def make_warc_record(record_type, block):
    return b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        len(block),
        block,
    )


def brute_force(pages):
    ids_by_html = defaultdict(set)
    for page_id, _, html in pages:
        ids_by_html[html].add(page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(ids_by_html[html] - {None}, default=None)
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def test_archived_pages_match_python_and_sql_references(spark, tables):
    records_df = archived_pages(spark, tables)
    assert_rows_equal(records_df, brute_force(read_rows(tables, "pages")))
    assert_matches_sql(records_df, ARCHIVED_PAGES, tables)


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        make_warc_record(b"warcinfo", b"software: none"),
        make_warc_record(b"resource", make_warc_record(b"nested", b"\r\n\r\n")),
        make_warc_record(b"metadata", b""),
        make_warc_record(b"conversion", random.Random(1).randbytes(3_000_000)),
    ]
    stream = b"\r\n".join(records)
    source_path = tmp_path / "a crawl.warc.gz"
    source_path.write_bytes(gzip.compress(stream[:70]) + gzip.compress(stream[70:], 1))
    paths_df = spark.createDataFrame(
        [(str(source_path),), (str(source_path),), (None,)], "path string"
    )
    entries = (
        normalize_archives(paths_df, str(tmp_path / "seekable"))
        .orderBy("offset")
        .collect()
    )

    archive = Path(entries[0].path.removeprefix("file:")).read_bytes()
    assert [
        gzip.decompress(archive[entry.offset : entry.offset + entry.length])
        for entry in entries
    ] == records
    assert sum(entry.length for entry in entries) == len(archive)
    resources_df = read_index(spark, str(tmp_path / "seekable")).filter(
        "record_type = 'resource'"
    )
    assert [row.payload for row in read_records(resources_df).collect()] == [
        make_warc_record(b"nested", b"\r\n\r\n")
    ]


def test_archives_roll_over_and_revisit_records_have_no_payload(spark, tmp_path):
    pages = [
        (n, f"https://example.org/{n}", random.Random(n % 4).randbytes(100_000).hex())
        for n in range(6)
    ]
    archives_df = write_archives(
        make_df(spark, "pages", pages).coalesce(1),
        str(tmp_path / "whole"),
        archive_bytes=150_000,
    )
    assert archives_df.count() > 1
    for row in read_records(
        normalize_archives(archives_df, str(tmp_path / "seekable"))
    ).collect():
        page_id = int(row.fields["page-id"])
        if page_id < 2:
            assert (row.payload, row.fields["warc-refers-to-target-uri"]) == (
                b"",
                pages[page_id + 4][1],
            )
        else:
            assert row.payload == pages[page_id][2].encode()


def test_normalize_archives_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        normalize_archives(spark.createDataFrame([], "path string"), str(tmp_path))


# These streams are intentionally malformed.
@pytest.mark.parametrize(
    "stream, complaint",
    [
        (make_warc_record(b"resource", b"0123456789")[:-9], "cut short"),
        (b"<html>", "expected a WARC record"),
        (b"WARC/1.1\r\nWARC-Type: resource\r\n", "does not end"),
        (b"WARC/1.1\r\nContent-Length: -1\r\n\r\n", "no Content-Length"),
    ],
)
def test_malformed_stream_raises_value_error(stream, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(copy_as_gzip_members(io.BytesIO(stream), io.BytesIO()))
