"""Write WARC archives, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream can only be read sequentially.
:func:`normalize_archives` decompresses it once, rewrites each record as a separate gzip member and
writes a sidecar index of their offsets. This gives every task random access to the records.
"""

import gzip
import hashlib
import itertools
import json
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    when,
)

from orderloom import files
from orderloom.llm.task_files import open_file, publish_file
from orderloom.llm.tasks import map_partitions
from orderloom.llm.warc_records import (
    GZIP_WRAPPER,
    copy_as_gzip_members,
    format_header,
    format_record,
    parse_record,
)
from orderloom.operators.skew import with_group_minimum
from orderloom.scratch import materialize, materialize_with_metrics

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30
INDEX_SUFFIX = ".index.jsonl"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_ROWS_PER_BATCH = 256
_BATCH_BYTES = 4 * 2**20
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_ARCHIVE_SCHEMA = pa.schema([("path", pa.string())])
_RECORD_SCHEMA = pa.schema(
    [
        ("fields", _HEADER_FIELDS_TYPE),
        ("http_fields", _HEADER_FIELDS_TYPE),
        ("payload", pa.binary()),
    ]
)
_INDEX_DDL = "file string, offset bigint, length bigint, record_type string, record_id string, url string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _format_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return format_record(
        fields, format_header("HTTP/1.1 200 OK", http_fields) + page["payload"]
    )


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (_format_page_record(page, date) for page in _rows(batches))
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        compressor = zlib.compressobj(1, wbits=GZIP_WRAPPER)
        with publish_file(path) as archive:
            for record in itertools.chain([first_record], records):
                archive.write(compressor.compress(record))
                if archive.tell() >= archive_bytes:
                    break
            archive.write(compressor.flush())
        yield pa.record_batch([[path]], schema=_ARCHIVE_SCHEMA)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to whole-file gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id is written as a response record and the rest as revisit records without a payload. Rows tied
    for the largest id are all responses, and a null id counts as the smallest. Null HTML becomes an
    empty payload, and a null URL becomes ``about:blank``.

    ``folder`` must be new. The result has the ``path`` of every archive. Use these paths rather than
    listing the folder, which may contain leftover files from earlier attempts of retried tasks.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        sha1(payload).alias("digest"),
    ).withColumns(
        {
            "shared": when(col("payload_bytes") >= min_revisit_bytes, col("digest")),
            "rank": struct(
                col("page_id").isNull(), bitwise_not("page_id"), "page_id", "url"
            ),
        }
    )
    is_response = col("page_id").eqNullSafe(col("first.page_id"))
    records_df = with_group_minimum(hashed_df, ["shared"], "rank", "first").select(
        "page_id",
        "url",
        "payload_bytes",
        "digest",
        when(is_response, col("payload")).otherwise(lit(b"")).alias("payload"),
        when(~is_response, struct("first.page_id", "first.url")).alias("original"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition,
        files.make_folder(pages_df.sparkSession, folder),
        date,
        archive_bytes,
    )
    return materialize(map_partitions(records_df, write_partition, _ARCHIVE_SCHEMA))


def _normalize(source_path: str, folder: str) -> str:
    """Write a seekable copy of an archive and its index, and return the copy's path.

    File names and contents depend only on the source, so task retries are idempotent.
    """
    name = f"{hashlib.sha256(source_path.encode()).hexdigest()[:16]}-{posixpath.basename(source_path)}"
    with (
        open_file(source_path) as compressed,
        gzip.open(compressed) as source,
        publish_file(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        publish_file(f"{folder}/{name}") as archive,
    ):
        try:
            for fields, offset, length in copy_as_gzip_members(source, archive):
                entry = {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise ValueError(f"{source_path} is damaged: {exc}") from exc
    return f"{folder}/{name}"


def normalize_archives(archives_df: DataFrame, folder: str) -> DataFrame:
    """Rewrite the gzip archive at each distinct ``path`` into the new ``folder`` and return the index.

    The input may have any number of gzip members with arbitrary boundaries. A corrupt archive fails
    the job. See :func:`read_index` for the output columns.
    """

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in _rows(batches):
            yield pa.record_batch(
                [[_normalize(archive["path"], output_folder)]], schema=_ARCHIVE_SCHEMA
            )

    output_folder = files.make_folder(archives_df.sparkSession, folder)
    paths_df, metrics = materialize_with_metrics(
        archives_df.select("path").dropna().distinct(), rows=count("*")
    )
    materialize(
        map_partitions(
            paths_df.repartition(max(metrics["rows"], 1)),
            normalize_partition,
            _ARCHIVE_SCHEMA,
        )
    )
    return read_index(archives_df.sparkSession, output_folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``path``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    index_df = spark.read.json(
        folder, _INDEX_DDL, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index_df.withColumn(
        "path", concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    ).drop("file")


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, entries in itertools.groupby(_rows(batches), itemgetter("path")):
        with open_file(path) as archive:
            for entry in entries:
                record = zlib.decompress(
                    archive.read_at(entry["length"], entry["offset"]), GZIP_WRAPPER
                )
                records.append(dict(zip(_RECORD_SCHEMA.names, parse_record(record))))
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the records referenced by ``index_df``. Filter the index first to read a subset.

    ``fields`` and ``http_fields`` map lowercased header names to values. ``payload`` is the HTTP
    body as stored, or the entire content block for non-HTTP records.
    """
    return map_partitions(
        index_df.select("path", "offset", "length"), _fetch_records, _RECORD_SCHEMA
    )
