"""Read a delivery of order lines, preserving its raw headers and assigning row numbers."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from orderloom import feed
from orderloom.concurrency import run_concurrently
from orderloom.errors import HeaderError, LoadError
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.functions.dates import normalize_timestamp_text
from orderloom.operators.columns import (
    normalize_headers,
    normalize_name,
    require_columns,
    with_raw_headers,
)
from orderloom.operators.conformance import with_feed_types
from orderloom.sources import csv_files
from orderloom.sources.csv_files import CsvOptions
from orderloom.sources.positions import (
    FILE_NAME,
    IS_FIRST_IN_FILE,
    PATH,
    SEQUENCE,
    SPLIT,
    with_positions,
)

FORMATS = ("csv", "parquet")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A file or directory of order lines.

    CSV fields are matched by each file's header, so reordered and extra columns are allowed. With
    ``by_position``, they must instead follow the standard column order, regardless of header names.
    ``date_formats`` are Spark datetime patterns to try before the default formats. For the other
    options, see :class:`orderloom.sources.csv_files.CsvOptions`.
    """

    path: str
    format: str = "csv"
    by_position: bool = False
    encoding: str = csv_files.ENCODING
    null_tokens: Sequence[str] = csv_files.NULL_TOKENS
    date_formats: Sequence[str] = ()
    multi_line: bool = False
    decimal_integers: bool = False

    def read(self, spark: SparkSession, quarantine_path: str) -> DataFrame:
        """Return the records with ``row_no``, appending malformed CSV lines to ``quarantine_path``.

        Raises ``LoadError`` if the delivery has malformed lines and no valid records.
        """
        if self.format not in FORMATS:
            raise LoadError(
                f"unknown format {self.format!r}; use one of {', '.join(FORMATS)}"
            )
        if self.format == "parquet":
            return self._read_parquet(spark)
        valid_df, malformed_df = self.parse(self.lines(spark.read))
        _, quarantined_count, has_no_valid_rows = run_concurrently(
            spark,
            lambda: malformed_df.write.parquet(quarantine_path, "append"),
            malformed_df.count,
            valid_df.isEmpty,
        )
        if quarantined_count:
            message = f"{quarantined_count} unreadable lines were quarantined at {quarantine_path}"
            if has_no_valid_rows:
                raise LoadError(f"the delivery has no readable line; {message}")
            logger.warning(message)
        return valid_df

    def lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the lines of the CSV files, as a batch or a stream."""
        return csv_files.read_lines(reader, self.path, self._csv)

    def parse(self, lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Parse the output of :meth:`lines` into valid records and malformed lines. Requires complete files."""
        if self.by_position:
            scan = csv_files.parse_lines(lines_df, feed.FEED_SCHEMA, self._csv)
            first_header = scan.headers.orderBy(ROW_NO).first()
            raw_headers = _get_unambiguous_headers(
                csv_files.split_header(first_header.line if first_header else "")
            )
        else:
            lines_df, variants = csv_files.with_header_variants(lines_df)
            column_orders = [
                _validate_and_normalize_header(variant) for variant in variants or [[]]
            ]
            raw_headers = {}
            for names, variant in zip(column_orders, variants):
                raw_headers |= {
                    name: raw_name or name
                    for name, raw_name in zip(names, variant)
                    if name not in raw_headers
                }
            schema = StructType(
                [
                    StructField(name, feed.COLUMN_TYPES.get(name, StringType()))
                    for name in raw_headers
                ]
            )
            scan = csv_files.parse_lines(lines_df, schema, self._csv, column_orders)
        return (
            with_raw_headers(self._respell_dates(scan.records), raw_headers),
            scan.bad_lines,
        )

    @property
    def _csv(self) -> CsvOptions:
        return CsvOptions(
            self.encoding, self.null_tokens, self.multi_line, self.decimal_integers
        )

    def _read_parquet(self, spark: SparkSession) -> DataFrame:
        raw_df = spark.read.parquet(self.path)
        if ROW_NO not in map(normalize_name, raw_df.columns):
            position_columns = {
                PATH: col("_metadata.file_path"),
                SPLIT: lit(0),
                SEQUENCE: col("_metadata.row_index"),
            }
            raw_df = with_positions(raw_df.withColumns(position_columns)).drop(
                IS_FIRST_IN_FILE
            )
        df = normalize_headers(raw_df)
        return with_raw_headers(
            self._respell_dates(with_feed_types(df)),
            dict(zip(df.columns, raw_df.columns)),
        )

    def _respell_dates(self, df: DataFrame) -> DataFrame:
        if not self.date_formats:
            return df
        require_columns(df.columns, feed.DATE_COLUMNS)
        return df.withColumns(
            {
                name: normalize_timestamp_text(col(name), self.date_formats)
                for name in feed.DATE_COLUMNS
            }
        )


def _validate_and_normalize_header(header: list[str]) -> list[str]:
    """Return the normalized column names. Raise if required columns are missing or names collide."""
    require_columns(header, feed.REQUIRED_COLUMNS)
    names = [
        normalize_name(raw_name) or f"unnamed_{position}"
        for position, raw_name in enumerate(header, 1)
    ]
    name_counts = Counter([*names, FILE_NAME, RUN_TS])
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise HeaderError(f"headers collide once normalised: {', '.join(duplicates)}")
    return names


def _get_unambiguous_headers(header: list[str]) -> dict[str, str]:
    """Map standard columns to raw headers, omitting headers that are empty or collide with another column."""
    raw_headers = dict(zip(feed.FEED_SCHEMA.names, header))
    name_counts = Counter(["", FILE_NAME, ROW_NO, RUN_TS])
    for name in feed.FEED_SCHEMA.names:
        name_counts.update({name, raw_headers.get(name, name).lower()})
    return {
        name: raw_name
        for name, raw_name in raw_headers.items()
        if name_counts[raw_name.lower()] == 1
    }
