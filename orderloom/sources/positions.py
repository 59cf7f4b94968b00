"""Assign row numbers within a delivery, ordered by file name and then by position in the file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from orderloom.feed import ROW_NO
from orderloom.operators.ordered import scan_in_order, sum_before
from orderloom.scratch import broadcast_if_small, materialize

FILE_NAME = "file_name"

# Scan metadata: a row's file path, split start offset and increasing sequence number within the split.
PATH = "_path"
SPLIT = "_split"
SEQUENCE = "_sequence"

IS_FIRST_IN_FILE = "_opens_file"


def extract_file_name(path: Column) -> Column:
    """Extract the file name from ``path``. Files under ``file_name=NAME`` are chunks of one file, ``NAME``."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    partition_value = nullif(regexp_extract(path, f"/{FILE_NAME}=([^/]+)/", 1), lit(""))
    return coalesce(
        percent_decode(percent_decode(partition_value)),
        percent_decode(substring_index(path, "/", -1)),
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Replace ``PATH``, ``SPLIT`` and ``SEQUENCE`` with ``file_name``, ``row_no`` and ``IS_FIRST_IN_FILE``.

    Only one summary row per split is sorted. For up to a few million splits, the summaries are
    broadcast, so the input rows are numbered without being shuffled.
    """
    splits_df = df.groupBy(PATH, SPLIT).agg(
        extract_file_name(col(PATH)).alias(FILE_NAME),
        F.min(SEQUENCE).alias("_first"),
        (F.max(SEQUENCE) - F.min(SEQUENCE) + 1).alias("_span"),
    )
    offsets_df = scan_in_order(
        splits_df, [], [FILE_NAME, PATH, SPLIT], _earlier=sum_before(col("_span"))
    )
    index_in_split = col(SEQUENCE) - col("_first")
    position_columns = {
        ROW_NO: col("_earlier") + index_in_split + 1,
        IS_FIRST_IN_FILE: (col(SPLIT) == 0) & (index_in_split == 0),
    }
    return (
        df.withColumn(PATH, xxhash64(PATH))
        .join(
            broadcast_if_small(offsets_df.withColumn(PATH, xxhash64(PATH))),
            [PATH, SPLIT],
        )
        .withColumns(position_columns)
        .drop(PATH, SPLIT, SEQUENCE, "_first", "_span", "_earlier")
    )


def ensure_row_no(df: DataFrame) -> DataFrame:
    """Add ``row_no`` in the current row order if missing, and materialize to keep the values stable."""
    if ROW_NO in df.columns:
        return df
    return materialize(df.withColumn(ROW_NO, monotonically_increasing_id()))
