"""Row-level cleaning steps: deduplication, normalization, type conversion, sampling and date shifting."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderloom.functions.dates import (
    parse_timestamp,
    parse_timestamp_strict,
    timestamp_literal,
)
from orderloom.functions.text import tidy_label
from orderloom.operators.columns import column
from orderloom.scratch import materialize

_FILTER_WORDS = 2**19
"""Size of the duplicate-key Bloom filter, in 64-bit words. At most this many rows are broadcast."""


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return a predicate that all given columns are non-null. It can be pushed down to Parquet scans."""
    predicate = lit(True)
    for name in col_names:
        predicate &= col(name).isNotNull()
    return predicate


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark runs a filtered ``row_number`` as a window group limit on both sides of the shuffle. Each
    map task emits at most ``limit`` rows per key, so even a heavily skewed key does not overload
    a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row. Null is treated as a regular key value.

    Duplicates are reduced map-side before the shuffle (see :func:`top_per_key`), and only the
    columns used downstream are read and shuffled.
    """
    return top_per_key(rows, keys, order_by, 1, "_copy").drop("_copy")


def keep_first_in_place(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    filter_words: int = _FILTER_WORDS,
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, optimized for wide rows with few duplicates.

    The input is scanned three times. The first scan counts only the keys, and each duplicate key
    sets a bit in a bounded-size Bloom filter. Rows whose bit is unset are unique and skip the
    shuffle. The rest are shuffled and compared by their actual keys, so false positives cost time
    but never change the result.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    word_idx = pmod(shiftright("_hash", 6), lit(filter_words))
    bit_idx = pmod("_hash", lit(64)).cast("int")
    duplicates_df = hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
    bloom_df = materialize(
        duplicates_df.groupBy(word_idx.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )

    probed_df = hashed_df.withColumn("_word", word_idx).join(
        broadcast(bloom_df), "_word", "left"
    )
    is_hit = getbit(coalesce("_bits", lit(0)), bit_idx) == 1
    unique_df, candidates_df = (
        probed_df.filter(cond).select(*map(column, rows.columns))
        for cond in (~is_hit, is_hit)
    )
    return unique_df.union(keep_first(candidates_df, keys, order_by))


def normalize_label_columns(rows: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Normalize the given label columns, skipping any that are missing from ``rows``."""
    existing_cols = [name for name in col_names if name in rows.columns]
    return rows.withColumns({name: tidy_label(col(name)) for name in existing_cols})


def parse_dates(
    rows: DataFrame, col_names: Iterable[str], strict: bool = False
) -> DataFrame:
    """Convert the given columns to ``timestamp_ntz``, skipping any that are missing from ``rows``.

    Unparseable strings become null or, if ``strict``, fail the job.
    """
    parse = parse_timestamp_strict if strict else parse_timestamp
    dtypes = dict(rows.dtypes)

    def convert_to_timestamp(name: str) -> Column:
        value = column(name)
        return parse(value) if dtypes[name] == "string" else value.cast("timestamp_ntz")

    return rows.withColumns(
        {name: convert_to_timestamp(name) for name in col_names if name in dtypes}
    )


def sample_exactly(
    rows: DataFrame, id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the lowest seeded hashes of the unique ``id_col``, so the sample does not
    depend on row order or partitioning. Each task emits at most ``sample_size`` rows.
    """
    return rows.orderBy(xxhash64(lit(seed), id_col), id_col).limit(sample_size)


def rebase_dates(
    rows: DataFrame, start_col: str, end_col: str, anchor: date
) -> DataFrame:
    """Set ``start_col`` to ``anchor`` and shift ``end_col`` equally; ``end_col`` is null if either was."""
    new_start = timestamp_literal(anchor)
    return rows.withColumns(
        {
            start_col: new_start,
            end_col: new_start + (column(end_col) - column(start_col)),
        }
    )
