"""Skew-resistant joins that add a value to every row of a key without shuffling them all to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom import files
from orderloom.operators.rows import all_not_null
from orderloom.scratch import materialize, materialize_with_metrics

NUM_SALTS = 4096
"""Number of salt values available to distribute a hot key."""

LOOKUP_BROADCAST_BYTES_SETTING = "spark.orderloom.lookUp.broadcastBytes"
_DEFAULT_LOOKUP_BROADCAST_BYTES = 16 * 2**20
_ROW_BYTES = 48
"""Approximate per-row overhead in a join's hash table, excluding the values."""
_VALUE_BYTES = 8
_SAFETY_FACTOR = 64
"""Skip the size estimation job when the files are this many times smaller than the broadcast threshold."""


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum of ``value_col`` over the rows with the same ``keys``.

    Rows are salted by a hash of ``value_col``, which should therefore vary within a group. Minima
    are computed per salt, combined across at most ``NUM_SALTS`` partial results per group and joined
    back on keys and salt. Groups with a single distinct value need no lookup row. The remaining
    minima are materialized so that Spark can broadcast them if they are small and avoid shuffling
    ``df``. A row with a null key is treated as its own group.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(value_col), lit(NUM_SALTS)))
    partial_agg_df = (
        salted_df.dropna(subset=list(keys))
        .groupBy(*keys, "_salt")
        .agg(F.min(value_col).alias("_least"), F.max(value_col).alias("_greatest"))
    )
    group_window = Window.partitionBy(*keys)
    group_min_df = (
        partial_agg_df.withColumns(
            {
                "_least": F.min("_least").over(group_window),
                "_greatest": F.max("_greatest").over(group_window),
            }
        )
        .filter(col("_least") < col("_greatest"))
        .drop("_greatest")
    )
    return salted_df.join(materialize(group_min_df), [*keys, "_salt"], "left").select(
        *df.columns, coalesce("_least", value_col).alias(output_col)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to a lookup table with few rows per key.

    The lookup is broadcast if its size is at most ``spark.orderloom.lookUp.broadcastBytes``, both
    on disk and in memory. Otherwise, hot keys are salted by ``salt_cols``, which should vary
    within a key. Both strategies return the same rows, and null keys never match.
    """
    limit = int(
        lookup_df.sparkSession.conf.get(
            LOOKUP_BROADCAST_BYTES_SETTING, str(_DEFAULT_LOOKUP_BROADCAST_BYTES)
        )
    )
    if not _input_size_at_most(lookup_df, limit):
        lookup_df = materialize(lookup_df)
    is_well_below_limit = _input_size_at_most(lookup_df, limit // _SAFETY_FACTOR)
    if is_well_below_limit or (
        _input_size_at_most(lookup_df, limit)
        and _estimate_memory_bytes(lookup_df) <= limit
    ):
        return df.join(broadcast(lookup_df), list(keys), "left")
    return _salted_join(df, lookup_df, list(keys), salt_cols)


def _input_size_at_most(df: DataFrame, max_bytes: int) -> bool:
    """Check whether the input files total at most ``max_bytes``.

    Returns False for a source without files, such as a database table, since its size is unknown.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    return bool(paths) and all(
        total <= max_bytes
        for total in accumulate(files.size(spark, path) for path in paths)
    )


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the hash table size of a flat-schema DataFrame, which is several times its size on disk."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(_ROW_BYTES + _VALUE_BYTES * len(df.columns))
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in variable_width_cols), fixed_bytes
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join with salts allocated in proportion to key frequency, replicating lookup rows per salt.

    Fewer than ``NUM_SALTS`` keys can get more than one salt. This bounds both the broadcast list of
    hot keys and the number of replicated rows. Null keys need no replication and use all salts.
    """
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    counts_df, metrics = materialize_with_metrics(key_counts_df, rows=F.sum("_rows"))
    salts_df = counts_df.select(
        *keys, ceil(NUM_SALTS * col("_rows") / (metrics["rows"] or 1)).alias("_salts")
    )
    hot_df = broadcast(salts_df.filter(col("_salts") > 1))

    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(
        xxhash64(*salt_cols), when(all_not_null(keys), n_salts).otherwise(NUM_SALTS)
    )
    salted_df = df.join(hot_df, keys, "left").withColumn("_salt", row_salt)
    replica_df = lookup_df.join(hot_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    # Force a sort-merge join: with no hot keys, Spark would size the lookup by its compressed files and broadcast it.
    return (
        salted_df.drop("_salts")
        .join(replica_df.drop("_salts").hint("merge"), [*keys, "_salt"], "left")
        .drop("_salt")
    )
