"""Parquet tables with exactly-once streaming writes.

Each micro-batch, or *epoch*, overwrites its own partition. An epoch that is retried after a crash
reads only earlier epochs, so it writes the same data to the same partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, hour, lit, minute, unix_date

from orderloom import files
from orderloom.operators.columns import union_all
from orderloom.operators.rows import keep_first
from orderloom.scratch import materialize, short_lived_scratch

EPOCH = "epoch"
EPOCHS_PER_SNAPSHOT = 50

_COMMIT_MARKER_PREFIX = "_written-epoch-"
_PART = "_part"
_KEYS_PER_PART = 2**16
_MAX_PARTS_IN_FILTER = 1000


class EpochTable:
    """A table with one partition per epoch.

    If ``kept`` is set, the partitions form a ring buffer of that size, where each new epoch
    overwrites an expired one. Otherwise all epochs are retained.
    """

    def __init__(self, spark: SparkSession, path: str, kept: int | None = None):
        self.spark = spark
        self.path = path
        self.kept = kept

    def write(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Overwrite the epoch's partition with ``rows`` and return them read back from storage."""
        rows.withColumn(EPOCH, lit(epoch)).write.parquet(
            self._folder(epoch), "overwrite"
        )
        files.write_text(
            self.spark, f"{self._folder(epoch)}/{_COMMIT_MARKER_PREFIX}{epoch}"
        )
        return self.spark.read.schema(rows.schema).parquet(self._folder(epoch))

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read epochs ``first`` through ``last`` (all by default), including the epoch column."""
        last = self.last_epoch() if last is None else last
        if not files.exists(
            self.spark, f"{self._folder(first)}/{_COMMIT_MARKER_PREFIX}{first}"
        ):
            raise FileNotFoundError(
                f"epoch {first} of {self.path} has expired or was never written"
            )
        return self.spark.read.parquet(*map(self._folder, range(first, last + 1)))

    def last_epoch(self) -> int:
        """Return the latest committed epoch."""
        if markers := files.glob(self.spark, self.path, f"*/{_COMMIT_MARKER_PREFIX}*"):
            return max(
                int(marker.rpartition(_COMMIT_MARKER_PREFIX)[2]) for marker in markers
            )
        raise FileNotFoundError(f"nothing has been written to {self.path} yet")

    def _folder(self, epoch: int) -> str:
        return f"{self.path}/slot={epoch % self.kept if self.kept else epoch}"


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    An epoch normally writes only the changed rows, and readers take the latest version of each key.
    Periodically an epoch writes a full snapshot, so reads never go further back than that snapshot.
    Two snapshots are retained, and older epochs expire.

    Files are sorted by *part*, a range bucket of the first key, to enable data skipping on lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        epochs_per_snapshot: int = EPOCHS_PER_SNAPSHOT,
    ):
        self.epochs = EpochTable(spark, path, kept=2 * epochs_per_snapshot)
        self.keys = list(keys)
        self.epochs_per_snapshot = epochs_per_snapshot

    def upsert(self, changes_df: DataFrame, epoch: int) -> DataFrame:
        """Upsert the epoch's changes and return them read back from storage."""
        df = changes_df.withColumns(
            {_PART: self._part(changes_df), "_changed": lit(True)}
        )
        with short_lived_scratch(self.epochs.spark):
            if epoch and epoch % self.epochs_per_snapshot == 0:
                unchanged_flag = {"_changed": lit(False)}
                df = self._merged(
                    epoch - 1,
                    lambda old_df: old_df.withColumns(unchanged_flag),
                    materialize(df),
                )
            written_df = self.epochs.write(
                df.sortWithinPartitions("_changed", _PART), epoch
            )
        return written_df.filter("_changed").select(*changes_df.columns)

    def current(
        self, epoch: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the table as of ``epoch``, which defaults to the latest.

        ``matching`` limits the read to the given key values. It must contain the first key column
        and may contain the others.
        """
        part_filter = lit(True)
        if matching is not None:
            parts = (
                matching.select(self._part(matching))
                .distinct()
                .take(_MAX_PARTS_IN_FILTER + 1)
            )
            if len(parts) <= _MAX_PARTS_IN_FILTER:
                part_filter = col(_PART).isin([part for (part,) in parts])

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return (
                df.filter(part_filter)
                .join(matching, matching.columns, "left_semi")
                .select(*df.columns)
            )

        as_of_epoch = self.epochs.last_epoch() if epoch is None else epoch
        return self._merged(as_of_epoch, filter_by_keys).drop(_PART, "_changed")

    def _merged(
        self,
        epoch: int,
        prepare: Callable[[DataFrame], DataFrame],
        pending_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key. Only the deltas are ranked; the snapshot is just filtered."""
        snapshot_epoch = epoch - epoch % self.epochs_per_snapshot
        snapshot_df = prepare(self.epochs.read(snapshot_epoch, snapshot_epoch)).drop(
            EPOCH
        )
        delta_dfs = (
            [prepare(self.epochs.read(snapshot_epoch + 1, epoch))]
            if epoch > snapshot_epoch
            else []
        )
        if pending_df is not None:
            delta_dfs.append(pending_df.withColumn(EPOCH, lit(epoch + 1)))
        if not delta_dfs:
            return snapshot_df
        changes_df = union_all(delta_dfs)
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        return (
            keep_first(changes_df, self.keys, [desc(EPOCH)])
            .drop(EPOCH)
            .unionByName(unchanged_df)
        )

    def _part(self, rows: DataFrame) -> Column:
        """Bucket the first key by ID range, or by minute if it is a timestamp."""
        key = col(self.keys[0])
        if dict(rows.dtypes)[self.keys[0]].startswith("timestamp"):
            return (
                unix_date(key.cast("date")).cast("bigint") * 1440
                + hour(key) * 60
                + minute(key)
            )
        return floor(key / _KEYS_PER_PART)


class RunningTotals:
    """Incremental sums per group over a keyed table whose rows can be updated or change group.

    Each epoch adds its new rows to the previous totals and retracts the rows they replace, so only
    changed rows are shuffled. Summed columns should be integers or decimals.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        group_cols: Sequence[str],
        epochs_per_snapshot: int = EPOCHS_PER_SNAPSHOT,
    ):
        self.rows = KeyedTable(spark, f"{path}/rows", keys, epochs_per_snapshot)
        self.totals = EpochTable(spark, f"{path}/totals", kept=3)
        self.groups = list(group_cols)

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Apply changed rows to the totals, summing all columns except the key and grouping columns."""
        measure_cols = [
            name
            for name in changes_df.columns
            if name not in (*self.rows.keys, *self.groups)
        ]

        def apply_sign(rows: DataFrame, sign: str) -> DataFrame:
            signed_exprs = (f"{sign}{name} AS {name}" for name in measure_cols)
            return rows.selectExpr(*self.groups, f"{sign}1L AS _rows", *signed_exprs)

        written_df = self.rows.upsert(changes_df, epoch)
        entries_df = apply_sign(written_df, "+")
        if epoch:
            replaced_df = self.rows.current(
                epoch - 1, matching=written_df.select(*self.rows.keys)
            )
            entries_df = entries_df.union(apply_sign(replaced_df, "-")).union(
                self._totals_after(epoch - 1)
            )
        # Cast each sum back to its input type, which could otherwise widen with every epoch.
        dtypes = dict(entries_df.dtypes)
        sum_exprs = (
            F.sum(name).cast(dtypes[name]).alias(name)
            for name in ("_rows", *measure_cols)
        )
        self.totals.write(
            entries_df.groupBy(*self.groups).agg(*sum_exprs).filter("_rows > 0"), epoch
        )

    def current(self) -> DataFrame:
        return self._totals_after(self.totals.last_epoch()).drop("_rows")

    def _totals_after(self, epoch: int) -> DataFrame:
        return self.totals.read(epoch, epoch).drop(EPOCH)
