"""The Bronze store: raw deliveries with parsed dates, stored as Parquet and partitioned by month.

A *load* is one partition, ``year=YYYY/month=MM/load_name=NAME``. Writing a load overwrites only that
partition, so reruns are idempotent and a full reload preserves batch loads and any months it does
not cover. Rows without an order date go to Spark's default partition, whose year and month read as null.

Files keep a delivery's raw headers. The ``_layouts`` directory maps each set of headers to column
names and types, so reads need no schema inference and open only the requested loads.
"""

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    format_string,
    hour,
    lit,
    minute,
    month,
    struct,
    year,
)
from pyspark.sql.types import StructField, StructType

from orderloom import feed, files
from orderloom.errors import LoadError
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.functions.dates import timestamp_literal, pad_two_digits
from orderloom.functions.ids import run_prefix
from orderloom.operators.columns import (
    column,
    empty_frame,
    normalize_headers,
    union_all,
)
from orderloom.operators.conformance import with_feed_types
from orderloom.operators.rows import keep_first, parse_dates
from orderloom.scratch import materialize
from orderloom.sources.positions import FILE_NAME

BRONZE_DIR = "bronze/supply_chain"
PARTITION_COLUMNS = ("year", "month", "load_name")

GLOBAL_LOAD, BATCH_LOAD, STREAM_LOAD, COMPACTED_LOAD = KINDS = (
    "global_load",
    "batch",
    "stream",
    "compacted",
)
"""Load kinds. Every load name starts with one of these prefixes."""

INCREMENTAL_KINDS = KINDS[1:]

RUN_ID = "run_id"
"""Distinguishes the rows of one full delivery from rows that earlier deliveries left in other months."""

# Optional lineage columns. They read as null for loads that lack them.
_LINEAGE_COLUMN_TYPES = {
    FILE_NAME: "string",
    RUN_ID: "string",
    "filed_year": "int",
    "filed_month": "string",
}

_LAYOUT_ID = "layout_id"
_METADATA_COLUMNS = (
    ROW_NO,
    RUN_TS,
    _LAYOUT_ID,
    *_LINEAGE_COLUMN_TYPES,
    *PARTITION_COLUMNS,
)


def new_run_id() -> str:
    """Return a timestamp-based run ID that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")


def month_columns(timestamp: Column) -> dict[str, Column]:
    return {"year": year(timestamp), "month": pad_two_digits(month(timestamp))}


def batch_loads(batches_df: DataFrame, unique_names: bool = False) -> DataFrame:
    """Return each batch's ``run_ts`` and target partition (``year``, ``month`` and ``load_name``).

    The batch date is its first row's order date, falling back to the run timestamp. The load name is
    ``batch_DD_HHMM``, built from that day and the run's hour and minute. These names can collide;
    ``unique_names`` appends the run prefix to prevent this.
    """
    dates_df = normalize_headers(batches_df).select(
        RUN_TS, ROW_NO, col(feed.ORDER_DATE).alias("dated")
    )
    first_rows_df = keep_first(dates_df, [RUN_TS], [ROW_NO])
    run_ts = col(RUN_TS)
    batch_date = coalesce("dated", run_ts)
    load_name = format_string(
        f"{BATCH_LOAD}_%02d_%02d%02d",
        dayofmonth(batch_date),
        hour(run_ts),
        minute(run_ts),
    )
    if unique_names:
        load_name = concat_ws("_", load_name, run_prefix(run_ts))
    loads_df = parse_dates(first_rows_df, ["dated"]).withColumns(
        month_columns(batch_date) | {"load_name": load_name}
    )
    return loads_df.select(RUN_TS, *PARTITION_COLUMNS)


def _standardize_columns(raw_df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows with normalised column names, and a mapping from each name to its raw header.

    Feed columns are cast to their standard types and extra columns to strings, so that loads from
    different deliveries have compatible schemas.
    """
    df = normalize_headers(raw_df)
    headers = {
        name: header
        for name, header in zip(df.columns, raw_df.columns)
        if name not in _METADATA_COLUMNS and header.lower() not in _METADATA_COLUMNS
    }
    column_types = {
        name: "string"
        for name in df.columns
        if name not in (*feed.COLUMN_TYPES, RUN_TS)
    } | _LINEAGE_COLUMN_TYPES
    casts = {
        name: column(name).try_cast(column_types[name])
        for name in df.columns
        if name in column_types
    }
    return (
        parse_dates(with_feed_types(df), [*feed.DATE_COLUMNS, RUN_TS]).withColumns(
            casts
        ),
        headers,
    )


class Bronze:
    """The Bronze store of the data lake at ``lake``, which may be any Hadoop-compatible path."""

    def __init__(self, spark: SparkSession, lake: str):
        self.spark = spark
        self.path = f"{lake}/{BRONZE_DIR}"

    def land_full(
        self, raw_df: DataFrame, run_ts: datetime, run_id: str | None = None
    ) -> None:
        """Write a full delivery as one global load per order month."""
        self.land_by_month(
            raw_df, run_ts, GLOBAL_LOAD, **{RUN_ID: lit(run_id or new_run_id())}
        )

    def land_by_month(
        self, raw_df: DataFrame, run_ts: datetime, load_name: str, **lineage: Column
    ) -> None:
        """Write one load named ``load_name`` per order month (see ``KINDS`` for valid prefixes)."""
        df, headers = _standardize_columns(raw_df)
        lineage |= {RUN_TS: timestamp_literal(run_ts), "load_name": lit(load_name)}
        [kind] = filter(load_name.startswith, KINDS)
        self._write(
            df.withColumns(lineage | month_columns(col(feed.ORDER_DATE))), kind, headers
        )

    def land_batches(self, batches_df: DataFrame, unique_names: bool = False) -> None:
        """Write each batch as one load (see :func:`batch_loads`), in a single write operation.

        This is equivalent to writing the batches in chronological order: if two map to the same
        partition, only the later one is kept.
        """
        loads_df = batch_loads(batches_df, unique_names)
        if not unique_names:
            loads_df = loads_df.groupBy(*PARTITION_COLUMNS).agg(
                F.max(RUN_TS).alias(RUN_TS)
            )
        df, headers = _standardize_columns(batches_df)
        self._write(df.join(materialize(loads_df), RUN_TS), BATCH_LOAD, headers)

    def compact_batches_into(self, target: "Bronze") -> None:
        """Compact all incremental loads into one load per actual order month in ``target``.

        Redelivered rows are deduplicated. ``filed_year`` and ``filed_month`` record each row's
        original partition, so compaction is idempotent. The source store is not modified.
        """
        df = self.read(INCREMENTAL_KINDS)
        original_partition = {
            f"filed_{part}": coalesce(f"filed_{part}", part)
            for part in ("year", "month")
        }
        deduplicated_df = keep_first(
            df.withColumns(original_partition),
            [RUN_TS, FILE_NAME, ROW_NO],
            list(original_partition),
        )
        target_partition = month_columns(col(feed.ORDER_DATE)) | {
            "load_name": lit(COMPACTED_LOAD)
        }
        target._write(deduplicated_df.withColumns(target_partition), COMPACTED_LOAD, {})

    def rewrite(
        self, loads_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the loads listed in ``loads_df`` and overwrite them, keeping their raw headers."""
        partitions_df = loads_df.select(struct(*PARTITION_COLUMNS).alias("_load"))
        for kind in KINDS:
            for df, headers in self._by_layout(kind):
                self._write(
                    transform(
                        df.join(
                            partitions_df,
                            struct(*PARTITION_COLUMNS) == partitions_df["_load"],
                            "left_semi",
                        )
                    ),
                    kind,
                    headers,
                )

    def read(self, kinds: Sequence[str] = KINDS) -> DataFrame:
        """Read loads of the given kinds with normalised headers. Filters on ``PARTITION_COLUMNS`` prune partitions."""
        combined_df = union_all(
            [df for kind in kinds for df, _ in self._by_layout(kind)]
            or [self._nothing()]
        )
        missing_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in _LINEAGE_COLUMN_TYPES.items()
            if name not in combined_df.columns
        }
        return combined_df.withColumns(missing_columns)

    def read_full_delivery(self, run_id: str | None = None) -> DataFrame:
        """Read the rows of one full delivery, defaulting to the latest."""
        df = self.read([GLOBAL_LOAD])
        return df.filter(col(RUN_ID) == (run_id or df.agg(F.max(RUN_ID)).first()[0]))

    def _layouts(self, kind: str) -> str:
        return f"{self.path}/_layouts/{kind}"

    def _by_layout(self, kind: str) -> Iterator[tuple[DataFrame, dict[str, str]]]:
        """For each layout of this load kind, yield its rows with normalised names and its header mapping."""
        if not (
            partition_dirs := files.glob(
                self.spark, self.path, f"year=*/month=*/load_name={kind}*"
            )
        ):
            return
        if not (layout_ids := files.list_names(self.spark, self._layouts(kind))):
            raise LoadError(
                f"{self.path} has {kind} loads, but their layouts are missing"
            )
        for layout_id in layout_ids:
            layout = json.loads(
                files.read_text(self.spark, f"{self._layouts(kind)}/{layout_id}")
            )
            schema, headers = StructType.fromJson(layout["schema"]), layout["headers"]
            read_schema = StructType(
                [StructField(headers.get(f.name, f.name), f.dataType) for f in schema]
            )
            read_schema.add(_LAYOUT_ID, "string").add("year", "integer").add(
                "month", "string"
            ).add("load_name", "string")
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", self.path)
                .parquet(*partition_dirs)
            )
            yield df.filter(col(_LAYOUT_ID) == layout_id).drop(_LAYOUT_ID).toDF(
                *schema.names, *PARTITION_COLUMNS
            ), headers

    def _nothing(self) -> DataFrame:
        metadata_ddl = f"{ROW_NO} bigint, {RUN_TS} timestamp_ntz, year int, month string, load_name string"
        return parse_dates(
            empty_frame(self.spark, f"{feed.FEED_SCHEMA_DDL}, {metadata_ddl}"),
            feed.DATE_COLUMNS,
        )

    def _write(self, df: DataFrame, kind: str, headers: Mapping[str, str]) -> None:
        fields = (
            StructField(f.name, f.dataType)
            for f in df.schema
            if f.name not in PARTITION_COLUMNS
        )
        positions = {name: position for position, name in enumerate(feed.COLUMN_TYPES)}
        schema = StructType(
            sorted(
                fields, key=lambda f: (positions.get(f.name, len(positions)), f.name)
            )
        )
        layout = json.dumps(
            {"schema": schema.jsonValue(), "headers": headers}, sort_keys=True
        )
        layout_id = hashlib.sha256(layout.encode()).hexdigest()[:16]
        if not files.exists(self.spark, f"{self._layouts(kind)}/{layout_id}"):
            files.write_text(self.spark, f"{self._layouts(kind)}/{layout_id}", layout)
        # Rebalance so that a small load produces one file and a large load is split across many tasks.
        (
            df.toDF(*(headers.get(name, name) for name in df.columns))
            .withColumn(_LAYOUT_ID, lit(layout_id))
            .hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.path)
        )
