"""The entry point for loads: read a delivery, load it in the chosen mode and log the run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from orderloom import feed
from orderloom.errors import LoadError
from orderloom.functions.dates import timestamp_literal
from orderloom.operators.columns import normalize_headers, require_columns
from orderloom.plans.cleaning import require_parseable_dates
from orderloom.plans.full_load import (
    ModelOptions,
    load_in_full,
    require_whole_warehouse,
)
from orderloom.plans.incremental_load import BatchesRejectedError, load_batches
from orderloom.plans.rewrite import recover_interrupted_rewrites
from orderloom.scratch import short_lived_scratch
from orderloom.sources.bronze import new_run_id
from orderloom.sources.delivery import Delivery
from orderloom.sources.lake import Lake
from orderloom.sources.run_log import GLOBAL, INCREMENTAL, MODES, log_run
from orderloom.sources.warehouse import Warehouse


def run_load(
    delivery: Delivery,
    lake: Lake,
    warehouse: Warehouse,
    mode: str = INCREMENTAL,
    run_ts: datetime | None = None,
    options: ModelOptions = ModelOptions(),
    strict_dates: bool = False,
) -> None:
    """Load a delivery: ``GLOBAL`` rebuilds the warehouse, ``INCREMENTAL`` appends facts.

    ``run_ts`` defaults to now. An incremental delivery with its own ``run_ts`` column is treated as
    a backlog of batches. With ``strict_dates``, an unparseable date in any row fails the run
    instead of becoming null.

    Every run is logged, and errors are re-raised after logging. A run that fails validation
    leaves the warehouse tables unchanged.
    """
    run_id, run_ts = new_run_id(), run_time(run_ts)
    try:
        if mode not in MODES:
            raise LoadError(f"unknown mode {mode!r}; use {' or '.join(MODES)}")
        with short_lived_scratch(lake.spark):
            raw = read_delivery(delivery, lake, run_id)
            if strict_dates:
                require_parseable_dates(normalize_headers(raw))
            recover_interrupted_rewrites(lake, warehouse)
            if mode == GLOBAL:
                load_in_full(raw, lake, warehouse, run_id, run_ts, options)
            else:
                require_whole_warehouse(lake)
                load_batches(as_batches(raw, run_ts), lake, warehouse, run_id)
    except BatchesRejectedError:
        raise
    except Exception as error:
        log_run(warehouse, f"{run_id}-failed", mode, run_ts, error=error)
        raise


def run_time(timestamp: datetime | None = None) -> datetime:
    """Return ``timestamp``, or the current time, as a naive datetime truncated to seconds."""
    return (timestamp or datetime.now()).replace(microsecond=0, tzinfo=None)


def read_delivery(delivery: Delivery, lake: Lake, run_id: str) -> DataFrame:
    """Read a delivery and validate its headers. Only metadata column names are normalized."""
    raw = delivery.read(lake.spark, lake.quarantine_path(f"bad_lines/{run_id}"))
    normalized_names = normalize_headers(raw).columns
    require_columns(normalized_names, feed.REQUIRED_COLUMNS)
    metadata_columns = (feed.ROW_NO, feed.RUN_TS)
    return raw.toDF(
        *(
            new if new in metadata_columns else old
            for old, new in zip(raw.columns, normalized_names)
        )
    )


def as_batches(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Assign rows without a run timestamp to the ``run_ts`` batch."""
    row_run_ts = col(feed.RUN_TS) if feed.RUN_TS in raw.columns else lit(None)
    return raw.withColumn(
        feed.RUN_TS,
        coalesce(row_run_ts.cast("timestamp_ntz"), timestamp_literal(run_ts)),
    )
