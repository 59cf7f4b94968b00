"""Audit logging: one row per run in the warehouse's ``audit_logs`` table.

Write failures are reported in the application log and never affect the outcome of a run.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderloom.feed import RUN_TS
from orderloom.functions.dates import timestamp_literal
from orderloom.model import RUN_LOG
from orderloom.sources.warehouse import LOAD_ID, Warehouse

GLOBAL, INCREMENTAL = MODES = ("GLOBAL", "INCREMENTAL")
SUCCESS, FAILED = "SUCCESS", "FAILED"

_MAX_MODE_LENGTH = RUN_LOG.fields[2].max_length

logger = logging.getLogger(__name__)


def log_runs(warehouse: Warehouse, load_id: str, mode: str, runs_df: DataFrame) -> None:
    """Append ``runs_df`` to the run log.

    Expects the columns ``nth`` (1-based), ``run_ts``, ``orders`` and ``problem`` (null on success).
    Log IDs continue from the current maximum. Writes are idempotent per ``load_id``, so a restarted
    job logs its result only once.
    """
    try:
        max_log_id = 0
        if warehouse.exists(RUN_LOG.name):
            max_log_id = (
                warehouse.read(RUN_LOG.name).agg(F.max("log_id")).first()[0] or 0
            )
        entries_df = runs_df.select(
            (col("nth").cast("bigint") + max_log_id).alias("log_id"),
            col(RUN_TS).alias("fecha_ejecucion"),
            lit(str(mode)[:_MAX_MODE_LENGTH]).alias("tipo_carga"),
            when(col("problem").isNull(), SUCCESS).otherwise(FAILED).alias("estado"),
            col("orders").cast("bigint").alias("filas_insertadas"),
            col("problem").cast("string").alias("mensaje_error"),
            lit(load_id).alias(LOAD_ID),
        )
        warehouse.append(RUN_LOG.name, entries_df)
    except Exception:
        logger.exception("could not write to %s", RUN_LOG.name)


def log_run(
    warehouse: Warehouse,
    load_id: str,
    mode: str,
    run_ts: datetime,
    orders: int = 0,
    error: Exception | None = None,
) -> None:
    """Log a single run, with its order count on success or its error message on failure."""
    run_df = warehouse.spark.range(1, 2, numPartitions=1).select(
        col("id").alias("nth"),
        timestamp_literal(run_ts).alias(RUN_TS),
        lit(orders).alias("orders"),
        lit(None if error is None else str(error) or repr(error)).alias("problem"),
    )
    log_runs(warehouse, load_id, mode, run_df)
