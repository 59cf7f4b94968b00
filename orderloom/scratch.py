"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A result that several steps read is written once as Parquet. Unlike a cache, it survives the
loss of any executor, each reader scans only its own columns, and the planner knows its real
size when it decides whether to broadcast it.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from orderloom import files
from orderloom.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20

_application_dirs: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the enclosing :func:`short_lived_scratch`, or else the application."""
    if scratch_dir := _scoped_scratch_dir.get():
        return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex[:12]}"
    return new_application_path(spark, prefix)


def new_application_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's temporary directory, which is deleted on exit."""
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_dirs:
            application_dir = f"{checkpoint_dir}/orderloom-{uuid.uuid4().hex}"
            files.make_temp_folder(spark, application_dir)
            _application_dirs[cache_key] = application_dir
    return f"{_application_dirs[cache_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it exits.

    A long-running application, such as a streaming job, would otherwise keep them indefinitely.
    """
    with files.transient_folder(spark, new_scratch_path(spark, "block")) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return that table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage."""
    return store(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the bytes written, without an extra Spark job."""
    path = new_scratch_path(rows.sparkSession, "step")
    return store(rows, path), files.size(rows.sparkSession, path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return the aggregate ``metrics`` computed on the result."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(
            *(expr.alias(name) for name, expr in metrics.items())
        ).first(),
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the Parquet output is at most 64 MiB."""
    materialized_df, size_bytes = materialize_with_size(rows)
    return (
        broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )
