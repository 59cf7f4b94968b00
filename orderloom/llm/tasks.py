"""Helpers for running NumPy code in Spark tasks: code distribution, input batching and Arrow output."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import orderloom
from orderloom import files
from orderloom.llm.arrays import slices_by_weight
from orderloom.scratch import new_application_path
from orderloom.session import changed_settings

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_app_ids:
            return
        package_dir = Path(orderloom.__file__).parent
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_application_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(app_id)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when a query ends instead of waiting for garbage collection."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _release_memory_after(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield all batches, then release unused Arrow memory.

    Workers are reused, so Arrow would otherwise retain one step's memory while NumPy needs it.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through ``func``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: _release_memory_after(func(batches)), from_arrow_schema(schema)
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group as a single table. The caller must ensure that group sizes are bounded."""
    ship_library(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(
        lambda group: pa.Table.from_batches(_release_memory_after(func(group)), schema),
        from_arrow_schema(schema),
    )


def stream_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``func`` with each group's integer key and batch iterator, so groups may be of any size."""

    def process_group(
        keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _release_memory_after(func(keys[0].as_py(), batches))

    ship_library(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(process_group, from_arrow_schema(schema))


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``keys``."""
    ship_library(left.sparkSession)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.Table.from_batches(
            _release_memory_after(func(lhs, rhs)), schema
        ),
        from_arrow_schema(schema),
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def make_record_batch(schema: pa.Schema, rows: int, /, **columns) -> pa.RecordBatch:
    """Build a batch with ``schema``. Python integers are repeated for every row; omitted columns are null."""

    def build_column(field: pa.Field) -> pa.Array:
        values = columns.get(field.name)
        if values is None:
            return pa.nulls(rows, field.type)
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(
            np.full(rows, values) if isinstance(values, int) else values, field.type
        )

    return pa.RecordBatch.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )
