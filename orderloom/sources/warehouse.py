"""Warehouse backends that support table reads, overwrites, upserts and idempotent appends."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from orderloom import files, model
from orderloom.concurrency import map_concurrently, run_with_dependencies
from orderloom.errors import LoadError
from orderloom.functions.ids import PREFIX_DIGITS
from orderloom.operators.columns import empty_frame, frame_from_values
from orderloom.scratch import materialize_with_metrics

LOAD_ID = "load_id"
"""String column that identifies the load an appended row belongs to."""

BASE_LOAD = "base"
"""Load ID of the rows written by the last full overwrite."""

LOADS_SCHEMA = f"{LOAD_ID} string, row_count bigint"


class Warehouse(ABC):
    """The interface that all jobs write through.

    Multi-table transactions are not supported, so jobs validate before writing and are idempotent.
    Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Return all rows of the table."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset its load history."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df``, which must have a ``load_id`` column. Replaying a load adds no duplicates."""

    @abstractmethod
    def upsert(self, name: str, df: DataFrame) -> None:
        """Insert ``df``, replacing all stored rows with matching keys. ``df`` is evaluated several times."""

    @abstractmethod
    def withdraw(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys so that their ``load_id`` can be appended again."""

    @abstractmethod
    def loads(self, name: str) -> DataFrame:
        """Return the ``load_id`` and ``row_count`` of each load appended since the last full overwrite."""

    def load_ids(self, name: str) -> DataFrame:
        """Return the ``load_id`` of each appended load without scanning the table."""
        return self.loads(name).select(LOAD_ID)

    def read_outside_batches(self, name: str) -> DataFrame:
        """Return at least the rows outside appended batches, which use their run prefix as the load ID."""
        return self.read(name)

    def read_all(
        self, names: Iterable[str] = tuple(model.SNOWFLAKE)
    ) -> dict[str, DataFrame]:
        names = list(names)
        return dict(zip(names, map_concurrently(self.spark, self.read, names)))

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        """Overwrite several tables, each as soon as its parent tables have been written."""

        def write_table(name: str) -> None:
            self.replace(name, tables[name])
            if on_written:
                on_written(name)

        def get_parents(name: str) -> list[str]:
            foreign_keys = (
                model.TABLES[name].foreign_keys if name in model.TABLES else ()
            )
            return [fk.parent for fk in foreign_keys if fk.parent in tables]

        run_with_dependencies(
            self.spark,
            write_table,
            {
                name: get_parents(name)
                for name in chain(*model.group_by_dependency_level(tables))
            },
        )


def _cast_to_stored_schema(stored_df: DataFrame, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the stored types, which may be wider than declared, so all files share one schema."""
    return df.select(
        *(col(field.name).cast(field.dataType) for field in stored_df.schema)
    )


class PartitionedWarehouse(Warehouse):
    """Base class for Parquet warehouses that store each appended load in its own partition.

    Appending leaves existing files untouched, and replaying a load overwrites only its partition.
    Upserts and deletes rewrite only the partitions that contain the affected keys. Spark writes
    these once to a staging location and swaps them in when the job succeeds.
    """

    @abstractmethod
    def read_with_loads(self, name: str) -> DataFrame:
        """Return all rows of the table, including ``load_id`` if the table is appendable."""

    @abstractmethod
    def _overwrite_table(
        self, name: str, df: DataFrame, partition_cols: list[str]
    ) -> None: ...

    @abstractmethod
    def _overwrite_loads(self, name: str, df: DataFrame) -> None: ...

    @abstractmethod
    def _empty_load(self, name: str, load_id: str) -> None: ...

    @abstractmethod
    def _partition_names(self, name: str) -> list[str]: ...

    def read(self, name: str) -> DataFrame:
        return self.read_with_loads(name).drop(LOAD_ID)

    def read_appended(self, name: str) -> DataFrame:
        """Return the rows appended since the last full overwrite, including their ``load_id``."""
        return self._appendable(name).filter(col(LOAD_ID) != BASE_LOAD)

    def read_outside_batches(self, name: str) -> DataFrame:
        return (
            self._appendable(name)
            .filter(~col(LOAD_ID).rlike(f"^[0-9]{{{PREFIX_DIGITS}}}$"))
            .drop(LOAD_ID)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        if name in model.TABLES and model.TABLES[name].appendable:
            self._overwrite_table(
                name, df.withColumn(LOAD_ID, lit(BASE_LOAD)), [LOAD_ID]
            )
        else:
            self._overwrite_table(name, df, [])

    def append(self, name: str, df: DataFrame) -> None:
        if not self.exists(name):
            self._overwrite_table(name, df.hint("rebalance", LOAD_ID), [LOAD_ID])
            return
        self._overwrite_loads(
            name,
            _cast_to_stored_schema(self._appendable(name), df).hint(
                "rebalance", LOAD_ID
            ),
        )

    def replace_loads(
        self, name: str, df: DataFrame, load_ids: Collection[str]
    ) -> None:
        """Write ``df`` with :meth:`append`, then truncate any of ``load_ids`` that have no rows in it."""
        df, metrics = materialize_with_metrics(df, filled=collect_set(LOAD_ID))
        self.append(name, df)
        for load_id in set(load_ids) - set(metrics["filled"]):
            self._empty_load(name, load_id)

    def upsert(self, name: str, df: DataFrame) -> None:
        self._correct(
            name, df, df.withColumn(LOAD_ID, lit(f"merge-{uuid.uuid4().hex[:12]}"))
        )

    def withdraw(self, name: str, keys_df: DataFrame) -> None:
        self._correct(name, keys_df, None)

    def _correct(
        self, name: str, deletes_df: DataFrame, inserts_df: DataFrame | None
    ) -> None:
        """Delete the keys in ``deletes_df`` and insert ``inserts_df``, if given.

        Finding the affected loads scans only the keys and collects one row per affected load.
        """
        stored_df = self._appendable(name)
        key = model.TABLES[name].key
        keys_df = deletes_df.select(key, lit(True).alias("_outdated"))
        has_remaining_rows = dict(
            stored_df.join(keys_df, key, "left")
            .groupBy(LOAD_ID)
            .agg(count("_outdated").alias("outdated"), count("*").alias("rows"))
            .filter("outdated > 0")
            .selectExpr(LOAD_ID, "rows > outdated")
            .collect()
        )
        affected_df = stored_df.filter(col(LOAD_ID).isin(list(has_remaining_rows)))
        remaining_df = affected_df.join(keys_df, key, "left_anti").select(
            *stored_df.columns
        )
        self._overwrite_loads(
            name,
            (
                remaining_df
                if inserts_df is None
                else remaining_df.union(_cast_to_stored_schema(stored_df, inserts_df))
            ),
        )
        for load_id in has_remaining_rows:
            if not has_remaining_rows[load_id]:
                self._empty_load(name, load_id)

    def load_ids(self, name: str) -> DataFrame:
        partition_specs = self._partition_names(name) if self.exists(name) else []
        ids = {
            unquote(spec.partition("=")[2])
            for spec in partition_specs
            if spec.startswith(f"{LOAD_ID}=")
        }
        return frame_from_values(self.spark, LOAD_ID, sorted(ids - {BASE_LOAD}))

    def loads(self, name: str) -> DataFrame:
        if not self.exists(name):
            return empty_frame(self.spark, LOADS_SCHEMA)
        return (
            self.read_appended(name).groupBy(LOAD_ID).agg(count("*").alias("row_count"))
        )

    def _appendable(self, name: str) -> DataFrame:
        stored_df = self.read_with_loads(name)
        if LOAD_ID not in stored_df.columns:
            raise LoadError(
                f"{name} is not partitioned by {LOAD_ID} and can only be replaced"
            )
        return stored_df


class ParquetWarehouse(PartitionedWarehouse):
    """Stores each table in a directory under ``root``, which may be any Hadoop-compatible path."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{name}")

    def read_with_loads(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not self.exists(name):
            raise LoadError(f"the warehouse at {self.root} has no table {name}")
        stored_df = self.spark.read.parquet(path)
        if dict(stored_df.dtypes).get(LOAD_ID, "string") == "string":
            return stored_df
        # Partition type inference would parse all-digit load IDs as numbers and drop leading zeros.
        return self.spark.read.schema(
            stored_df.drop(LOAD_ID).schema.add(LOAD_ID, "string")
        ).parquet(path)

    def _overwrite_table(
        self, name: str, df: DataFrame, partition_cols: list[str]
    ) -> None:
        path = f"{self.root}/{name}"
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partition_cols
        )
        if partition_cols and not any(
            LOAD_ID in entry for entry in files.list_names(self.spark, path)
        ):
            # An empty partitioned table would otherwise have no file to infer its schema from.
            df.drop(LOAD_ID).limit(0).write.parquet(f"{path}/{LOAD_ID}={BASE_LOAD}")

    def _overwrite_loads(self, name: str, df: DataFrame) -> None:
        writer = df.write.partitionBy(LOAD_ID).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self.root}/{name}", "overwrite")

    def _empty_load(self, name: str, load_id: str) -> None:
        empty_df = empty_frame(self.spark, self.read(name).schema.toDDL())
        empty_df.write.parquet(f"{self.root}/{name}/{LOAD_ID}={load_id}", "overwrite")

    def _partition_names(self, name: str) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/{name}")


class CatalogWarehouse(PartitionedWarehouse):
    """Stores tables in an existing ``database`` of the session catalog, queryable with Spark SQL."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read_with_loads(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def _overwrite_table(
        self, name: str, df: DataFrame, partition_cols: list[str]
    ) -> None:
        # This option is persisted with the table and applies to later inserts.
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.saveAsTable(
            f"{self.database}.{name}", "parquet", "overwrite", partition_cols
        )

    def _overwrite_loads(self, name: str, df: DataFrame) -> None:
        df.write.insertInto(f"{self.database}.{name}", overwrite=True)

    def _empty_load(self, name: str, load_id: str) -> None:
        self.spark.sql(
            f"TRUNCATE TABLE {self.database}.{name} PARTITION ({LOAD_ID} = '{load_id}')"
        )

    def _partition_names(self, name: str) -> list[str]:
        return [
            row.partition
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self.database}.{name}"
            ).collect()
        ]
