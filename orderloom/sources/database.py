"""JDBC-backed warehouse implementation.

Spark commits each partition of a JDBC write independently, so a task retried after executor loss
can insert duplicate rows. Rows are therefore written to a staging table first. A single
transaction then publishes them to the target table, and commits only if the row count matches.
"""

import os
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom import model
from orderloom.errors import LoadError
from orderloom.functions.numbers import nan_to_null
from orderloom.model import Field
from orderloom.operators.columns import empty_frame
from orderloom.operators.conformance import conform
from orderloom.session import is_local
from orderloom.sources.dialects import dialect_of
from orderloom.sources.warehouse import LOAD_ID, LOADS_SCHEMA, Warehouse

URL_SETTING = "spark.orderloom.database.url"
CREDENTIAL_VARIABLES = {
    "user": "ORDERLOOM_DB_USER",
    "password": "ORDERLOOM_DB_PASSWORD",
}

ROWS_PER_CHUNK = 1_000
MAX_WRITE_ATTEMPTS = 3

LEDGER_TABLE = "appended_loads"
"""Tracks which loads have been appended to each warehouse table."""

_LOAD_ID_FIELD = Field(LOAD_ID, "string", 64)
_LEDGER_FIELDS = (
    Field("table_name", "string", 128),
    _LOAD_ID_FIELD,
    Field("row_count", "bigint"),
)

PublishCallback = Callable[[JavaObject, str], int]
"""Takes a JDBC statement and a staging table name, applies the staged rows and returns their count."""


class _RowCountMismatchError(LoadError):
    """The staged row count differs from the source row count."""


class DatabaseWarehouse(Warehouse):
    """A PostgreSQL or Derby warehouse whose tables use the declared column types and lengths.

    ``properties`` are JDBC connection properties such as ``user`` and ``password``.
    ``connections`` is the maximum number of concurrent connections per table read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        super().__init__(spark)
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.dialect = dialect_of(url)
        self._one_transaction = threading.RLock()

    def exists(self, name: str) -> bool:
        with self._one_transaction, closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            with closing(
                metadata.getTables(None, connection.getSchema(), identifier, None)
            ) as result_set:
                return result_set.next()

    def read(self, name: str) -> DataFrame:
        if name not in model.TABLES:
            return self.query(f"SELECT * FROM {name}")
        # Prefixed IDs are much larger than other IDs, so range partitioning on the key would be skewed.
        partition_expr = (
            f'COALESCE(ABS(MOD("{model.TABLES[name].key}", {self.connections})), 0)'
        )
        predicates = [
            f"{partition_expr} = {index}" for index in range(self.connections)
        ]
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=self._read_options()
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return the result."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) result", properties=self._read_options()
        )

    def loads(self, name: str) -> DataFrame:
        if not self.exists(LEDGER_TABLE):
            return empty_frame(self.spark, LOADS_SCHEMA)
        return (
            self.read(LEDGER_TABLE).filter(col("table_name") == name).drop("table_name")
        )

    def key_statistics(self) -> DataFrame:
        """Compute each model table's row count, distinct key count and maximum key in the database."""
        statistics_sql = " UNION ALL ".join(
            f"SELECT CAST('{name}' AS VARCHAR(128)) AS table_name, COUNT(*) AS row_count, "
            f'COUNT(DISTINCT "{table.key}") AS key_count, MAX("{table.key}") AS max_key FROM {name}'
            for name, table in model.SNOWFLAKE.items()
        )
        metric_columns = ("row_count", "key_count", "max_key")
        statistics_df = self.query(statistics_sql).toDF("table_name", *metric_columns)
        return statistics_df.withColumns(
            {name: col(name).cast("bigint") for name in metric_columns}
        )

    def replace(self, name: str, df: DataFrame) -> None:
        fields, cleanup_statements = _fields(name, df), []
        if self.exists(name):
            cleanup_statements.append(self.dialect.drop(name))
        if self.exists(LEDGER_TABLE):
            cleanup_statements.append(
                f"""DELETE FROM {LEDGER_TABLE} WHERE "table_name" = '{name}'"""
            )

        def publish(statement: JavaObject, staging_table: str) -> int:
            for sql in (
                *cleanup_statements,
                *self.dialect.promote(staging_table, name, fields),
            ):
                statement.execute(sql)
            return _count_rows(statement, name)

        self._send(df, fields, publish)

    def append(self, name: str, df: DataFrame) -> None:
        fields = _fields(name, df.drop(LOAD_ID))
        self._create_if_missing(name, fields)
        self._create_if_missing(LEDGER_TABLE, _LEDGER_FIELDS)

        def publish(statement: JavaObject, staging_table: str) -> int:
            load_ids_sql = f"(SELECT {self.dialect.staged_value(_LOAD_ID_FIELD)} AS id FROM {staging_table}) sent"
            statement.execute(
                f"INSERT INTO {LEDGER_TABLE} SELECT '{name}', id, COUNT(*) FROM {load_ids_sql} GROUP BY id"
            )
            return statement.executeLargeUpdate(
                self.dialect.copy(staging_table, name, fields)
            )

        new_rows_df = df.join(self.loads(name), LOAD_ID, "left_anti")
        self._send(new_rows_df, (*fields, _LOAD_ID_FIELD), publish)

    def upsert(self, name: str, df: DataFrame) -> None:
        table = model.TABLES[name]

        def publish(statement: JavaObject, staging_table: str) -> int:
            statement.execute(
                self.dialect.delete_staged_keys(staging_table, name, table.key)
            )
            return statement.executeLargeUpdate(
                self.dialect.copy(staging_table, name, table.fields)
            )

        self._send(df, table.fields, publish)

    def withdraw(self, name: str, keys_df: DataFrame) -> None:
        key_field = model.TABLES[name].fields[0]
        self._create_if_missing(LEDGER_TABLE, _LEDGER_FIELDS)

        def publish(statement: JavaObject, staging_table: str) -> int:
            load_ids_sql = f"SELECT {self.dialect.staged_value(_LOAD_ID_FIELD)} FROM {staging_table}"
            statement.execute(
                f"""DELETE FROM {LEDGER_TABLE} WHERE "table_name" = '{name}' AND "{LOAD_ID}" IN ({load_ids_sql})"""
            )
            statement.execute(
                self.dialect.delete_staged_keys(staging_table, name, key_field.name)
            )
            return _count_rows(statement, staging_table)

        self._send(keys_df, (key_field, _LOAD_ID_FIELD), publish)

    def execute(self, *statements: str) -> None:
        """Run SQL statements, such as the model's constraints, in one transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def _send(
        self, df: DataFrame, fields: Sequence[Field], publish: PublishCallback
    ) -> None:
        """Write to a staging table in parallel, converting NaN to null, then call ``publish``."""
        conformed_df = conform(
            df.select(*(field.name for field in fields)), fields
        ).withColumns(
            {
                field.name: nan_to_null(col(field.name))
                for field in fields
                if field.type == "double"
            }
        )
        options = {
            "batchsize": str(ROWS_PER_CHUNK),
            "numPartitions": str(self.connections),
        }
        expected_count = conformed_df.count()
        for attempts_left in reversed(range(MAX_WRITE_ATTEMPTS)):
            try:
                with self._staging_table(fields) as staging_table:
                    conformed_df.write.jdbc(
                        self.url, staging_table, "append", self.properties | options
                    )
                    with self._transaction() as statement:
                        if (
                            actual_count := publish(statement, staging_table)
                        ) != expected_count:
                            raise _RowCountMismatchError(
                                f"{expected_count} rows were sent to the database, but {actual_count} arrived"
                            )
                return
            except _RowCountMismatchError:
                if not attempts_left:
                    raise

    def _create_if_missing(self, name: str, fields: Sequence[Field]) -> None:
        with self._one_transaction:
            if not self.exists(name):
                self.execute(self.dialect.create(name, fields))

    @contextmanager
    def _staging_table(self, fields: Sequence[Field]) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex}"
        self.execute(self.dialect.create(name, self.dialect.staging_fields(fields)))
        try:
            yield name
        finally:
            if self.exists(name):
                self.execute(self.dialect.drop(name))

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        with self._one_transaction, closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _read_options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": str(ROWS_PER_CHUNK),
        } | self.properties


def _count_rows(statement: JavaObject, table: str) -> int:
    result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
    result_set.next()
    return result_set.getLong(1)


def _fields(name: str, df: DataFrame) -> Sequence[Field]:
    """Return the table's declared fields, or infer them from ``df`` if the table is not in the model."""
    if name in model.TABLES:
        return model.TABLES[name].fields
    return [Field(*column) for column in df.dtypes]


def credentials_from_environment() -> dict[str, str]:
    """Read the JDBC user and password from environment variables, omitting any that are unset."""
    return {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }


@contextmanager
def configured_database(
    spark: SparkSession, url: str | None = None
) -> Iterator[DatabaseWarehouse]:
    """Yield the warehouse at ``url``, which defaults to the session's ``spark.orderloom.database.url``.

    If neither is set, a local session uses an embedded in-memory Derby database that is dropped on
    exit. It is visible only to this JVM, so a cluster must configure an external database.
    """
    if url := url or spark.conf.get(URL_SETTING, None):
        yield DatabaseWarehouse(spark, url, credentials_from_environment())
        return
    if not is_local(spark):
        raise LoadError(f"set {URL_SETTING} to a database that all executors can reach")
    url = f"jdbc:derby:memory:orderloom_{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield DatabaseWarehouse(spark, url)
    finally:
        # Derby reports a successful drop by raising an error.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")
