"""Export targets for the gold tables: a relational database or a file-based substitute."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from conferente.runtime.frames import literal_frame
from conferente.schemas import Table, ddl
from conferente.sources.store import TableStore

# Dashboard SQL type -> (matching Spark types, Spark type to cast to on export).
_SQL_TYPES = {
    "BIGINT": (IntegralType, "bigint"),
    "NUMERIC": (FractionalType, "double"),
    "BOOLEAN": (BooleanType, "boolean"),
    "TIMESTAMP": (TimestampType | TimestampNTZType, "timestamp"),
    "TEXT": (DataType, "string"),
}


def sql_type(data_type: DataType) -> str:
    """Map a Spark type to its SQL type. This depends only on the schema, never on the values."""
    return next(
        name
        for name, (spark_types, _) in _SQL_TYPES.items()
        if isinstance(data_type, spark_types)
    )


def cast_to_export_types(df: DataFrame) -> DataFrame:
    """Cast each column to the Spark type that corresponds to its SQL type."""
    casts = (col(f.name).cast(_SQL_TYPES[sql_type(f.dataType)][1]) for f in df.schema)
    return df.select(*casts)


class ExportTarget(Protocol):
    """A sink for full-table overwrites. Different tables may be replaced concurrently."""

    def replace(self, name: str, df: DataFrame, row_count: int) -> None:
        """Atomically replace a table with `df`, which must have `row_count` rows."""

    def read(self, name: str) -> DataFrame:
        """Read a table from the target."""

    def count_values(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Return one row with `row_count` and each column's non-null count under its own name."""


class FolderTarget:
    """An export target backed by a `TableStore` instead of a database."""

    def __init__(self, store: TableStore):
        self.store = store

    def replace(self, name: str, df: DataFrame, row_count: int) -> None:
        with self.store.transaction() as txn:
            txn.replace(Table(name), cast_to_export_types(df))

    def read(self, name: str) -> DataFrame:
        return self.store.read(Table(name))

    def count_values(self, name: str, columns: Sequence[str]) -> DataFrame:
        count_exprs = (count(column).alias(column) for column in columns)
        return self.read(name).agg(count("*").alias("row_count"), *count_exprs)


class JdbcTarget:
    """An export target for PostgreSQL or any database with transactional `ALTER TABLE ... RENAME TO`.

    Tasks insert into a staging table in parallel. It is swapped with the target table in a single
    transaction, and only if its row count matches: a task retried after committing its insert
    would otherwise leave duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections_per_table: int = 4,
        rows_per_insert: int = 5_000,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._write_options = {
            "numPartitions": connections_per_table,
            "batchsize": rows_per_insert,
        }

    def replace(self, name: str, df: DataFrame, row_count: int) -> None:
        target_table = _quote_identifier(name)
        staging_table = _quote_identifier(f"{name}_staging")
        column_defs = ", ".join(
            f"{_quote_identifier(f.name)} {sql_type(f.dataType)}" for f in df.schema
        )
        with self._transaction() as statement:
            statement.execute(f"DROP TABLE IF EXISTS {staging_table}")
            statement.execute(f"CREATE TABLE {staging_table} ({column_defs})")
        self._insert(staging_table, cast_to_export_types(df))
        with self._transaction() as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {staging_table}")
            result_set.next()
            if (staged_count := result_set.getLong(1)) != row_count:
                raise RuntimeError(
                    f"{staging_table} has {staged_count} rows instead of {row_count}"
                )
            statement.execute(f"DROP TABLE IF EXISTS {target_table}")
            statement.execute(f"ALTER TABLE {staging_table} RENAME TO {target_table}")

    def read(self, name: str) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, _quote_identifier(name), properties=self._properties
        )

    def count_values(self, name: str, columns: Sequence[str]) -> DataFrame:
        count_exprs = ", ".join(
            f"COUNT({column})" for column in ("*", *map(_quote_identifier, columns))
        )
        with self._transaction() as statement:
            result_set = statement.executeQuery(
                f"SELECT {count_exprs} FROM {_quote_identifier(name)}"
            )
            result_set.next()
            row = [result_set.getLong(index) for index in range(1, len(columns) + 2)]
        schema = ddl(dict.fromkeys(["row_count", *columns], "bigint"))
        return literal_frame(self._spark, [row], schema)

    def _insert(self, table: str, df: DataFrame) -> None:
        df.write.options(**self._write_options).jdbc(
            self._url, table, "append", self._properties
        )

    def _connect(self) -> Any:
        """Connect via Spark's JDBC connection factory; `DriverManager` misses `--jars` drivers."""
        jvm = self._spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(self._properties)
        sql_package = jvm.org.apache.spark.sql
        options = sql_package.execution.datasources.jdbc.JDBCOptions(
            self._url, "unused", scala_properties
        )
        return (
            sql_package.jdbc.JdbcDialects.get(self._url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
