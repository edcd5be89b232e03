"""Read tables from a data directory using their declared schemas.

A data directory contains plain `<name>.parquet` tables (a single file or a directory of files), a
warehouse maintained by the load jobs, or both. All reports support either layout.
"""

from pyspark.sql import DataFrame, SparkSession

from conferente.runtime.filesystem import HadoopPath
from conferente.schemas import HEADERS, ITEMS, Table
from conferente.sources.store import TableStore

# Maximum input per core in each micro-batch of a backlog. A batch always has at least one file.
MICRO_BATCH_BYTES_PER_CORE = 2**30


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a plain Parquet table in the data directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables. Warehouse tables are all read from the same snapshot."""
    snapshot = TableStore(spark, data_dir).snapshot()
    return [
        (
            snapshot.read(table)
            if snapshot.has(table)
            else spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
        )
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table, raising an error if it doesn't exist."""
    return read_tables(spark, data_dir, table)[0]


def read_table_if_present(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Read a table, returning an empty DataFrame if it doesn't exist yet."""
    if HadoopPath(spark, table_path(data_dir, table)).exists():
        return read_table(spark, data_dir, table)
    return TableStore(spark, data_dir).read(table)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table's existing and newly added Parquet files as a stream."""
    batch_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The braces make the path a glob, which the file stream source needs to accept a single file.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def bronze_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current header of every invoice, exactly as loaded."""
    return read_table(spark, data_dir, HEADERS)


def bronze_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current items of every invoice, exactly as loaded."""
    return read_table(spark, data_dir, ITEMS)
