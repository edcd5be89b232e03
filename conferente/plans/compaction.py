"""Compact the invoice tables into a few large files per issue month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from conferente.functions.dates import issue_month
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.frames import union_all
from conferente.schemas import HEADERS, INVOICE_TABLES, INVOICE_KEY, Table
from conferente.sources.store import TableStore
from conferente.sources.warehouse import clone_warehouse

UNKNOWN_MONTH = "unknown"


def monthly_table(table: Table) -> Table:
    """Define the `ano_mes`-partitioned version of an invoice table, as of the last compaction."""
    return Table(
        f"{table.name}_por_mes",
        {**table.columns, "ano_mes": "string"},
        key=("ano_mes",),
    )


def compact_warehouse(warehouse: TableStore) -> None:
    """Compact all loads into one partition per table and month.

    Filtering a `monthly_table` on `ano_mes` reads only that month's partition. The warehouse's
    base tables then reference the same files, so no data is stored twice.
    """
    with warehouse.transaction() as txn:
        headers = txn.read(HEADERS).withColumn("ano_mes", issue_month())
        invoice_months = headers.select(INVOICE_KEY, "ano_mes")

        def compact_table(table: Table) -> None:
            df = (
                headers
                if table == HEADERS
                else txn.read(table).join(invoice_months, INVOICE_KEY, "left")
            )
            # Rebalance so a small month is written as one file and a large one is split across tasks.
            df = df.fillna({"ano_mes": UNKNOWN_MONTH}).hint("rebalance", col("ano_mes"))
            txn.adopt(
                table, txn.replace(monthly_table(table), df, partition_by=["ano_mes"])
            )

        run_in_parallel(
            txn.spark, *(partial(compact_table, table) for table in INVOICE_TABLES)
        )


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a clone of the warehouse and count rows and invoices per table and month."""
    warehouse = clone_warehouse(spark, data_dir)
    compact_warehouse(warehouse)
    snapshot = warehouse.snapshot()
    df = union_all(
        snapshot.read(monthly_table(table)).select(
            lit(table.name).alias("table_name"), "ano_mes", INVOICE_KEY
        )
        for table in INVOICE_TABLES
    )
    return df.groupBy("table_name", "ano_mes").agg(
        count("*").alias("row_count"), count_distinct(INVOICE_KEY).alias("invoices")
    )
