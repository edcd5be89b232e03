"""Build the invoice history table (SCD Type 2), with one row per invoice version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from conferente.operators.ordering import lead, with_window_columns, row_number
from conferente.runtime.frames import union_all
from conferente.schemas import (
    DELIVERIES,
    HEADERS,
    INVOICE_KEY,
    LOADED_AT,
    TOTALS,
    Table,
)
from conferente.sources.deliveries import is_loadable
from conferente.sources.store import TableStore
from conferente.sources.tables import read_tables

HISTORY = Table("invoice_history")


def build_version_history(
    headers: DataFrame, totals: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Assign version numbers and validity periods per invoice, starting with the stored version.

    Only deliveries are sorted. A stored version only needs the first delivery's timestamp, which
    becomes its `valid_to`.
    """
    tracked_cols = ("arquivo_origem", "ambiente", "vnf_total")
    ranked_deliveries = with_window_columns(
        deliveries.filter(is_loadable())
        .withColumn("vnf_total", col("totais.vnf_total"))
        .select(
            INVOICE_KEY,
            "entrega_id",
            *tracked_cols,
            col("recebido_em").alias("valid_from")
        )
        .distinct(),
        group_by=[INVOICE_KEY],
        order=["valid_from", "entrega_id"],
        place=row_number(),
        valid_to=lead("valid_from"),
    )
    first_deliveries = ranked_deliveries.filter("place = 1").select(
        INVOICE_KEY, col("valid_from").alias("valid_to")
    )
    stored_versions = (
        headers.join(totals.select(INVOICE_KEY, "vnf_total"), INVOICE_KEY, "left")
        .select(
            INVOICE_KEY,
            lit(1).alias("version"),
            *tracked_cols,
            col(LOADED_AT).alias("valid_from")
        )
        .join(first_deliveries, INVOICE_KEY, "left")
    )
    stored_keys = headers.select(INVOICE_KEY, lit(1).alias("stored"))
    delivered_versions = ranked_deliveries.join(
        stored_keys, INVOICE_KEY, "left"
    ).withColumn("version", (col("place") + zeroifnull("stored")).cast("int"))
    return (
        union_all([stored_versions, delivered_versions])
        .select(
            INVOICE_KEY,
            "version",
            "entrega_id",
            *tracked_cols,
            "valid_from",
            "valid_to"
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def invoice_version_history(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Write and return the version history of all invoices, for point-in-time audits."""
    history = build_version_history(
        *read_tables(spark, data_dir, HEADERS, TOTALS, DELIVERIES)
    )
    with (store or TableStore.temporary(spark)).transaction() as txn:
        txn.replace(HISTORY, history)
    return txn.read(HISTORY)
