"""Incrementally refresh the invoice summary between full builds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from conferente.models.silver import read_invoices, summarise_nested_invoices
from conferente.operators.versions import with_stored_version
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.scratch import materialize_measured, scratch_scope
from conferente.schemas import DELIVERIES, INVOICE_KEY, Table
from conferente.sources.deliveries import DELIVERY_ORDER, get_latest_deliveries
from conferente.sources.store import TableStore
from conferente.sources.tables import read_table

SUMMARY = Table("invoice_summary", key=(INVOICE_KEY,))
# The last delivery applied to each refreshed invoice, including invoices left with no items.
SUMMARY_SOURCES = Table(
    "invoice_summary_sources",
    {INVOICE_KEY: "string", "recebido_em": "timestamp", "entrega_id": "bigint"},
    key=(INVOICE_KEY,),
)


def initialize_summary(store: TableStore, invoices: DataFrame) -> None:
    """Write the summaries from a full build as the baseline for incremental refreshes."""
    with store.transaction() as txn:
        txn.replace(SUMMARY, invoices)


def refresh_summary(store: TableStore, deliveries: DataFrame) -> int:
    """Recompute the summaries of invoices with a newer delivery and return how many there were.

    A delivery contains the whole invoice, so no stored items or headers are read. Deliveries that
    were already applied, or are older than the last one applied, are ignored.
    """
    with scratch_scope(store.spark), store.transaction() as txn:
        applied_versions = txn.read(
            SUMMARY_SOURCES, matching=deliveries.select(INVOICE_KEY).distinct()
        )
        candidates = with_stored_version(
            get_latest_deliveries(deliveries),
            applied_versions,
            INVOICE_KEY,
            DELIVERY_ORDER,
        )
        updates, metrics = materialize_measured(
            candidates.filter("is_newer"), invoices=count("*")
        )
        if metrics["invoices"]:
            run_in_parallel(
                store.spark,
                lambda: txn.upsert(
                    SUMMARY, summarise_nested_invoices(updates), keys=updates
                ),
                lambda: txn.upsert(SUMMARY_SOURCES, updates),
            )
    return metrics["invoices"]


def incremental_invoice_refresh(
    spark: SparkSession,
    data_dir: str,
    split: datetime = datetime(2025, 1, 8, tzinfo=UTC),
) -> DataFrame:
    """Return the invoice summary after two refreshes: deliveries before `split`, then the rest."""
    store = TableStore.temporary(spark)
    initialize_summary(store, read_invoices(spark, data_dir))
    deliveries = read_table(spark, data_dir, DELIVERIES)
    is_before_split = col("recebido_em") < lit(split)
    for batch_filter in (is_before_split, ~is_before_split):
        refresh_summary(store, deliveries.filter(batch_filter))
    snapshot = store.snapshot()
    refreshed_keys = snapshot.read(SUMMARY_SOURCES).select(
        INVOICE_KEY, lit(True).alias("refreshed")
    )
    return (
        snapshot.read(SUMMARY)
        .join(refreshed_keys, INVOICE_KEY, "left")
        .fillna({"refreshed": False})
    )
