"""Merge the feeds of parsed invoices and load attempts into the warehouse.

Incoming rows overwrite stored rows with the same key, so merges are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from conferente.functions.identifiers import item_id, item_surrogate_key
from conferente.operators.joins import look_up
from conferente.operators.versions import get_latest_per_key
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.scratch import materialize
from conferente.schemas import (
    ATTEMPTS,
    DELIVERIES,
    ERROR,
    HEADERS,
    INVOICE_TABLES,
    ITEM_FIELDS,
    ITEMS,
    INVOICE_KEY,
    LEDGER,
    LOADED_AT,
    REJECTED_DELIVERIES,
    TOTALS,
    Table,
)
from conferente.sources.deliveries import is_loadable, get_latest_deliveries
from conferente.sources.invoices import explode_items
from conferente.sources.store import Snapshot, TableStore
from conferente.sources.tables import read_table, read_tables
from conferente.sources.warehouse import (
    clone_warehouse,
    reserve_item_ids,
    upsert_invoices,
)

# Sort columns that order a file's load attempts from oldest to latest.
ATTEMPT_ORDER = ("processado_em", "registro_id")


def merge_deliveries(
    warehouse: TableStore,
    deliveries: DataFrame,
    tables: Sequence[Table] = INVOICE_TABLES,
) -> DataFrame:
    """Upsert each invoice's latest loadable delivery in one commit and return those deliveries."""
    with warehouse.transaction() as txn:
        if ITEMS in tables:
            deliveries = reject_conflicting_deliveries(txn, deliveries)
        latest_deliveries = materialize(get_latest_deliveries(deliveries))
        run_in_parallel(
            txn.spark,
            lambda: upsert_invoices(txn, latest_deliveries, tables),
            lambda: quarantine_deliveries(txn, deliveries.filter(~is_loadable())),
        )
    return latest_deliveries


def reject_conflicting_deliveries(txn: Snapshot, deliveries: DataFrame) -> DataFrame:
    """Reserve item ids, quarantine deliveries with an id conflict, and return the rest."""
    conflicts = reserve_item_ids(txn, deliveries.filter(is_loadable()), "entrega_id")
    if conflicts is None:
        return deliveries
    quarantine_deliveries(txn, deliveries.join(conflicts, "entrega_id", "left_semi"))
    return deliveries.join(conflicts, "entrega_id", "left_anti")


def quarantine_deliveries(txn: Snapshot, rejected: DataFrame) -> None:
    """Deduplicate rejected deliveries by id and upsert them into `REJECTED_DELIVERIES`."""
    txn.upsert(
        REJECTED_DELIVERIES, rejected.dropDuplicates(["entrega_id"]), keys=rejected
    )


def merge_attempts(warehouse: TableStore, attempts: DataFrame) -> DataFrame:
    """Upsert each file's latest attempt into the ledger; return those with `attempts` and `errors`."""
    latest_attempts = get_latest_per_key(
        attempts.distinct(),
        "arquivo",
        ATTEMPT_ORDER,
        attempts=count("*"),
        errors=count_if(col("status") == ERROR),
    )
    latest_attempts = materialize(latest_attempts)
    with warehouse.transaction() as txn:
        txn.upsert(LEDGER, latest_attempts)
    return latest_attempts


def upsert_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries and return the headers, each labelled inserted, replaced or kept."""
    return _merge_and_label_actions(spark, data_dir, HEADERS)


def upsert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries and return the totals, each row labelled inserted, replaced or kept."""
    return _merge_and_label_actions(spark, data_dir, TOTALS)


def replace_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries and return the items, each with the id of its source delivery."""
    warehouse = clone_warehouse(spark, data_dir)
    latest_deliveries = merge_deliveries(
        warehouse, read_table(spark, data_dir, DELIVERIES), [ITEMS]
    )
    items = warehouse.read(ITEMS).select(INVOICE_KEY, *ITEM_FIELDS, LOADED_AT)
    return items.join(
        latest_deliveries.select(INVOICE_KEY, "entrega_id"), INVOICE_KEY, "left"
    )


def stable_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored or delivered item a 128-bit surrogate key, stable across redeliveries."""
    items, deliveries = read_tables(spark, data_dir, ITEMS, DELIVERIES)
    latest_deliveries = materialize(get_latest_deliveries(deliveries, "itens"))
    unchanged_keys = items.join(latest_deliveries, INVOICE_KEY, "left_anti").select(
        INVOICE_KEY, "num_item"
    )
    item_keys = unchanged_keys.union(
        explode_items(latest_deliveries, INVOICE_KEY).select(INVOICE_KEY, "num_item")
    )
    items_with_ids = item_keys.withColumn("item_id", item_surrogate_key())
    # Detect collisions with a second, independent hash, which is much narrower than the natural key.
    has_collision = (F.min(item_id()) != F.max(item_id())).alias("shared")
    if (
        not items_with_ids.groupBy("item_id")
        .agg(has_collision)
        .filter("shared")
        .isEmpty()
    ):
        raise ValueError("two different items have the same id")
    return items_with_ids


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the load attempts and return the ledger with attempt and error counts per file."""
    warehouse = clone_warehouse(spark, data_dir)
    latest_attempts = merge_attempts(warehouse, read_table(spark, data_dir, ATTEMPTS))
    counts = latest_attempts.select("arquivo", "attempts", "errors")
    return (
        warehouse.read(LEDGER)
        .join(counts, "arquivo", "left")
        .fillna(0, ["attempts", "errors"])
    )


def _merge_and_label_actions(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    warehouse = clone_warehouse(spark, data_dir)
    existing_keys = warehouse.read(table).select(
        INVOICE_KEY, lit("replaced").alias("action")
    )
    latest_deliveries = merge_deliveries(
        warehouse, read_table(spark, data_dir, DELIVERIES), [table]
    )
    changes = look_up(
        latest_deliveries.select(INVOICE_KEY), existing_keys, INVOICE_KEY
    ).fillna({"action": "inserted"})
    return (
        warehouse.read(table)
        .join(changes, INVOICE_KEY, "left")
        .fillna({"action": "kept"})
    )
