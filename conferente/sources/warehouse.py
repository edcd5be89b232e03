"""The bronze warehouse: headers, items, totals and the file ledger, kept in one table store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from conferente.functions.identifiers import item_id
from conferente.functions.money import sum_money
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.filesystem import HadoopPath
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize, materialize_measured
from conferente.schemas import (
    HEADERS,
    INVOICE_TABLES,
    ITEMS,
    INVOICE_KEY,
    LOADED_AT,
    TOTALS,
    WAREHOUSE_TABLES,
    Table,
)
from conferente.sources.invoices import TABLE_ROW_BUILDERS, explode_items
from conferente.sources.store import Snapshot, TableStore
from conferente.sources.tables import table_path

# Maps each item id to a second hash that identifies its item. A load only needs to read this
# table to detect id collisions.
ITEM_IDS = Table("ids_de_itens", {"id": "bigint", "owner": "bigint"}, sorted_by="id")

# Every upserted invoice, with the sequence number of its change. The store's progress holds the
# latest number under this table's name, and the latest one included in the models under
# `BUILD_WATERMARK_KEY`.
CHANGE_LOG = Table(
    "notas_alteradas",
    {INVOICE_KEY: "string", LOADED_AT: "timestamp", "change": "bigint"},
)
BUILD_WATERMARK_KEY = "models_built_up_to"


def create_warehouse(store: TableStore) -> None:
    """Create any of the four warehouse tables that are missing. Idempotent."""
    with store.transaction() as txn:
        for table in WAREHOUSE_TABLES:
            txn.create(table)


def clone_warehouse(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> TableStore:
    """Create a shallow clone of the warehouse tables in a data directory.

    No data is copied and the source is never modified: the clone reads the original files until
    it rewrites a table. Tables missing from the directory start empty.
    """
    store = store or TableStore.temporary(spark)
    source_snapshot = TableStore(spark, data_dir).snapshot()
    with store.transaction() as txn:
        for table in WAREHOUSE_TABLES:
            path = table_path(data_dir, table)
            if txn.has(table):
                raise FileExistsError(f"{store.root} already holds {table.name}")
            if HadoopPath(spark, path).exists() and not source_snapshot.has(table):
                txn.adopt(table, path)
            else:
                txn.adopt(table, source_snapshot)
    return store


def upsert_invoices(
    txn: Snapshot, invoices: DataFrame, tables: Sequence[Table] = INVOICE_TABLES
) -> None:
    """Upsert invoices by key, replacing the header, totals and all items.

    Existing items are deleted even if the new version has none. `invoices` must have one row per
    key, and its item ids must already be reserved. It is read several times, so it should be
    materialized.
    """
    keys = invoices.select(INVOICE_KEY)
    jobs = [
        partial(txn.upsert, table, TABLE_ROW_BUILDERS[table](invoices), keys)
        for table in tables
    ]
    if set(tables) == set(INVOICE_TABLES):
        txn.progress[CHANGE_LOG.name] = change_seq = (
            txn.progress.get(CHANGE_LOG.name, 0) + 1
        )
        changes_df = invoices.withColumn("change", lit(change_seq).cast("bigint"))
        jobs.append(partial(txn.append, CHANGE_LOG, changes_df))
    else:
        # The change log only tracks whole invoices, so a partial upsert forces a full rebuild.
        txn.progress[BUILD_WATERMARK_KEY] = None
    run_in_parallel(txn.spark, *jobs)


def read_changed_invoices(
    snapshot: Snapshot, after: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the items, headers and keys of invoices upserted since change number `after`."""
    changes_df = snapshot.read(CHANGE_LOG).filter(col("change") > after)
    keys, metrics = materialize_measured(
        changes_df.groupBy(INVOICE_KEY).agg(
            F.min(unix_micros(LOADED_AT)).alias("micros")
        ),
        earliest=F.min("micros"),
    )
    # Parquet statistics let the scans skip data loaded before the earliest change.
    is_recent = col(LOADED_AT) >= timestamp_micros(
        lit(metrics["earliest"]).cast("bigint")
    )
    keys = keys.select(INVOICE_KEY)
    items, headers = (
        snapshot.read(table, keys).filter(is_recent) for table in (ITEMS, HEADERS)
    )
    return items, headers, keys


def reserve_item_ids(
    txn: Snapshot, invoices: DataFrame, source_col: str
) -> DataFrame | None:
    """Permanently reserve the invoices' item ids, without rescanning the item table.

    Returns `source_col` for each invoice with an item whose id belongs to another item, or None
    if there are no collisions. Collisions between new items are resolved deterministically.
    """
    owner_hash = xxhash64(lit("owner"), "num_item", INVOICE_KEY).alias("owner")
    requested_ids = explode_items(invoices, source_col, INVOICE_KEY).select(
        source_col, item_id().alias("id"), owner_hash
    )
    if has_id_table := txn.has(ITEM_IDS):
        existing_ids = txn.read(ITEM_IDS, matching=requested_ids.select("id"))
    else:
        existing_ids = txn.read(ITEMS).select("id", owner_hash)
    id_owners = (
        union_all([existing_ids.toDF("id", "holder"), requested_ids.drop(source_col)])
        .groupBy("id")
        .agg(F.min("holder"), F.min("owner"), F.max("owner"))
        .toDF("id", "holder", "low", "high")
        .withColumn("owner", coalesce("holder", "low"))
    )
    collision_metrics = Observation()
    id_owners = id_owners.observe(
        collision_metrics, expr("count_if(low != owner OR high != owner) AS ids")
    )
    txn.append(
        ITEM_IDS,
        id_owners.filter(id_owners.holder.isNull()) if has_id_table else id_owners,
    )
    if not collision_metrics.get["ids"]:
        return None
    reserved_ids = txn.read(ITEM_IDS, matching=requested_ids.select("id"))
    return materialize(
        requested_ids.join(reserved_ids, ["id", "owner"], "left_anti")
        .select(source_col)
        .distinct()
    )


def summarise_stored_invoices(snapshot: Snapshot) -> DataFrame:
    """Return every header with its item count, total item value and billed total."""
    items_by_invoice = snapshot.read(ITEMS).groupBy(INVOICE_KEY)
    item_totals = items_by_invoice.agg(
        count("*").alias("qtd_itens"),
        sum_money("valor_produto").alias("total_produtos"),
    )
    return (
        snapshot.read(HEADERS)
        .join(item_totals, INVOICE_KEY, "left")
        .join(
            snapshot.read(TOTALS).select(INVOICE_KEY, "vnf_total"), INVOICE_KEY, "left"
        )
        .fillna({"qtd_itens": 0})
    )
