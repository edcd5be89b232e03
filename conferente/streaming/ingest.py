"""Streaming ingestion into the warehouse, from XML files or from the delivery feed.

Invoice versions can arrive out of order in a stream so, unlike in the batch jobs, a version is
upserted only if it is newer than the stored one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from conferente.operators.versions import with_stored_version
from conferente.plans.load import (
    parse_and_reserve_ids,
    find_backlog,
    filter_pending_files,
    record_attempts,
    deduplicate_invoices,
)
from conferente.plans.merge import quarantine_deliveries, reject_conflicting_deliveries
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.scratch import materialize
from conferente.schemas import DELIVERIES, HEADERS, INVOICE_KEY, LEDGER, Table
from conferente.sources.deliveries import (
    DELIVERY_ORDER,
    is_loadable,
    get_latest_deliveries,
)
from conferente.sources.inbox import Inbox, repartition_across_cores
from conferente.sources.invoice_xml import OFFICIAL_NAMESPACE, is_accepted
from conferente.sources.store import Snapshot, TableStore
from conferente.sources.warehouse import upsert_invoices, summarise_stored_invoices
from conferente.streaming.runner import process_available_data, start_stream

# Maps each accepted file to its invoice key, whether or not it holds the current version.
ACCEPTED_FILES = Table("arquivos_aceitos", {"arquivo": "string", INVOICE_KEY: "string"})
# The source delivery of each stored invoice, and the invoice's count of loadable deliveries.
CURRENT_DELIVERIES = Table(
    "entregas_vigentes",
    {
        INVOICE_KEY: "string",
        "recebido_em": "timestamp",
        "entrega_id": "bigint",
        "versions": "bigint",
    },
    key=(INVOICE_KEY,),
)


def start_file_load(
    files: DataFrame,
    warehouse: TableStore,
    interval: str | None = None,
    namespace: str = OFFICIAL_NAMESPACE,
) -> StreamingQuery:
    """Load a stream of `arquivo` and `conteudo`, keeping each invoice's last file in name order.

    Rejected files are quarantined and stay pending in the ledger, for a batch load to retry.
    """

    def load_batch(txn: Snapshot, batch_df: DataFrame) -> None:
        pending_files = filter_pending_files(
            batch_df, txn.read(LEDGER, matching=batch_df.select("arquivo"))
        )
        _load_files(
            txn,
            repartition_across_cores(pending_files).dropDuplicates(["arquivo"]),
            namespace,
        )

    return start_stream(files, warehouse, "file_load", load_batch, interval)


def start_folder_load(
    inbox: Inbox,
    warehouse: TableStore,
    interval: str | None = None,
    namespace: str = OFFICIAL_NAMESPACE,
) -> StreamingQuery:
    """Like `start_file_load`, but poll a directory on each trigger for files not in the ledger.

    Spark's built-in file source would skip empty files and names that start with `_` or `.`.
    """

    def load_batch(txn: Snapshot, _: DataFrame) -> None:
        new_files = find_backlog(inbox, txn).names.filter("previous_status IS NULL")
        if not new_files.isEmpty():
            _load_files(txn, inbox.files(new_files), namespace)

    trigger_stream = (
        inbox.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(trigger_stream, warehouse, "folder_load", load_batch, interval)


def _load_files(txn: Snapshot, files: DataFrame, namespace: str) -> None:
    attempts, _, _ = parse_and_reserve_ids(txn, files, namespace)
    keys = attempts.select(INVOICE_KEY).distinct()
    existing_df = txn.read(HEADERS, matching=keys).select(INVOICE_KEY, "arquivo_origem")
    compared_df = with_stored_version(
        deduplicate_invoices(attempts), existing_df, INVOICE_KEY, ["arquivo_origem"]
    )
    run_in_parallel(
        txn.spark,
        lambda: upsert_invoices(txn, materialize(compared_df.filter("is_newer"))),
        lambda: record_attempts(txn, attempts),
        lambda: txn.append(ACCEPTED_FILES, attempts.filter(is_accepted())),
    )


def start_delivery_load(
    deliveries: DataFrame, warehouse: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert each invoice's latest loadable delivery and quarantine the unloadable ones."""

    def load_batch(txn: Snapshot, batch_df: DataFrame) -> None:
        batch_df = reject_conflicting_deliveries(txn, batch_df)
        latest_df = get_latest_deliveries(batch_df, versions=count("*"))
        existing_df = txn.read(
            CURRENT_DELIVERIES, matching=batch_df.select(INVOICE_KEY).distinct()
        )
        compared_df = materialize(
            with_stored_version(latest_df, existing_df, INVOICE_KEY, DELIVERY_ORDER)
        )
        latest_order_cols = {
            name: when(compared_df.is_newer, col(name)).otherwise(
                compared_df.stored[name]
            )
            for name in DELIVERY_ORDER
        }
        version_count = compared_df.versions + zeroifnull(
            compared_df.stored["versions"]
        )
        current_df = compared_df.withColumns(
            {**latest_order_cols, "versions": version_count}
        )
        run_in_parallel(
            txn.spark,
            lambda: upsert_invoices(txn, compared_df.filter("is_newer")),
            lambda: txn.upsert(CURRENT_DELIVERIES, current_df),
            lambda: quarantine_deliveries(txn, batch_df.filter(~is_loadable())),
        )

    deduplicated_df = deliveries.dropDuplicates(["entrega_id"])
    return start_stream(
        deduplicated_df, warehouse, "delivery_load", load_batch, interval
    )


def read_file_invoices(snapshot: Snapshot) -> DataFrame:
    """Return the invoices loaded by `start_file_load`, each with its accepted file count."""
    file_counts = (
        snapshot.read(ACCEPTED_FILES)
        .groupBy(INVOICE_KEY)
        .agg(count("*").alias("files"))
    )
    invoices = summarise_stored_invoices(snapshot).select(
        INVOICE_KEY,
        "arquivo_origem",
        "emit_cnpj",
        "qtd_itens",
        "total_produtos",
        "vnf_total",
    )
    return invoices.join(file_counts, INVOICE_KEY)


def read_delivery_invoices(snapshot: Snapshot) -> DataFrame:
    """Return the invoices loaded by `start_delivery_load`, each with its source delivery."""
    return (
        summarise_stored_invoices(snapshot)
        .join(snapshot.read(CURRENT_DELIVERIES), INVOICE_KEY)
        .select(
            INVOICE_KEY,
            "entrega_id",
            "recebido_em",
            "arquivo_origem",
            "emit_cnpj",
            "ambiente",
            "qtd_itens",
            "total_produtos",
            "vnf_total",
            "versions",
        )
    )


def stream_invoice_upsert(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Stream the feed into an empty warehouse and return the current version of every invoice."""
    snapshot = process_available_data(
        spark, data_dir, store, start_delivery_load, DELIVERIES
    )
    return read_delivery_invoices(snapshot)
