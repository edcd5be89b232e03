"""Incremental load of an inbox into the warehouse.

The ledger tracks files by name: loaded files are never read again, and failed files are retried on
every run. Invoices are committed before the ledger, so if a load crashes between the two commits,
the retry just upserts the same invoices again.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, when

from conferente.operators.joins import look_up
from conferente.operators.versions import get_latest_per_key
from conferente.plans.extract import update_quarantine
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize, materialize_measured, scratch_scope
from conferente.schemas import (
    ERROR,
    HEADERS,
    INVOICE_COLUMNS,
    ITEMS,
    INVOICE_KEY,
    LEDGER,
    LOADED_AT,
    SKIPPED,
    SUCCESS,
)
from conferente.sources.inbox import Inbox, TableInbox
from conferente.sources.invoice_xml import (
    EXAMPLE_NAMESPACE,
    OFFICIAL_NAMESPACE,
    REFUSED,
    SMALL_BATCH_SETTINGS,
    Constraints,
    is_accepted,
    parse_files,
)
from conferente.sources.store import Snapshot, TableStore
from conferente.sources.tables import read_table_if_present
from conferente.sources.warehouse import (
    clone_warehouse,
    create_warehouse,
    reserve_item_ids,
    upsert_invoices,
    summarise_stored_invoices,
)

SAMPLES_FOLDER = "samples"
ITEM_PRICE_CONSTRAINTS = {
    "valor_produto must be given and not negative": lambda item: item.valor_produto
    >= 0,
}


@dataclass(frozen=True)
class Backlog:
    """The pending file names, with counts of pending and already loaded files."""

    names: DataFrame
    pending: int
    skipped: int


@dataclass(frozen=True)
class LoadResult:
    """Counts of loaded, skipped and rejected files."""

    loaded: int
    skipped: int
    rejected: int

    @property
    def counts(self) -> dict[str, int]:
        return {SUCCESS: self.loaded, SKIPPED: self.skipped, ERROR: self.rejected}


def filter_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files not marked successful in the ledger, with their `previous_status`, if any."""
    return _with_previous_status(files, ledger).filter(_is_pending())


def find_backlog(inbox: Inbox, snapshot: Snapshot) -> Backlog:
    """Find pending files by comparing the inbox with the warehouse ledger, by file name only."""
    inbox_names = inbox.names()
    pending_names, metrics = materialize_measured(
        _with_previous_status(inbox_names, snapshot.read(LEDGER, matching=inbox_names)),
        only=_is_pending(),
        pending=count_if(_is_pending()),
        skipped=count_if(~_is_pending()),
    )
    return Backlog(pending_names, **metrics)


def load_inbox(
    inbox: Inbox,
    warehouse: TableStore,
    namespace: str = OFFICIAL_NAMESPACE,
    backlog: Backlog | None = None,
    constraints: Constraints | None = None,
) -> LoadResult:
    """Load all pending files and clean up intermediate tables.

    A file that is invalid, violates a constraint or has an item id conflict does not fail the
    load: it is quarantined, counted as rejected, and stays pending.
    """
    with scratch_scope(warehouse.spark):
        return load_inbox_with_outcomes(
            inbox, warehouse, namespace, backlog, constraints
        )[0]


def load_inbox_with_outcomes(
    inbox: Inbox,
    warehouse: TableStore,
    namespace: str = OFFICIAL_NAMESPACE,
    backlog: Backlog | None = None,
    constraints: Constraints | None = None,
) -> tuple[LoadResult, DataFrame]:
    """Like `load_inbox`, but also return one row per attempted file, kept in the scratch folder."""
    create_warehouse(warehouse)
    backlog = backlog or find_backlog(inbox, warehouse.snapshot())
    with warehouse.transaction() as txn:
        files = inbox.files(backlog.names)
        attempts, loaded_count, rejected_count = parse_and_reserve_ids(
            txn, files, namespace, constraints
        )
        if loaded_count:
            upsert_invoices(txn, materialize(deduplicate_invoices(attempts)))
    if loaded_count or rejected_count:
        with warehouse.transaction() as txn:
            record_attempts(txn, attempts)
    return LoadResult(loaded_count, backlog.skipped, rejected_count), attempts


def parse_and_reserve_ids(
    txn: Snapshot,
    files: DataFrame,
    namespace: str,
    constraints: Constraints | None = None,
) -> tuple[DataFrame, int, int]:
    """Parse each file once and reserve item ids; return attempts and accepted/rejected counts."""
    parsed = parse_files(files, namespace, constraints=constraints)
    timestamped = parsed.withColumn(LOADED_AT, current_timestamp())
    with SMALL_BATCH_SETTINGS.applied_to(files.sparkSession):
        attempts, accepted_count, rejected_count = _count_attempts(timestamped)
    if accepted_count:
        conflicts = reserve_item_ids(txn, attempts.filter(is_accepted()), "arquivo")
        if conflicts is not None:
            return _count_attempts(
                _reject_id_conflicts(
                    attempts, files.join(conflicts, "arquivo", "left_semi")
                )
            )
    return attempts, accepted_count, rejected_count


def _count_attempts(attempts: DataFrame) -> tuple[DataFrame, int, int]:
    attempts, metrics = materialize_measured(
        attempts, accepted=count_if(is_accepted()), rejected=count_if(~is_accepted())
    )
    return attempts, metrics["accepted"], metrics["rejected"]


def _reject_id_conflicts(attempts: DataFrame, conflicts: DataFrame) -> DataFrame:
    error_fields = {
        "status": ERROR,
        "reason": REFUSED,
        "detalhes": f"{REFUSED}: an item id is taken",
    }
    rejected = attempts.drop("conteudo").join(
        conflicts.select("arquivo", "conteudo"), "arquivo"
    )
    rejected = rejected.withColumns(
        {name: lit(value) for name, value in error_fields.items()}
    )
    return attempts.join(
        conflicts.select("arquivo"), "arquivo", "left_anti"
    ).unionByName(rejected)


def deduplicate_invoices(attempts: DataFrame) -> DataFrame:
    """Keep one invoice per key, from the accepted file whose name sorts last."""
    invoices = attempts.filter(is_accepted()).select(*INVOICE_COLUMNS, LOADED_AT)
    return get_latest_per_key(invoices, INVOICE_KEY, ["arquivo_origem"])


def record_attempts(txn: Snapshot, attempts: DataFrame) -> None:
    """Update the ledger and the quarantine with the outcome of each attempted file."""
    ledger_entries = attempts.withColumnRenamed(LOADED_AT, "processado_em")
    run_in_parallel(
        txn.spark,
        lambda: txn.upsert(LEDGER, ledger_entries),
        lambda: update_quarantine(txn, attempts),
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox files the next load would attempt; empty if there is nothing to load."""
    ledger = read_table_if_present(spark, data_dir, LEDGER)
    return filter_pending_files(TableInbox.read(spark, data_dir).names(), ledger)


def inbox_load(
    spark: SparkSession, data_dir: str, namespace: str = EXAMPLE_NAMESPACE
) -> DataFrame:
    """Load the inbox into a clone of the warehouse and return a summary of each stored invoice."""
    warehouse = clone_warehouse(spark, data_dir)
    load_inbox(TableInbox.read(spark, data_dir), warehouse, namespace)
    return summarise_stored_invoices(warehouse.snapshot()).select(
        INVOICE_KEY,
        "arquivo_origem",
        "emit_cnpj",
        "emit_nome",
        "data_emissao",
        "ambiente",
        "qtd_itens",
        "total_produtos",
        "vnf_total",
    )


def inbox_load_ledger(
    spark: SparkSession, data_dir: str, namespace: str = EXAMPLE_NAMESPACE
) -> DataFrame:
    """Load the inbox into a warehouse clone and return its ledger, flagging attempted files."""
    warehouse = clone_warehouse(spark, data_dir)
    _, attempts = load_inbox_with_outcomes(
        TableInbox.read(spark, data_dir), warehouse, namespace
    )
    attempted_files = attempts.select("arquivo", LOADED_AT)
    return (
        warehouse.read(LEDGER)
        .join(attempted_files, "arquivo", "left")
        .select(
            "arquivo",
            "status",
            col(LOADED_AT).isNotNull().alias("attempted"),
            col("detalhes").isNotNull().alias("has_details"),
            "detalhes",
        )
    )


def inbox_load_storage_errors(
    spark: SparkSession,
    data_dir: str,
    constraints: Constraints = ITEM_PRICE_CONSTRAINTS,
    namespace: str = EXAMPLE_NAMESPACE,
) -> DataFrame:
    """Test constraints on a clone of the warehouse by loading first with them, then without.

    For each run, return the attempted files, their failure causes, and what is stored under their
    invoice keys afterwards.
    """
    root = clone_warehouse(spark, data_dir).root
    run_outcomes = []
    for run_number, active_constraints in enumerate([constraints, None], start=1):
        inbox = TableInbox.read(spark, data_dir)
        warehouse = TableStore(spark, root)
        _, attempts = load_inbox_with_outcomes(
            inbox, warehouse, namespace, constraints=active_constraints
        )
        run_outcomes.append(
            _build_file_outcomes(attempts, warehouse.snapshot()).select(
                lit(run_number).alias("run"), "*"
            )
        )
    return union_all(run_outcomes)


def _build_file_outcomes(attempts: DataFrame, snapshot: Snapshot) -> DataFrame:
    is_storage_error = attempts.reason == REFUSED
    cause = (
        when(is_storage_error, "storage")
        .when(~is_accepted(), "document")
        .alias("cause")
    )
    invoice_key = when(is_accepted() | is_storage_error, col(INVOICE_KEY)).alias(
        INVOICE_KEY
    )
    attempted_files = attempts.select("arquivo", cause, invoice_key)
    keys = attempted_files.select(INVOICE_KEY).distinct()
    invoices = materialize(
        union_all(snapshot.read(table, keys) for table in (HEADERS, ITEMS))
        .groupBy(INVOICE_KEY)
        .agg(
            F.max("arquivo_origem").alias("stored_from"), count("id").alias("qtd_itens")
        )
    )
    return (
        attempted_files.join(
            snapshot.read(LEDGER, matching=attempted_files.select("arquivo")), "arquivo"
        )
        .join(invoices, INVOICE_KEY, "left")
        .select("arquivo", "status", "cause", INVOICE_KEY, "stored_from", "qtd_itens")
        .fillna({"qtd_itens": 0})
    )


def manual_first_load(
    spark: SparkSession,
    data_dir: str,
    folder: str = SAMPLES_FOLDER,
    warehouse: TableStore | None = None,
    namespace: str = EXAMPLE_NAMESPACE,
) -> DataFrame:
    """Bootstrap a new warehouse from a folder of samples and return each file's outcome."""
    warehouse = warehouse or TableStore.temporary(spark)
    _, attempts = load_inbox_with_outcomes(
        TableInbox.read(spark, data_dir, folder), warehouse, namespace
    )
    current_invoices = summarise_stored_invoices(warehouse.snapshot()).select(
        col("arquivo_origem").alias("arquivo"), "qtd_itens", "vnf_total"
    )
    return attempts.join(current_invoices, "arquivo", "left").select(
        "arquivo",
        "status",
        when(is_accepted(), col(INVOICE_KEY)).alias(INVOICE_KEY),
        col("qtd_itens").isNotNull().alias("is_current"),
        "qtd_itens",
        "vnf_total",
    )


def _with_previous_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    previous_statuses = ledger.select("arquivo", col("status").alias("previous_status"))
    return look_up(files, previous_statuses, "arquivo")


def _is_pending() -> Column:
    return ~col("previous_status").eqNullSafe(SUCCESS)
