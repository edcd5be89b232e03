"""Parse and validate the files in an inbox without loading them.

The `extract_*` functions accept any inbox, backed by a folder or a table. They use neither the
ledger nor the warehouse and do not deduplicate: an invoice appears once per file that contains it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from conferente.runtime.scratch import materialize
from conferente.schemas import HEADER_FIELDS, INVOICE_KEY, QUARANTINE
from conferente.sources.inbox import Inbox, TableInbox
from conferente.sources.invoice_xml import (
    EXAMPLE_NAMESPACE,
    OFFICIAL_NAMESPACE,
    SMALL_BATCH_SETTINGS,
    is_accepted,
    parse_files,
)
from conferente.sources.invoices import explode_items
from conferente.sources.store import Snapshot, TableStore


def extract_headers(inbox: Inbox, namespace: str = OFFICIAL_NAMESPACE) -> DataFrame:
    """Return one header row per valid file."""
    parsed = parse_files(inbox.files(), namespace, with_item_fields=False)
    return parsed.filter(is_accepted()).select(
        "arquivo_origem", INVOICE_KEY, *HEADER_FIELDS
    )


def extract_items(inbox: Inbox, namespace: str = OFFICIAL_NAMESPACE) -> DataFrame:
    """Return one row per item in each valid file."""
    parsed = parse_files(inbox.files(), namespace)
    return explode_items(parsed.filter(is_accepted()), "arquivo_origem", INVOICE_KEY)


def extract_totals(inbox: Inbox, namespace: str = OFFICIAL_NAMESPACE) -> DataFrame:
    """Return one row of totals per valid file."""
    parsed = parse_files(inbox.files(), namespace, with_item_fields=False)
    return parsed.filter(is_accepted()).select(
        "arquivo_origem", INVOICE_KEY, "totais.*"
    )


def validate_files(
    inbox: Inbox, store: TableStore, namespace: str = OFFICIAL_NAMESPACE
) -> DataFrame:
    """Return each file's validation result and quarantine the rejected files in the store."""
    parsed = parse_files(inbox.files(), namespace, with_item_fields=False)
    with SMALL_BATCH_SETTINGS.applied_to(inbox.spark):
        validation_results = materialize(parsed.select("status", *QUARANTINE.columns))
    with store.transaction() as txn:
        update_quarantine(txn, validation_results)
    return validation_results.select("arquivo", "status", "reason")


def update_quarantine(txn: Snapshot, validation_results: DataFrame) -> None:
    """Upsert each rejected file's name, content and reason, and remove files that are now valid."""
    txn.upsert(
        QUARANTINE, validation_results.filter(~is_accepted()), keys=validation_results
    )


def xml_file_verdicts(
    spark: SparkSession, data_dir: str, namespace: str = EXAMPLE_NAMESPACE
) -> DataFrame:
    """Return the validation status of each inbox file, with the reason for each rejection."""
    return validate_files(
        TableInbox.read(spark, data_dir), TableStore.temporary(spark), namespace
    )


def xml_headers(
    spark: SparkSession, data_dir: str, namespace: str = EXAMPLE_NAMESPACE
) -> DataFrame:
    """Return the invoice key, identification, issuer and recipient from each valid file."""
    return extract_headers(TableInbox.read(spark, data_dir), namespace)


def xml_items(
    spark: SparkSession, data_dir: str, namespace: str = EXAMPLE_NAMESPACE
) -> DataFrame:
    """Return the product details, amounts and declared taxes of every item in the valid files."""
    return extract_items(TableInbox.read(spark, data_dir), namespace)


def xml_totals(
    spark: SparkSession, data_dir: str, namespace: str = EXAMPLE_NAMESPACE
) -> DataFrame:
    """Return the six declared invoice totals from each valid file."""
    return extract_totals(TableInbox.read(spark, data_dir), namespace)


def xml_parse_summary(
    spark: SparkSession, data_dir: str, namespace: str = EXAMPLE_NAMESPACE
) -> DataFrame:
    """Count inbox files by status and rejection reason, with an example file for each group."""
    files = TableInbox.read(spark, data_dir).files()
    parsed = parse_files(files, namespace, with_item_fields=False)
    return parsed.groupBy("status", "reason").agg(
        count("*").alias("files"), F.min("arquivo").alias("first_file")
    )
