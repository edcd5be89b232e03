"""The feed of pre-parsed invoices. Deliveries can be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from conferente.operators.versions import get_latest_per_key
from conferente.schemas import INVOICE_KEY, LOADED_AT
from conferente.sources.invoices import has_duplicate_item_number

# Sort key for an invoice's deliveries; the greatest value is the latest.
DELIVERY_ORDER = ("recebido_em", "entrega_id")


def is_loadable() -> Column:
    """Check that a delivery has a non-null invoice key and no duplicate item numbers."""
    return col(INVOICE_KEY).isNotNull() & ~has_duplicate_item_number(
        col("itens.num_item")
    )


def get_latest_deliveries(
    deliveries_df: DataFrame, *columns: str, **measures: Column
) -> DataFrame:
    """Return the latest loadable delivery per invoice, using its received time as the load time.

    If `columns` are given, only those plus the invoice key, received time and delivery ID are
    shuffled. `measures` are aggregated over all loadable deliveries of each invoice.
    """
    loadable_df = deliveries_df.filter(is_loadable())
    if columns:
        loadable_df = loadable_df.select(INVOICE_KEY, *DELIVERY_ORDER, *columns)
    latest_df = get_latest_per_key(loadable_df, INVOICE_KEY, DELIVERY_ORDER, **measures)
    return latest_df.withColumn(LOADED_AT, col("recebido_em"))
