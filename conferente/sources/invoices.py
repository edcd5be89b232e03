"""Helpers for querying and flattening invoice rows with nested `itens` and `totais` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    inline,
    lit,
    size,
)

from conferente.functions.identifiers import item_id
from conferente.functions.money import to_cents_or_zero
from conferente.functions.taxes import is_inconsistent
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY, LOADED_AT, TOTALS, Table


def has_duplicate_item_number(item_numbers: Column) -> Column:
    """Check whether an array of item numbers contains duplicates, treating nulls as equal."""
    return size(array_distinct(item_numbers)) < size(item_numbers)


def sum_item_cents(*amount_fields: str) -> Column:
    """Sum the given amount fields across an invoice's items, in cents, treating nulls as 0."""
    amounts = concat(*(col("itens")[field] for field in amount_fields))
    return aggregate(
        amounts, lit(0.0), lambda acc, amount: acc + to_cents_or_zero(amount)
    )


def count_inconsistent_items() -> Column:
    """Count the items in an invoice that have a tax discrepancy."""
    return size(F.filter("itens", is_inconsistent))


def explode_items(invoices: DataFrame, *invoice_columns: Column | str) -> DataFrame:
    """Explode invoices into one row per item, keeping the given invoice-level columns."""
    return invoices.select(*invoice_columns, inline("itens"))


def header_rows(invoices: DataFrame) -> DataFrame:
    return invoices.select(*HEADERS.columns)


def item_rows(invoices: DataFrame) -> DataFrame:
    """Build the item table rows, each with a deterministic ID."""
    items_df = explode_items(invoices, INVOICE_KEY, LOADED_AT)
    return items_df.withColumn("id", item_id()).select(*ITEMS.columns)


def totals_rows(invoices: DataFrame) -> DataFrame:
    return invoices.select(INVOICE_KEY, "totais.*", LOADED_AT)


TABLE_ROW_BUILDERS: dict[Table, Callable[[DataFrame], DataFrame]] = {
    HEADERS: header_rows,
    ITEMS: item_rows,
    TOTALS: totals_rows,
}
