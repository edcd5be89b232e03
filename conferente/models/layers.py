"""Derive all six models from a single scan of the items, for jobs that don't persist them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from conferente.models import catalog, gold, silver
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.scratch import materialize

# Silver columns that no downstream model reads, and text columns that only the alerts model reads.
_UNUSED_ITEM_COLUMNS = {
    "codigo_produto",
    "ncm",
    "unidade",
    "quantidade",
    "valor_unitario",
}
_UNUSED_ITEM_COLUMNS |= {"emit_cnpj", "dest_cnpj"}
_ALERT_TEXT_COLUMNS = {"emit_nome", "dest_nome", "data_emissao", "descricao_produto"}


def derive_models(
    items: DataFrame, headers: DataFrame, item_columns: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Return the models keyed by name.

    Silver items are pruned to the columns that downstream models need, plus `item_columns`.
    """
    is_alert = col("flag_item_inconsistente")
    enriched_items = materialize(
        silver.enrich_items(items, headers)
        .drop(*_UNUSED_ITEM_COLUMNS.difference(item_columns))
        .withColumns(
            {
                c: when(is_alert, col(c))
                for c in _ALERT_TEXT_COLUMNS.difference(item_columns)
            }
        )
    )
    invoices = materialize(silver.summarise_invoices(enriched_items, headers))
    reportable_invoices = gold.filter_reportable_invoices(
        invoices, keep_test_invoices=False
    )
    operations = gold.aggregate_invoice_operations(
        enriched_items.filter(~enriched_items.flag_nota_homologacao)
    )
    suppliers, alerts, monthly_totals, operation_profile = run_in_parallel(
        items.sparkSession,
        lambda: gold.rank_suppliers(reportable_invoices),
        lambda: gold.rank_alerts(enriched_items),
        lambda: materialize(gold.aggregate_monthly_totals(reportable_invoices)),
        lambda: gold.build_operation_profile(operations),
    )
    return {
        catalog.SILVER_ITEMS.name: enriched_items,
        catalog.SILVER_INVOICES.name: invoices,
        catalog.GOLD_SUPPLIER_TAXES.name: suppliers,
        catalog.GOLD_ALERTS.name: alerts,
        catalog.GOLD_MONTHLY_TREND.name: monthly_totals,
        catalog.GOLD_CFOP_PROFILE.name: operation_profile,
    }
