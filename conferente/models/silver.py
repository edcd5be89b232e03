"""Silver layer: items with recomputed taxes, and one summary per invoice."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    inline,
    row_number,
    struct,
    when,
)

from conferente.functions.classification import (
    goods_category,
    is_production,
    is_test_invoice,
    operation_category,
    operation_description,
)
from conferente.functions.money import from_cents, percent, round1, to_cents
from conferente.functions.taxes import TAXES, with_tax_checks
from conferente.models.catalog import SILVER_INVOICES, SILVER_ITEMS
from conferente.schemas import HEADERS, ITEM_FIELDS, ITEMS, INVOICE_KEY
from conferente.sources.invoices import explode_items
from conferente.sources.store import TableStore
from conferente.sources.tables import read_table, read_tables

_HEADER_COLUMNS = ("emit_cnpj", "emit_nome", "dest_cnpj", "dest_nome", "data_emissao")
_LABEL_COLUMNS = ("cfop_categoria", "cfop_descricao", "ncm_categoria")
_TAX_COLUMN_SUFFIXES = ("aliquota", "valor_declarado", "valor_calculado", "divergencia")

# Maps each invoice total to the item column it sums.
_INVOICE_TOTALS = {
    "total_produtos": "valor_produto",
    "icms_declarado": "icms_valor_declarado",
    "icms_calculado": "icms_valor_calculado",
    "icms_divergencia_total": "icms_divergencia",
    "pis_declarado": "pis_valor_declarado",
    "pis_calculado": "pis_valor_calculado",
    "cofins_declarado": "cofins_valor_declarado",
    "cofins_calculado": "cofins_valor_calculado",
}

# Invoice totals and operation codes, set by `enrich_items_with_totals` on one item per invoice.
_TOTALS, _OPERATIONS = CARRIED = ("_totals", "_operations")


def with_labels(items: DataFrame) -> DataFrame:
    """Add the operation category, operation description and goods category columns."""
    return items.withColumns(_label_expressions())


def enrich_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Add tax checks, labels and header fields to each item, keeping items without a header."""
    # Joining first keeps the computed columns out of the shuffle.
    return _enrich_joined_items(
        items.join(_select_header_fields(headers), INVOICE_KEY, "left")
    )


def enrich_items_with_totals(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Enrich items like `enrich_items` and add the `CARRIED` columns, reusing the join's shuffle.

    All items of an invoice are processed by a single task.
    """
    invoice_window = Window.partitionBy(INVOICE_KEY)
    is_first = row_number().over(invoice_window.orderBy(INVOICE_KEY)) == 1
    header_fields = _select_header_fields(headers).withColumn("first_header", is_first)
    joined = items.withColumn("first_item", is_first).join(
        header_fields, INVOICE_KEY, "left"
    )
    enriched = _enrich_joined_items(joined, "first_item", "first_header")
    totals = struct(*_build_measures(lambda aggregate: aggregate.over(invoice_window)))
    # Wrap the code in a struct so that `collect_set` keeps null codes.
    cfop_codes = collect_set(
        when(~enriched.flag_nota_homologacao, struct("cfop"))
    ).over(invoice_window)
    invoice_columns = {
        _TOTALS: when(enriched.first_item, totals),
        _OPERATIONS: when(enriched.first_item & enriched.first_header, cfop_codes),
    }
    return enriched.withColumns(invoice_columns).drop("first_item", "first_header")


def extract_invoice_summaries(items_with_totals: DataFrame) -> DataFrame:
    """Extract the `summarise_invoices` rows from `enrich_items_with_totals`, without a shuffle."""
    first_items = items_with_totals.filter(col(_TOTALS).isNotNull())
    return _select_summary_columns(
        first_items.select(INVOICE_KEY, *_HEADER_COLUMNS, "ambiente", f"{_TOTALS}.*")
    )


def extract_invoice_operations(items_with_totals: DataFrame) -> DataFrame:
    """Extract each production invoice's distinct `cfop` codes from `enrich_items_with_totals`."""
    return items_with_totals.select(inline(_OPERATIONS))


def _select_header_fields(headers: DataFrame) -> DataFrame:
    return headers.select(INVOICE_KEY, *_HEADER_COLUMNS, "ambiente")


def _enrich_joined_items(joined: DataFrame, *extra_columns: str) -> DataFrame:
    return with_labels(with_tax_checks(joined)).select(
        INVOICE_KEY,
        *(name for name in ITEM_FIELDS if not name.startswith(TAXES)),
        *(f"{tax}_{suffix}" for tax in TAXES for suffix in _TAX_COLUMN_SUFFIXES),
        *_LABEL_COLUMNS,
        *_HEADER_COLUMNS,
        "ambiente",
        *(f"flag_{name}_inconsistente" for name in (*TAXES, "item")),
        is_test_invoice().alias("flag_nota_homologacao"),
        *extra_columns,
    )


def summarise_invoices(checked_items: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per invoice that has items, with its totals and flags.

    Items are aggregated before the header join, so only partial sums are shuffled, the join
    reuses their partitioning, and large invoices don't cause skew.
    """
    totals = checked_items.groupBy(INVOICE_KEY).agg(*_invoice_measures())
    return _select_summary_columns(
        totals.join(_select_header_fields(headers), INVOICE_KEY, "left")
    )


def _select_summary_columns(totals: DataFrame) -> DataFrame:
    inconsistent_pct = round1(
        percent(col("qtd_itens_inconsistentes"), col("qtd_itens"))
    )
    return totals.select(
        INVOICE_KEY,
        *_HEADER_COLUMNS,
        "qtd_itens",
        *_INVOICE_TOTALS,
        *(f"tem_{tax}_inconsistente" for tax in TAXES),
        "nota_tem_inconsistencia",
        is_test_invoice().alias("nota_homologacao"),
        "qtd_itens_inconsistentes",
        inconsistent_pct.alias("pct_itens_inconsistentes"),
    )


def summarise_nested_invoices(invoices: DataFrame) -> DataFrame:
    """Apply `summarise_invoices` to invoices with nested items. Invoice keys must be unique."""
    return summarise_invoices(
        with_tax_checks(explode_items(invoices, INVOICE_KEY)), invoices
    )


def join_production_headers(
    df: DataFrame, headers: DataFrame, *fields: Column | str
) -> DataFrame:
    """Keep the rows that belong to production invoices, and add the given header fields."""
    return df.join(
        headers.filter(is_production()).select(INVOICE_KEY, *fields), INVOICE_KEY
    )


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice summaries on demand from the tables in `data_dir`."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    return summarise_invoices(with_tax_checks(items), headers)


def read_production_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice summaries, excluding test invoices and those with an unknown environment."""
    return read_invoices(spark, data_dir).filter(~col("nota_homologacao"))


def silver_items(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Recompute the three taxes of every item, flag discrepancies, and write the table."""
    return SILVER_ITEMS.publish(
        enrich_items(*read_tables(spark, data_dir, ITEMS, HEADERS)), store
    )


def silver_invoices(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Sum the declared and recomputed taxes per invoice, and write the table."""
    return SILVER_INVOICES.publish(read_invoices(spark, data_dir), store)


def item_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item's operation (CFOP) and goods (NCM) codes to human-readable labels."""
    return with_labels(read_table(spark, data_dir, ITEMS)).select("id", *_LABEL_COLUMNS)


@cache
def _label_expressions() -> dict[str, Column]:
    cfop = col("cfop")
    labels = (
        operation_category(cfop),
        operation_description(cfop),
        goods_category(col("ncm")),
    )
    return dict(zip(_LABEL_COLUMNS, labels, strict=True))


@cache
def _invoice_measures() -> tuple[Column, ...]:
    return _build_measures(lambda aggregate: aggregate)


def _build_measures(per_invoice: Callable[[Column], Column]) -> tuple[Column, ...]:
    def sum_amount(amount: str) -> Column:
        return from_cents(per_invoice(F.sum(to_cents(amount))))

    def any_flagged(name: str) -> Column:
        return per_invoice(bool_or(f"flag_{name}_inconsistente"))

    return (
        per_invoice(count("*")).alias("qtd_itens"),
        *(sum_amount(amount).alias(name) for name, amount in _INVOICE_TOTALS.items()),
        *(any_flagged(tax).alias(f"tem_{tax}_inconsistente") for tax in TAXES),
        any_flagged("item").alias("nota_tem_inconsistencia"),
        per_invoice(count_flagged("flag_item_inconsistente")).alias(
            "qtd_itens_inconsistentes"
        ),
    )


def count_flagged(flag: str) -> Column:
    """Count the rows where `flag` is true. The result is null, not 0, if every flag is null."""
    return F.sum(col(flag).cast("int"))
