"""Tax totals across dimensions, and each company's monthly ICMS balance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    lag,
    lit,
    posexplode,
    row_number,
    when,
)

from conferente.functions.classification import is_outbound
from conferente.functions.dates import issue_month
from conferente.functions.money import (
    to_cents_or_zero,
    from_cents,
    sum_money_or_zero,
    to_cents,
)
from conferente.functions.taxes import TAXES, with_tax_checks
from conferente.models.silver import join_production_headers, with_labels
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.tables import read_tables

# Maps each cube measure to the item column it sums.
_CUBE_MEASURES = {
    "valor_total": "valor_produto",
    **{f"{tax}_total": f"{tax}_valor_declarado" for tax in TAXES},
}


def tax_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by month, operation category and goods category, with all subtotals.

    `level` is the grouping id: 4, 2 and 1 are added, respectively, for each rolled-up dimension.

    Distinct invoice counts are not additive across categories, and a plain cube would shuffle every
    item eight times to compute them. Instead, items are pre-aggregated to one cell per invoice and
    category pair, and each grouping set flags one cell per invoice in each group. The flags are
    additive, so only a small aggregate is cubed.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    category_columns = ["cfop_categoria", "ncm_categoria"]
    invoice_cells = (
        with_labels(with_tax_checks(items))
        .groupBy(INVOICE_KEY, *category_columns)
        .agg(
            count("*").alias("items"),
            count_if("flag_item_inconsistente").alias("flagged"),
            *(
                F.sum(to_cents_or_zero(c)).alias(measure)
                for measure, c in _CUBE_MEASURES.items()
            ),
        )
    )
    # Ordered to match the two low bits of the grouping id.
    grouping_sets = (category_columns, category_columns[:1], category_columns[1:], [])
    first_cell_flags = {
        f"mark_{i}": _is_first_invoice_cell(group_columns, category_columns)
        for i, group_columns in enumerate(grouping_sets)
    }
    base_aggregate = (
        join_production_headers(
            invoice_cells.withColumns(first_cell_flags),
            headers,
            issue_month().alias("ano_mes"),
        )
        .groupBy("ano_mes", *category_columns)
        .agg(
            *(count_if(flag).alias(flag) for flag in first_cell_flags),
            *(
                F.sum(name).alias(name)
                for name in ("items", "flagged", *_CUBE_MEASURES)
            ),
        )
    )
    level = grouping_id().cast("int")
    cube = base_aggregate.cube("ano_mes", *category_columns).agg(
        F.sum("items").alias("qtd_itens"),
        array(*map(F.sum, first_cell_flags))[level % len(grouping_sets)].alias(
            "qtd_notas"
        ),
        F.sum("flagged").alias("itens_inconsistentes"),
        *(from_cents(F.sum(measure)).alias(measure) for measure in _CUBE_MEASURES),
        level.alias("level"),
    )
    return cube.select("level", *cube.drop("level").columns)


def _is_first_invoice_cell(
    group_columns: list[str], category_columns: list[str]
) -> Column:
    """Flag exactly one cell per invoice and combination of `group_columns` values."""
    rolled_up_columns = [name for name in category_columns if name not in group_columns]
    if not rolled_up_columns:
        return lit(True)
    return (
        row_number().over(
            Window.partitionBy(INVOICE_KEY, *group_columns).orderBy(*rolled_up_columns)
        )
        == 1
    )


def icms_credit_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each company's monthly ICMS on sales against purchases, carrying unused credit forward.

    The monthly recurrence has a closed form: the cumulative amount paid is the running maximum of
    the cumulative balance (floored at 0), and the carried credit is that maximum minus the balance.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    declared_icms_cents = to_cents(sum_money_or_zero("icms_valor_declarado")).alias(
        "icms"
    )
    invoices = join_production_headers(
        items.groupBy(INVOICE_KEY).agg(declared_icms_cents),
        headers.filter(is_outbound()),
        array("emit_cnpj", "dest_cnpj").alias("parties"),
        issue_month().alias("ano_mes"),
    )
    is_seller = col("side") == 0
    monthly_totals = (
        invoices.select("ano_mes", "icms", posexplode("parties").alias("side", "cnpj"))
        .dropna(subset=["cnpj", "ano_mes"])
        .groupBy("cnpj", "ano_mes")
        .agg(
            F.sum(when(is_seller, col("icms")).otherwise(0)).alias("debit"),
            F.sum(when(is_seller, 0).otherwise(col("icms"))).alias("credit"),
        )
    )
    company_window = Window.partitionBy("cnpj").orderBy("ano_mes")
    cumulative_paid = col("paid")
    balances = (
        monthly_totals.withColumn(
            "balance",
            F.sum(monthly_totals.debit - monthly_totals.credit).over(company_window),
        )
        .withColumn("paid", greatest(F.max("balance").over(company_window), lit(0.0)))
        .withColumn(
            "payable",
            cumulative_paid - lag(cumulative_paid, default=0.0).over(company_window),
        )
        .withColumn("carried_credit", cumulative_paid - col("balance"))
    )
    amount_columns = ("debit", "credit", "payable", "carried_credit")
    return balances.select(
        "cnpj", "ano_mes", *(from_cents(name).alias(name) for name in amount_columns)
    )
