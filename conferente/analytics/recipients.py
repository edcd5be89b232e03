"""Recipient reports: purchase and tax totals, and invoices prioritised for accounting review."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from conferente.functions.money import to_cents_or_zero, from_cents, to_cents
from conferente.functions.taxes import (
    TAXES,
    declared_tax_cents,
    severity_from_rank,
    severity_rank,
    with_tax_checks,
)
from conferente.models.gold import find_alerts
from conferente.models.silver import join_production_headers, read_production_invoices
from conferente.operators.ordering import top_n_per_group
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.tables import read_tables


def recipient_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's purchase and tax totals, and its top supplier's share of purchases."""
    pair_totals = (
        read_production_invoices(spark, data_dir)
        .groupBy("dest_cnpj", "emit_cnpj")
        .agg(
            count("*").alias("invoices"),
            count_if("nota_tem_inconsistencia").alias("inconsistent"),
            F.sum(to_cents_or_zero("total_produtos")).alias("goods"),
            F.sum(declared_tax_cents()).alias("taxes"),
        )
    )
    supplier_sort_key = when(
        pair_totals.emit_cnpj.isNotNull(), struct(-pair_totals.goods, "emit_cnpj")
    )
    total_goods = from_cents(F.sum("goods"))
    top_supplier_goods = from_cents(min_by("goods", supplier_sort_key))
    return pair_totals.groupBy("dest_cnpj").agg(
        F.sum("invoices").alias("qtd_notas"),
        count("emit_cnpj").alias("qtd_fornecedores"),
        F.sum("inconsistent").alias("notas_inconsistentes"),
        total_goods.alias("total_mercadorias"),
        from_cents(F.sum("taxes")).alias("total_impostos"),
        min_by("emit_cnpj", supplier_sort_key).alias("top_supplier"),
        try_divide(top_supplier_goods, total_goods).alias("top_supplier_share"),
    )


def recipient_review_queue(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Return each recipient's top `length` invoices, by highest severity and then flagged amount."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    flagged_cents = (
        when(col(f"flag_{tax}_inconsistente"), F.abs(to_cents(f"{tax}_divergencia")))
        for tax in TAXES
    )
    flagged_invoices = (
        find_alerts(with_tax_checks(items))
        .groupBy(INVOICE_KEY)
        .agg(
            F.min(severity_rank()).alias("worst"),
            count("*").alias("qtd_alertas"),
            from_cents(F.sum(reduce(add, map(zeroifnull, flagged_cents)))).alias(
                "at_stake"
            ),
        )
    )
    headers_with_recipient = headers.filter(headers.dest_cnpj.isNotNull())
    queue = top_n_per_group(
        join_production_headers(
            flagged_invoices, headers_with_recipient, "dest_cnpj", "emit_cnpj"
        ),
        group_by=["dest_cnpj"],
        order=["worst", desc("at_stake"), INVOICE_KEY],
        limit=length,
    )
    severity = severity_from_rank(queue.worst).alias("severidade")
    return queue.select(
        "dest_cnpj",
        "position",
        INVOICE_KEY,
        "emit_cnpj",
        severity,
        "qtd_alertas",
        "at_stake",
    )
