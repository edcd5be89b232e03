"""Gold layer: the supplier, alert, monthly and operation tables that feed the dashboard."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    try_divide,
)

from conferente.functions.classification import (
    operation_category,
    operation_description,
)
from conferente.functions.dates import issue_month
from conferente.functions.money import (
    from_cents,
    percent,
    round1,
    round2,
    sum_money,
    to_cents,
)
from conferente.functions.taxes import (
    TAXES,
    problem_description,
    classify_severity,
    total_divergence,
    with_tax_checks,
)
from conferente.models import catalog
from conferente.models.silver import (
    count_flagged,
    enrich_items,
    join_production_headers,
    read_invoices,
)
from conferente.operators.ordering import with_global_row_number
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize_measured
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.store import TableStore
from conferente.sources.tables import read_tables

# Tiebreakers for alerts with equal divergence. The amounts matter only for duplicate item numbers.
ALERT_TIEBREAKERS = (
    INVOICE_KEY,
    "num_item",
    *(f"{tax}_valor_declarado" for tax in TAXES),
)


def filter_reportable_invoices(
    invoices: DataFrame, keep_test_invoices: bool
) -> DataFrame:
    """Filter to production invoices, unless `keep_test_invoices` is set for development."""
    return invoices if keep_test_invoices else invoices.filter(~col("nota_homologacao"))


def aggregate_supplier_totals(invoices: DataFrame) -> DataFrame:
    """Aggregate goods value, taxes and inconsistencies by supplier id and name variant."""
    totals = invoices.groupBy("emit_cnpj", "emit_nome").agg(
        count("*").alias("qtd_notas"),
        F.sum("qtd_itens").alias("qtd_itens_total"),
        sum_money("total_produtos").alias("total_mercadorias"),
        sum_money("icms_declarado").alias("icms_total_declarado"),
        sum_money("icms_calculado").alias("icms_total_calculado"),
        sum_money("pis_declarado").alias("pis_total"),
        sum_money("cofins_declarado").alias("cofins_total"),
        count_flagged("nota_tem_inconsistencia").alias("notas_com_inconsistencia"),
    )
    icms_divergence = round2(totals.icms_total_declarado - totals.icms_total_calculado)
    tax_burden = _sum_and_round("icms_total_declarado", "pis_total", "cofins_total")
    inconsistent_pct = round1(
        percent(totals.notas_com_inconsistencia, totals.qtd_notas)
    )
    return totals.select(
        "emit_cnpj",
        "emit_nome",
        "qtd_notas",
        "qtd_itens_total",
        "total_mercadorias",
        "icms_total_declarado",
        "icms_total_calculado",
        icms_divergence.alias("icms_divergencia_total"),
        "pis_total",
        "cofins_total",
        tax_burden.alias("carga_tributaria_total"),
        round2(percent(tax_burden, totals.total_mercadorias)).alias(
            "pct_carga_tributaria"
        ),
        "notas_com_inconsistencia",
        inconsistent_pct.alias("pct_notas_inconsistentes"),
    )


def supplier_ranking_order() -> list[Column]:
    """Return the supplier sort order: goods value descending, with id and name as tiebreakers."""
    tiebreakers = map(asc_nulls_last, ("emit_cnpj", "emit_nome"))
    return [desc_nulls_last("total_mercadorias"), *tiebreakers]


def rank_suppliers(invoices: DataFrame) -> DataFrame:
    """Aggregate supplier totals and rank them by descending goods value."""
    return with_global_row_number(
        aggregate_supplier_totals(invoices), supplier_ranking_order(), "ranking_volume"
    )


def find_alerts(taxed_items: DataFrame) -> DataFrame:
    """Return items with a tax divergence, adding its severity, amount and description."""
    return taxed_items.filter("flag_item_inconsistente").withColumns(
        {
            "severidade": classify_severity(),
            "divergencia_total_abs": total_divergence(),
            "descricao_problema": problem_description(),
        }
    )


def rank_alerts(silver_items: DataFrame) -> DataFrame:
    """Return alerts for production invoices, with their priority and the details for review."""
    alerts = find_alerts(silver_items.filter(~col("flag_nota_homologacao")))
    detail_cols = [
        "severidade",
        INVOICE_KEY,
        "num_item",
        "emit_nome",
        "dest_nome",
        "data_emissao",
        "descricao_produto",
        "ncm_categoria",
        "cfop_descricao",
        "valor_produto",
        "divergencia_total_abs",
    ]
    check_cols = [
        c for tax in TAXES for c in (f"flag_{tax}_inconsistente", f"{tax}_divergencia")
    ]
    amount_cols = [
        f"{tax}_valor_{kind}" for tax in TAXES for kind in ("declarado", "calculado")
    ]
    # Build the long description after the sort to keep the sorted rows small.
    ranked = with_priority(alerts.select(*detail_cols, *check_cols, *amount_cols))
    description = problem_description().alias("descricao_problema")
    return ranked.select("prioridade", *detail_cols, description, *check_cols)


def with_priority(alerts: DataFrame) -> DataFrame:
    """Add `prioridade`, ranking from 1 by descending total divergence with nulls last."""
    order = [
        desc_nulls_last("divergencia_total_abs"),
        *map(asc_nulls_last, ALERT_TIEBREAKERS),
    ]
    return with_global_row_number(alerts, order, "prioridade")


def aggregate_monthly_totals(invoices: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate invoices, suppliers, goods value and taxes by issue month and `group_by`."""
    totals = invoices.groupBy(*group_by, issue_month().alias("ano_mes")).agg(
        count("*").alias("qtd_notas"),
        count_distinct("emit_cnpj").alias("qtd_fornecedores_ativos"),
        sum_money("total_produtos").alias("total_mercadorias"),
        *(sum_money(f"{tax}_declarado").alias(f"{tax}_total") for tax in TAXES),
        count_flagged("nota_tem_inconsistencia").alias("notas_inconsistentes"),
    )
    return totals.select(
        *totals.drop("notas_inconsistentes").columns,
        _sum_and_round(*(f"{tax}_total" for tax in TAXES)).alias(
            "carga_tributaria_total"
        ),
        round2(totals.total_mercadorias / totals.qtd_notas).alias("ticket_medio"),
        "notas_inconsistentes",
        round1(percent(totals.notas_inconsistentes, totals.qtd_notas)).alias(
            "pct_inconsistentes"
        ),
    )


def aggregate_invoice_operations(taxed_items: DataFrame) -> DataFrame:
    """Pre-aggregate items by invoice and operation code (CFOP) for `build_operation_profile`."""
    return _aggregate_by_cfop(taxed_items, INVOICE_KEY).withColumn("invoices", lit(1))


def aggregate_operations_from_codes(
    taxed_items: DataFrame, invoice_cfops: DataFrame
) -> DataFrame:
    """Pre-aggregate items for `build_operation_profile` without shuffling by invoice.

    `invoice_cfops` must have one row per invoice and distinct `cfop`.
    """
    return union_all(
        [_aggregate_by_cfop(taxed_items), invoice_cfops.withColumn("invoices", lit(1))]
    )


def _aggregate_by_cfop(taxed_items: DataFrame, *group_by: str) -> DataFrame:
    return taxed_items.groupBy(*group_by, "cfop").agg(
        count("*").alias("items"),
        F.sum(to_cents("valor_produto")).alias("goods_cents"),
        count("valor_produto").alias("priced_items"),
        F.sum(to_cents("icms_valor_declarado")).alias("icms_cents"),
        F.sum(to_cents("icms_aliquota")).alias("rate_hundredths"),
        count("icms_aliquota").alias("rated_items"),
        count_flagged("flag_item_inconsistente").alias("flagged_items"),
    )


def build_operation_profile(operations: DataFrame) -> DataFrame:
    """Aggregate volume, ICMS, inconsistencies and share of total goods value by operation code."""
    goods_value = from_cents(F.sum("goods_cents"))
    mean_rate = try_divide(F.sum("rate_hundredths") / 100.0, F.sum("rated_items"))
    cfop_totals = operations.groupBy("cfop").agg(
        operation_category(col("cfop")).alias("cfop_categoria"),
        operation_description(col("cfop")).alias("cfop_descricao"),
        F.sum("invoices").alias("qtd_notas"),
        F.sum("items").alias("qtd_itens"),
        goods_value.alias("valor_total"),
        round2(try_divide(goods_value, F.sum("priced_items"))).alias(
            "valor_medio_item"
        ),
        from_cents(F.sum("icms_cents")).alias("icms_total"),
        round2(mean_rate).alias("aliquota_icms_media"),
        F.sum("flagged_items").alias("itens_inconsistentes"),
    )
    profile, metrics = materialize_measured(cfop_totals, goods=sum_money("valor_total"))
    volume_pct = percent(col("valor_total"), lit(metrics["goods"]).cast("double"))
    return profile.withColumn("pct_volume_total", round2(volume_pct))


def gold_supplier_taxes(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    keep_test_invoices: bool = False,
) -> DataFrame:
    """Publish each supplier's sales, taxes and tax inconsistency rate."""
    invoices = filter_reportable_invoices(
        read_invoices(spark, data_dir), keep_test_invoices
    )
    return catalog.GOLD_SUPPLIER_TAXES.publish(rank_suppliers(invoices), store)


def supplier_taxes_all_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier table including test invoices, for development."""
    return gold_supplier_taxes(spark, data_dir, keep_test_invoices=True)


def gold_alerts(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish items with incorrect declared taxes, most severe first, for accounting review."""
    items = enrich_items(*read_tables(spark, data_dir, ITEMS, HEADERS))
    return catalog.GOLD_ALERTS.publish(rank_alerts(items), store)


def gold_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    keep_test_invoices: bool = False,
) -> DataFrame:
    """Publish the monthly trend of volume, taxes and inconsistencies."""
    invoices = filter_reportable_invoices(
        read_invoices(spark, data_dir), keep_test_invoices
    )
    return catalog.GOLD_MONTHLY_TREND.publish(aggregate_monthly_totals(invoices), store)


def monthly_trend_all_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly trend including test invoices, for development."""
    return gold_monthly_trend(spark, data_dir, keep_test_invoices=True)


def gold_cfop_profile(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish the breakdown of volume and taxes by operation code (CFOP)."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    operations = join_production_headers(
        aggregate_invoice_operations(with_tax_checks(items)), headers
    )
    return catalog.GOLD_CFOP_PROFILE.publish(build_operation_profile(operations), store)


def _sum_and_round(*amount_cols: str) -> Column:
    return round2(reduce(add, map(col, amount_cols)))
