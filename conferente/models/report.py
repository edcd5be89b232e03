"""End-of-run summary report."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from conferente.functions.money import round2, sum_money
from conferente.functions.taxes import (
    SEVERITIES,
    TAXES,
    classify_severity,
    severity_rank,
    with_tax_checks,
)
from conferente.models.gold import supplier_ranking_order
from conferente.models.silver import join_production_headers
from conferente.operators.ordering import top_n_per_group
from conferente.runtime.frames import union_all
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.tables import read_tables

TOP_SUPPLIERS = 3


def build_summary_report(alerts: DataFrame, ranked_suppliers: DataFrame) -> DataFrame:
    """Return alert counts by severity (section 'alerts') and the top suppliers ('suppliers')."""
    severity_counts = alerts.groupBy("severidade").count()
    alert_rows = severity_counts.select(
        lit("alerts").alias("section"),
        severity_rank().alias("position"),
        col("severidade").alias("label"),
        col("count").alias("qtd"),
    )
    supplier_rows = ranked_suppliers.filter(
        col("ranking_volume") <= TOP_SUPPLIERS
    ).select(
        lit("suppliers").alias("section"),
        col("ranking_volume").cast("int").alias("position"),
        col("emit_nome").alias("label"),
        col("qtd_notas").alias("qtd"),
        "total_mercadorias",
        "carga_tributaria_total",
    )
    return union_all([alert_rows, supplier_rows])


def final_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the warehouse: open alert counts and the three largest suppliers.

    Returns the same rows as `build_summary_report`, in a single scan and without building any
    model: each invoice contributes to its supplier's row and to the row of each severity found
    among its items.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    amount_columns = {"total_mercadorias": "valor_produto"} | {
        t: f"{t}_valor_declarado" for t in TAXES
    }
    severity = when(col("flag_item_inconsistente"), classify_severity())
    invoices = (
        with_tax_checks(items)
        .groupBy(INVOICE_KEY)
        .agg(
            array(*(count_if(severity == label) for label in SEVERITIES)).alias(
                "alerts"
            ),
            *(
                sum_money(amount).alias(total)
                for total, amount in amount_columns.items()
            ),
        )
    )
    stack_rows = ["'suppliers', emit_cnpj, emit_nome, 1L"]
    stack_rows += [
        f"'alerts', NULL, '{name}', alerts[{i}]" for i, name in enumerate(SEVERITIES)
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    report_rows = (
        join_production_headers(invoices, headers, "emit_cnpj", "emit_nome")
        .selectExpr(
            f"{stack_expr} AS (section, emit_cnpj, emit_nome, qtd)", *amount_columns
        )
        .filter("qtd > 0")
        .groupBy("section", "emit_cnpj", "emit_nome")
        .agg(
            F.sum("qtd").alias("qtd"),
            *(sum_money(total).alias(total) for total in amount_columns),
        )
    )
    top_rows = top_n_per_group(
        report_rows,
        ["section"],
        supplier_ranking_order(),
        max(TOP_SUPPLIERS, len(SEVERITIES)),
    )
    is_supplier = top_rows.section == "suppliers"
    total_tax = round2(reduce(add, map(col, TAXES)))
    return (
        top_rows.filter(~is_supplier | (top_rows.position <= TOP_SUPPLIERS))
        .withColumn("severidade", top_rows.emit_nome)
        .select(
            "section",
            when(is_supplier, top_rows.position)
            .otherwise(severity_rank())
            .alias("position"),
            top_rows.emit_nome.alias("label"),
            "qtd",
            when(is_supplier, top_rows.total_mercadorias).alias("total_mercadorias"),
            when(is_supplier, total_tax).alias("carga_tributaria_total"),
        )
        .orderBy("section", "position")
    )
