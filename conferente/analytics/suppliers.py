"""Supplier reports: master data, monthly growth and ABC classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    min_by,
    nullif,
    sequence,
    struct,
    try_divide,
    when,
)

from conferente.functions.dates import issue_day, format_month_index, to_month_index
from conferente.functions.identifiers import strip_non_digits
from conferente.functions.money import to_cents_or_zero, from_cents, to_cents
from conferente.functions.taxes import declared_tax_cents
from conferente.models.gold import supplier_ranking_order, aggregate_supplier_totals
from conferente.models.silver import read_production_invoices
from conferente.operators.ordering import (
    group_size,
    group_sum,
    with_window_columns,
    row_number,
    running_sum,
)

# A supplier gets the first class whose threshold exceeds the cumulative percentage ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def supplier_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate suppliers by digits-only tax id (CNPJ), keeping each one's most frequent name."""
    cnpj = strip_non_digits("emit_cnpj")
    name = nullif("emit_nome", lit(""))
    name_variants = (
        read_production_invoices(spark, data_dir)
        .withColumn("day", issue_day())
        .groupBy(cnpj.alias("cnpj"), name.alias("nome"))
        .agg(
            count("*").alias("invoices"),
            F.sum(to_cents("total_produtos")).alias("cents"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(col("cnpj").isNotNull())
    )
    name_sort_key = struct(name_variants.nome.isNull(), -name_variants.invoices, "nome")
    return name_variants.groupBy("cnpj").agg(
        min_by("nome", name_sort_key).alias("nome"),
        count("nome").alias("spellings"),
        F.sum("invoices").alias("qtd_notas"),
        from_cents(F.sum("cents")).alias("total_mercadorias"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def aggregate_supplier_months(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice counts, goods and declared taxes (in cents) per supplier and active month."""
    return (
        invoices.groupBy("emit_cnpj", to_month_index(issue_day()).alias("month"))
        .agg(
            count("*").alias("invoices"),
            F.sum(to_cents_or_zero("total_produtos")).alias("goods"),
            F.sum(declared_tax_cents()).alias("taxes"),
        )
        .dropna(subset=["emit_cnpj", "month"])
    )


def supplier_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's gap-filled monthly series with growth, rolling 3-month and YTD totals.

    The windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    month = col("month")
    supplier_window = Window.partitionBy("emit_cnpj").orderBy(month)
    active_months = aggregate_supplier_months(read_production_invoices(spark, data_dir))
    # Fill gaps by exploding each active month into itself and the inactive months that follow it.
    gap_length = coalesce(lead(month).over(supplier_window) - month - 1, lit(0))
    is_active = col("offset") == 0
    filled_months = (
        active_months.withColumn("idle_after", gap_length)
        .withColumn("offset", explode(sequence(lit(0), "idle_after")))
        .withColumn("month", month + col("offset"))
        .withColumns(
            {
                c: when(is_active, col(c)).otherwise(0)
                for c in ("invoices", "goods", "taxes")
            }
        )
    )
    goods = from_cents("goods")
    ytd_window = Window.partitionBy("emit_cnpj", floor(month / 12)).orderBy(month)
    return filled_months.select(
        "emit_cnpj",
        format_month_index(month).alias("ano_mes"),
        col("invoices").alias("qtd_notas"),
        goods.alias("total_mercadorias"),
        from_cents("taxes").alias("total_impostos"),
        try_divide(goods, lag(goods).over(supplier_window)).alias("growth_factor"),
        (F.sum("goods").over(supplier_window.rowsBetween(-2, 0)) / 100).alias(
            "trailing_3_months"
        ),
        (F.sum("taxes").over(ytd_window) / 100).alias("impostos_year_to_date"),
    )


def supplier_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign supplier Pareto classes: A for the top 80% of goods value, B for the next 15%, else C."""
    supplier_totals = aggregate_supplier_totals(
        read_production_invoices(spark, data_dir)
    )
    suppliers_with_sales = supplier_totals.filter(
        supplier_totals.total_mercadorias > 0
    ).select(
        "emit_cnpj",
        "emit_nome",
        "total_mercadorias",
        to_cents("total_mercadorias").alias("cents"),
    )
    ranked = with_window_columns(
        suppliers_with_sales,
        group_by=[],
        order=supplier_ranking_order(),
        ranking_volume=row_number(),
        sellers=group_size(),
        so_far=running_sum("cents"),
        overall=group_sum("cents"),
    )
    preceding_cents = ranked.so_far - ranked.cents
    class_cases = (
        when(preceding_cents * 100 < ranked.overall * threshold, label)
        for label, threshold in ABC_THRESHOLDS.items()
    )
    # Pin the last share to 1.0: large floating-point sums can vary with the order of summation.
    is_last = ranked.ranking_volume == ranked.sellers
    return ranked.select(
        "ranking_volume",
        "emit_cnpj",
        "emit_nome",
        "total_mercadorias",
        when(is_last, 1.0)
        .otherwise(ranked.so_far / ranked.overall)
        .alias("cumulative_share"),
        coalesce(*class_cases, lit("C")).alias("abc_class"),
    )
