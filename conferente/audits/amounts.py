"""Arithmetic consistency checks on invoice amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from conferente.functions.money import from_cents, round2, sum_money, to_cents
from conferente.functions.taxes import (
    TAXES,
    exceeds_tolerance,
    compute_tax_due,
    with_tax_checks,
)
from conferente.models.silver import join_production_headers
from conferente.runtime.frames import literal_frame
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY, TOTALS
from conferente.sources.tables import read_table, read_tables

# Maps each declared total to the item column whose sum it should match.
RECONCILIATION_COLUMNS = {
    "vbc_total": "icms_bc",
    "icms_total": "icms_valor_declarado",
    "pis_total": "pis_valor_declarado",
    "cofins_total": "cofins_valor_declarado",
    "vprod_total": "valor_produto",
}
TOLERANCE_SWEEP_CENTS = (0, 1, 2, 5, 10, 100, 1000, 5000)


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declared totals that are missing or differ from the sum of the invoice's items."""
    totals, items = read_tables(spark, data_dir, TOTALS, ITEMS)
    item_sums = items.groupBy(INVOICE_KEY).agg(
        *(sum_money(c).alias(c) for c in RECONCILIATION_COLUMNS.values())
    )
    measures = (
        struct(
            lit(total_column).alias("measure"),
            col(total_column).alias("declared"),
            coalesce(item_column, lit(0.0)).alias("item_sum"),
        )
        for total_column, item_column in RECONCILIATION_COLUMNS.items()
    )
    return (
        totals.join(item_sums, INVOICE_KEY, "left")
        .select(INVOICE_KEY, inline(array(*measures)))
        .withColumn("difference", round2(col("declared") - col("item_sum")))
        .filter(col("declared").isNull() | exceeds_tolerance("difference"))
    )


def line_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose amount differs from quantity times unit price, or with any of them null.

    All three taxes are recomputed from that amount, so the tax alerts cannot detect an error in it.
    """
    problem = when(col("difference").isNull(), "incomplete")
    return (
        read_table(spark, data_dir, ITEMS)
        .withColumn("expected", round2(col("quantidade") * col("valor_unitario")))
        .withColumn("difference", round2(col("valor_produto") - col("expected")))
        .withColumn(
            "problem", problem.when(exceeds_tolerance("difference"), "mismatch")
        )
        .filter(col("problem").isNotNull())
        .select(
            INVOICE_KEY,
            "num_item",
            "problem",
            "valor_produto",
            "expected",
            "difference",
        )
    )


def icms_base_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each ICMS alert on the declared tax base instead of the line amount.

    A legally reduced base always raises an alert; this separates those false positives from errors.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    alerts = join_production_headers(
        with_tax_checks(items).filter("flag_icms_inconsistente"), headers
    )
    icms_on_base = compute_tax_due(col("icms_bc"), col("icms_aliquota"))
    divergence = round2(col("icms_valor_declarado") - icms_on_base)
    verdict = (
        when(col("icms_bc").isNull(), "no_base")
        .when(exceeds_tolerance("divergence_on_base"), "still_wrong")
        .otherwise("explained")
    )
    return alerts.select(
        INVOICE_KEY,
        "num_item",
        "valor_produto",
        "icms_bc",
        "icms_divergencia",
        icms_on_base.alias("icms_on_base"),
        divergence.alias("divergence_on_base"),
    ).withColumn("verdict", verdict)


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    tolerances_cents: Sequence[int] = TOLERANCE_SWEEP_CENTS,
) -> DataFrame:
    """Return the flagged item count, invoice count and amounts per candidate tolerance and tax."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    tolerances = sorted(set(tolerances_cents))
    tax_divergences = (
        struct(
            lit(tax.upper()).alias("tax"), to_cents(f"{tax}_divergencia").alias("cents")
        )
        for tax in TAXES
    )
    cents, zero = col("cents"), lit(0.0)
    invoice_stats = (
        with_tax_checks(items)
        .select(INVOICE_KEY, inline(array(*tax_divergences)))
        .filter(F.abs(cents) > tolerances[0])
        .withColumn("tolerance_cents", explode(lit(tolerances)))
        .filter(F.abs(cents) > col("tolerance_cents"))
        .groupBy(INVOICE_KEY, "tolerance_cents", "tax")
        .agg(
            count("*").alias("items"),
            F.sum(greatest(cents, zero)).alias("over"),
            F.sum(greatest(-cents, zero)).alias("under"),
        )
    )
    zero_fill_rows = literal_frame(
        spark,
        (
            (None, tolerance, tax.upper(), 0, 0.0, 0.0)
            for tolerance in tolerances
            for tax in TAXES
        ),
        f"{INVOICE_KEY} string, tolerance_cents int, tax string, items bigint, over double, under double",
    )
    return (
        join_production_headers(invoice_stats, headers)
        .unionByName(zero_fill_rows)
        .groupBy("tolerance_cents", "tax")
        .agg(
            F.sum("items").alias("items_over"),
            count(INVOICE_KEY).alias("invoices_over"),
            from_cents(F.sum("over")).alias("overstated"),
            from_cents(F.sum("under")).alias("understated"),
        )
    )
