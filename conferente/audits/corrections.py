"""Dry-run reports of the changes that merging the pending deliveries would make.

A delivery replaces its entire invoice, so only stored rows with a delivered key are compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from conferente.functions.classification import is_production
from conferente.functions.money import round2
from conferente.functions.taxes import with_tax_checks
from conferente.models.gold import find_alerts, aggregate_monthly_totals
from conferente.models.silver import (
    join_production_headers,
    read_invoices,
    summarise_nested_invoices,
)
from conferente.runtime.scratch import materialize
from conferente.schemas import DELIVERIES, HEADERS, ITEM_FIELDS, ITEMS, INVOICE_KEY
from conferente.sources.deliveries import get_latest_deliveries
from conferente.sources.invoices import explode_items
from conferente.sources.tables import read_table, read_tables

# Maps each metric compared in a restatement to its column in the monthly table.
_RESTATEMENT_COLUMNS = {
    "notas": "qtd_notas",
    "mercadorias": "total_mercadorias",
    "carga": "carga_tributaria_total",
}
_DIFF_SIDES = ["before", "after"]


def month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before/after metrics for months whose invoice count, goods or tax burden would change."""
    latest_deliveries = materialize(
        get_latest_deliveries(read_table(spark, data_dir, DELIVERIES))
    )
    replaced_keys = latest_deliveries.select(
        INVOICE_KEY, lit(["before"]).alias("sides")
    )
    stored_invoices = read_invoices(spark, data_dir).join(
        replaced_keys, INVOICE_KEY, "left"
    )
    delivered_invoices = summarise_nested_invoices(latest_deliveries).withColumn(
        "sides", lit(["after"])
    )
    # Unchanged invoices count on both sides of the diff, so the warehouse is summarised only once.
    invoices = (
        stored_invoices.unionByName(delivered_invoices)
        .filter(~col("nota_homologacao"))
        .withColumn("side", explode(coalesce("sides", lit(_DIFF_SIDES))))
    )
    metrics = (
        zeroifnull(F.max(when(col("side") == side, col(column)))).alias(
            f"{name}_{side}"
        )
        for name, column in _RESTATEMENT_COLUMNS.items()
        for side in _DIFF_SIDES
    )
    monthly_totals = (
        aggregate_monthly_totals(invoices, "side").groupBy("ano_mes").agg(*metrics)
    )
    before, after = (
        array(*(f"{name}_{side}" for name in _RESTATEMENT_COLUMNS))
        for side in _DIFF_SIDES
    )
    tax_burden_change = round2(monthly_totals.carga_after - monthly_totals.carga_before)
    return monthly_totals.filter(before != after).withColumn(
        "carga_change", tax_burden_change
    )


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that the deliveries would open, close, or change in severity or amount."""
    deliveries, headers, items = read_tables(
        spark, data_dir, DELIVERIES, HEADERS, ITEMS
    )
    latest_deliveries = materialize(
        get_latest_deliveries(deliveries, "ambiente", "itens")
    )
    replaced_keys = materialize(
        join_production_headers(latest_deliveries.select(INVOICE_KEY), headers)
    )
    before = find_alerts(
        with_tax_checks(items.join(replaced_keys, INVOICE_KEY, "left_semi"))
    )
    after = find_alerts(
        with_tax_checks(
            explode_items(latest_deliveries.filter(is_production()), INVOICE_KEY)
        )
    )
    return _diff_rows(before, after, ["severidade", "divergencia_total_abs"]).select(
        INVOICE_KEY,
        "num_item",
        _classify_change(only_before="closed", only_after="opened"),
        *(
            col(f"{side}.severidade").alias(f"severidade_{side}")
            for side in _DIFF_SIDES
        ),
        *(
            col(f"{side}.divergencia_total_abs").alias(f"divergencia_{side}")
            for side in _DIFF_SIDES
        ),
    )


def invoice_correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that invoice corrections add, remove or update, with the changed columns."""
    deliveries, headers, items = read_tables(
        spark, data_dir, DELIVERIES, HEADERS, ITEMS
    )
    latest_deliveries = get_latest_deliveries(deliveries, "itens")
    corrections = materialize(
        latest_deliveries.join(headers.select(INVOICE_KEY), INVOICE_KEY)
    )
    before = items.join(corrections.select(INVOICE_KEY, "entrega_id"), INVOICE_KEY)
    after = explode_items(corrections, INVOICE_KEY, "entrega_id")
    compare_columns = [name for name in ITEM_FIELDS if name != "num_item"]
    changed_columns = (
        when(expr(f"NOT before.{name} <=> after.{name}"), name)
        for name in compare_columns
    )
    is_update = col("before").isNotNull() & col("after").isNotNull()
    return _diff_rows(before, after, compare_columns, "entrega_id").select(
        INVOICE_KEY,
        "num_item",
        "entrega_id",
        _classify_change(only_before="removed", only_after="added"),
        when(is_update, concat_ws(",", *changed_columns)).alias("changed_columns"),
        *(col(f"{side}.valor_produto").alias(f"valor_{side}") for side in _DIFF_SIDES),
    )


def _diff_rows(
    before: DataFrame, after: DataFrame, compare_columns: list[str], *extra_keys: str
) -> DataFrame:
    """Return rows that differ in `compare_columns`, with each side as a struct (null if absent)."""
    # Wrap the join key in a struct so that null item numbers compare as equal.
    join_key = struct(INVOICE_KEY, "num_item", *extra_keys).alias("line")
    before = before.select(join_key, struct(*compare_columns).alias("before"))
    after = after.select(join_key, struct(*compare_columns).alias("after"))
    changed_rows = before.join(after, "line", "full").filter("NOT before <=> after")
    return changed_rows.select("line.*", *_DIFF_SIDES)


def _classify_change(only_before: str, only_after: str) -> Column:
    return (
        when(col("after").isNull(), only_before)
        .when(col("before").isNull(), only_after)
        .otherwise("changed")
        .alias("change")
    )
