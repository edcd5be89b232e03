"""Rebuild the silver and gold tables."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from conferente.functions.money import sum_money
from conferente.functions.taxes import with_tax_checks
from conferente.models import catalog, gold, silver
from conferente.models.catalog import MODELS, Model
from conferente.operators.joins import ROWS_PER_TASK
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.frames import literal_frame, union_all
from conferente.runtime.scratch import scratch_scope
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.store import Snapshot, TableStore
from conferente.sources.warehouse import (
    BUILD_WATERMARK_KEY,
    CHANGE_LOG,
    read_changed_invoices,
    clone_warehouse,
)

# Sample one in this many items to estimate invoice sizes. Affects the plan, never the results.
_PROBE_STEP = 1000


def build_models(
    warehouse: TableStore, keep_test_invoices: bool = False, incremental: bool = False
) -> dict[str, DataFrame]:
    """Build all six models and return them by name, in one commit so readers never mix two builds.

    An `incremental` build produces the same rows but recomputes silver only for invoices stored
    since the last build, which avoids shuffling and rewriting all items. Gold contains ranks and
    shares, so it is always fully rebuilt, reading only the silver columns it needs.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        watermark = txn.progress.get(BUILD_WATERMARK_KEY)
        if incremental and watermark is not None:
            items, headers, keys = read_changed_invoices(txn, after=watermark)
        else:
            items, headers, keys = txn.read(ITEMS), txn.read(HEADERS), None
        _write_models(txn, items, headers, keys, keep_test_invoices)
        txn.progress[BUILD_WATERMARK_KEY] = txn.progress.get(CHANGE_LOG.name, 0)
    return read_built_models(warehouse)


def _write_models(
    txn: Snapshot,
    items: DataFrame,
    headers: DataFrame,
    keys: DataFrame | None,
    keep_test_invoices: bool,
) -> None:
    """Write each model from its materialized upstream models, independent branches in parallel."""
    built_at = datetime.now(UTC)

    def write_model(
        model: Model, df: DataFrame, changed_keys: DataFrame | None = None
    ) -> DataFrame:
        return model.write(txn, df, built_at, changed_keys)

    is_production = ~col("flag_nota_homologacao")
    if keys is None and not _has_huge_invoice(items):
        silver_items = _write_items_with_totals(txn, items, headers, built_at)
        summaries, codes = silver.extract_invoice_summaries(
            silver_items
        ), silver.extract_invoice_operations(silver_items)
        operations = gold.aggregate_operations_from_codes(
            silver_items.filter(is_production), codes
        )
    else:
        silver_items = write_model(
            catalog.SILVER_ITEMS, silver.enrich_items(items, headers), keys
        )
        summaries = silver.summarise_invoices(
            silver_items if keys is None else with_tax_checks(items), headers
        )
        operations = gold.aggregate_invoice_operations(
            silver_items.filter(is_production)
        )

    def write_invoice_models() -> None:
        invoices = write_model(catalog.SILVER_INVOICES, summaries, keys)
        reportable = gold.filter_reportable_invoices(invoices, keep_test_invoices)
        run_in_parallel(
            txn.spark,
            lambda: write_model(
                catalog.GOLD_SUPPLIER_TAXES, gold.rank_suppliers(reportable)
            ),
            lambda: write_model(
                catalog.GOLD_MONTHLY_TREND, gold.aggregate_monthly_totals(reportable)
            ),
        )

    run_in_parallel(
        txn.spark,
        write_invoice_models,
        lambda: write_model(catalog.GOLD_ALERTS, gold.rank_alerts(silver_items)),
        lambda: write_model(
            catalog.GOLD_CFOP_PROFILE, gold.build_operation_profile(operations)
        ),
    )


def _write_items_with_totals(
    txn: Snapshot, items: DataFrame, headers: DataFrame, built_at: datetime
) -> DataFrame:
    """Write silver items with their invoice totals, so downstream models never shuffle by invoice."""
    df = catalog.SILVER_ITEMS.stamped(
        silver.enrich_items_with_totals(items, headers), built_at
    )
    path = txn.replace(catalog.SILVER_ITEMS.table, df, hidden=silver.CARRIED)
    return txn.spark.read.schema(df.schema).parquet(path)


def _has_huge_invoice(items: DataFrame) -> bool:
    """Estimate whether any invoice is too large for one task and needs partial aggregation."""
    sample = items.filter(xxhash64("id", "num_item") % _PROBE_STEP == 0)
    sizes = sample.groupBy(INVOICE_KEY).agg((count("*") * _PROBE_STEP).alias("size"))
    return not sizes.filter(sizes.size > ROWS_PER_TASK).isEmpty()


def read_built_models(store: TableStore) -> dict[str, DataFrame]:
    """Return the models from the store's latest build, keyed by name."""
    snapshot = store.snapshot()
    return {model.name: snapshot.read(model.table) for model in MODELS}


def build_layers(
    spark: SparkSession, data_dir: str, keep_test_invoices: bool = False
) -> DataFrame:
    """Build all models in a clone of the warehouse and return their control totals."""
    return compute_control_totals(
        spark, build_models(clone_warehouse(spark, data_dir), keep_test_invoices)
    )


def compute_control_totals(
    spark: SparkSession, built: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each model's row count and goods value, to detect dropped or duplicated rows."""
    # Add a zero row per model so that empty models still appear in the result.
    zero_rows = literal_frame(
        spark, ((model.name, 0) for model in MODELS), "model string, rows int"
    )
    amounts = (
        built[model.name].selectExpr(
            f"'{model.name}' model", "1 rows", f"{model.control} amount"
        )
        for model in MODELS
    )
    return (
        union_all([zero_rows, *amounts])
        .groupBy("model")
        .agg(
            F.sum("rows").alias("row_count"), sum_money("amount").alias("control_total")
        )
    )
