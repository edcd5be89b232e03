"""Data quality checks that the silver and gold tables must pass before export."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from conferente.functions.classification import OPERATION_CATEGORIES, UNKNOWN_OPERATION
from conferente.functions.taxes import SEVERITIES
from conferente.models.catalog import MODELS, SILVER_ITEMS
from conferente.models.layers import derive_models
from conferente.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Unique,
    count_failures,
    list_failures,
)
from conferente.runtime.scratch import materialize_measured
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.tables import read_tables

# To extend the list, pass `[*CHECKS, ...]` wherever a function takes `checks`.
CHECKS = (
    NotNull("silver_items", INVOICE_KEY),
    NotNull("silver_items", "valor_produto"),
    NotNull("silver_items", "cfop_categoria"),
    AcceptedValues(
        "silver_items",
        "cfop_categoria",
        (*OPERATION_CATEGORIES.values(), UNKNOWN_OPERATION),
    ),
    NotNull("silver_invoices", INVOICE_KEY),
    Unique("silver_invoices", INVOICE_KEY),
    NotNull("silver_invoices", "total_produtos"),
    NotNull("gold_supplier_taxes", "emit_cnpj"),
    Unique("gold_supplier_taxes", "emit_cnpj"),
    NotNull("gold_supplier_taxes", "total_mercadorias"),
    NotNull("gold_alerts", "prioridade"),
    AcceptedValues("gold_alerts", "severidade", SEVERITIES),
    NotNull("gold_monthly_trend", "ano_mes"),
    Unique("gold_monthly_trend", "ano_mes"),
    NotNull("gold_cfop_profile", "cfop"),
    Unique("gold_cfop_profile", "cfop"),
)


@dataclass(frozen=True)
class QualityReport:
    """Check results, one row per check, and the number of failed checks."""

    results: DataFrame
    failed: int

    @property
    def passed(self) -> bool:
        return self.failed == 0


def run_quality_checks(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = CHECKS,
) -> QualityReport:
    """Run all checks and return a report with the overall pass/fail status."""
    results, metrics = materialize_measured(
        count_failures(spark, models, checks), failed=count_if(~col("passed"))
    )
    return QualityReport(results, metrics["failed"])


def quality_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Derive the models from the current input data and return the result of each check."""
    models = _derive_models_for_checks(spark, data_dir, checks)
    return run_quality_checks(spark, models, checks).results


def quality_failures(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """List every invoice, supplier, month and code that fails a check, so it can be fixed."""
    models = _derive_models_for_checks(spark, data_dir, checks)
    return list_failures(
        spark, models, checks, {model.name: model.subject for model in MODELS}
    )


def _derive_models_for_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> dict[str, DataFrame]:
    checked_columns = {
        check.column for check in checks if check.model == SILVER_ITEMS.name
    }
    return derive_models(
        *read_tables(spark, data_dir, ITEMS, HEADERS), item_columns=checked_columns
    )
