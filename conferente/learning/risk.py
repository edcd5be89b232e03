"""Predict the probability that an invoice has a tax inconsistency, before its taxes are checked."""

from datetime import date
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    log1p,
    rint,
    when,
    zeroifnull,
)

from conferente.functions.dates import issue_day, to_month_index
from conferente.functions.taxes import TAXES, exceeds_tolerance, with_tax_checks
from conferente.models.silver import join_production_headers
from conferente.operators.joins import join_skewed_groups
from conferente.runtime.frames import literal_frame
from conferente.runtime.scratch import materialize, materialize_measured
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.tables import read_tables

# Pseudo-count that smooths each issuer's inconsistency rate towards the global rate.
PRIOR_INVOICES = 4
_NUM_FOLDS = 5


def build_invoice_features(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Build features per dated production invoice. Only `inconsistent` uses its declared taxes."""
    base_reduction_tax = (
        (items.valor_produto - items.icms_bc) * items.icms_aliquota / 100
    )
    has_rate = coalesce(*(f"{tax}_aliquota" for tax in TAXES)).isNotNull()
    invoices = (
        with_tax_checks(items)
        .groupBy(INVOICE_KEY)
        .agg(
            (count_if("flag_item_inconsistente") > 0).alias("inconsistent"),
            (count_if(exceeds_tolerance(base_reduction_tax)) > 0).alias("reduced_base"),
            count_if(has_rate & items.valor_produto.isNotNull()).alias("taxed_items"),
        )
    )
    joined = join_production_headers(
        invoices, headers, "emit_cnpj", issue_day().alias("day")
    )
    return joined.filter(joined.day.isNotNull())


def score_invoices(invoices: DataFrame, trained_until: date) -> DataFrame:
    """Train on invoices issued before `trained_until` and return the rest with a `risk` score."""
    is_training = col("day") < trained_until
    # A reduced base causes an inconsistency by itself, so exclude it from the issuer's error rate.
    is_eligible = is_training & ~col("reduced_base")
    # Assign training invoices to folds by month; all later invoices go in one extra fold.
    fold = when(is_training, to_month_index(col("day")) % _NUM_FOLDS).otherwise(
        _NUM_FOLDS
    )
    counts = {
        "seen": count_if(is_eligible),
        "wrong": count_if(is_eligible & col("inconsistent")),
    }
    invoices, global_counts = materialize_measured(
        invoices.withColumn("fold", fold), **counts
    )
    global_rate = (global_counts["wrong"] + 1) / (global_counts["seen"] + 2)

    # Use out-of-fold target encoding so an invoice's label doesn't leak into its features.
    issuer_window = Window.partitionBy("emit_cnpj")
    fold_stats = invoices.groupBy("emit_cnpj", "fold").agg(
        F.count("*").alias("invoices"),
        *(count.alias(name) for name, count in counts.items()),
    )
    fold_stats = fold_stats.withColumns(
        {c: F.sum(c).over(issuer_window) - col(c) for c in counts}
    )
    enriched = join_skewed_groups(
        invoices, fold_stats, ["emit_cnpj", "fold"], size="invoices", how="left"
    )

    issuer_rate = (zeroifnull("wrong") + PRIOR_INVOICES * global_rate) / (
        zeroifnull("seen") + PRIOR_INVOICES
    )
    features = {
        "issuer_log_odds": log(issuer_rate / (1 - issuer_rate)),
        "log_items": log1p("taxed_items"),
        "untaxed": (col("taxed_items") == 0).cast("double"),
        "has_reduced_base": col("reduced_base").cast("double"),
    }
    log_odds = _fit_logistic(
        enriched.filter(is_training), features, col("inconsistent")
    )
    return enriched.filter(~is_training).withColumn("risk", 1 / (1 + exp(-log_odds)))


def _fit_logistic(
    examples: DataFrame, features: dict[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return the log-odds of `label` as a column expression.

    Features are binned to the nearest 0.1 and counted first, so the solver iterates over a few
    thousand weighted rows regardless of the number of invoices.
    """
    binned_features = [
        (rint(value * 10) / 10).alias(name) for name, value in features.items()
    ]
    bin_counts = examples.groupBy(
        *binned_features, label.cast("double").alias("label")
    ).count()
    # One all-zero example per class keeps the fit defined on empty or single-class training data.
    dummy_rows = ((*[0.0] * len(features), outcome, 1) for outcome in (0.0, 1.0))
    bin_counts = bin_counts.union(
        literal_frame(bin_counts.sparkSession, dummy_rows, bin_counts.schema.toDDL())
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
    )
    model = estimator.fit(assembler.transform(materialize(bin_counts)))
    # Round the weights to remove noise caused by floating-point summation order.
    weights = (round(float(weight), 6) for weight in model.coefficients)
    terms = (
        value * weight for value, weight in zip(features.values(), weights, strict=True)
    )
    return reduce(add, terms, lit(round(model.intercept, 6)))


def invoice_risk_model(
    spark: SparkSession, data_dir: str, trained_until: date = date(2024, 7, 1)
) -> DataFrame:
    """Score each recent invoice's risk from its issuer's history, item count and tax bases."""
    invoices = build_invoice_features(*read_tables(spark, data_dir, ITEMS, HEADERS))
    return score_invoices(invoices, trained_until).select(
        INVOICE_KEY, "inconsistent", "risk"
    )
