"""Per-issuer anomaly scoring for invoices.

Each invoice is compared with the issuer's other invoices (leave-one-out), so an outlier can't skew
its own baseline. Every feature is scored as surprisal (negative log probability), which puts
numeric and categorical features on the same scale so their scores can be summed.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    regexp_extract,
    rint,
    signum,
    struct,
    transform,
    try_divide,
    var_pop,
    weekday,
    when,
)

from conferente.functions.classification import extract_ncm_chapter, is_production
from conferente.functions.dates import issue_day, utc_date
from conferente.functions.identifiers import is_digits
from conferente.functions.money import round2, sum_money
from conferente.operators.joins import join_skewed_groups
from conferente.runtime.scratch import materialize
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY, LOADED_AT, TOTALS
from conferente.sources.tables import read_tables

# Prior standard deviation of each numeric feature, which dominates until an issuer has history.
PRIOR_SCALES = {"log_value": 1.0, "log_markup": 0.1, "log_delay": 1.0}
# Categorical features, stored as arrays because an invoice can have several values.
CATEGORICAL_FEATURES = ("chapter", "rate", "hour", "weekday")
# The features that contribute to each component score.
FEATURE_GROUPS = {
    "amount": ("log_value", "log_markup"),
    "rates": ("rate",),
    "goods": ("chapter",),
    "timing": ("hour", "weekday", "log_delay"),
}
# Weight of the prior as a pseudo-count of invoices, and the Student-t degrees of freedom.
_PRIOR_INVOICES = 4
_STUDENT_T_DOF = 4


def build_invoice_profiles(
    items: DataFrame, headers: DataFrame, totals: DataFrame
) -> DataFrame:
    """Build the numeric and categorical features of each production invoice that has an issuer."""
    chapter = when(
        is_digits(items.ncm, 8), extract_ncm_chapter(items.ncm).try_cast("int")
    )
    rate = when(items.icms_aliquota.between(0, 100), rint("icms_aliquota")).when(
        items.icms_aliquota.isNotNull(), -1
    )
    # Both sets are bounded at about 100 values, regardless of the invoice's item count.
    item_aggregates = items.groupBy(INVOICE_KEY).agg(
        sum_money("valor_produto").alias("total_produtos"),
        collect_set(chapter).alias("chapter"),
        collect_set(rate.cast("int")).alias("rate"),
    )
    hour = regexp_extract("data_emissao", "T([01][0-9]|2[0-3])", 1).try_cast("int")
    invoices = (
        headers.filter(is_production() & headers.emit_cnpj.isNotNull())
        .select(
            INVOICE_KEY,
            "emit_cnpj",
            LOADED_AT,
            issue_day().alias("day"),
            hour.alias("hour"),
        )
        .join(item_aggregates, INVOICE_KEY, "left")
        .join(totals.select(INVOICE_KEY, "vnf_total"), INVOICE_KEY, "left")
    )
    log_value = _signed_log(col("total_produtos"))
    return invoices.select(
        INVOICE_KEY,
        "emit_cnpj",
        "total_produtos",
        log_value.alias("log_value"),
        (_signed_log(col("vnf_total")) - log_value).alias("log_markup"),
        _signed_log(datediff(utc_date(LOADED_AT), "day")).alias("log_delay"),
        "chapter",
        "rate",
        array(col("hour") - col("hour") % 3).alias("hour"),
        array(weekday("day")).alias("weekday"),
    )


def score_profiles(profiles: DataFrame) -> DataFrame:
    """Return a score per feature group, their sum (`anomaly_score`) and the top-scoring group."""
    profiles = materialize(profiles)
    moments = (
        struct(count(c).alias("n"), avg(c).alias("mean"), var_pop(c).alias("variance"))
        for c in PRIOR_SCALES
    )
    issuer_stats = profiles.groupBy("emit_cnpj").agg(
        count("*").alias("issuer_invoices"),
        *(
            value.alias(f"{c}_moments")
            for c, value in zip(PRIOR_SCALES, moments, strict=True)
        ),
    )
    issuer_stats = issuer_stats.join(
        _count_categorical_values(profiles), "emit_cnpj", "left"
    )
    joined = join_skewed_groups(
        profiles, issuer_stats, ["emit_cnpj"], size="issuer_invoices"
    )

    surprisals = {feature: _numeric_surprisal(feature) for feature in PRIOR_SCALES}
    surprisals |= {
        feature: _categorical_surprisal(feature) for feature in CATEGORICAL_FEATURES
    }
    scores = {
        f"{group}_score": greatest(
            lit(0.0), *(surprisals[feature] for feature in features)
        )
        for group, features in FEATURE_GROUPS.items()
    }
    reasons = (
        struct(col(f"{g}_score").alias("score"), lit(g).alias("name"))
        for g in FEATURE_GROUPS
    )
    scored = joined.withColumns(scores).withColumns({s: round2(col(s)) for s in scores})
    return scored.select(
        INVOICE_KEY,
        "emit_cnpj",
        "issuer_invoices",
        "total_produtos",
        *scores,
        round2(reduce(add, map(col, scores))).alias("anomaly_score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )


def _count_categorical_values(profiles: DataFrame) -> DataFrame:
    """Build a value-to-invoice-count map (about 100 entries at most) per issuer and feature."""
    counts = (
        profiles.select(
            "emit_cnpj",
            posexplode(array(*CATEGORICAL_FEATURES)).alias("trait", "values"),
        )
        .select("emit_cnpj", "trait", explode("values").alias("value"))
        .dropna()
        .groupBy("emit_cnpj", "trait", "value")
        .count()
    )
    entry = struct("value", "count")
    count_maps = (
        map_from_entries(collect_list(when(counts.trait == i, entry))).alias(
            f"{c}_counts"
        )
        for i, c in enumerate(CATEGORICAL_FEATURES)
    )
    return counts.groupBy("emit_cnpj").agg(*count_maps)


def _categorical_surprisal(feature: str) -> Column:
    """Return the surprisal of the invoice's rarest value among the issuer's invoices."""
    value_counts = transform(feature, lambda value: col(f"{feature}_counts")[value])
    return log(col("issuer_invoices") / array_min(value_counts))


def _numeric_surprisal(feature: str) -> Column:
    """Return a value's surprisal under the issuer's leave-one-out (LOO) Student-t distribution."""
    moments = col(f"{feature}_moments")
    n = moments["n"]
    residual = col(feature) - moments["mean"]
    loo_residual = try_divide(residual * n, n - 1)
    loo_sum_squares = greatest(
        moments["variance"] * n - residual * loo_residual, lit(0.0)
    )
    prior_sum_squares = _PRIOR_INVOICES * PRIOR_SCALES[feature] ** 2
    variance = (loo_sum_squares + prior_sum_squares) / (n - 1 + _PRIOR_INVOICES)
    return (_STUDENT_T_DOF + 1) / 2 * log1p(loo_residual**2 / variance / _STUDENT_T_DOF)


def _signed_log(value: Column) -> Column:
    """Return signed log1p, defined for zero and negative values; null for NaN and infinity."""
    return when(F.abs(value) < float("inf"), signum(value) * log1p(F.abs(value)))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each invoice on amount, rates, goods and timing. Higher scores are more anomalous."""
    return score_profiles(
        build_invoice_profiles(*read_tables(spark, data_dir, ITEMS, HEADERS, TOTALS))
    )
