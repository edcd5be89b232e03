"""Cluster suppliers with k-means so that similar ones can be audited the same way."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from conferente.functions.money import sum_money_or_zero
from conferente.models.silver import read_production_invoices
from conferente.runtime.scratch import materialize_measured


def supplier_features(invoices: DataFrame) -> DataFrame:
    """Compute each supplier's log invoice count, log mean invoice value and inconsistency rate."""
    invoice_count = count("*")
    avg_value = greatest(sum_money_or_zero("total_produtos") / invoice_count, lit(0.0))
    return (
        invoices.filter(invoices.emit_cnpj.isNotNull())
        .groupBy("emit_cnpj")
        .agg(
            log(invoice_count).alias("log_notas"),
            log1p(avg_value).alias("log_ticket"),
            (count_if("nota_tem_inconsistencia") / invoice_count).alias(
                "inconsistent_share"
            ),
        )
    )


def with_segment(
    df: DataFrame, features: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add each row's k-means cluster as `segment`, standardising features to weight them equally.

    NaN and infinite values are imputed with the feature's mean.
    """
    finite_values = {name: when(F.abs(name) < math.inf, col(name)) for name in features}
    moments = {
        name: array(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
        for name, value in finite_values.items()
    }
    df, stats = materialize_measured(df, **moments)
    standardised = [
        zeroifnull((finite_values[name] - mean) / stddev)
        for name, (mean, stddev) in stats.items()
        if stddev
    ]
    if not standardised:
        return df.withColumn("segment", lit(0))
    points = df.withColumn("features", array(*standardised))
    # The default solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        points
    )
    return model.setPredictionCol("segment").transform(points).drop("features")


def supplier_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Segment suppliers by invoice count, mean invoice value and inconsistency rate."""
    suppliers = supplier_features(read_production_invoices(spark, data_dir))
    return with_segment(suppliers, suppliers.drop("emit_cnpj").columns, segments, seed)
